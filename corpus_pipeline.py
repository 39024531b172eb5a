"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. run()
writes what a stage returns to the shared checkpoint folder and reads it back
for the next one, so a lost executor never repeats an earlier stage. All but
the last stage return the columns of the documents. Other columns are ignored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm import context_packing, language_profiles, near_duplicates, personal_data, quality_rules
from tradelake.llm.storage import stored
from tradelake.sources.tables import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
LEAST_LANGUAGE_SCORE = 0.2


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = quality_rules.judge_quality(docs, quality_rules.learn_rules(docs), into="_quality")
    return judged.filter("_quality.kept").select(*COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose letters are like those of a language that the corpus names, with that language.

    Where no document names a language, all documents with a letter stay as they are.
    """
    prototypes = language_profiles.learn_prototypes(docs)
    if not prototypes:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    found = docs.withColumn("_found", language_profiles.language_of(prototypes)("text"))
    known = found.filter(F.col("_found.score") >= LEAST_LANGUAGE_SCORE)
    return known.withColumn("lang", F.col("_found.lang_pred")).select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id."""
    first = near_duplicates.near_duplicate_classes(docs).filter("doc_id = class_id").select("doc_id").distinct()
    return docs.join(first.hint("merge"), "doc_id").dropDuplicates(["doc_id"]).select(*COLUMNS)


def mask_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids in training sequences."""
    return context_packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; one row per part of a document in a sequence."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
