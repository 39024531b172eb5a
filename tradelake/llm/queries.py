"""One function per named corpus query: ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds `documents`, `labels` and `conversations` as Parquet.
Tokenizer files come from the folder in the environment variable
TOKENIZER_DIR unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm import (
    context_packing,
    filter_audit,
    language_profiles,
    near_duplicates,
    personal_data,
    phrase_mining,
    quality_rules,
    secret_scan,
    sentencepiece_bpe,
    simhash_links,
    spans,
)
from tradelake.sources.tables import table_path


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id, so that it never changes."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and of the text they decode to."""
    path = model_path or _tokenizer("piece_bpe_32k.model")
    encode, decode = sentencepiece_bpe.encoder(spark, path), sentencepiece_bpe.decoder(spark, path)
    ids = _documents(spark, tables_dir).select("doc_id", encode("text").alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(sentencepiece_bpe.ids_text(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def document_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether to keep it."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    return quality_rules.judge_quality(docs, quality_rules.learn_rules(docs)).select(
        "doc_id",
        *[
            f"quality.{name}"
            for name in (
                "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "kept", "p_good", "votes",
            )
        ],
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the documents."""
    docs = _documents(spark, tables_dir)
    held_out = _fold(4) == 2
    predict = language_profiles.language_of(language_profiles.learn_prototypes(docs.filter(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers and positions of the personal data in every document."""
    found = _documents(spark, tables_dir).select(
        "doc_id", personal_data.find_personal_data(F.col("text")).alias("found")
    )
    base = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id",
        *[spans.count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in base],
        F.sha2(spans.described(F.filter("found", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        spans.described(F.col("found")).alias("spans"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers and positions of the credentials in every document."""
    found = secret_scan.find_secrets(_documents(spark, tables_dir).select("doc_id", "text"), into="found")
    base = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *[spans.count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in base],
        F.sha2(spans.described(F.filter("found", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        spans.described(F.col("found")).alias("spans"),
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every part of every document lies in sequences of up to 4096 tokens."""
    path = tokenizer_path or _tokenizer("word_bpe_49k.json")
    return context_packing.pack_documents(_documents(spark, tables_dir), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "context", "step_id",
    )


def document_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(_documents(spark, tables_dir))


def document_fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id it is linked to."""
    return simhash_links.fingerprint_components(_documents(spark, tables_dir))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return phrase_mining.collocations(_documents(spark, tables_dir))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language in every order they can run in."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return filter_audit.audit_orders(filter_audit.failure_counts(_documents(spark, tables_dir), labels))
