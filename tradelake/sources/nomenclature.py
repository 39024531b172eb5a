"""The product dimension built from a nomenclature snapshot.

The snapshot mixes eight-digit product codes with headings, subheadings and
dotted codes. Only records whose code is exactly eight ASCII digits describe
a product; they are kept as they are, repeats included, because the import
join multiplies a line by every record of its code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.codes import is_eight_digit
from tradelake.schemas import NCM_CODES


def read_nomenclature_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed snapshot of JSON lines with codigo_ncm, descricao_ncm."""
    return spark.read.schema(NCM_CODES).json(path)


def nomenclature_dim(ncm_codes: DataFrame) -> DataFrame:
    """Eight-digit records renamed to ncm_code, ncm_description; unchanged."""
    return ncm_codes.where(is_eight_digit("codigo_ncm")).select(
        F.col("codigo_ncm").alias("ncm_code"), F.col("descricao_ncm").alias("ncm_description")
    )


def code_stats(dim: DataFrame) -> DataFrame:
    """One row per product code of the dimension.

    ``records`` is how many dimension rows carry the code, i.e. how many
    silver rows one import line of that code turns into; ``max_description``
    is the greatest description in code-point order (NULL if all are NULL),
    which is what a per-product ranking shows.
    """
    return dim.groupBy("ncm_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("ncm_description").alias("max_description"),
    )


def nomenclature_key_check(ncm_codes: DataFrame) -> DataFrame:
    """Eight-digit codes held by more than one record.

    Every extra record multiplies the import lines of its code in silver.
    ``distinct_descriptions`` counts distinct non-NULL texts exactly, with no
    Unicode normalisation.
    """
    return (
        nomenclature_dim(ncm_codes)
        .groupBy("ncm_code")
        .agg(
            F.count(F.lit(1)).alias("records"),
            # a code's records are few, so its set of descriptions is small
            F.size(F.collect_set("ncm_description")).cast("bigint").alias("distinct_descriptions"),
            F.max(F.col("ncm_description").isNull()).alias("has_null_description"),
        )
        .where(F.col("records") > 1)
    )


# DuckDB SQL over the input tables: the product dimension as a CTE, and the
# statements of the two nomenclature queries.
DIMENSION_CTE = """
dim AS (
    SELECT codigo_ncm AS ncm_code, descricao_ncm AS ncm_description
    FROM ncm_codes WHERE regexp_full_match(codigo_ncm, '[0-9]{8}')
)"""

NOMENCLATURE_DIM_SQL = f"WITH {DIMENSION_CTE} SELECT ncm_code, ncm_description FROM dim"

NOMENCLATURE_KEY_CHECK_SQL = f"""
WITH {DIMENSION_CTE}
SELECT ncm_code, count(*) AS records,
       count(DISTINCT ncm_description) AS distinct_descriptions,
       bool_or(ncm_description IS NULL) AS has_null_description
FROM dim GROUP BY ncm_code HAVING count(*) > 1
"""
