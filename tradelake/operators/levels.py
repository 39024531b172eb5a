"""Import totals at every level of the product nomenclature."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.codes import is_eight_digit
from tradelake.operators.ranking import MILLION
from tradelake.operators.silver import SILVER_CTES
from tradelake.operators.sizing import DIMENSION_ROWS, broadcast_if_bounded

# Digits of a chapter, heading, subheading and product code.
LEVELS = (2, 4, 6, 8)


def nomenclature_level_totals(weighted: DataFrame, ncm_codes: DataFrame, small_codes: bool | None = None) -> DataFrame:
    """Yearly value per code of two, four, six and eight digits, with share and description.

    ``weighted`` are kept lines with their silver multiplicity. They are summed
    by year and product once; only those sums are rolled up. Lines whose code
    is not eight digits count under a NULL code at every level. A description
    is the greatest one the nomenclature has for exactly that code.
    """
    products = weighted.groupBy(F.col("co_ano").alias("year"), "co_ncm").agg(F.sum(F.col("vl_fob") * F.col("mult")).alias("usd"))
    code = F.when(is_eight_digit("co_ncm"), F.substring("co_ncm", F.lit(1), F.col("level")))
    totals = (
        products.select("year", "co_ncm", "usd", F.explode(F.array(*map(F.lit, LEVELS))).alias("level"))
        .groupBy("year", "level", code.alias("code"))
        .agg((F.sum("usd") / MILLION).alias("total_usd"))
    )
    names = ncm_codes.groupBy(F.col("codigo_ncm").alias("code")).agg(F.max("descricao_ncm").alias("ncm_description"))
    of_level = F.sum("total_usd").over(Window.partitionBy("year", "level"))
    shared = totals.withColumn("share_pct", F.col("total_usd") / of_level * 100)
    return shared.join(broadcast_if_bounded(names, DIMENSION_ROWS, small_codes), "code", "left").select(
        "year", "level", "code", "ncm_description", "total_usd", "share_pct"
    )


NOMENCLATURE_LEVEL_TOTALS_SQL = f"""
WITH {SILVER_CTES},
levelled AS (
    SELECT year, level, value_usd,
           CASE WHEN regexp_full_match(ncm_code, '[0-9]{{8}}') THEN left(ncm_code, level) END AS code
    FROM silver, (SELECT unnest([2, 4, 6, 8]) AS level)
),
totals AS (
    SELECT year, level, code, sum(value_usd) / 1000000.0::DOUBLE AS total_usd FROM levelled GROUP BY year, level, code
)
SELECT year, level, code, (SELECT max(descricao_ncm) FROM ncm_codes WHERE codigo_ncm = code) AS ncm_description,
       total_usd, total_usd / (SELECT sum(value_usd) / 1000000.0::DOUBLE FROM silver s WHERE s.year = t.year) * 100 AS share_pct
FROM totals t
"""
