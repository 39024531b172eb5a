"""Yearly product rankings (gold) and the views derived from them.

A ranking groups silver by year (and state) and product code, sums the FOB
value in millions and numbers the products within each year and state:
largest total first, ties broken by code ascending with NULL last, so
positions are unique and a top-n never grows past n rows.

The window only sees aggregated rows (one per year, state and product), so
a product or state holding a third of all lines costs nothing extra there;
the big reduction happens in the map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.codes import file_year
from tradelake.operators.silver import SILVER_CTES

MILLION = 1e6

# Landed-line columns behind each silver grouping column.
SILVER_SOURCE = {
    "year": "co_ano",
    "month": "co_mes",
    "state": "sg_uf_ncm",
    "country_code": "co_pais",
}


def silver_key(name: str):
    """A silver column, computed from landed-line columns."""
    if name == "source_year":
        return file_year("source_file").alias(name)
    return F.col(SILVER_SOURCE[name]).alias(name)


def rank_by_total(df: DataFrame, partition: list[str], tie: str) -> DataFrame:
    """Add ``position`` 1, 2, ... within ``partition`` by total_usd descending,
    then ``tie`` ascending with NULL last."""
    w = Window.partitionBy(*partition).orderBy(F.desc("total_usd"), F.asc_nulls_last(tie))
    return df.withColumn("position", F.row_number().over(w))


def product_totals(weighted: DataFrame, by: list[str]) -> DataFrame:
    """Silver value per ``by`` columns (named as in silver) and product code.

    ``weighted`` are kept lines with their multiplicity and greatest code
    description (``silver.weighted_lines``); the description depends on the
    code alone, so grouping by it adds no groups.
    """
    keys = [silver_key(c) for c in by]
    return weighted.groupBy(
        *keys,
        F.col("co_ncm").alias("ncm_code"),
        F.col("max_description").alias("ncm_description"),
    ).agg((F.sum(F.col("vl_fob") * F.col("mult")) / MILLION).alias("total_usd"))


def product_ranking(weighted: DataFrame, state: str = "SP") -> DataFrame:
    """Products imported by one state (exact text), ranked within each year."""
    totals = product_totals(weighted.where(F.col("sg_uf_ncm") == state), ["year"])
    ranked = rank_by_total(totals, ["year"], "ncm_code")
    return ranked.select(
        "year",
        F.lit(state).alias("state"),
        "ncm_code",
        "ncm_description",
        "total_usd",
        "position",
    )


def product_ranking_all_states(weighted: DataFrame) -> DataFrame:
    """The yearly product ranking of every state, NULL state included."""
    totals = product_totals(weighted, ["year", "state"])
    ranked = rank_by_total(totals, ["year", "state"], "ncm_code")
    return ranked.select(
        "year", "state", "ncm_code", "ncm_description", "total_usd", "position"
    )


def top_products(ranking: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` positions of each year of a ranking."""
    return ranking.where(F.col("position") <= n)


def ranking_from_silver(silver: DataFrame, state: str, by: list[str]) -> DataFrame:
    """Product ranking of one state from stored silver rows.

    Two hash aggregations: first by (by, code, description), which collapses
    the data to a handful of rows per product, then by (by, code) taking the
    greatest description over those few rows. ``position`` is numbered within
    the ``by`` columns.
    """
    narrow = (
        silver.where(F.col("state") == state)
        .groupBy(*by, "ncm_code", "ncm_description")
        .agg(F.sum("value_usd").alias("_usd"))
    )
    totals = narrow.groupBy(*by, "ncm_code").agg(
        F.max("ncm_description").alias("ncm_description"),
        (F.sum("_usd") / MILLION).alias("total_usd"),
    )
    return rank_by_total(totals, by, "ncm_code").withColumn("state", F.lit(state))


def product_rank_history(ranking: DataFrame, code: str = "30043929") -> DataFrame:
    """Position, value and share of one product in each year's ranking.

    The year's product count and total come from a window over the ranking
    partitioned by year (one row per product), so the ranking is computed
    once and not joined with itself.
    """
    year = Window.partitionBy("year")
    return (
        ranking.withColumn("products", F.count(F.lit(1)).over(year))
        .withColumn("_year_total", F.sum("total_usd").over(year))
        .where(F.col("ncm_code") == code)
        .select(
            "year",
            "position",
            "total_usd",
            "products",
            (F.col("total_usd") / F.col("_year_total") * 100).alias("share_pct"),
        )
    )


def rank_climbers(ranking: DataFrame) -> DataFrame:
    """Products whose position improved from year Y - 1 to year Y.

    ``lag`` over each product's yearly rows (a handful per product) finds
    the previous ranked year; only a directly preceding year counts.
    """
    by_product = Window.partitionBy("ncm_code").orderBy("year")
    ranked = ranking.where(F.col("ncm_code").isNotNull()).select(
        "year",
        "ncm_code",
        "position",
        "total_usd",
        F.lag("year").over(by_product).alias("_prev_year"),
        F.lag("position").over(by_product).alias("old_position"),
        F.lag("total_usd").over(by_product).alias("old_total_usd"),
    )
    return ranked.where(
        (F.col("_prev_year") == F.col("year") - 1) & (F.col("position") < F.col("old_position"))
    ).select(
        "year",
        "ncm_code",
        "old_position",
        F.col("position").alias("new_position"),
        (F.col("old_position") - F.col("position")).alias("places"),
        "old_total_usd",
        F.col("total_usd").alias("new_total_usd"),
    )


# DuckDB SQL over the input tables for the ranking queries.
def _ranking_sql(state_filter: str, partition: str, state_col: str) -> str:
    return f"""
WITH {SILVER_CTES},
totals AS (
    SELECT year, {state_col} AS state, ncm_code, max(ncm_description) AS ncm_description,
           sum(value_usd) / 1000000.0::DOUBLE AS total_usd
    FROM silver {state_filter}
    GROUP BY year, {state_col}, ncm_code
),
ranking AS (
    SELECT year, state, ncm_code, ncm_description, total_usd,
           CAST(row_number() OVER (PARTITION BY {partition}
                ORDER BY total_usd DESC, ncm_code ASC NULLS LAST) AS INTEGER) AS position
    FROM totals
)"""


SP_RANKING_CTES = _ranking_sql("WHERE state = 'SP'", "year", "'SP'")

PRODUCT_RANKING_SQL = f"{SP_RANKING_CTES} SELECT * FROM ranking"

PRODUCT_RANKING_ALL_STATES_CTES = _ranking_sql("", "year, state", "state")

PRODUCT_RANKING_ALL_STATES_SQL = f"{PRODUCT_RANKING_ALL_STATES_CTES} SELECT * FROM ranking"

TOP_PRODUCTS_SP_SQL = f"{SP_RANKING_CTES} SELECT * FROM ranking WHERE position <= 10"

PRODUCT_RANK_HISTORY_SQL = f"""{SP_RANKING_CTES},
per_year AS (SELECT year, count(*) AS products, sum(total_usd) AS year_total FROM ranking GROUP BY year)
SELECT r.year, r.position, r.total_usd, p.products, r.total_usd / p.year_total * 100 AS share_pct
FROM ranking r JOIN per_year p USING (year) WHERE r.ncm_code = '30043929'
"""

RANK_CLIMBERS_SQL = f"""{SP_RANKING_CTES}
SELECT n.year, n.ncm_code, o.position AS old_position, n.position AS new_position,
       o.position - n.position AS places, o.total_usd AS old_total_usd, n.total_usd AS new_total_usd
FROM ranking n JOIN ranking o ON o.ncm_code = n.ncm_code AND o.year = n.year - 1
WHERE n.position < o.position
"""

# Gold rows per source year: the SP ranking numbered within (source_year, year).
def gold_sql(source_years: str) -> str:
    return f"""
WITH {SILVER_CTES},
totals AS (
    SELECT source_year, year, 'SP' AS state, ncm_code, max(ncm_description) AS ncm_description,
           sum(value_usd) / 1000000.0::DOUBLE AS total_usd
    FROM silver WHERE state = 'SP' AND source_year IN ({source_years})
    GROUP BY source_year, year, ncm_code
)
SELECT source_year, year, state, ncm_code, ncm_description, total_usd,
       CAST(row_number() OVER (PARTITION BY source_year, year
            ORDER BY total_usd DESC, ncm_code ASC NULLS LAST) AS INTEGER) AS position
FROM totals"""


GOLD_ALL_LANDED_YEARS_SQL = gold_sql("SELECT file_year FROM current_landing")
