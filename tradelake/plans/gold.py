"""Rebuilding the yearly product ranking (gold) for chosen years.

Gold holds, per source year, one state's product ranking: grouped by
(source_year, year, product), value in millions, positions numbered within
(source_year, year). Files are written in ranking order. Only the requested
years' partitions are replaced; a requested year without rows ends empty.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake import schemas
from tradelake.operators.ranking import MILLION, product_totals, rank_by_total, ranking_from_silver
from tradelake.operators.runs import run_year_resolution
from tradelake.operators.series import product_series_silver_check, series_from_gold
from tradelake.operators.silver import weighted_lines
from tradelake.plans.ingest import current_lines_of_years, ingest_years, read_silver, report_duplicate_codes
from tradelake.plans.lake import PARTITION, Lake, read_partitioned, write_year_partitions
from tradelake.sources.landings import landed_years, require_landed_years
from tradelake.sources.nomenclature import nomenclature_dim
from tradelake.sources.tables import TradeTables

log = logging.getLogger(__name__)

GOLD_KEYS = [PARTITION, "year"]


def read_gold(lake: Lake, spark, years: list[int] | None = None) -> DataFrame:
    df = read_partitioned(spark, lake.gold, schemas.GOLD)
    return df if years is None else df.where(F.col(PARTITION).isin(years))


def gold_from_lines(tables: TradeTables, years: list[int], state: str = "SP") -> DataFrame:
    """Gold rows of ``years`` computed straight from the current lines."""
    lines = current_lines_of_years(tables, years).where(F.col("sg_uf_ncm") == state)
    weighted = weighted_lines(lines, nomenclature_dim(tables.ncm_codes), tables.nomenclature_is_small)
    totals = product_totals(weighted, GOLD_KEYS)
    return rank_by_total(totals, GOLD_KEYS, "ncm_code").withColumn("state", F.lit(state))


def write_gold(rows: DataFrame, lake: Lake, years: list[int]) -> None:
    """Replace the gold partitions of ``years``, rows in ranking order.

    Gold rows are already aggregated (one per product and year), so
    gathering each source year into one task to sort it is cheap.
    """
    ordered = (
        rows.select(*schemas.GOLD_COLUMNS)
        .repartition(PARTITION)
        .sortWithinPartitions(PARTITION, "year", "position")
    )
    write_year_partitions(ordered, lake.gold, schemas.GOLD, years)


def refresh_gold_for_runs(tables: TradeTables, lake: Lake, state: str = "SP") -> DataFrame:
    """Rebuild gold for every year the recompute requests resolve to.

    Requests resolving to no year are logged and skipped. The resolved years
    form a short list (one per calendar year), the only thing collected.
    """
    summary = (
        run_year_resolution(tables.run_requests)
        .agg(
            F.count_if(F.col("year").isNull()).alias("unresolved"),
            F.collect_set("year").alias("years"),
        )
        .first()
    )
    if summary["unresolved"]:
        log.warning("%d recompute requests resolve to no year", summary["unresolved"])
    years = sorted(summary["years"])
    write_gold(gold_from_lines(tables, years, state), lake, years)
    return read_gold(lake, tables.spark, years)


def refresh_years(
    tables: TradeTables, lake: Lake, years: list[int] | None = None, state: str = "SP"
) -> DataFrame:
    """Rebuild silver, then gold from the new silver, for ``years``.

    Every year is checked for a successful landing before anything is
    written, and repeated nomenclature codes are reported. Other years keep
    their content in both tables; rerunning with the same years gives the
    same tables.
    """
    if years is None:
        years = landed_years(tables.landed_files)
    else:
        years = sorted(set(years))
        require_landed_years(tables.landed_files, years)
    report_duplicate_codes(tables, lake)
    silver = ingest_years(tables, lake, years, checked=True)
    gold = ranking_from_silver(silver, state, GOLD_KEYS)
    write_gold(gold, lake, years)
    return read_gold(lake, tables.spark, years)


def check_series(spark, lake: Lake, code: str, state: str) -> DataFrame:
    """One product's yearly series from the lake's gold beside that from its silver."""
    of_product = (F.col("ncm_code") == code) & (F.col("state") == state)
    from_silver = (
        read_silver(lake, spark).where(of_product).groupBy("year")
        .agg((F.sum("value_usd") / MILLION).alias("total_usd_millions"))
    )
    return product_series_silver_check(series_from_gold(read_gold(lake, spark), code, state), from_silver)
