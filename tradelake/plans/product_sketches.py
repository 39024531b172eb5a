"""Distinct products over any span of years, from one stored sketch per year and state.

A HyperLogLog sketch of a year's product codes is at most a few kilobytes and
sketches of several years merge, so a span costs the same however many lines
its years hold. Each sketch carries the landing it was built from; only years
whose file has landed again are rebuilt.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.codes import file_year
from tradelake.operators.silver import kept_lines
from tradelake.plans.ingest import current_lines_of_years
from tradelake.plans.lake import PARTITION, Lake, read_partitioned, write_year_partitions
from tradelake.sources.landings import current_landings
from tradelake.sources.tables import TradeTables

log = logging.getLogger(__name__)

SKETCHES = T.StructType(
    [
        T.StructField(PARTITION, T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("landing_id", T.LongType()),
        T.StructField("products", T.BinaryType()),
    ]
)
# 2^14 registers: a standard error of 0.8 percent, also after merging.
LOG_REGISTERS = 14


def refresh_product_sketches(tables: TradeTables, lake: Lake) -> list[int]:
    """Rebuild the sketches of years whose current landing is not the stored one; return those years."""
    stored = read_partitioned(tables.spark, lake.product_sketches, SKETCHES).select(PARTITION, "landing_id").distinct()
    held = {tuple(row) for row in stored.collect()}
    current = current_landings(tables.landed_files).where(F.col("file_year").isNotNull())
    stale = sorted(r.file_year for r in current.collect() if (r.file_year, r.landing_id) not in held)
    if not stale:
        return stale
    log.info("product sketches are rebuilt for %s", stale)
    sketches = (
        kept_lines(current_lines_of_years(tables, stale))
        .groupBy(file_year("source_file").alias(PARTITION), F.col("sg_uf_ncm").alias("state"), "landing_id")
        .agg(F.hll_sketch_agg("co_ncm", LOG_REGISTERS).alias("products"))
    )
    write_year_partitions(sketches, lake.product_sketches, SKETCHES, stale)
    return stale


def distinct_products_by_span(tables: TradeTables, lake: Lake) -> DataFrame:
    """Estimated distinct products per state for every span of file years."""
    refresh_product_sketches(tables, lake)
    sketches = read_partitioned(tables.spark, lake.product_sketches, SKETCHES)
    years = sorted(r[0] for r in sketches.select(PARTITION).distinct().collect())
    spans = [(first, last, y) for first in years for last in years for y in years if first <= y <= last]
    members = tables.spark.createDataFrame(spans, f"first_year int, last_year int, {PARTITION} int")
    return (
        sketches.join(F.broadcast(members), PARTITION)
        .groupBy("first_year", "last_year", "state")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("products")).cast("double").alias("distinct_codes"))
    )
