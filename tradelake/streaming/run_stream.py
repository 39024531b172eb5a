"""Serving recompute requests as they arrive.

Each micro-batch of requests is resolved to years; every resolved year's
gold partition is rebuilt from the current lines (a deterministic result,
so a repeated or replayed request rewrites the same partition). Requests
that resolve to no year go to a rejected-requests table, one partition per
batch, rewritten whole when a batch is replayed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake import schemas
from tradelake.operators.runs import run_year_resolution
from tradelake.plans.gold import gold_from_lines, read_gold, write_gold
from tradelake.plans.lake import PARTITION, Lake, ensure_table
from tradelake.sources.tables import TradeTables, load_tables, stream_source

log = logging.getLogger(__name__)


def request_events(spark, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Recompute requests at ``path`` (a Parquet file or folder) as a stream."""
    reader = spark.readStream.schema(schemas.RUN_REQUESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_trigger_stream(
    tables: TradeTables,
    lake: Lake,
    state: str = "SP",
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Serve the available requests; return the gold rows of served years."""

    def serve(batch: DataFrame, batch_id: int) -> None:
        resolved = run_year_resolution(batch, keep=["logical_date", "conf"])
        rejected = resolved.where(F.col("year").isNull()).select(
            F.lit(batch_id).alias("batch_id"), "dag_run_id", "source", "logical_date", "conf"
        )
        (
            rejected.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(lake.rejected_requests)
        )
        years = sorted(r["year"] for r in resolved.where(F.col("year").isNotNull()).select("year").distinct().collect())
        if years:
            log.info("batch %s rebuilds gold for %s", batch_id, years)
            # files may have landed since the last batch
            now = load_tables(tables.spark, tables.folder)
            write_gold(gold_from_lines(now, years, state), lake, years)

    ensure_table(tables.spark, lake.gold, schemas.GOLD, PARTITION)
    events = request_events(
        tables.spark, source or stream_source(tables.folder, "run_requests"), files_per_batch
    )
    query = (
        events.writeStream.foreachBatch(serve)
        .option("checkpointLocation", lake.stream_checkpoint("run_requests"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_gold(lake, tables.spark)
