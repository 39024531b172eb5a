"""Keeping silver and state totals current as landings arrive.

The landing log is read as a stream. Each micro-batch is handled by
``foreachBatch``: for every file, the newest successful landing of the
batch is applied if it is newer than the one already applied, by replacing
that file year's partition with the landing's transformed lines. Failed
attempts and landings older than the applied one change nothing.

Exactly-once effect after a stop comes from two things. The stream's
checkpoint replays an unfinished batch; replacing a partition with the same
landing again gives the same partition. The record of applied landings is
stored per batch that applied something (``batch_id=N`` partitions, each
rewritten whole by its own batch), and batch N only reads the records of
earlier batches, so a replay decides exactly as the first attempt did. The
record grows by one small partition per applied landing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake import schemas
from tradelake.functions.codes import file_year
from tradelake.operators.silver import silver_rows, weighted_lines
from tradelake.plans.lake import (
    PARTITION,
    Lake,
    ensure_table,
    read_partitioned,
    write_year_partitions,
)
from tradelake.sources.landings import SUCCESS, lines_of
from tradelake.sources.nomenclature import nomenclature_dim
from tradelake.sources.tables import TradeTables, load_tables, stream_source

log = logging.getLogger(__name__)

APPLIED = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landing_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

CONTRIBUTIONS = T.StructType(
    [
        T.StructField(PARTITION, T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("value_usd", T.LongType()),
    ]
)


def landing_events(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing log at ``path`` (a Parquet file or folder) as a stream."""
    reader = spark.readStream.schema(schemas.LANDED_FILES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class LandingApplier:
    """foreachBatch handler that applies each file's newest landing.

    ``write(lines, years)`` receives the lines of the landings to apply and
    the file years they replace.
    """

    def __init__(
        self, tables: TradeTables, lake: Lake, name: str, write: Callable[[DataFrame, list[int]], None]
    ):
        self.tables = tables
        self.state_path = lake.state(name)
        self.write = write
        ensure_table(tables.spark, self.state_path, APPLIED, "batch_id")

    def _applied_before(self, spark: SparkSession, batch_id: int) -> dict[str, tuple]:
        # One row per file at most: the landing log is small.
        applied = read_partitioned(spark, self.state_path, APPLIED).where(
            F.col("batch_id") < batch_id
        )
        latest = applied.groupBy("file_name").agg(
            F.max(F.struct("landed_at", "landing_id")).alias("k")
        )
        return {r["file_name"]: (r["k"]["landed_at"], r["k"]["landing_id"]) for r in latest.collect()}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = (
            batch.where(F.col("http_status") == SUCCESS)
            .groupBy("file_name")
            .agg(F.max(F.struct("landed_at", "landing_id")).alias("k"))
            .collect()
        )
        applied = self._applied_before(spark, batch_id)
        chosen = [
            (r["file_name"], r["k"]["landing_id"], r["k"]["landed_at"])
            for r in newest
            if r["file_name"] not in applied
            or (r["k"]["landed_at"], r["k"]["landing_id"]) > applied[r["file_name"]]
        ]
        if chosen:
            landings = spark.createDataFrame(
                [(name, lid) for name, lid, _ in chosen], "file_name string, landing_id bigint"
            ).withColumn("file_year", file_year("file_name"))
            years = sorted({y["file_year"] for y in landings.select("file_year").collect() if y["file_year"] is not None})
            # one row per applied landing: a handful, always broadcast
            # read anew: a table read earlier keeps the files it had then
            lines = lines_of(load_tables(spark, self.tables.folder).import_rows, landings, small=True)
            log.info("batch %s applies %d landings for years %s", batch_id, len(chosen), years)
            self.write(lines, years)
        if not chosen:
            # nothing applied: a replay of this batch decides the same way
            return
        record = spark.createDataFrame(
            [(batch_id, name, lid, at) for name, lid, at in chosen], APPLIED
        )
        (
            record.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.state_path)
        )


def _run(events: DataFrame, handler: LandingApplier, checkpoint: str) -> None:
    query = (
        events.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landing_stream_silver(
    tables: TradeTables, lake: Lake, source: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the landing log into silver; return the silver table.

    ``source`` is the landing log to follow (default: the tables' own).
    Runs until the available landings are applied; call again to continue
    from the checkpoint.
    """
    dim = nomenclature_dim(tables.ncm_codes)

    def write(lines: DataFrame, years: list[int]) -> None:
        rows = silver_rows(lines, dim, tables.nomenclature_is_small)
        write_year_partitions(rows, lake.silver, schemas.SILVER, years)

    ensure_table(tables.spark, lake.silver, schemas.SILVER, PARTITION)
    handler = LandingApplier(tables, lake, "silver_landings", write)
    events = landing_events(tables.spark, source or stream_source(tables.folder, "landed_files"), files_per_batch)
    _run(events, handler, lake.stream_checkpoint("silver_landings"))
    return read_partitioned(tables.spark, lake.silver, schemas.SILVER)


def contributions_path(lake: Lake) -> str:
    return f"{lake.root}/state_contributions"


def state_totals_stream(
    tables: TradeTables, lake: Lake, source: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the landing log into per-file contributions; return totals.

    Each file year holds the (year, state) sums of its applied landing; a
    newer landing replaces them whole, which withdraws everything the older
    one contributed. The totals are the sum over file years, in billions.
    """
    dim = nomenclature_dim(tables.ncm_codes)
    path = contributions_path(lake)

    def write(lines: DataFrame, years: list[int]) -> None:
        w = weighted_lines(lines, dim, tables.nomenclature_is_small)
        sums = w.groupBy(
            file_year("source_file").alias(PARTITION),
            F.col("co_ano").alias("year"),
            F.col("sg_uf_ncm").alias("state"),
        ).agg(
            F.sum("mult").alias("rows"),
            F.sum(F.col("vl_fob") * F.col("mult")).alias("value_usd"),
        )
        write_year_partitions(sums, path, CONTRIBUTIONS, years)

    ensure_table(tables.spark, path, CONTRIBUTIONS, PARTITION)
    handler = LandingApplier(tables, lake, "totals_landings", write)
    events = landing_events(tables.spark, source or stream_source(tables.folder, "landed_files"), files_per_batch)
    _run(events, handler, lake.stream_checkpoint("totals_landings"))
    return current_state_totals(tables.spark, lake)


def current_state_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Totals per (year, state) in billions over the applied contributions."""
    contributions = read_partitioned(spark, contributions_path(lake), CONTRIBUTIONS)
    return contributions.groupBy("year", "state").agg(
        (F.sum("value_usd") / 1e9).alias("total_usd")
    )
