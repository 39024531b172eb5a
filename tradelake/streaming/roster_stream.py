"""Roster greeting messages produced continuously as fetches arrive.

Payloads are independent, so the stream is a stateless projection of the
batch ``roster_messages`` transformation into a Parquet file sink. The
sink's commit log together with the stream checkpoint gives exactly-once
output: after a restart no payload's rows are written twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradelake import schemas
from tradelake.operators.roster import roster_messages
from tradelake.plans.lake import Lake
from tradelake.sources.tables import TradeTables, stream_source


def payload_events(spark, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Roster fetches at ``path`` (a Parquet file or folder) as a stream."""
    reader = spark.readStream.schema(schemas.ROSTER_PAYLOADS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def messages_path(lake: Lake) -> str:
    return f"{lake.root}/roster_messages"


def roster_stream_messages(
    tables: TradeTables, lake: Lake, source: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Write messages for the available fetches; return all messages so far."""
    spark = tables.spark
    events = payload_events(
        spark, source or stream_source(tables.folder, "roster_payloads"), files_per_batch
    )
    query = (
        roster_messages(events)
        .writeStream.format("parquet")
        .option("path", messages_path(lake))
        .option("checkpointLocation", lake.stream_checkpoint("roster_messages"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = roster_messages(spark.createDataFrame([], schemas.ROSTER_PAYLOADS)).schema
    return spark.read.schema(schema).parquet(messages_path(lake))
