"""Reader for roster fetches stored one JSON document per file.

A fetch that was saved to a folder (one response body per file) becomes a
row shaped like the ``roster_payloads`` table, so the roster operators apply
unchanged. Saved files are successful fetches (status 200); the file's
modification time is the fetch time and a hash of its path the fetch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAVED_FETCH_STATUS = 200


def read_payload_documents(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """One row per stored document: payload_id, fetched_at, http_status, body."""
    docs = (
        spark.read.option("pathGlobFilter", pattern)
        .text(folder, wholetext=True)
        .select(
            F.col("value").alias("body"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
        )
    )
    return docs.select(
        F.abs(F.xxhash64("_path")).alias("payload_id"),
        "fetched_at",
        F.lit(SAVED_FETCH_STATUS).alias("http_status"),
        "body",
    )
