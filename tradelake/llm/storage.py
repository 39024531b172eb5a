"""Intermediate results written to the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tradelake.session import new_work_dir

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: A batch lies in memory several times, in the executor and in its Python worker.
TEXTS_PER_BATCH = 1000


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Python functions of queries that run in this block get at most TEXTS_PER_BATCH rows at once."""
    before = spark.conf.get(_BATCH_ROWS)
    if 0 < int(before) <= TEXTS_PER_BATCH:
        yield
        return
    spark.conf.set(_BATCH_ROWS, str(TEXTS_PER_BATCH))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """df written as Parquet to a new folder that all executors share, and read back.

    Later steps read the files instead of computing df again, also after an
    executor is lost.
    """
    path = new_work_dir(df.sparkSession, purpose)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
