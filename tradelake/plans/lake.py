"""Table layout of a lake folder and year-partition writes.

Silver, gold and the quarantine are Parquet datasets partitioned by
``source_year`` (the year named by the landed file). A write replaces only
the partitions of the years it was asked to write:

* years with rows are written with dynamic partition overwrite: Spark stages
  the files and swaps each partition in at job commit, so a failed job
  leaves the previous content and a rerun replaces whatever a stopped one
  left behind;
* requested years without rows are overwritten with an empty file, so they
  end empty instead of keeping old rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tradelake import schemas

log = logging.getLogger(__name__)

PARTITION = "source_year"

QUARANTINE = T.StructType(
    [T.StructField(PARTITION, T.IntegerType())]
    + list(schemas.IMPORT_ROWS.fields)
    + [T.StructField("reason", T.StringType())]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("conf", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Lake:
    """Folders of one lake; ``root`` must be visible to every executor."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def repeated_codes(self) -> str:
        return f"{self.root}/repeated_codes"

    @property
    def product_sketches(self) -> str:
        return f"{self.root}/product_sketches"

    @property
    def updates(self) -> str:
        return f"{self.root}/updates"

    def chart(self, name: str) -> str:
        return f"{self.root}/charts/{name}"

    @property
    def requests(self) -> str:
        return f"{self.root}/requests"

    @property
    def rejected_requests(self) -> str:
        return f"{self.root}/rejected_requests"

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def state(self, name: str) -> str:
        return f"{self.root}/_state/{name}"


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a year-partitioned table with its schema; empty if absent.

    The schema is given, so an empty or missing table still reads as zero
    rows with the right columns; columns come back in schema order.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition: str) -> None:
    """Create an empty partitioned table at ``path`` unless one is there.

    Appending an empty frame writes no rows and no data files; it only makes
    sure the folder exists, so later reads of the table never fail.
    """
    spark.createDataFrame([], schema).write.mode("append").partitionBy(partition).parquet(path)


def write_year_partitions(
    df: DataFrame, path: str, schema: T.StructType, years: list[int]
) -> None:
    """Replace the ``years`` partitions of a table with the rows of ``df``.

    ``df`` must only hold rows of those years. Other partitions are not
    touched; a requested year without rows ends without rows.

    The years that received rows are observed during the write itself (a
    set of at most one value per year, so a retried task cannot distort
    it); no second pass over the data is needed to find the empty ones.
    """
    spark = df.sparkSession
    years = sorted(set(int(y) for y in years))
    if not years:
        return
    written = Observation("written_years")
    (
        df.select(*schema.fieldNames())
        .observe(written, F.collect_set(PARTITION).alias("years"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )
    without_rows = sorted(set(years) - set(written.get["years"]))
    if not without_rows:
        return
    # only years that still hold rows need a write of their own
    stale = read_partitioned(spark, path, schema).where(F.col(PARTITION).isin(without_rows))
    inner = T.StructType([f for f in schema.fields if f.name != PARTITION])
    for row in stale.select(PARTITION).distinct().collect():
        log.info("year %s has no rows any more; emptying its partition", row[PARTITION])
        spark.createDataFrame([], inner).write.mode("overwrite").parquet(f"{path}/{PARTITION}={row[PARTITION]}")
