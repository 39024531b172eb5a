"""Landing yearly CSV files into the bronze tables.

A bronze folder holds the same tables the jobs read: ``import_rows.parquet``
(lines of every landing, partitioned by ``landing_id``) and
``landed_files.parquet`` (the log of attempts). Landing a file appends its
lines under a new landing id and then appends one log row; the log row is
what makes the lines current, so a landing that fails half-way leaves lines
no job reads. A file that cannot be found, lacks a column or holds a malformed
value lands no line and is logged as a failed attempt with its reason.

Partitioning lines by landing lets every job that joins lines to the
current landings prune whole partitions at scan time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tradelake import schemas
from tradelake.functions.codes import year_in_name
from tradelake.plans.ingest import ingest_years, read_silver
from tradelake.plans.lake import Lake, read_partitioned
from tradelake.sources.csv_files import BAD_VALUE, MissingColumns, has_line_breaks, more_tasks_by_splitting, read_landed_csv
from tradelake.sources.tables import load_tables, table_path

log = logging.getLogger(__name__)

LANDED = 200
NOT_FOUND = 404
MALFORMED = 422

# Files of a series whose lines are written at the same time: while the last
# tasks of one file run, free cores take up the next.
FILES_AT_ONCE = 4

# What reading or writing a file can raise.
FAILURES = (PySparkException, Py4JJavaError, MissingColumns)

# The log of attempts, with what only this module knows of them.
ATTEMPTS = T.StructType(
    list(schemas.LANDED_FILES.fields)
    + [
        T.StructField("attempt", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("lines", T.LongType()),
    ]
)


def new_landing_id() -> int:
    """A fresh positive 63-bit landing id."""
    return uuid.uuid4().int >> 65


def file_name_of(path: str) -> str:
    """The last part of a path; ``source_file=<name>``, a folder of a partitioned write, is called <name>."""
    return path.rstrip("/").split("/")[-1].removeprefix("source_file=")


def fault_of(error: Exception) -> tuple[int, str] | None:
    """Status and reason if the file itself is at fault, None for any other failure."""
    if isinstance(error, MissingColumns):
        return MALFORMED, "missing_column"
    if isinstance(error, AnalysisException) and error.getCondition() == "PATH_NOT_FOUND":
        return NOT_FOUND, "not_found"
    seen, cause = "", error
    while cause is not None:
        seen += str(cause)
        cause = getattr(cause, "_cause", None) or cause.__cause__
    if BAD_VALUE in seen:
        return MALFORMED, "bad_value"
    if "MALFORMED_RECORD_IN_PARSING" in seen or "MALFORMED_CSV_RECORD" in seen:
        return MALFORMED, "malformed_line"
    return None


def attempts(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Every attempt of a bronze folder, as stored."""
    return read_partitioned(spark, table_path(bronze_root, "landed_files"), ATTEMPTS)


def landing_log(spark: SparkSession, bronze_root: str) -> DataFrame:
    """One row per attempt in order of arrival: file, outcome, reason and lines landed."""
    return attempts(spark, bronze_root).select(
        "attempt", "file_name", (F.col("http_status") == LANDED).alias("landed"), "reason", "lines"
    )


def _write_lines(spark: SparkSession, path: str, landing_id: int, bronze_root: str) -> int:
    """Write the lines of one file under its landing id; how many there are.

    Each landing has an output folder of its own, so several can be written at once.
    """
    line_breaks = not more_tasks_by_splitting(spark, [path]) or has_line_breaks(spark, [path])
    lines = read_landed_csv(spark, [path], line_breaks=line_breaks)
    given = {c: F.col(c) if c in lines.columns else F.lit(None) for c in schemas.RECORD_COLUMNS}
    given["source_file"] = F.lit(file_name_of(path))
    written = Observation("landed_lines")
    (
        lines.select(*[given[f.name].cast(f.dataType).alias(f.name) for f in schemas.IMPORT_ROWS.fields if f.name in given])
        .observe(written, F.count(F.lit(1)).alias("lines"))
        .write.parquet(f"{table_path(bronze_root, 'import_rows')}/landing_id={landing_id}")
    )
    return written.get["lines"]


def next_attempt(spark: SparkSession, bronze_root: str) -> int:
    return (attempts(spark, bronze_root).agg(F.max("attempt")).first()[0] or 0) + 1


def _log_attempt(
    spark: SparkSession,
    path: str,
    bronze_root: str,
    landing_id: int,
    attempt: int,
    landed_at: datetime | None,
    write: Callable[[], int],
) -> int:
    """Log how ``write``, which writes the lines of a file, ended; return the landing id.

    A file that is itself at fault is logged as a failed attempt; every failure raises.
    """
    name = file_name_of(path)

    def note(status: int, reason: str | None, lines: int) -> None:
        at = (landed_at or datetime.now(timezone.utc)).replace(tzinfo=None)
        row = (landing_id, name, at, status, attempt, reason, lines)
        spark.createDataFrame([row], ATTEMPTS).write.mode("append").parquet(table_path(bronze_root, "landed_files"))

    try:
        lines = write()
    except FAILURES as error:
        fault = fault_of(error)
        if fault:
            note(*fault, 0)
        raise
    note(LANDED, None, lines)
    log.info("landed %s as %s: %d lines", name, landing_id, lines)
    return landing_id


def land_file(
    spark: SparkSession,
    path: str,
    bronze_root: str,
    landed_at: datetime | None = None,
    attempt: int | None = None,
) -> int:
    """Land one yearly CSV file, or folder of parts; return its landing id.

    The lines are written first (under ``landing_id=<id>``), the log row
    last. A file that is itself at fault is logged as a failed attempt;
    every failure raises.
    """
    landing_id = new_landing_id()
    attempt = attempt or next_attempt(spark, bronze_root)
    write = partial(_write_lines, spark, path, landing_id, bronze_root)
    return _log_attempt(spark, path, bronze_root, landing_id, attempt, landed_at, write)


def land_files(
    spark: SparkSession, paths: list[str], bronze_root: str, landed_at: datetime | None = None
) -> list[int | None]:
    """Land several yearly files, one landing each, logged in the given order.

    The lines of a few files are written at the same time. A faulty file is
    logged and gets None; the others still land. Failures that are not the
    file's fault, such as a full disk, stop the series: later files are not
    logged, so no job reads what was written of them.
    """
    landed: list[int | None] = []
    first = next_attempt(spark, bronze_root)
    ids = [new_landing_id() for _ in paths]
    pool = ThreadPoolExecutor(FILES_AT_ONCE)
    try:
        writes = [
            pool.submit(inheritable_thread_target(spark)(_write_lines), spark, path, landing_id, bronze_root)
            for path, landing_id in zip(paths, ids)
        ]
        for attempt, (path, landing_id, write) in enumerate(zip(paths, ids, writes), first):
            try:
                landed.append(_log_attempt(spark, path, bronze_root, landing_id, attempt, landed_at, write.result))
            except FAILURES as error:
                if fault_of(error) is None:
                    raise
                log.warning("%s was not landed: %s", path, fault_of(error)[1])
                landed.append(None)
    finally:
        pool.shutdown(cancel_futures=True)
    return landed


def load_files(spark: SparkSession, paths: list[str], ncm_codes: DataFrame, lake: Lake) -> DataFrame:
    """Land yearly files in the lake and load the years that landed into its silver.

    The files and ``ncm_codes``, the nomenclature as fetched, are stored in
    the lake's bronze folder, which can then serve every other job. Years of
    files that did not land, and years not given, keep their content.
    Returns the silver rows of all given years.
    """
    ncm_codes.write.mode("overwrite").parquet(table_path(lake.bronze, "ncm_codes"))
    years = [year_in_name(file_name_of(path)) for path in paths]
    landed = {year for year, landing in zip(years, land_files(spark, paths, lake.bronze)) if landing is not None}
    if landed:
        ingest_years(load_tables(spark, lake.bronze), lake, sorted(landed))
    return read_silver(lake, spark, years)
