"""The landing log and the lines each landing brought.

A yearly file ``IMP_<year>.csv`` can be landed many times. ``landed_files``
logs every attempt; ``import_rows`` keeps the lines of every successful
landing, including superseded ones. The *current* content of a file is the
lines of its latest successful landing (http_status 200, latest
``landed_at``). Almost every job starts from those current lines.

The landing log is small (one row per attempt), so it is broadcast after a
size check and the big line table is only filtered by a hash lookup: no
shuffle of the lines. If the line table is stored partitioned by
``landing_id``, the same join prunes whole partitions at scan time.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.codes import file_name_for_year, file_year, utc_date, utc_year
from tradelake.operators.sizing import SMALL_LOOKUP_ROWS, broadcast_if_bounded
from tradelake.schemas import IMPORT_ROWS

log = logging.getLogger(__name__)

SUCCESS = 200


def successful_landings(landed_files: DataFrame) -> DataFrame:
    """Landings with http_status 200: landing_id, file_name, file_year, landed_at."""
    return landed_files.where(F.col("http_status") == SUCCESS).select(
        "landing_id", "file_name", file_year("file_name").alias("file_year"), "landed_at"
    )


def ranked_landings(landed_files: DataFrame) -> DataFrame:
    """Successful landings with ``recency`` 1 for the latest of each file, 2 for
    the one before it, and so on (ties on landed_at go to the larger id)."""
    w = Window.partitionBy("file_name").orderBy(F.desc("landed_at"), F.desc("landing_id"))
    return successful_landings(landed_files).withColumn("recency", F.row_number().over(w))


def current_landings(landed_files: DataFrame) -> DataFrame:
    """One row per file with a successful landing: its latest such landing."""
    return ranked_landings(landed_files).where(F.col("recency") == 1).drop("recency")


def lines_of(
    import_rows: DataFrame, landings: DataFrame, *extra: str, small: bool | None = None
) -> DataFrame:
    """Lines of the given landings, with ``extra`` columns of ``landings``.

    ``landings`` needs landing_id and file_name; a line belongs to a landing
    when both its landing_id and its source_file agree. ``small`` is the
    broadcast decision for ``landings`` (counted here when None).
    """
    keys = landings.select(
        F.col("landing_id").alias("_landing_id"),
        F.col("file_name").alias("_file_name"),
        *extra,
    )
    keys = broadcast_if_bounded(keys, SMALL_LOOKUP_ROWS, small)
    cond = (import_rows["landing_id"] == keys["_landing_id"]) & (
        import_rows["source_file"] == keys["_file_name"]
    )
    if not extra:
        return import_rows.join(keys, cond, "left_semi")
    return import_rows.join(keys, cond, "inner").drop("_landing_id", "_file_name")


def current_lines(
    import_rows: DataFrame, landed_files: DataFrame, small: bool | None = None
) -> DataFrame:
    """Every line of the current landing of every file, repeats kept."""
    return lines_of(import_rows, current_landings(landed_files), small=small)


def bronze_scan(
    import_rows: DataFrame, landed_files: DataFrame, small: bool | None = None
) -> DataFrame:
    """Current lines with typed columns and ``file_year`` from the file name."""
    return current_lines(import_rows, landed_files, small).select(
        *IMPORT_ROWS.fieldNames(), file_year("source_file").alias("file_year")
    )


def require_landed_years(landed_files: DataFrame, years: list[int]) -> None:
    """Fail when any of ``years`` has no successful landing of its file."""
    wanted = {file_name_for_year(y) for y in years}
    if not wanted:
        return
    found = {
        r["file_name"]
        for r in successful_landings(landed_files)
        .where(F.col("file_name").isin(sorted(wanted)))
        .select("file_name")
        .distinct()
        .collect()
    }
    missing = sorted(wanted - found)
    if missing:
        raise ValueError(f"no successful landing for: {', '.join(missing)}")


def landed_years(landed_files: DataFrame) -> list[int]:
    """Years whose file has a successful landing, ascending (a bounded list)."""
    rows = (
        successful_landings(landed_files)
        .where(F.col("file_year").isNotNull())
        .select("file_year")
        .distinct()
        .collect()
    )
    return sorted(r["file_year"] for r in rows)


def bronze_preview(
    import_rows: DataFrame,
    landed_files: DataFrame,
    year: int,
    n: int = 5,
    small: bool | None = None,
) -> DataFrame:
    """A quick look at ``n`` lines of the current landing of one year's file.

    Lines are returned exactly as stored; which ones is not fixed. The column
    names are logged. A year without a successful landing is an error; the
    preview never gates or alters a load.
    """
    require_landed_years(landed_files, [year])
    name = file_name_for_year(year)
    current = current_landings(landed_files).where(F.col("file_name") == name)
    preview = lines_of(import_rows, current, small=small).select(*IMPORT_ROWS.fieldNames()).limit(n)
    log.info("preview of %s; columns: %s", name, preview.columns)
    return preview


def landing_summary(
    import_rows: DataFrame, landed_files: DataFrame, small: bool | None = None
) -> DataFrame:
    """Per file with a successful landing: the current landing, how many
    successful landings and failed attempts it had, and its line count."""
    attempts = landed_files.groupBy("file_name").agg(
        F.count_if(F.col("http_status") == SUCCESS).alias("successful_landings"),
        F.count_if(F.col("http_status") != SUCCESS).alias("failed_attempts"),
    )
    current = current_landings(landed_files)
    counts = (
        lines_of(import_rows, current, small=small)
        .groupBy("landing_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return (
        current.join(attempts, "file_name", "left")
        .join(counts, "landing_id", "left")
        .select(
            "file_name",
            "file_year",
            "landing_id",
            "landed_at",
            "successful_landings",
            "failed_attempts",
            F.coalesce("lines", F.lit(0)).alias("lines"),
        )
    )


def missing_year_files(
    landed_files: DataFrame, first_year: int = 2015, last_year: int | None = None
) -> DataFrame:
    """Years in [first_year, last_year] whose file never landed successfully.

    ``last_year`` defaults to the UTC year of the latest ``landed_at``. Each
    row counts the file's attempts and gives the status of the latest one.
    """
    if last_year is None:
        bounds = landed_files.agg(F.max(utc_year("landed_at")).alias("last"))
    else:
        bounds = landed_files.sparkSession.range(1).select(F.lit(last_year).alias("last"))
    last = F.col("last").cast("int")
    span = bounds.select(
        F.explode(
            F.when(last >= first_year, F.sequence(F.lit(first_year), last)).otherwise(
                F.array().cast("array<int>")
            )
        ).alias("year")
    )
    tries = landed_files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("http_status", F.struct("landed_at", "landing_id")).alias("last_status"),
        F.count_if(F.col("http_status") == SUCCESS).alias("successes"),
    )
    named = span.select(
        F.col("year").cast("int").alias("year"),
        F.concat(F.lit("IMP_"), F.col("year").cast("string"), F.lit(".csv")).alias("file_name"),
    )
    return (
        named.join(tries, "file_name", "left")
        .where(F.coalesce(F.col("successes"), F.lit(0)) == 0)
        .select(
            "year",
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            F.col("last_status").cast("int").alias("last_status"),
        )
    )


# DuckDB SQL, over the input tables as views, stating which lines are
# current: a common-table-expression list other statements start from.
CURRENT_LINES_CTE = """
current_landing AS (
    SELECT file_name, landing_id, landed_at,
           CAST(regexp_extract(file_name, 'IMP_([0-9]{4})', 1) AS INTEGER) AS file_year
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY file_name ORDER BY landed_at DESC, landing_id DESC) AS recency
        FROM landed_files WHERE http_status = 200)
    WHERE recency = 1
),
current_lines AS (
    SELECT i.*, c.file_year
    FROM import_rows i
    JOIN current_landing c ON i.landing_id = c.landing_id AND i.source_file = c.file_name
)"""

RECORD_COLUMNS_SQL = (
    "co_ano, co_mes, co_ncm, co_unid, co_pais, sg_uf_ncm, co_via, co_urf, "
    "qt_estat, kg_liquido, vl_fob, vl_frete, vl_seguro"
)

BRONZE_SCAN_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT {RECORD_COLUMNS_SQL}, source_file, landing_id, file_year FROM current_lines
"""

LANDING_SUMMARY_SQL = f"""
WITH {CURRENT_LINES_CTE},
attempts AS (
    SELECT file_name,
           count(*) FILTER (WHERE http_status = 200) AS successful_landings,
           count(*) FILTER (WHERE http_status <> 200) AS failed_attempts
    FROM landed_files GROUP BY file_name
),
line_counts AS (SELECT landing_id, count(*) AS lines FROM current_lines GROUP BY landing_id)
SELECT c.file_name, c.file_year, c.landing_id, c.landed_at,
       a.successful_landings, a.failed_attempts, coalesce(n.lines, 0) AS lines
FROM current_landing c
JOIN attempts a USING (file_name)
LEFT JOIN line_counts n USING (landing_id)
"""

MISSING_YEAR_FILES_SQL = """
WITH span AS (
    SELECT CAST(range AS INTEGER) AS year
    FROM range(2015, (SELECT year(max(landed_at) AT TIME ZONE 'UTC') + 1 FROM landed_files))
),
tries AS (
    SELECT file_name, count(*) AS attempts,
           arg_max(http_status, landed_at) AS last_status,
           count(*) FILTER (WHERE http_status = 200) AS successes
    FROM landed_files GROUP BY file_name
)
SELECT s.year, coalesce(t.attempts, 0) AS attempts, CAST(t.last_status AS INTEGER) AS last_status
FROM span s LEFT JOIN tries t ON t.file_name = 'IMP_' || s.year || '.csv'
WHERE coalesce(t.successes, 0) = 0
"""


def landing_freshness(landed_files: DataFrame) -> DataFrame:
    """How stale each yearly file is, from the landing log alone.

    Per file: the last successful landing and the last attempt, the status
    of that attempt, how many attempts failed since the last success, and
    the days (UTC dates) from the last success to the last attempt; NULL
    success columns for a file that never landed.
    """
    ok = F.col("http_status") == SUCCESS
    per_file = landed_files.groupBy("file_name").agg(
        F.max(F.when(ok, F.col("landed_at"))).alias("last_success_at"),
        F.max("landed_at").alias("last_attempt_at"),
        F.max_by("http_status", F.struct("landed_at", "landing_id")).alias("last_status"),
    )
    after_success = F.col("last_success_at").isNull() | (F.col("landed_at") > F.col("last_success_at"))
    failed_since = (
        landed_files.join(per_file.select("file_name", "last_success_at"), "file_name")
        .groupBy("file_name")
        .agg(F.count_if(~ok & after_success).alias("failed_since_success"))
    )
    return per_file.join(failed_since, "file_name").select(
        "file_name",
        file_year("file_name").alias("file_year"),
        "last_success_at",
        "last_attempt_at",
        F.col("last_status").cast("int").alias("last_status"),
        "failed_since_success",
        F.datediff(utc_date("last_attempt_at"), utc_date("last_success_at")).alias("days_since_success"),
    )


LANDING_FRESHNESS_SQL = """
WITH per_file AS (
    SELECT file_name,
           max(landed_at) FILTER (WHERE http_status = 200) AS last_success_at,
           max(landed_at) AS last_attempt_at,
           arg_max(http_status, landed_at) AS last_status
    FROM landed_files GROUP BY file_name
)
SELECT p.file_name,
       CAST(regexp_extract(p.file_name, 'IMP_([0-9]{4})', 1) AS INTEGER) AS file_year,
       p.last_success_at, p.last_attempt_at, CAST(p.last_status AS INTEGER) AS last_status,
       (SELECT count(*) FROM landed_files f
         WHERE f.file_name = p.file_name AND f.http_status <> 200
           AND (p.last_success_at IS NULL OR f.landed_at > p.last_success_at)) AS failed_since_success,
       CAST(date_diff('day', CAST(p.last_success_at AT TIME ZONE 'UTC' AS DATE),
                      CAST(p.last_attempt_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_since_success
FROM per_file p
"""
