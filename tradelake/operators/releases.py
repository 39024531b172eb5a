"""What a re-landing changed: line-level diff and per-state impact.

For each file with at least two successful landings, the latest (new) is
compared with the one it replaced (old). Both landings' lines are tagged
with their side and reduced in a single aggregation keyed by the line's
content, so no join of the two big sides is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators.silver import with_code_stats, kept_lines
from tradelake.schemas import RECORD_COLUMNS
from tradelake.sources.landings import RECORD_COLUMNS_SQL, lines_of, ranked_landings
from tradelake.sources.nomenclature import DIMENSION_CTE


def latest_two_landings(landed_files: DataFrame) -> DataFrame:
    """Per file with two or more successful landings: new (latest) and old."""
    ranked = ranked_landings(landed_files).where(F.col("recency") <= 2)
    has_two = ranked.where(F.col("recency") == 2).select("file_name")
    return ranked.join(has_two, "file_name", "left_semi").select(
        "landing_id",
        "file_name",
        F.when(F.col("recency") == 1, F.lit("new")).otherwise(F.lit("old")).alias("side"),
    )


def release_diff(
    import_rows: DataFrame, landed_files: DataFrame, small: bool | None = None
) -> DataFrame:
    """Lines whose count differs between the two latest landings of a file.

    Lines are compared as multisets over the thirteen record columns, NULLs
    equal. change is 'added' (more copies in new) or 'removed'; copies is the
    difference. A changed value shows as one removed and one added line.
    """
    tagged = lines_of(import_rows, latest_two_landings(landed_files), "side", small=small)
    is_new = F.col("side") == "new"
    counted = tagged.groupBy(*RECORD_COLUMNS, F.col("source_file").alias("file_name")).agg(
        F.count_if(is_new).alias("_new"), F.count_if(~is_new).alias("_old")
    )
    delta = F.col("_new") - F.col("_old")
    return counted.where(delta != 0).select(
        *RECORD_COLUMNS,
        "file_name",
        F.when(delta > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(delta).alias("copies"),
    )


def revision_impact(
    import_rows: DataFrame,
    landed_files: DataFrame,
    dim: DataFrame,
    small: bool | None = None,
    small_dim: bool | None = None,
) -> DataFrame:
    """Silver rows and value per (file, year, state), old landing vs new.

    Both landings go through the silver rules (value filter, nomenclature
    multiplicity). Groups present on either side are listed; a side without
    the group counts 0.
    """
    tagged = lines_of(import_rows, latest_two_landings(landed_files), "side", small=small)
    weighted = with_code_stats(kept_lines(tagged), dim, small_dim)
    is_new = F.col("side") == "new"
    rows = F.col("mult")
    usd = F.col("vl_fob") * F.col("mult")
    grouped = weighted.groupBy(
        F.col("source_file").alias("file_name"),
        F.col("co_ano").alias("year"),
        F.col("sg_uf_ncm").alias("state"),
    ).agg(
        F.sum(F.when(~is_new, rows)).alias("old_rows"),
        F.sum(F.when(is_new, rows)).alias("new_rows"),
        F.sum(F.when(~is_new, usd)).alias("old_usd"),
        F.sum(F.when(is_new, usd)).alias("new_usd"),
    )
    zero = F.lit(0).cast("bigint")
    out = grouped.select(
        "file_name",
        "year",
        "state",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["old_rows", "new_rows", "old_usd", "new_usd"]],
    )
    return out.withColumn("delta_usd", F.col("new_usd") - F.col("old_usd"))


# DuckDB SQL over the input tables: the two latest landings of each file
# with two or more, and the two queries comparing them.
LATEST_TWO_CTE = """
ranked_landings AS (
    SELECT landing_id, file_name, row_number() OVER (
        PARTITION BY file_name ORDER BY landed_at DESC, landing_id DESC) AS recency
    FROM landed_files WHERE http_status = 200
),
pairs AS (
    SELECT landing_id, file_name, CASE WHEN recency = 1 THEN 'new' ELSE 'old' END AS side
    FROM ranked_landings
    WHERE recency <= 2
      AND file_name IN (SELECT file_name FROM ranked_landings WHERE recency = 2)
),
tagged AS (
    SELECT i.*, p.side FROM import_rows i
    JOIN pairs p ON i.landing_id = p.landing_id AND i.source_file = p.file_name
)"""

RELEASE_DIFF_SQL = f"""
WITH {LATEST_TWO_CTE},
counted AS (
    SELECT {RECORD_COLUMNS_SQL}, source_file AS file_name,
           count(*) FILTER (WHERE side = 'new') AS n_new,
           count(*) FILTER (WHERE side = 'old') AS n_old
    FROM tagged GROUP BY ALL
)
SELECT {RECORD_COLUMNS_SQL}, file_name,
       CASE WHEN n_new > n_old THEN 'added' ELSE 'removed' END AS change,
       abs(n_new - n_old) AS copies
FROM counted WHERE n_new <> n_old
"""

REVISION_IMPACT_SQL = f"""
WITH {LATEST_TWO_CTE}, {DIMENSION_CTE},
rows AS (
    SELECT t.source_file AS file_name, t.co_ano AS year, t.sg_uf_ncm AS state, t.side, t.vl_fob
    FROM tagged t LEFT JOIN dim d ON t.co_ncm = d.ncm_code
    WHERE t.vl_fob > 0
)
SELECT file_name, year, state,
       count(*) FILTER (WHERE side = 'old') AS old_rows,
       count(*) FILTER (WHERE side = 'new') AS new_rows,
       CAST(coalesce(sum(vl_fob) FILTER (WHERE side = 'old'), 0) AS BIGINT) AS old_usd,
       CAST(coalesce(sum(vl_fob) FILTER (WHERE side = 'new'), 0) AS BIGINT) AS new_usd,
       CAST(coalesce(sum(vl_fob) FILTER (WHERE side = 'new'), 0)
            - coalesce(sum(vl_fob) FILTER (WHERE side = 'old'), 0) AS BIGINT) AS delta_usd
FROM rows GROUP BY file_name, year, state
"""
