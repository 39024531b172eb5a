"""From current landed lines to silver rows, and the audits around that step.

Silver keeps every current line with a positive FOB value, renamed, with
the product description attached by a left join on the exact code text.
The nomenclature may list a code more than once; each record then yields
its own silver row, exactly like the SQL join it replaces.

Aggregations over silver do not need the multiplied rows. ``weighted_lines``
joins each kept line to one row of per-code statistics (record count and
greatest description) instead, so a sum over silver becomes
``sum(vl_fob * records)`` over lines: the join cannot fan out, the shuffle
carries one row per line and the string maximum never reaches the big
aggregation. Results are identical to aggregating the silver rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.codes import file_year, is_eight_digit
from tradelake.operators.sizing import DIMENSION_ROWS, broadcast_if_bounded
from tradelake.schemas import FLOW_TYPE, IMPORT_ROWS, RECORD_COLUMNS
from tradelake.sources.landings import CURRENT_LINES_CTE, RECORD_COLUMNS_SQL
from tradelake.sources.nomenclature import DIMENSION_CTE, code_stats


def is_kept() -> Column:
    """The value filter: FOB value present and positive."""
    return F.coalesce(F.col("vl_fob") > 0, F.lit(False))


def is_rejected() -> Column:
    """The lines the value filter drops: NULL, zero or negative FOB value.

    Written as a plain disjunction so it reaches the Parquet scan and row
    groups whose values are all positive are skipped.
    """
    return F.col("vl_fob").isNull() | (F.col("vl_fob") <= 0)


def kept_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("vl_fob") > 0)


def silver_rows(
    lines: DataFrame, dim: DataFrame, small_dim: bool | None = None, also_on: Sequence[str] = ()
) -> DataFrame:
    """Silver rows of the given landed lines.

    ``dim`` is the product dimension (ncm_code, ncm_description). One row per
    kept line and matching record; NULL description when none matches.
    ``small_dim`` is the broadcast decision for the dimension. ``also_on``
    names further columns that a line and its record share; they are kept.
    Lines that carry their ``file_year`` are spared a search in the file name.
    """
    year = F.col("file_year") if "file_year" in lines.columns else file_year("source_file")
    shared = [F.col(c).alias(f"_{c}") for c in also_on]
    d = broadcast_if_bounded(
        dim.select(F.col("ncm_code").alias("_code"), "ncm_description", *shared), DIMENSION_ROWS, small_dim
    )
    kept = kept_lines(lines)
    match = kept["co_ncm"] == d["_code"]
    for c in also_on:
        match &= kept[c] == d[f"_{c}"]
    joined = kept.join(d, match, "left")
    return joined.select(
        year.alias("source_year"),
        F.col("co_ano").alias("year"),
        F.col("co_mes").alias("month"),
        F.col("sg_uf_ncm").alias("state"),
        F.col("co_pais").alias("country_code"),
        F.col("vl_fob").alias("value_usd"),
        F.lit(FLOW_TYPE).alias("flow_type"),
        F.col("co_ncm").alias("ncm_code"),
        F.col("ncm_description"),
        *also_on,
    )


def with_code_stats(lines: DataFrame, dim: DataFrame, small_dim: bool | None = None) -> DataFrame:
    """Lines with ``mult`` (silver rows per line), ``matched`` and
    ``max_description`` of their code; the join is many-to-one."""
    stats = code_stats(dim).withColumnRenamed("ncm_code", "_code")
    stats = broadcast_if_bounded(stats, DIMENSION_ROWS, small_dim)
    joined = lines.join(stats, lines["co_ncm"] == stats["_code"], "left")
    return joined.select(
        *lines.columns,
        F.coalesce(F.col("records"), F.lit(1)).alias("mult"),
        F.col("records").isNotNull().alias("matched"),
        F.col("max_description"),
    )


def weighted_lines(lines: DataFrame, dim: DataFrame, small_dim: bool | None = None) -> DataFrame:
    """Kept lines carrying their silver multiplicity (see module docs)."""
    return with_code_stats(kept_lines(lines), dim, small_dim)


def rejected_value_rows(lines: DataFrame) -> DataFrame:
    """Lines the value filter drops, each with its reason.

    reason is 'null', 'zero' or 'negative'; together with the kept lines
    they make up all the given lines, without overlap.
    """
    v = F.col("vl_fob")
    reason = (
        F.when(v.isNull(), F.lit("null"))
        .when(v == 0, F.lit("zero"))
        .when(v < 0, F.lit("negative"))
    )
    return lines.where(is_rejected()).select(*IMPORT_ROWS.fieldNames(), reason.alias("reason"))


def silver_reconciliation(
    lines: DataFrame, dim: DataFrame, current: DataFrame, small_dim: bool | None = None
) -> DataFrame:
    """Per file year: current, rejected and kept lines, silver rows and values.

    ``current`` is the current landing of each file (file_name, file_year);
    a file whose landing brought no lines still gets a row of zeros.
    """
    tagged = with_code_stats(lines, dim, small_dim).withColumn("_kept", is_kept())
    kept = F.col("_kept")
    per_file = tagged.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("current_lines"),
        F.count_if(~kept).alias("rejected_lines"),
        F.count_if(kept).alias("kept_lines"),
        F.sum(F.when(kept, F.col("mult"))).alias("silver_rows"),
        F.count_if(kept & ~F.col("matched")).alias("unmatched_rows"),
        F.sum(F.when(kept, F.col("vl_fob"))).alias("kept_value"),
        F.sum(F.when(kept, F.col("vl_fob") * F.col("mult"))).alias("silver_value"),
    )
    counts = [
        "current_lines",
        "rejected_lines",
        "kept_lines",
        "silver_rows",
        "unmatched_rows",
        "kept_value",
        "silver_value",
    ]
    return current.select("file_name", "file_year").join(per_file, "file_name", "left").select(
        "file_year", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def unmatched_code_summary(
    lines: DataFrame, dim: DataFrame, small_dim: bool | None = None
) -> DataFrame:
    """Codes of silver rows that no eight-digit record matches.

    A NULL code and codes with spaces count as unmatched. ``years`` lists the
    distinct record years (co_ano) ascending.
    """
    w = weighted_lines(lines, dim, small_dim).where(~F.col("matched"))
    return w.groupBy(F.col("co_ncm").alias("ncm_code")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("vl_fob").alias("value_usd"),
        F.sort_array(F.collect_set("co_ano")).alias("years"),
    )


def malformed_code_rows(lines: DataFrame) -> DataFrame:
    """Codes, as written, that are not exactly eight ASCII digits (NULL too)."""
    bad = lines.where(~F.coalesce(is_eight_digit("co_ncm"), F.lit(False)))
    return bad.groupBy("co_ncm").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_kept()).alias("positive_value_lines"),
    )


def duplicate_bronze_rows(landing_lines: DataFrame) -> DataFrame:
    """Lines repeated within one landing (NULLs equal), with their copies.

    Equal lines of different landings are not repeats: the landing is part
    of the key. The map-side partial count keeps even a hot line cheap.
    """
    return (
        landing_lines.groupBy(*RECORD_COLUMNS, "landing_id", "source_file")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def year_mismatch_check(lines: DataFrame) -> DataFrame:
    """Lines whose record year differs from the year their file names."""
    with_year = lines.withColumn("file_year", file_year("source_file"))
    return (
        with_year.where(F.col("co_ano") != F.col("file_year"))
        .groupBy("source_file", "file_year", "co_ano")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("vl_fob").alias("value_usd"))
    )


def partial_year_flags(lines: DataFrame) -> DataFrame:
    """Per record year of silver: months covered (1-12), last month, partial."""
    m = F.col("co_mes")
    in_range = F.when((m >= 1) & (m <= 12), m)
    return (
        kept_lines(lines)
        .groupBy(F.col("co_ano").alias("year"))
        .agg(
            F.count_distinct(in_range).alias("months"),
            F.max(in_range).alias("last_month"),
        )
        .withColumn("partial", F.col("months") < 12)
    )


# DuckDB SQL over the input tables. SILVER_CTES defines current_lines, dim
# and silver (with ``matched``: whether a nomenclature record joined).
SILVER_CTES = f"""{CURRENT_LINES_CTE},
{DIMENSION_CTE},
silver_all AS (
    SELECT l.file_year AS source_year, l.co_ano AS year, l.co_mes AS month,
           l.sg_uf_ncm AS state, l.co_pais AS country_code, l.vl_fob AS value_usd,
           'IMPORT' AS flow_type, l.co_ncm AS ncm_code, d.ncm_description,
           d.ncm_code IS NOT NULL AS matched
    FROM current_lines l LEFT JOIN dim d ON l.co_ncm = d.ncm_code
    WHERE l.vl_fob > 0
),
silver AS (
    SELECT source_year, year, month, state, country_code, value_usd, flow_type,
           ncm_code, ncm_description
    FROM silver_all
)"""

SILVER_ROWS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver"

REJECTED_VALUE_ROWS_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT {RECORD_COLUMNS_SQL}, source_file, landing_id,
       CASE WHEN vl_fob IS NULL THEN 'null' WHEN vl_fob = 0 THEN 'zero' ELSE 'negative' END AS reason
FROM current_lines WHERE vl_fob IS NULL OR vl_fob <= 0
"""

SILVER_RECONCILIATION_SQL = f"""
WITH {SILVER_CTES},
lines AS (
    SELECT file_year, count(*) AS current_lines,
           count(*) FILTER (WHERE NOT coalesce(vl_fob > 0, false)) AS rejected_lines,
           count(*) FILTER (WHERE vl_fob > 0) AS kept_lines,
           coalesce(sum(vl_fob) FILTER (WHERE vl_fob > 0), 0) AS kept_value
    FROM current_lines GROUP BY file_year
),
rows AS (
    SELECT source_year AS file_year, count(*) AS silver_rows,
           count(*) FILTER (WHERE NOT matched) AS unmatched_rows,
           sum(value_usd) AS silver_value
    FROM silver_all GROUP BY source_year
)
SELECT c.file_year,
       CAST(coalesce(l.current_lines, 0) AS BIGINT) AS current_lines,
       CAST(coalesce(l.rejected_lines, 0) AS BIGINT) AS rejected_lines,
       CAST(coalesce(l.kept_lines, 0) AS BIGINT) AS kept_lines,
       CAST(coalesce(r.silver_rows, 0) AS BIGINT) AS silver_rows,
       CAST(coalesce(r.unmatched_rows, 0) AS BIGINT) AS unmatched_rows,
       CAST(coalesce(l.kept_value, 0) AS BIGINT) AS kept_value,
       CAST(coalesce(r.silver_value, 0) AS BIGINT) AS silver_value
FROM current_landing c
LEFT JOIN lines l USING (file_year)
LEFT JOIN rows r USING (file_year)
"""

UNMATCHED_CODE_SUMMARY_SQL = f"""
WITH {SILVER_CTES}
SELECT ncm_code, count(*) AS rows, CAST(sum(value_usd) AS BIGINT) AS value_usd,
       list_sort(list(DISTINCT year)) AS years
FROM silver_all WHERE NOT matched GROUP BY ncm_code
"""

MALFORMED_CODE_ROWS_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT co_ncm, count(*) AS lines, count(*) FILTER (WHERE vl_fob > 0) AS positive_value_lines
FROM current_lines
WHERE co_ncm IS NULL OR NOT regexp_full_match(co_ncm, '[0-9]{{8}}')
GROUP BY co_ncm
"""

DUPLICATE_BRONZE_ROWS_SQL = f"""
SELECT {RECORD_COLUMNS_SQL}, i.landing_id, i.source_file, count(*) AS copies
FROM import_rows i
JOIN landed_files f ON i.landing_id = f.landing_id AND i.source_file = f.file_name
WHERE f.http_status = 200
GROUP BY ALL HAVING count(*) > 1
"""

YEAR_MISMATCH_CHECK_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT source_file, file_year, co_ano, count(*) AS lines, CAST(sum(vl_fob) AS BIGINT) AS value_usd
FROM current_lines WHERE co_ano <> file_year
GROUP BY source_file, file_year, co_ano
"""

PARTIAL_YEAR_FLAGS_SQL = f"""
WITH {SILVER_CTES}
SELECT year,
       count(DISTINCT month) FILTER (WHERE month BETWEEN 1 AND 12) AS months,
       max(month) FILTER (WHERE month BETWEEN 1 AND 12) AS last_month,
       count(DISTINCT month) FILTER (WHERE month BETWEEN 1 AND 12) < 12 AS partial
FROM silver GROUP BY year
"""


def unit_values(lines: DataFrame) -> DataFrame:
    """FOB dollars per net kilogram, per record year and product code.

    Uses the landed lines themselves (one per line, not per nomenclature
    record, since a ratio does not change with the multiplicity) that have a
    positive value and a positive weight.
    """
    priced = lines.where((F.col("vl_fob") > 0) & (F.col("kg_liquido") > 0))
    return (
        priced.groupBy(F.col("co_ano").alias("year"), F.col("co_ncm").alias("ncm_code"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("vl_fob").alias("value_usd"),
            F.sum("kg_liquido").alias("kg"),
        )
        .withColumn("usd_per_kg", F.col("value_usd") / F.col("kg"))
    )


UNIT_VALUES_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT co_ano AS year, co_ncm AS ncm_code, count(*) AS lines,
       CAST(sum(vl_fob) AS BIGINT) AS value_usd, CAST(sum(kg_liquido) AS BIGINT) AS kg,
       CAST(sum(vl_fob) AS DOUBLE) / CAST(sum(kg_liquido) AS DOUBLE) AS usd_per_kg
FROM current_lines WHERE vl_fob > 0 AND kg_liquido > 0
GROUP BY co_ano, co_ncm
"""
