"""The nomenclature over time: validity periods, and silver described by date.

``nomenclature_history`` holds dated snapshots of the whole nomenclature. A
snapshot is in force from its calendar month until the month of the next one.
There are few snapshots and months, so both are numbered and matched in
tables of a few hundred rows; lines only ever join by equal keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.codes import is_eight_digit
from tradelake.operators.silver import kept_lines, silver_rows
from tradelake.operators.sizing import SMALL_LOOKUP_ROWS, broadcast_if_bounded
from tradelake.sources.landings import CURRENT_LINES_CTE


def nomenclature_validity(history: DataFrame) -> DataFrame:
    """One row per product code and longest run of snapshots with one description.

    A code's description in a snapshot is the greatest of its descriptions
    there. ``valid_to`` is the date of the snapshot that ends the run, NULL
    while it lasts. A code that disappears and returns starts a new row.
    """
    in_order = Window.orderBy("snapshot_date")
    snapshots = history.select("snapshot_date").distinct().select(
        "snapshot_date",
        F.row_number().over(in_order).alias("_number"),
        F.lead("snapshot_date").over(in_order).alias("_next"),
    )
    listed = (
        history.where(is_eight_digit("codigo_ncm"))
        .groupBy(F.col("codigo_ncm").alias("ncm_code"), "snapshot_date")
        .agg(F.max("descricao_ncm").alias("ncm_description"))
        .join(broadcast_if_bounded(snapshots, SMALL_LOOKUP_ROWS), "snapshot_date")
    )
    of_code = Window.partitionBy("ncm_code").orderBy("_number")
    goes_on = (F.lag("_number").over(of_code) == F.col("_number") - 1) & F.lag("ncm_description").over(
        of_code
    ).eqNullSafe(F.col("ncm_description"))
    runs = listed.withColumn("_starts", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_starts").over(of_code))
    return (
        runs.groupBy("ncm_code", "_run")
        .agg(
            F.max("ncm_description").alias("ncm_description"),
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("_next", "_number").alias("valid_to"),
            F.count(F.lit(1)).alias("snapshots"),
        )
        .drop("_run")
    )


def snapshot_of_months(months: DataFrame, history: DataFrame) -> DataFrame:
    """The snapshot in force in each month (co_ano, co_mes): the latest one whose
    own month is not later; NULL before the first. ``months`` holds no repeats."""
    snapshots = (
        history.select("snapshot_date").distinct()
        .groupBy(F.year("snapshot_date").alias("co_ano"), F.month("snapshot_date").alias("co_mes"))
        .agg(F.max("snapshot_date").alias("_latest"))
    )
    so_far = Window.orderBy("co_ano", "co_mes").rowsBetween(Window.unboundedPreceding, 0)
    timeline = months.withColumn("_asked", F.lit(True)).join(snapshots, ["co_ano", "co_mes"], "full")
    in_force = timeline.withColumn("snapshot_date", F.max("_latest").over(so_far))
    return in_force.where("_asked").select("co_ano", "co_mes", "snapshot_date")


def silver_with_dated_nomenclature(lines: DataFrame, history: DataFrame, small_history: bool | None = None) -> DataFrame:
    """Silver rows described by the nomenclature in force in their month.

    Lines get the date of their month's snapshot, then join that snapshot's
    records by date and code. A code that the snapshot lacks has no
    description, even if other snapshots list it.
    """
    months = kept_lines(lines).select("co_ano", "co_mes").distinct()
    in_force = broadcast_if_bounded(snapshot_of_months(months, history), SMALL_LOOKUP_ROWS)
    dated = lines.join(in_force, ["co_ano", "co_mes"], "left")
    records = history.where(is_eight_digit("codigo_ncm")).select(
        F.col("snapshot_date"), F.col("codigo_ncm").alias("ncm_code"), F.col("descricao_ncm").alias("ncm_description")
    )
    return silver_rows(dated, records, small_history, also_on=["snapshot_date"])


NOMENCLATURE_VALIDITY_SQL = """
WITH snapshots AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS number
    FROM (SELECT DISTINCT snapshot_date FROM nomenclature_history)
),
listed AS (
    SELECT codigo_ncm AS ncm_code, number, max(descricao_ncm) AS ncm_description
    FROM nomenclature_history JOIN snapshots USING (snapshot_date)
    WHERE regexp_full_match(codigo_ncm, '[0-9]{8}')
    GROUP BY codigo_ncm, number
),
runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY ncm_code, ncm_description ORDER BY number) AS run
    FROM listed
),
periods AS (
    SELECT ncm_code, ncm_description, min(number) AS first_number, max(number) AS last_number, count(*) AS snapshots
    FROM runs GROUP BY ncm_code, ncm_description, run
)
SELECT ncm_code, ncm_description, f.snapshot_date AS valid_from, n.snapshot_date AS valid_to, snapshots
FROM periods
JOIN snapshots f ON f.number = first_number
LEFT JOIN snapshots n ON n.number = last_number + 1
"""

SILVER_WITH_DATED_NOMENCLATURE_SQL = f"""
WITH {CURRENT_LINES_CTE},
dated AS (
    SELECT l.*, (SELECT max(snapshot_date) FROM nomenclature_history
                 WHERE (year(snapshot_date), month(snapshot_date)) <= (l.co_ano, l.co_mes)) AS snapshot_date
    FROM current_lines l WHERE l.vl_fob > 0
)
SELECT d.file_year AS source_year, d.co_ano AS year, d.co_mes AS month, d.sg_uf_ncm AS state,
       d.co_pais AS country_code, d.vl_fob AS value_usd, 'IMPORT' AS flow_type, d.co_ncm AS ncm_code,
       h.descricao_ncm AS ncm_description, d.snapshot_date
FROM dated d
LEFT JOIN nomenclature_history h
  ON h.snapshot_date = d.snapshot_date AND h.codigo_ncm = d.co_ncm AND regexp_full_match(h.codigo_ncm, '[0-9]{{8}}')
"""
