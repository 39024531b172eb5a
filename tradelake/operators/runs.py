"""Recompute requests: which year each one asks for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradelake.functions.json_payloads import resolve_target_year


def run_year_resolution(run_requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per request: the target year from conf, else the interval's year.

    source is 'conf', 'interval' or 'invalid' (year NULL: the request cannot
    be served). ``keep`` names further columns of the requests to return.
    """
    return run_requests.select(
        "dag_run_id",
        "run_type",
        "state",
        resolve_target_year("conf", "data_interval_start").alias("_r"),
        *keep,
    ).select("dag_run_id", "run_type", "state", "_r.year", "_r.source", *keep)


# DuckDB SQL over run_requests stating each request's resolved year.
RUN_YEAR_RESOLUTION_SQL = """
WITH checked AS (
    SELECT *, CASE WHEN json_valid(conf) THEN json_type(conf) END AS conf_type
    FROM run_requests
),
parsed AS (
    SELECT *,
           conf IS NULL AS no_conf,
           coalesce(conf_type = 'OBJECT', false) AS is_object,
           CASE WHEN conf_type = 'OBJECT' THEN json_type(conf, '$.target_year') END AS target_type,
           CASE WHEN conf_type = 'OBJECT' THEN json_extract_string(conf, '$.target_year') END
               AS target_text
    FROM checked
),
resolved AS (
    SELECT *,
           CASE WHEN target_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(target_text AS INTEGER)
                WHEN target_type = 'VARCHAR' AND regexp_full_match(target_text, '[0-9]{4}')
                THEN CAST(target_text AS INTEGER) END AS conf_year,
           no_conf OR (is_object AND target_type IS NULL) AS from_interval
    FROM parsed
)
SELECT dag_run_id, run_type, state,
       CAST(CASE WHEN from_interval THEN year(data_interval_start AT TIME ZONE 'UTC')
                 ELSE conf_year END AS INTEGER) AS year,
       CASE WHEN from_interval THEN 'interval'
            WHEN conf_year IS NOT NULL THEN 'conf' ELSE 'invalid' END AS source
FROM resolved
"""
