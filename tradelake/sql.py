"""DuckDB SQL stating the result of queries, for checking the Spark plans.

Each statement runs over the input tables registered as views under their
own names. The constants live beside the code of their query; this module
only gathers them by query name. The preview (which lines is not fixed)
and the distinct-code estimate (approximate by design) have no statement.
"""

from __future__ import annotations

from tradelake.operators import (
    dated_nomenclature,
    levels,
    prices,
    product_names,
    ranking,
    releases,
    roster,
    runs,
    series,
    silver,
    totals,
    trends,
)
from tradelake.plans import updates
from tradelake.sources import landings, nomenclature


def result_sql_by_query() -> dict[str, str]:
    silver_all_years = silver.SILVER_ROWS_SQL
    latest_year_silver = (
        f"WITH {silver.SILVER_CTES} SELECT * FROM silver "
        "WHERE source_year = (SELECT max(file_year) FROM current_landing)"
    )
    gold_for_requests = ranking.gold_sql(
        "SELECT year FROM (" + runs.RUN_YEAR_RESOLUTION_SQL + ") WHERE year IS NOT NULL"
    )
    series_check = f"""
WITH gold AS ({ranking.GOLD_ALL_LANDED_YEARS_SQL}),
g AS (SELECT year, sum(total_usd) AS from_gold FROM gold
      WHERE ncm_code = '30043929' AND state = 'SP' GROUP BY year),
s AS ({series.PRODUCT_SERIES_SQL})
SELECT coalesce(g.year, s.year) AS year, g.from_gold, s.total_usd_millions AS from_silver,
       coalesce(abs(g.from_gold - s.total_usd_millions)
                <= 1e-9 * greatest(1.0, abs(s.total_usd_millions)), false) AS matches
FROM g FULL JOIN s ON g.year = s.year
"""
    return {
        "year_mismatch_check": silver.YEAR_MISMATCH_CHECK_SQL,
        "silver_rows": silver_all_years,
        "rejected_value_rows": silver.REJECTED_VALUE_ROWS_SQL,
        "unmatched_code_summary": silver.UNMATCHED_CODE_SUMMARY_SQL,
        "malformed_code_rows": silver.MALFORMED_CODE_ROWS_SQL,
        "duplicate_bronze_rows": silver.DUPLICATE_BRONZE_ROWS_SQL,
        "silver_reconciliation": silver.SILVER_RECONCILIATION_SQL,
        "product_ranking": ranking.PRODUCT_RANKING_SQL,
        "product_ranking_all_states": ranking.PRODUCT_RANKING_ALL_STATES_SQL,
        "top_products_sp": ranking.TOP_PRODUCTS_SP_SQL,
        "ingest_year_and_trigger": latest_year_silver,
        "revision_impact": releases.REVISION_IMPACT_SQL,
        "product_rank_history": ranking.PRODUCT_RANK_HISTORY_SQL,
        "rank_climbers": ranking.RANK_CLIMBERS_SQL,
        "state_totals": totals.STATE_TOTALS_SQL,
        "top_states": totals.TOP_STATES_SQL,
        "state_colour_index": totals.STATE_COLOUR_INDEX_SQL,
        "amount_labels": totals.AMOUNT_LABELS_SQL,
        "year_span_caption": series.YEAR_SPAN_CAPTION_SQL,
        "product_series": series.PRODUCT_SERIES_SQL,
        "product_series_by_code": series.PRODUCT_SERIES_BY_CODE_SQL,
        "product_series_silver_check": series_check,
        "ingest_years_to_silver": silver_all_years,
        "catchup_backfill": silver_all_years,
        "refresh_gold_for_runs": gold_for_requests,
        "refresh_years": ranking.GOLD_ALL_LANDED_YEARS_SQL,
        "restart_ingest_after_stop": silver_all_years,
        "state_race_frames": totals.STATE_RACE_FRAMES_SQL,
        "product_series_chart": series.PRODUCT_SERIES_CHART_SQL,
        "roster_messages": roster.ROSTER_MESSAGES_SQL,
        "release_diff": releases.RELEASE_DIFF_SQL,
        "country_totals": totals.COUNTRY_TOTALS_SQL,
        "partial_year_flags": silver.PARTIAL_YEAR_FLAGS_SQL,
        "roster_payload_parse": roster.ROSTER_PAYLOAD_PARSE_SQL,
        "roster_count_mismatch": roster.ROSTER_COUNT_MISMATCH_SQL,
        "current_roster": roster.CURRENT_ROSTER_SQL,
        "craft_headcount": roster.CRAFT_HEADCOUNT_SQL,
        "roster_changes": roster.ROSTER_CHANGES_SQL,
        "landing_stream_silver": silver_all_years,
        "run_trigger_stream": gold_for_requests,
        "roster_stream_messages": roster.ROSTER_MESSAGES_SQL,
        "state_totals_stream": totals.STATE_TOTALS_UNRANKED_SQL,
        "run_year_resolution": runs.RUN_YEAR_RESOLUTION_SQL,
        "bronze_scan": landings.BRONZE_SCAN_SQL,
        "current_landings": landings.LANDING_SUMMARY_SQL,
        "missing_year_files": landings.MISSING_YEAR_FILES_SQL,
        "nomenclature_dim": nomenclature.NOMENCLATURE_DIM_SQL,
        "nomenclature_key_check": nomenclature.NOMENCLATURE_KEY_CHECK_SQL,
        "monthly_state_totals": totals.MONTHLY_STATE_TOTALS_SQL,
        "product_state_share": totals.PRODUCT_STATE_SHARE_SQL,
        "year_to_date_state_growth": totals.YEAR_TO_DATE_STATE_GROWTH_SQL,
        "origin_concentration": totals.ORIGIN_CONCENTRATION_SQL,
        "unit_values": silver.UNIT_VALUES_SQL,
        "csv_files_to_silver": silver_all_years,
        "nomenclature_validity": dated_nomenclature.NOMENCLATURE_VALIDITY_SQL,
        "silver_with_dated_nomenclature": dated_nomenclature.SILVER_WITH_DATED_NOMENCLATURE_SQL,
        "trailing_year_ranking": trends.TRAILING_YEAR_RANKING_SQL,
        "nomenclature_level_totals": levels.NOMENCLATURE_LEVEL_TOTALS_SQL,
        "import_surges": trends.IMPORT_SURGES_SQL,
        "product_growth_drivers": trends.PRODUCT_GROWTH_DRIVERS_SQL,
        "products_moving_together": trends.PRODUCTS_MOVING_TOGETHER_SQL,
        "product_search": product_names.PRODUCT_SEARCH_SQL,
        "price_outlier_lines": prices.PRICE_OUTLIER_LINES_SQL,
        "update_after_landings": updates.UPDATE_AFTER_LANDINGS_SQL,
        "landing_freshness": landings.LANDING_FRESHNESS_SQL,
    }
