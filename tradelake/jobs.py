"""One function per named query: ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the input tables as ``<name>.parquet``. Read-only
queries return a lazy DataFrame. Jobs that write (silver, gold, streams)
write into the lake folder given as ``lake``, or else into a new one under the
session's checkpoint folder, and return what they wrote, read back from it.

``state`` and ``code`` default to those of the published charts: state 'SP',
product '30043929'. ``years`` defaults to every landed year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators import (
    dated_nomenclature,
    levels,
    prices,
    product_names,
    profile,
    ranking,
    releases,
    roster,
    runs,
    series,
    silver,
    totals,
    trends,
)
from tradelake.plans import gold as gold_plans
from tradelake.plans import ingest, product_sketches, updates
from tradelake.plans.lake import Lake
from tradelake.session import new_work_dir
from tradelake.sources import landings, nomenclature
from tradelake.sources.tables import TradeTables, load_tables
from tradelake.streaming import landing_stream, roster_stream, run_stream

DEFAULT_STATE = "SP"
DEFAULT_CODE = "30043929"


def _current(t: TradeTables) -> DataFrame:
    return landings.current_lines(t.import_rows, t.landed_files, t.landing_log_is_small)


def _dim(t: TradeTables) -> DataFrame:
    return nomenclature.nomenclature_dim(t.ncm_codes)


def _weighted(t: TradeTables) -> DataFrame:
    return silver.weighted_lines(_current(t), _dim(t), t.nomenclature_is_small)


def _lake(spark: SparkSession, purpose: str, root: str | None = None) -> Lake:
    return Lake(root or new_work_dir(spark, purpose))


def _latest_landed_year(t: TradeTables) -> int:
    years = landings.landed_years(t.landed_files)
    if not years:
        raise ValueError("no file has a successful landing")
    return years[-1]


# --- bronze and landing audits -------------------------------------------


def bronze_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current landed lines, typed, with the year named by their file."""
    t = load_tables(spark, tables_dir)
    return landings.bronze_scan(t.import_rows, t.landed_files, t.landing_log_is_small)


def bronze_preview(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Five lines of a year's current landing (default: the latest year)."""
    t = load_tables(spark, tables_dir)
    year = _latest_landed_year(t) if year is None else year
    return landings.bronze_preview(
        t.import_rows, t.landed_files, year, small=t.landing_log_is_small
    )


def current_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current landing of each file, its landings, attempts and lines."""
    t = load_tables(spark, tables_dir)
    return landings.landing_summary(t.import_rows, t.landed_files, t.landing_log_is_small)


def landing_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: last success, last attempt, failures since, days stale."""
    return landings.landing_freshness(load_tables(spark, tables_dir).landed_files)


def missing_year_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years since 2015 whose file never landed successfully."""
    t = load_tables(spark, tables_dir)
    return landings.missing_year_files(t.landed_files)


def year_mismatch_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines whose record year differs from their file's year."""
    return silver.year_mismatch_check(_current(load_tables(spark, tables_dir)))


def duplicate_bronze_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines repeated within one successful landing."""
    t = load_tables(spark, tables_dir)
    lines = landings.lines_of(
        t.import_rows, landings.successful_landings(t.landed_files), small=t.landing_log_is_small
    )
    return silver.duplicate_bronze_rows(lines)


def malformed_code_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines per product code that is not eight ASCII digits."""
    return silver.malformed_code_rows(_current(load_tables(spark, tables_dir)))


def rejected_value_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines the value filter drops, with the reason, as quarantined beside silver."""
    return ingest.quarantine_rejected(load_tables(spark, tables_dir), _lake(spark, "quarantine"))


def release_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines added or removed between the two latest landings of each file."""
    t = load_tables(spark, tables_dir)
    return releases.release_diff(t.import_rows, t.landed_files, t.landing_log_is_small)


def revision_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows and value per year and state, old landing against new."""
    t = load_tables(spark, tables_dir)
    return releases.revision_impact(
        t.import_rows, t.landed_files, _dim(t), t.landing_log_is_small, t.nomenclature_is_small
    )


# --- nomenclature ---------------------------------------------------------


def nomenclature_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension: eight-digit nomenclature records, renamed."""
    return _dim(load_tables(spark, tables_dir))


def nomenclature_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-digit codes held by more than one nomenclature record."""
    return nomenclature.nomenclature_key_check(load_tables(spark, tables_dir).ncm_codes)


def nomenclature_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each product code was listed, and with which description."""
    return dated_nomenclature.nomenclature_validity(load_tables(spark, tables_dir).nomenclature_history)


def nomenclature_level_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly import value per chapter, heading, subheading and product."""
    t = load_tables(spark, tables_dir)
    return levels.nomenclature_level_totals(_weighted(t), t.ncm_codes, t.nomenclature_is_small)


# --- silver ---------------------------------------------------------------


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of all current landed files, computed, not written."""
    t = load_tables(spark, tables_dir)
    return silver.silver_rows(_current(t), _dim(t), t.nomenclature_is_small)


def silver_with_dated_nomenclature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows described by the nomenclature in force in their month."""
    t = load_tables(spark, tables_dir)
    return dated_nomenclature.silver_with_dated_nomenclature(_current(t), t.nomenclature_history)


def silver_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file year: lines, rejects, silver rows and values of the load."""
    t = load_tables(spark, tables_dir)
    return silver.silver_reconciliation(
        _current(t), _dim(t), landings.current_landings(t.landed_files), t.nomenclature_is_small
    )


def unmatched_code_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver product codes without a nomenclature record."""
    t = load_tables(spark, tables_dir)
    return silver.unmatched_code_summary(_current(t), _dim(t), t.nomenclature_is_small)


def partial_year_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years whose silver data does not cover all twelve months."""
    return silver.partial_year_flags(_current(load_tables(spark, tables_dir)))


# --- rankings -------------------------------------------------------------


def product_ranking(
    spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """A state's products ranked by yearly import value in millions."""
    return ranking.product_ranking(_weighted(load_tables(spark, tables_dir)), state)


def product_ranking_all_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly product ranking of every state."""
    return ranking.product_ranking_all_states(_weighted(load_tables(spark, tables_dir)))


def top_products_sp(
    spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """A state's ten largest products of each year."""
    return ranking.top_products(product_ranking(spark, tables_dir, state), 10)


def product_rank_history(
    spark: SparkSession, tables_dir: str, code: str = DEFAULT_CODE, state: str = DEFAULT_STATE
) -> DataFrame:
    """Position and share of one product in a state's yearly ranking."""
    return ranking.product_rank_history(product_ranking(spark, tables_dir, state), code)


def rank_climbers(
    spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """A state's products that moved up the ranking from one year to the next."""
    return ranking.rank_climbers(product_ranking(spark, tables_dir, state))


def trailing_year_ranking(
    spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """A state's products ranked over the twelve months up to each month."""
    return trends.trailing_year_ranking(_weighted(load_tables(spark, tables_dir)), state)


def import_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with a far larger share of a state's imports than ever before."""
    return trends.import_surges(product_ranking_all_states(spark, tables_dir))


def product_growth_drivers(
    spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE, from_year: int = 2024, to_year: int = 2025
) -> DataFrame:
    """What changed a state's imports between two years: products, volume, price."""
    return trends.product_growth_drivers(_current(load_tables(spark, tables_dir)), state, from_year, to_year)


# --- state and country totals ---------------------------------------------


def state_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import value per year and state in billions, ranked in the year."""
    return totals.state_totals(_weighted(load_tables(spark, tables_dir)))


def top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest importing states of each year."""
    return totals.top_states(state_totals(spark, tables_dir), 10)


def country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import value per year and origin country in billions, ranked."""
    return totals.country_totals(_weighted(load_tables(spark, tables_dir)))


def amount_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State totals with compact axis labels."""
    return totals.amount_labels(state_totals(spark, tables_dir))


def state_colour_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable colour index per state over all years."""
    return totals.state_colour_index(_current(load_tables(spark, tables_dir)))


def state_race_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data for the yearly top ten states."""
    return totals.state_race_frames(state_totals(spark, tables_dir), n=10)


def monthly_state_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import value per year, month and state, in millions."""
    return totals.monthly_state_totals(_weighted(load_tables(spark, tables_dir)))


def product_state_share(
    spark: SparkSession, tables_dir: str, code: str = DEFAULT_CODE
) -> DataFrame:
    """Each state's share of one product's yearly import value."""
    return totals.product_state_share(_weighted(load_tables(spark, tables_dir)), code)


def year_to_date_state_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest (possibly partial) year against the same months a year earlier."""
    return totals.year_to_date_state_growth(_weighted(load_tables(spark, tables_dir)))


def origin_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and product: origin countries and their Herfindahl index."""
    return totals.origin_concentration(_weighted(load_tables(spark, tables_dir)))


def unit_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FOB dollars per net kilogram per year and product."""
    return silver.unit_values(_current(load_tables(spark, tables_dir)))


def approx_distinct_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct products per year and state."""
    return totals.approx_distinct_codes(_current(load_tables(spark, tables_dir)))


def distinct_products_by_span(
    spark: SparkSession, tables_dir: str, lake: str | None = None
) -> DataFrame:
    """Estimated distinct products per state over every span of years, from stored sketches."""
    return product_sketches.distinct_products_by_span(load_tables(spark, tables_dir), _lake(spark, "sketches", lake))


# --- series ---------------------------------------------------------------


def product_series(
    spark: SparkSession, tables_dir: str, code: str = DEFAULT_CODE, state: str = DEFAULT_STATE
) -> DataFrame:
    """Yearly value of one product imported by a state, in millions."""
    w = _weighted(load_tables(spark, tables_dir))
    return series.product_series(w, code, state)


def product_monthly_series(
    spark: SparkSession, tables_dir: str, code: str = DEFAULT_CODE, state: str = DEFAULT_STATE
) -> DataFrame:
    """Monthly import value of one product in a state, in millions."""
    w = _weighted(load_tables(spark, tables_dir))
    return series.product_monthly_series(w, code, state)


def product_series_by_code(
    spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Yearly series and growth of every product of a state."""
    return series.product_series_by_code(_weighted(load_tables(spark, tables_dir)), state)


def product_series_chart(
    spark: SparkSession, tables_dir: str, code: str = DEFAULT_CODE, state: str = DEFAULT_STATE
) -> DataFrame:
    """Chart data for one product in a state: labels, growth, year span."""
    return series.product_series_chart(product_series(spark, tables_dir, code, state))


def year_span_caption(
    spark: SparkSession, tables_dir: str, code: str = DEFAULT_CODE, state: str = DEFAULT_STATE
) -> DataFrame:
    """Year-span captions of the state chart and the product chart."""
    w = _weighted(load_tables(spark, tables_dir))
    return series.chart_year_spans(w, code, state)


def product_series_silver_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series read back from stored gold against stored silver, after a refresh of all years."""
    lake = _lake(spark, "series-check")
    gold_plans.refresh_years(load_tables(spark, tables_dir), lake)
    return gold_plans.check_series(spark, lake, DEFAULT_CODE, DEFAULT_STATE)


def products_moving_together(
    spark: SparkSession, tables_dir: str, code: str = DEFAULT_CODE, state: str = DEFAULT_STATE
) -> DataFrame:
    """How closely each product's monthly imports follow those of one product."""
    return trends.products_moving_together(_weighted(load_tables(spark, tables_dir)), code, state)


def product_search(spark: SparkSession, tables_dir: str, search: str = "medicamentos") -> DataFrame:
    """Products whose descriptions have all words of a search, and their imports."""
    t = load_tables(spark, tables_dir)
    return product_names.product_search(_current(t), t.ncm_codes, search)


def price_outlier_lines(spark: SparkSession, tables_dir: str, factor: float = 50) -> DataFrame:
    """Lines priced far from their product's median price of the year."""
    return prices.price_outlier_lines(_current(load_tables(spark, tables_dir)), factor)


def landing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, distinct values and extremes of every column of every landing."""
    t = load_tables(spark, tables_dir)
    return profile.landing_profile(t.import_rows, t.landed_files)


# --- loads and refreshes (write a lake) ------------------------------------


def ingest_years_to_silver(
    spark: SparkSession, tables_dir: str, years: list[int] | None = None, lake: str | None = None
) -> DataFrame:
    """Load years into silver, replacing only those; return its rows."""
    t = load_tables(spark, tables_dir)
    return ingest.ingest_years(t, _lake(spark, "ingest", lake), years)


def catchup_backfill(
    spark: SparkSession, tables_dir: str, lake: str | None = None
) -> DataFrame:
    """Backfill silver one year per run from 2015 to the last landed year."""
    t = load_tables(spark, tables_dir)
    return ingest.catchup_backfill(t, _lake(spark, "backfill", lake))


def ingest_year_and_trigger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly run for the latest landed year: load, then request gold."""
    t = load_tables(spark, tables_dir)
    return ingest.ingest_year_and_trigger(t, _lake(spark, "yearly"), _latest_landed_year(t))


def refresh_gold_for_runs(
    spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE, lake: str | None = None
) -> DataFrame:
    """Rebuild a state's gold ranking for every year the requests resolve to."""
    t = load_tables(spark, tables_dir)
    return gold_plans.refresh_gold_for_runs(t, _lake(spark, "gold-runs", lake), state)


def refresh_years(
    spark: SparkSession, tables_dir: str, years: list[int] | None = None, state: str = DEFAULT_STATE, lake: str | None = None
) -> DataFrame:
    """Rebuild silver and a state's gold ranking, replacing only the given years."""
    t = load_tables(spark, tables_dir)
    return gold_plans.refresh_years(t, _lake(spark, "refresh", lake), years, state)


def update_after_landings(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Update a lake after each day with landings: changed years, then both charts; return its log."""
    return updates.replay_landings(load_tables(spark, tables_dir), _lake(spark, "updates", lake))


# --- recompute requests ---------------------------------------------------


def run_year_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year each recompute request resolves to, or why it cannot."""
    return runs.run_year_resolution(load_tables(spark, tables_dir).run_requests)


# --- rosters --------------------------------------------------------------


def roster_payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster fetch parsed: valid or why not, count and list size."""
    return roster.roster_payload_parse(load_tables(spark, tables_dir).roster_payloads)


def roster_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One greeting per listed person of each roster fetch."""
    return roster.roster_messages(load_tables(spark, tables_dir).roster_payloads)


def roster_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid fetches whose stated number differs from the list."""
    return roster.roster_count_mismatch(load_tables(spark, tables_dir).roster_payloads)


def current_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People of the latest valid roster fetch."""
    return roster.current_roster(load_tables(spark, tables_dir).roster_payloads)


def craft_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per craft each day, from the day's last valid fetch."""
    return roster.craft_headcount(load_tables(spark, tables_dir).roster_payloads)


def roster_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who joined or left between consecutive valid fetches."""
    return roster.roster_changes(load_tables(spark, tables_dir).roster_payloads)


# --- streams --------------------------------------------------------------


def landing_stream_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver kept current by streaming the landing log."""
    t = load_tables(spark, tables_dir)
    return landing_stream.landing_stream_silver(t, _lake(spark, "landing-stream"))


def state_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State totals kept current by streaming the landing log."""
    t = load_tables(spark, tables_dir)
    return landing_stream.state_totals_stream(t, _lake(spark, "totals-stream"))


def run_trigger_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rebuilt for each recompute request as requests stream in."""
    t = load_tables(spark, tables_dir)
    return run_stream.run_trigger_stream(t, _lake(spark, "run-stream"), DEFAULT_STATE)


def roster_stream_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster greetings produced continuously as fetches stream in."""
    t = load_tables(spark, tables_dir)
    return roster_stream.roster_stream_messages(t, _lake(spark, "roster-stream"))

