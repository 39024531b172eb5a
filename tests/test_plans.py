"""Physical plans of the main queries: what reaches the scan, how joins run,
and that no row goes through Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from tradelake import jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _scan_of(plan: str, table: str) -> str:
    start = plan.index(f"{table}.parquet]")
    return plan[start : plan.index("\n\n", start)]


def test_product_ranking_pushes_filters_and_broadcasts(spark, sf001):
    plan = plan_text(jobs.product_ranking(spark, sf001))
    scan = _scan_of(plan, "import_rows")
    assert "GreaterThan(vl_fob,0)" in scan
    assert "EqualTo(sg_uf_ncm,SP)" in scan
    assert "ReadSchema: struct<co_ano:int,co_ncm:string,sg_uf_ncm:string,vl_fob:bigint,source_file:string,landing_id:bigint>" in scan
    assert "BroadcastHashJoin LeftSemi BuildRight" in plan
    assert "BroadcastHashJoin LeftOuter BuildRight" in plan
    assert "SortMergeJoin" not in plan
    # the string maximum runs on the small dimension only: the big
    # aggregation over lines is hash-based
    assert plan.count("HashAggregate") >= 2


def test_product_series_pushes_both_keys(spark, sf001):
    scan = _scan_of(plan_text(jobs.product_series(spark, sf001)), "import_rows")
    assert "EqualTo(co_ncm,30043929)" in scan and "EqualTo(sg_uf_ncm,SP)" in scan


def test_silver_rows_never_shuffle_the_lines(spark, sf001):
    plan = plan_text(jobs.silver_rows(spark, sf001))
    head = plan[: plan.index("\n\n")]
    lines_branch = [l for l in head.splitlines() if "Exchange" in l and "Broadcast" not in l]
    # the only hash exchange belongs to the landing-log window, not the lines
    assert len(lines_branch) <= 1
    assert "BroadcastHashJoin LeftOuter BuildRight" in plan


def test_top_n_uses_a_group_limit(spark, sf001):
    plan = plan_text(jobs.top_states(spark, sf001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "name",
    [
        "silver_rows",
        "product_ranking",
        "product_ranking_all_states",
        "state_totals",
        "state_race_frames",
        "product_series_chart",
        "release_diff",
        "revision_impact",
        "roster_messages",
        "roster_changes",
        "craft_headcount",
        "run_year_resolution",
        "approx_distinct_codes",
    ],
)
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, node


WRITING_OR_STREAMING = {
    "ingest_year_and_trigger",
    "ingest_years_to_silver",
    "catchup_backfill",
    "refresh_gold_for_runs",
    "refresh_years",
    "product_series_silver_check",
    "landing_stream_silver",
    "run_trigger_stream",
    "roster_stream_messages",
    "state_totals_stream",
}


def _read_only_queries():
    from tradelake.__main__ import available

    return sorted(set(available()) - WRITING_OR_STREAMING)
