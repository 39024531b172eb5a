"""The command-line runner lists queries and runs one into Parquet."""

from __future__ import annotations

import pytest

from tradelake import jobs
from tradelake.__main__ import available, main


def test_every_query_function_is_listed():
    names = available()
    assert "product_ranking" in names and "state_race_frames" in names
    assert all(doc for doc in names.values())
    assert set(names) <= {n for n in dir(jobs) if not n.startswith("_")}


def test_runs_a_query_into_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "top_states")
    main(["top_states", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == jobs.top_states(spark, sf0001).count()


def test_options_reach_the_queries_that_take_them(spark, sf0001, tmp_path):
    out = str(tmp_path / "series")
    main(["product_series", sf0001, "--state", "RJ", "--code", "27101921", "--out", out])
    assert sorted(spark.read.parquet(out).collect()) == sorted(jobs.product_series(spark, sf0001, "27101921", "RJ").collect())
    with pytest.raises(SystemExit):
        main(["top_states", sf0001, "--state", "RJ"])
