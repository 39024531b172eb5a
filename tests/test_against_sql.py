"""Every query that has reference SQL, compared with DuckDB over the same
tables: at sf0.01 and on the small tables with nulls and repeated keys,
including the queries that write a lake or run a stream first."""

from __future__ import annotations

import pytest

from sql_compare import diff
from tradelake import jobs
from tradelake.sql import result_sql_by_query

SQL = result_sql_by_query()
NAMES = sorted(n for n in SQL if hasattr(jobs, n))


def _check(spark, folder, name):
    extra, missing = diff(getattr(jobs, name)(spark, folder), folder, SQL[name])
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_sf001(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_odd_tables(spark, data_root, name):
    _check(spark, str(data_root / "odd"), name)
