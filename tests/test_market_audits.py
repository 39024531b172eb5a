"""Hand-worked results of updates, searches, price audits, profiles and correlations. All values are made up for the tests."""

from __future__ import annotations

import glob
import os
from datetime import date

import pytest

from tables import landing, line, write_tables
from tradelake import jobs
from tradelake.plans.gold import read_gold, refresh_years
from tradelake.plans.ingest import read_silver


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def lines_of_2020(*values):
    """Lines of one landing, each given as a dict of columns."""
    return {
        "import_rows": [line("IMP_2020.csv", 1, co_ano=2020, **v) for v in values],
        "landed_files": [landing(1, 2020, "2021-01-05 08:00:00")],
    }


def test_products_described_as_others_are_found_by_their_heading(spark, tmp_path):
    codes = [("3004", "Médicaments"), ("3004", "MEDICAMENTOS (soros)"), ("300490", None), ("30049099", "Outros"),
             ("30049099", "Outras"), ("30050000", "Médicamentos, soros"), ("30060000", "Medicamentosos soros"), ("3004909", "short")]
    folder = write_tables(
        spark, str(tmp_path), ncm_codes=codes,
        **lines_of_2020(dict(co_ncm="30050000", vl_fob=3_000_000), dict(co_ncm="30050000", vl_fob=0), dict(co_ncm="30060000")),
    )
    find = lambda text: [tuple(r) for r in jobs.product_search(spark, folder, text).orderBy("position").collect()]
    both = [(1, "30050000", "Médicamentos, soros", 3.0, 2020), (2, "30049099", "Médicaments > Outros", 0.0, None)]
    assert find("MÉDICAMENTOS soros") == both[:1]
    assert find("médicaments") == [(1, *both[1][1:])]
    assert find("") == find(" ,; ") == []


@pytest.mark.parametrize("prices, listed, median", [
    ([1, 2, 4, 100], [], 3), ([1, 1, 1, 50], [50], 1), ([2, 2, 3, 125, 125], [], 3), ([2, 2, 2, 3, 125, 125], [125, 125], 2.5), ([100, 100, 2], [2], 100),
])
def test_lines_far_from_the_median_price(spark, tmp_path, prices, listed, median):
    lines = [dict(vl_fob=p * 10, kg_liquido=10) for p in prices]
    others = [dict(vl_fob=900, kg_liquido=0), dict(vl_fob=900, kg_liquido=None), dict(vl_fob=None), dict(co_ncm=None), dict(co_ncm="x", vl_fob=10**9)]
    folder = write_tables(spark, str(tmp_path), **lines_of_2020(*lines, *others))
    found = jobs.price_outlier_lines(spark, folder).collect()
    assert sorted(r.price for r in found) == listed and all(r.median_price == median for r in found)


def test_every_landing_is_profiled(spark, tmp_path):
    landed = [landing(1, 2020, "2021-01-05 08:00:00"), landing(2, 2020, "2021-02-05 08:00:00"), landing(3, 2021, "2022-01-05 08:00:00", 404)]
    lines = [line("IMP_2020.csv", 1, vl_fob=v, co_ncm=c) for v, c in [(9, " b"), (10, "B"), (10, "b"), (None, None)]]
    folder = write_tables(spark, str(tmp_path), import_rows=lines, landed_files=landed)
    found = {(r.landing_id, r.column_name): tuple(r)[3:] for r in jobs.landing_profile(spark, folder).collect()}
    assert len(found) == 26
    assert found[1, "vl_fob"] == (4, 1, 2.0, "9", "10") and found[1, "co_ncm"] == (4, 1, 3.0, " b", "b")
    assert found[1, "vl_frete"] == (4, 4, 0.0, None, None) and found[2, "vl_fob"] == (0, 0, 0.0, None, None)


def test_products_that_rise_and_fall_together(spark, tmp_path):
    series = {"30043929": {1: 10, 2: 20, 4: 30}, "same": {1: 100, 2: 200, 4: 300}, "even": dict.fromkeys(range(1, 5), 7), "against": {3: 5}}
    lines = [dict(co_ncm=code, co_mes=m, vl_fob=v) for code, months in series.items() for m, v in months.items()]
    folder = write_tables(spark, str(tmp_path), **lines_of_2020(*lines, dict(co_ncm=None, co_mes=1), dict(co_ncm="x", co_mes=13)))
    found = {r.ncm_code: (r.months, r.correlation) for r in jobs.products_moving_together(spark, folder).collect()}
    assert found.keys() == {"same", "even", "against"}
    assert found["same"] == (3, pytest.approx(1)) and found["even"] == (4, None)
    # given product: 10, 20, 0, 30 about a mean of 15; the other: 0, 0, 5, 0
    assert found["against"] == (1, pytest.approx(-15 / (500 * 0.75) ** 0.5))
    none = jobs.products_moving_together(spark, folder, code="absent").collect()
    assert len(none) == 4 and all(r.correlation is None for r in none)
