"""Hand-worked results of the queries over time, levels and spans. All values are made up for the tests."""

from __future__ import annotations

from datetime import date

import pytest

from tables import landing, line, write_tables
from tradelake import jobs
from tradelake.plans.lake import Lake
from tradelake.plans.product_sketches import distinct_products_by_span, refresh_product_sketches
from tradelake.sources.tables import load_tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture()
def tables(spark, tmp_path):
    """Write tables in which each year's lines are (co_ano, co_mes, state, code, value, kilograms)."""

    def write(lines, **others):
        years = sorted({row[0] for row in lines})
        names = ("co_ano", "co_mes", "sg_uf_ncm", "co_ncm", "vl_fob", "kg_liquido")
        return write_tables(
            spark,
            str(tmp_path / "tables"),
            import_rows=[line(f"IMP_{row[0]}.csv", row[0], **dict(zip(names, row))) for row in lines],
            landed_files=[landing(y, y, f"{y + 1}-01-05 08:00:00") for y in years],
            **others,
        )

    return write


def test_a_code_that_returns_starts_a_new_period(spark, tables):
    days = [date(2016, 1, 5), date(2016, 1, 20), date(2017, 3, 1), date(2018, 1, 1)]
    history = [
        (days[0], "01012100", "Horses"), (days[0], "01012100", None), (days[0], "30043929", None),
        (days[1], "01012100", "Horses"), (days[1], "01012100", "Asses"), (days[1], "30043929", None), (days[1], "3004", "Drugs"),
        (days[2], "30043929", "Other"),
        (days[3], "01012100", "Horses"), (days[3], "30043929", "Other"), (days[3], "3004392", "Short"),
    ]
    folder = tables([(2016, 1, "SP", "01012100", 1, 1)], nomenclature_history=history)
    assert rows(jobs.nomenclature_validity(spark, folder)) == [
        ("01012100", "Horses", days[0], days[2], 2),
        ("01012100", "Horses", days[3], None, 1),
        ("30043929", "Other", days[2], None, 2),
        ("30043929", None, days[0], days[2], 2),
    ]


def test_lines_take_the_description_of_their_month(spark, tables):
    history = [
        (date(2016, 2, 3), "01012100", "Old"), (date(2016, 2, 20), "01012100", "New"), (date(2016, 2, 20), "01012100", "Again"),
        (date(2016, 5, 1), "30043929", "Other"),
    ]
    lines = [(2016, m, "SP", "01012100", m, 1) for m in (1, 2, 4, 5)] + [(2017, 1, "SP", "30043929", 9, 1), (2017, 1, "SP", None, 8, 1)]
    found = jobs.silver_with_dated_nomenclature(spark, tables(lines, nomenclature_history=history))
    late, later = date(2016, 2, 20), date(2016, 5, 1)
    assert rows(found.select("value_usd", "ncm_description", "snapshot_date")) == [
        (1, None, None), (2, "Again", late), (2, "New", late), (4, "Again", late), (4, "New", late),
        (5, None, later), (8, None, later), (9, "Other", later),
    ]


def test_trailing_years_count_months_without_imports(spark, tables):
    million = 1_000_000
    lines = [
        (2019, 3, "RJ", "11111111", 5, 1),
        (2019, 4, "SP", "11111111", 3 * million, 1), (2019, 4, "SP", "11111111", million, 1),
        (2020, 2, "SP", None, 4 * million, 1), (2020, 2, "SP", "22222222", 4 * million, 1),
        (2020, 5, "RJ", "11111111", 5, 1), (2020, 13, "SP", "11111111", million, 1),
    ]
    ranked = jobs.trailing_year_ranking(spark, tables(lines))
    assert rows(ranked) == [
        (2020, 2, "11111111", 4.0, 1), (2020, 2, "22222222", 4.0, 2), (2020, 2, None, 4.0, 3),
        (2020, 3, "11111111", 4.0, 1), (2020, 3, "22222222", 4.0, 2), (2020, 3, None, 4.0, 3),
        (2020, 4, "22222222", 4.0, 1), (2020, 4, None, 4.0, 2),
        (2020, 5, "22222222", 4.0, 1), (2020, 5, None, 4.0, 2),
    ]
    plan = ranked._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    lines_read = [part for part in plan.split("FileScan")[1:] if "co_ncm" in part.split("\n")[0]]
    assert len(lines_read) == 1 and "ReusedExchange" in plan


def test_levels_add_up_and_take_headings(spark, tables):
    codes = [("30", "Pharma"), ("3004", "Drugs"), ("3004", "Medicines"), ("30043929", "Other"), ("30043929", "Others"), ("30049099", None)]
    lines = [(2020, 1, "SP", "30043929", 1_000_000, 1), (2020, 2, "RJ", "30049099", 2_000_000, 1), (2020, 2, "RJ", " 3004909", 4_000_000, 1)]
    assert rows(jobs.nomenclature_level_totals(spark, tables(lines, ncm_codes=codes))) == [
        (2020, 2, "30", "Pharma", 4.0, 50.0), (2020, 2, None, None, 4.0, 50.0),
        (2020, 4, "3004", "Medicines", 4.0, 50.0), (2020, 4, None, None, 4.0, 50.0),
        (2020, 6, "300439", None, 2.0, 25.0), (2020, 6, "300490", None, 2.0, 25.0), (2020, 6, None, None, 4.0, 50.0),
        (2020, 8, "30043929", "Others", 2.0, 25.0), (2020, 8, "30049099", None, 2.0, 25.0), (2020, 8, None, None, 4.0, 50.0),
    ]


def test_surges_compare_with_every_earlier_year(spark, tables):
    def year(y, **shares):
        return [(y, 1, "SP", f"{code[1:]}1111111", share * 10_000, 1) for code, share in shares.items()]

    lines = year(2018, p1=60, p2=40) + year(2019, p1=95, p2=5) + year(2020, p1=40, p2=50, p3=10) + [(2020, 1, None, "11111111", 7, 1)]
    found = jobs.import_surges(spark, tables(lines)).drop("total_usd")
    assert rows(found) == [(2020, "SP", "31111111", 3, 10.0, 0.0)]
    lowered = jobs.trends.import_surges(jobs.product_ranking_all_states(spark, tables(lines)), factor=1.25)
    assert [(r.ncm_code, r.earlier_max_pct) for r in lowered.where("year = 2020").orderBy("ncm_code").collect()] == [
        ("21111111", 40.0), ("31111111", 0.0)
    ]


def test_growth_splits_into_volume_and_price(spark, tables):
    m = 1_000_000
    lines = [
        (2024, 1, "SP", "11111111", 6 * m, 3 * m), (2025, 1, "SP", "11111111", 6 * m, m), (2025, 2, "SP", "11111111", 6 * m, 3 * m),
        (2024, 1, "SP", "22222222", 2 * m, m), (2025, 1, "SP", None, m, m), (2025, 1, "SP", None, m, 0), (2025, 1, "RJ", None, m, m),
    ]
    assert rows(jobs.product_growth_drivers(spark, tables(lines))) == [
        ("11111111", 6.0, 12.0, 6.0, 2.0, 4.0, 75.0),
        ("22222222", 2.0, 0.0, -2.0, None, None, -25.0),
        (None, 0.0, 1.0, 1.0, None, None, 12.5),
    ]


def test_spans_merge_and_only_new_landings_are_rebuilt(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    landed = [landing(1, 2019, "2020-01-05 08:00:00"), landing(2, 2020, "2021-01-05 08:00:00")]
    lines = [line("IMP_2019.csv", 1, co_ncm=c) for c in "ab"] + [line("IMP_2020.csv", 2, co_ncm=c) for c in "bcd"]
    lines += [line("IMP_2020.csv", 2, co_ncm=None, sg_uf_ncm=None), line("IMP_2020.csv", 2, co_ncm="e", vl_fob=0)]

    def write(n, lines, landed):
        return load_tables(spark, write_tables(spark, str(tmp_path / f"tables{n}"), import_rows=lines, landed_files=landed))

    first = write(1, lines, landed)
    assert rows(distinct_products_by_span(first, lake)) == [
        (2019, 2019, "SP", 2.0), (2019, 2020, "SP", 4.0), (2019, 2020, None, 0.0), (2020, 2020, "SP", 3.0), (2020, 2020, None, 0.0)
    ]
    assert refresh_product_sketches(first, lake) == []
    again = write(2, lines + [line("IMP_2020.csv", 3, co_ncm="b")], [*landed, landing(3, 2020, "2021-02-05 08:00:00")])
    assert refresh_product_sketches(again, lake) == [2020]
    assert rows(distinct_products_by_span(again, lake)) == [(2019, 2019, "SP", 2.0), (2019, 2020, "SP", 2.0), (2020, 2020, "SP", 1.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_span_estimates_stay_near_the_exact_count(spark, data_root, folder):
    path = str(data_root / folder)
    products = {}
    for year, state, code in jobs.silver_rows(spark, path).select("source_year", "state", "ncm_code").distinct().collect():
        products.setdefault((state, year), set()).add(code)
    for first, last, state, estimate in jobs.distinct_products_by_span(spark, path).collect():
        exact = len(set().union(*(products.get((state, year), ()) for year in range(first, last + 1))) - {None})
        assert abs(estimate - exact) <= 0.05 * exact
