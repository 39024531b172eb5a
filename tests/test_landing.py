"""Landing CSV files into bronze, then loading silver from that bronze."""

from __future__ import annotations

import contextlib
import io
from datetime import datetime

import pytest
from pyspark.sql.utils import AnalysisException

from test_golden import IMP_2024, IMP_2025, NOMENCLATURE
from tradelake import jobs
from tradelake.jobs import product_ranking
from tradelake.plans import gold, ingest
from tradelake.plans.lake import Lake
from tradelake.plans.landing import land_file, land_files
from tradelake.sources.landings import current_lines
from tradelake.sources.tables import load_tables, table_path


@pytest.fixture()
def bronze(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name, text in [("IMP_2024.csv", IMP_2024), ("IMP_2025.csv", IMP_2025)]:
        (landing / name).write_bytes(text.encode("iso-8859-1"))
    root = str(tmp_path / "bronze")
    spark.createDataFrame(
        [(r["codigo_ncm"], r["descricao_ncm"]) for r in NOMENCLATURE], "codigo_ncm string, descricao_ncm string"
    ).write.parquet(table_path(root, "ncm_codes"))
    land_files(
        spark,
        [str(landing / "IMP_2024.csv"), str(landing / "IMP_2025.csv")],
        root,
        datetime(2026, 1, 12, 6, 0),
    )
    return landing, root


def test_landed_files_load_into_silver(spark, tmp_path, bronze):
    _, root = bronze
    tables = load_tables(spark, root)
    rows = ingest.ingest_years(tables, Lake(str(tmp_path / "lake")), [2024, 2025]).collect()
    assert len(rows) == 9
    ranking = [(r.year, r.ncm_code, r.position) for r in product_ranking(spark, root).orderBy("year", "position").collect()]
    assert ranking[:3] == [(2024, "30043929", 1), (2024, "01012100", 2), (2024, "99999999", 3)]


def test_relanding_replaces_current_content(spark, tmp_path, bronze):
    landing, root = bronze
    revised = IMP_2025.replace("800000000", "900000000")
    (landing / "IMP_2025.csv").write_bytes(revised.encode("iso-8859-1"))
    land_file(spark, str(landing / "IMP_2025.csv"), root, datetime(2026, 2, 9, 6, 0))
    tables = load_tables(spark, root)
    values = {r.vl_fob for r in current_lines(tables.import_rows, tables.landed_files).collect()}
    assert 900000000 in values and 800000000 not in values


def test_unreadable_file_is_logged_as_failed(spark, tmp_path, bronze):
    _, root = bronze
    with pytest.raises(AnalysisException):
        land_file(spark, str(tmp_path / "landing" / "IMP_2026.csv"), root)
    log = load_tables(spark, root).landed_files.where("file_name = 'IMP_2026.csv'").collect()
    assert [r.http_status for r in log] == [404]


def test_current_lines_prune_landing_partitions(spark, bronze):
    _, root = bronze
    tables = load_tables(spark, root)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        current_lines(tables.import_rows, tables.landed_files, True).explain("formatted")
    assert "dynamicpruningexpression" in buf.getvalue()


@pytest.mark.parametrize("damage", [("VL_FOB", "VALUE"), ("800000000", "8x")])
def test_malformed_file_is_logged_as_failed(spark, bronze, damage):
    landing, root = bronze
    # a column name or a value damaged for the test
    (landing / "IMP_2025.csv").write_bytes(IMP_2025.replace(*damage).encode("iso-8859-1"))
    before = load_tables(spark, root)
    lines = current_lines(before.import_rows, before.landed_files).count()
    with pytest.raises(Exception):
        land_file(spark, str(landing / "IMP_2025.csv"), root, datetime(2026, 2, 9, 6, 0))
    after = load_tables(spark, root)
    log = after.landed_files.where("file_name = 'IMP_2025.csv'").orderBy("landed_at").collect()
    assert [r.http_status for r in log] == [200, 422]
    assert current_lines(after.import_rows, after.landed_files).count() == lines


def test_years_loaded_into_one_lake_stay(spark, tmp_path, bronze):
    _, root = bronze
    lake = str(tmp_path / "lake")
    for year in (2024, 2025):
        jobs.refresh_years(spark, root, years=[year], lake=lake)
    both = jobs.refresh_years(spark, root, lake=str(tmp_path / "other"))
    assert sorted(gold.read_gold(Lake(lake), spark).collect()) == sorted(both.collect())
    assert {r[0] for r in ingest.read_silver(Lake(lake), spark).select("source_year").distinct().collect()} == {2024, 2025}


def test_years_without_rows_are_emptied_only_if_they_held_some(spark, tmp_path, bronze):
    _, root = bronze
    tables, lake = load_tables(spark, root), Lake(str(tmp_path / "lake"))
    gold.write_gold(gold.gold_from_lines(tables, [2024, 2025]), lake, [2024, 2025])
    gold.write_gold(gold.gold_from_lines(tables, [2025]), lake, [2024, 2025, 3000])
    assert {r.source_year for r in gold.read_gold(lake, spark).collect()} == {2025}
    assert not (tmp_path / "lake" / "gold" / "source_year=3000").exists()
