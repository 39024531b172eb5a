"""Yearly CSV files: writing, landing and loading them. All values are made up for the tests."""

from __future__ import annotations

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from tables import line
from tradelake import schemas
from tradelake.plans import landing
from tradelake.plans.ingest import read_silver
from tradelake.plans.lake import Lake
from tradelake.plans.landing import land_files, landing_log, load_files
from tradelake.sources.csv_files import (
    has_line_breaks,
    more_tasks_by_splitting,
    read_landed_csv,
    write_landed_csv,
    write_landed_csv_each,
)

TEXTS = [None, "", " ", " x ", "a;b", 'q"q', '"', "\\", "a\\", "é", "a\nb", "a\r\nb", "\t", "NULL", "￾", "ł", "😀"]
HEADER = "CO_NCM;EXTRA;VL_FOB;CO_ANO;CO_MES;CO_PAIS;SG_UF_NCM\n"
CODES = "codigo_ncm string, descricao_ncm string"


def write_file(folder, name, *lines, header=HEADER):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(header + "".join(f"{text}\n" for text in lines), encoding="iso-8859-1")
    return str(folder / name)


def test_all_latin1_text_survives_a_file(spark, tmp_path):
    rows = [line("IMP_2020.csv", 1, co_mes=n, co_ncm=text, co_urf=text) for n, text in enumerate(TEXTS)]
    path = str(tmp_path / "IMP_2020.csv")
    write_landed_csv(spark.createDataFrame(rows, schemas.IMPORT_ROWS).repartition(3), path)
    back = {r.co_mes: (r.co_ncm, r.co_urf, r.vl_fob, r.vl_frete) for r in read_landed_csv(spark, [path]).collect()}
    kept = [t if t is None else t.encode("iso-8859-1", "replace").decode("iso-8859-1") for t in TEXTS]
    assert back == {n: (text, text, 1000, None) for n, text in enumerate(kept)}


def test_one_faulty_file_does_not_stop_the_others(spark, tmp_path):
    good = "01012100;x;5;2020;1;249;SP"
    paths = [
        write_file(tmp_path / "a", "IMP_2020.csv", good, good, "01012100;x;;2020;1;249;"),
        write_file(tmp_path / "b", "IMP_2020.csv", good, "01012100;x;n/a;2020;1;249;SP"),
        write_file(tmp_path / "c", "IMP_2020.csv", good, header=HEADER.replace("CO_PAIS", "PAIS")),
        str(tmp_path / "IMP_2021.csv"),
        write_file(tmp_path / "a", "IMP_2022.csv", good),
        write_file(tmp_path / "a", "IMP_2023.csv"),
    ]
    bronze = str(tmp_path / "bronze")
    ids = land_files(spark, paths[:4], bronze) + land_files(spark, paths[4:], bronze)
    assert [i is None for i in ids] == [False, True, True, True, False, False]
    assert [tuple(r) for r in landing_log(spark, bronze).orderBy("attempt").collect()] == [
        (1, "IMP_2020.csv", True, None, 3),
        (2, "IMP_2020.csv", False, "bad_value", 0),
        (3, "IMP_2020.csv", False, "missing_column", 0),
        (4, "IMP_2021.csv", False, "not_found", 0),
        (5, "IMP_2022.csv", True, None, 1),
        (6, "IMP_2023.csv", True, None, 0),
    ]
    stored = spark.read.parquet(f"{bronze}/import_rows.parquet")
    assert {r[0] for r in stored.select("landing_id").distinct().collect()} == {ids[0], ids[4]}


def test_loads_replace_only_years_that_landed(spark, tmp_path):
    codes = spark.createDataFrame([("01012100", "Cavalos"), ("0101", "Animais")], CODES)
    lake = Lake(str(tmp_path / "lake"))

    def load(*paths):
        return sorted((r.source_year, r.value_usd, r.ncm_description) for r in load_files(spark, list(paths), codes, lake).collect())

    first = write_file(tmp_path / "a", "IMP_2020.csv", "01012100;x;5;2020;1;249;SP", "1012100;x;6;2020;1;249;SP")
    assert load(first) == [(2020, 5, "Cavalos"), (2020, 6, None)]
    assert load(write_file(tmp_path / "a", "IMP_2021.csv", "01012100;x;7;2021;1;249;SP")) == [(2021, 7, "Cavalos")]
    faulty = write_file(tmp_path / "b", "IMP_2020.csv", "01012100;x;five;2020;1;249;SP")
    assert load(faulty) == [(2020, 5, "Cavalos"), (2020, 6, None)]
    assert load(write_file(tmp_path / "b", "IMP_2021.csv", "01012100;x;8;2021;1;249;SP")) == [(2021, 8, "Cavalos")]
    assert sorted(r.value_usd for r in read_silver(lake, spark).collect()) == [5, 6, 8]


@pytest.mark.parametrize("text", ["1.5", " ", "99999999999999999999", "1e3"])
def test_text_in_place_of_a_number_is_refused(spark, tmp_path, text):
    path = write_file(tmp_path / "a", "IMP_2020.csv", f"01012100;x;{text};2020;1;249;SP")
    assert land_files(spark, [path], str(tmp_path / "bronze")) == [None]


def test_large_files_are_read_by_several_tasks(spark, tmp_path):
    good = "01012100;x;5;2020;1;249;SP"
    path = write_file(tmp_path / "a", "IMP_2020.csv", *[good] * 40_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300k")
    try:
        (landing,) = land_files(spark, [path], str(tmp_path / "bronze"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    stored = spark.read.parquet(f"{tmp_path}/bronze/import_rows.parquet")
    assert stored.count() == 40_000
    assert len(stored.inputFiles()) > 1


@pytest.mark.parametrize(
    "text, breaks",
    [("a;b", False), ('"a;""b""";c\r', False), ('"a', True), ('a"b;"x', True), ('b";c', True), ("a\rb", True), ("é;;", False)],
)
def test_lines_that_end_inside_a_field_are_found(spark, tmp_path, text, breaks):
    (tmp_path / "f.csv").write_bytes(f"h;i\n{text}\n".encode("iso-8859-1"))
    assert has_line_breaks(spark, [str(tmp_path / "f.csv")]) is breaks


def test_files_written_together_keep_their_names(spark, tmp_path):
    rows = [line(f"IMP_{year}.csv", 1, co_mes=month) for year in (2020, 2021) for month in (1, 2)]
    names = ["IMP_2021.csv", "IMP_2022.csv", "IMP_2020.csv"]
    paths = write_landed_csv_each(spark.createDataFrame(rows, schemas.IMPORT_ROWS), str(tmp_path / "files"), names)
    bronze = str(tmp_path / "bronze")
    land_files(spark, paths, bronze)
    log = landing_log(spark, bronze).orderBy("attempt").select("file_name", "landed", "lines").collect()
    assert [tuple(r) for r in log] == [("IMP_2021.csv", True, 2), ("IMP_2022.csv", True, 0), ("IMP_2020.csv", True, 2)]


def test_lines_of_several_files_are_written_at_the_same_time(spark, tmp_path, monkeypatch):
    good = "01012100;x;5;2020;1;249;SP"
    paths = [write_file(tmp_path / folder, "IMP_2020.csv", *[good] * n) for n, folder in enumerate("ab", 1)]
    both, write_lines = Barrier(2, timeout=120), landing._write_lines

    def write_together(*args):
        both.wait()
        return write_lines(*args)

    monkeypatch.setattr(landing, "_write_lines", write_together)
    bronze = str(tmp_path / "bronze")
    ids = land_files(spark, paths, bronze)
    log = spark.read.parquet(f"{bronze}/landed_files.parquet").orderBy("landed_at").select("landing_id", "attempt", "lines")
    assert [tuple(r) for r in log.collect()] == [(ids[0], 1, 1), (ids[1], 2, 2)]


def test_only_large_files_are_searched_for_line_breaks(spark, tmp_path):
    rows = spark.createDataFrame([line("IMP_2020.csv", 1)], schemas.IMPORT_ROWS)
    write_landed_csv(rows.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(80_000)))).repartition(16), str(tmp_path / "parts"))
    write_landed_csv(rows.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(80_000)))).coalesce(1), str(tmp_path / "one"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "600k")
    try:
        assert not more_tasks_by_splitting(spark, [str(tmp_path / "parts")])
        assert more_tasks_by_splitting(spark, [str(tmp_path / "one")])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
