"""Silver and gold writes: partition replacement, empty years, failures,
catch-up, resume after a stop, and the yearly run's recompute request."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tables import collect_sorted, landing, line, write_tables
from tradelake import schemas
from tradelake.operators.ranking import ranking_from_silver
from tradelake.operators.silver import silver_rows
from tradelake.plans import gold as gold_plans
from tradelake.plans import ingest
from tradelake.plans.lake import Lake, read_partitioned
from tradelake.sources.landings import current_lines
from tradelake.sources.nomenclature import nomenclature_dim
from tradelake.sources.tables import load_tables

NCM = [
    ("30043929", "Outros"),
    ("27101921", "Óleo diesel"),
    ("27101921", "Oleo diesel"),
    ("01012100", None),
    ("3004", "Medicamentos"),
]

LANDINGS = [
    landing(11, 2019, "2025-01-06 08:30:00"),
    landing(12, 2019, "2025-01-06 10:31:12"),
    landing(21, 2020, "2025-01-06 08:35:00"),
    landing(31, 2021, "2026-01-05 06:00:04", 503),
    landing(32, 2021, "2026-01-12 06:00:09"),
    landing(41, 2022, "2026-01-12 06:40:02", 404),
]
REVISION_2020 = landing(22, 2020, "2026-01-12 06:21:40")


def _lines():
    same_2019 = [
        dict(co_ncm="30043929", vl_fob=100),
        dict(co_ncm="27101921", vl_fob=200),
        dict(co_ncm="27101921", vl_fob=200),
        dict(co_ncm=" 30043929", vl_fob=50),
        dict(co_ncm=None, vl_fob=70, sg_uf_ncm=None),
        dict(co_ncm="01012100", vl_fob=0),
        dict(co_ncm="01012100", vl_fob=None),
        dict(co_ncm="01012100", vl_fob=-3),
    ]
    rows = [line("IMP_2019.csv", lid, **v) for lid in (11, 12) for v in same_2019]
    rows += [
        line("IMP_2020.csv", 21, co_ano=2020, co_ncm="30043929", vl_fob=500),
        line("IMP_2020.csv", 21, co_ano=2020, co_ncm="27101921", vl_fob=800, sg_uf_ncm="RJ"),
        line("IMP_2020.csv", 21, co_ano=2019, co_mes=12, co_ncm="30043929", vl_fob=9),
        line("IMP_2020.csv", 22, co_ano=2020, co_ncm="30043929", vl_fob=0),
        line("IMP_2021.csv", 32, co_ano=2021, co_ncm="30043929", vl_fob=1500),
        line("IMP_2021.csv", 32, co_ano=2021, co_ncm="99999999", vl_fob=15),
    ]
    return rows


@pytest.fixture()
def before_revision(spark, workdir):
    return load_tables(
        spark,
        write_tables(spark, f"{workdir}/a", import_rows=_lines(), landed_files=LANDINGS, ncm_codes=NCM),
    )


@pytest.fixture()
def after_revision(spark, workdir):
    return load_tables(
        spark,
        write_tables(
            spark,
            f"{workdir}/b",
            import_rows=_lines(),
            landed_files=LANDINGS + [REVISION_2020],
            ncm_codes=NCM,
        ),
    )


def _expected_silver(tables, years):
    rows = silver_rows(current_lines(tables.import_rows, tables.landed_files), nomenclature_dim(tables.ncm_codes))
    return collect_sorted(rows.where(F.col("source_year").isin(years)), schemas.SILVER_COLUMNS)


def _silver(lake, spark, years=None):
    return collect_sorted(ingest.read_silver(lake, spark, years), schemas.SILVER_COLUMNS)


def test_ingest_writes_requested_years_and_is_idempotent(spark, workdir, before_revision):
    lake = Lake(f"{workdir}/lake")
    first = collect_sorted(ingest.ingest_years(before_revision, lake, [2019, 2020]), schemas.SILVER_COLUMNS)
    assert first == _expected_silver(before_revision, [2019, 2020])
    # duplicate nomenclature key multiplies, spaces and NULL codes stay unmatched
    assert sum(r[0] == 2019 and r[7] == "27101921" for r in first) == 4
    again = collect_sorted(ingest.ingest_years(before_revision, lake, [2019, 2020]), schemas.SILVER_COLUMNS)
    assert again == first
    assert {r[0] for r in _silver(lake, spark)} == {2019, 2020}


def test_other_years_are_untouched(spark, workdir, before_revision):
    lake = Lake(f"{workdir}/lake")
    ingest.ingest_years(before_revision, lake, [2019, 2020, 2021])
    untouched = _silver(lake, spark, [2020, 2021])
    ingest.ingest_years(before_revision, lake, [2019])
    assert _silver(lake, spark, [2020, 2021]) == untouched


def test_year_that_becomes_empty_is_cleared(spark, workdir, before_revision, after_revision):
    lake = Lake(f"{workdir}/lake")
    ingest.ingest_years(before_revision, lake, [2019, 2020])
    assert _silver(lake, spark, [2020])
    ingest.ingest_years(after_revision, lake, [2020])
    assert _silver(lake, spark, [2020]) == []
    assert os.path.isdir(f"{lake.silver}/source_year=2020")
    assert _silver(lake, spark, [2019]) == _expected_silver(before_revision, [2019])
    quarantined = read_partitioned(spark, lake.quarantine, ingest.QUARANTINE).where("source_year = 2020")
    assert [r.reason for r in quarantined.collect()] == ["zero"]


def test_year_without_successful_landing_fails_before_writing(spark, workdir, before_revision):
    lake = Lake(f"{workdir}/lake")
    with pytest.raises(ValueError, match="IMP_2022"):
        ingest.ingest_years(before_revision, lake, [2019, 2022])
    assert _silver(lake, spark) == []


def test_catchup_stops_at_missing_year_and_resumes(spark, workdir, before_revision):
    lake = Lake(f"{workdir}/lake")
    with pytest.raises(ValueError, match="IMP_2022"):
        ingest.catchup_backfill(before_revision, lake, first_year=2019, last_year=2022)
    assert {r[0] for r in _silver(lake, spark)} == {2019, 2020, 2021}
    resumed = ingest.catchup_backfill(before_revision, lake, first_year=2019, start_year=2020)
    assert collect_sorted(resumed, schemas.SILVER_COLUMNS) == _expected_silver(
        before_revision, [2019, 2020, 2021]
    )


def test_resume_after_stop_equals_one_load(spark, workdir, before_revision):
    lake = Lake(f"{workdir}/lake")
    ingest.ingest_years(before_revision, lake, [2019])
    # leftovers of a stopped attempt: part of 2020 and an abandoned staging folder
    partial = spark.createDataFrame(
        [(2020, 1, "SP", "249", 500, "IMPORT", "30043929", "Outros")],
        [f for f in schemas.SILVER_COLUMNS if f != "source_year"],
    )
    partial.write.mode("append").parquet(f"{lake.silver}/source_year=2020")
    partial.write.mode("overwrite").parquet(f"{lake.silver}/.spark-staging-old")
    resumed = ingest.resume_ingest(before_revision, lake, [2019, 2020, 2021])
    assert collect_sorted(resumed, schemas.SILVER_COLUMNS) == _expected_silver(
        before_revision, [2019, 2020, 2021]
    )


def test_refresh_years_rebuilds_gold_in_ranking_order(spark, workdir, before_revision, after_revision):
    lake = Lake(f"{workdir}/lake")
    gold_plans.refresh_years(before_revision, lake, [2019, 2020, 2021])
    kept = collect_sorted(gold_plans.read_gold(lake, spark, [2019, 2021]), schemas.GOLD_COLUMNS)
    gold_plans.refresh_years(after_revision, lake, [2020])
    assert gold_plans.read_gold(lake, spark, [2020]).count() == 0
    assert collect_sorted(gold_plans.read_gold(lake, spark, [2019, 2021]), schemas.GOLD_COLUMNS) == kept
    files = [f for f in os.listdir(f"{lake.gold}/source_year=2019") if f.endswith(".parquet")]
    stored = spark.read.parquet(f"{lake.gold}/source_year=2019/{files[0]}").collect()
    assert [(r.year, r.position) for r in stored] == sorted((r.year, r.position) for r in stored)
    expected = ranking_from_silver(ingest.read_silver(lake, spark, [2019]), "SP", ["source_year", "year"])
    assert collect_sorted(gold_plans.read_gold(lake, spark, [2019]), schemas.GOLD_COLUMNS) == collect_sorted(
        expected, schemas.GOLD_COLUMNS
    )


def test_refresh_years_checks_every_year_first(spark, workdir, before_revision):
    lake = Lake(f"{workdir}/lake")
    with pytest.raises(ValueError):
        gold_plans.refresh_years(before_revision, lake, [2019, 2022])
    assert _silver(lake, spark) == []


def test_gold_from_lines_equals_gold_from_silver(spark, workdir, before_revision):
    lake = Lake(f"{workdir}/lake")
    silver = ingest.ingest_years(before_revision, lake, [2019, 2020, 2021])
    direct = gold_plans.gold_from_lines(before_revision, [2019, 2020, 2021])
    via_silver = ranking_from_silver(silver, "SP", ["source_year", "year"])
    assert collect_sorted(direct, schemas.GOLD_COLUMNS) == collect_sorted(via_silver, schemas.GOLD_COLUMNS)


def test_yearly_run_emits_request_after_write(spark, workdir, before_revision):
    lake = Lake(f"{workdir}/lake")
    rows = ingest.ingest_year_and_trigger(before_revision, lake, 2021)
    assert {r.source_year for r in rows.collect()} == {2021}
    requests = spark.read.parquet(lake.requests).collect()
    assert [r.conf for r in requests] == ['{"target_year": "2021"}']
    with pytest.raises(ValueError):
        ingest.ingest_year_and_trigger(before_revision, lake, 2022)
    assert spark.read.parquet(lake.requests).count() == 1


def test_strict_load_rejects_repeated_codes(spark, workdir, before_revision):
    lake = Lake(f"{workdir}/lake")
    with pytest.raises(ValueError, match="27101921"):
        ingest.ingest_years(before_revision, lake, [2019], reject_duplicate_codes=True)
    assert _silver(lake, spark) == []
