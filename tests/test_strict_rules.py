"""Rules that only whole values satisfy, and checks that notice damage. All values are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tables import landing, line, write_tables
from tradelake import jobs
from tradelake.plans import gold, ingest
from tradelake.plans.lake import Lake
from tradelake.sources.tables import load_tables

DOCUMENTS = {
    '{"target_year": 2020}': True,
    ' {"target_year": 2020}\n': True,
    '{"target_year": 2020} junk': False,
    '{"target_year": 2020}] junk': False,
    '{"target_year": 2020}{"target_year": 2021}': False,
    '{"target_year": 2020}, 1': False,
    '{"target_year": 2020}, "w": {}': False,
    '{"target_year": 2020, "target_year": 2021}': False,
    "": False,
}


@pytest.fixture()
def refreshed(spark, workdir):
    codes = [(f"{i:08d}", text) for i in range(12) for text in ("a", "b")] + [("30043929", "Outros")]
    folder = write_tables(
        spark, f"{workdir}/tables", ncm_codes=codes,
        import_rows=[line("IMP_2019.csv", 1, vl_fob=3_000_000), line("IMP_2019.csv", 1, vl_fob=0), line("IMP_2020.csv", 2, co_ano=2020)],
        landed_files=[landing(1, 2019, "2025-01-06 08:00:00"), landing(2, 2020, "2025-01-06 08:00:00")],
    )
    lake = Lake(f"{workdir}/lake")
    gold.refresh_years(load_tables(spark, folder), lake)
    return folder, lake


def test_series_check_notices_damaged_gold(spark, refreshed):
    _, lake = refreshed
    matches = lambda: {r.year: r.matches for r in gold.check_series(spark, lake, "30043929", "SP").collect()}
    assert matches() == {2019: True, 2020: True}
    damaged = gold.read_gold(lake, spark, [2019]).withColumn("total_usd", F.col("total_usd") + 1)
    rows = spark.createDataFrame(damaged.collect(), damaged.schema)
    gold.write_gold(rows, lake, [2019])
    assert matches() == {2019: False, 2020: True}


def test_every_repeated_code_is_reported_and_rejected_lines_are_stored(spark, refreshed):
    folder, lake = refreshed
    assert spark.read.parquet(lake.repeated_codes).count() == 12
    stored = ingest.quarantine_rejected(load_tables(spark, folder), lake)
    assert [r.vl_fob for r in stored.collect()] == [0]
    assert spark.read.parquet(lake.quarantine).count() == 1


def test_monthly_series_counts_lines_in_their_own_month(spark, workdir):
    lines = [
        line("IMP_2019.csv", 1, co_mes=2, vl_fob=3_000_000), line("IMP_2019.csv", 1, co_mes=2, vl_fob=3_000_000),
        line("IMP_2020.csv", 2, co_ano=2019, co_mes=12, vl_fob=500_000), line("IMP_2020.csv", 2, co_ano=2020, co_mes=1, vl_fob=0),
        line("IMP_2020.csv", 2, co_ano=2020, co_mes=3, sg_uf_ncm="RJ"),
    ]
    folder = write_tables(
        spark, f"{workdir}/tables", import_rows=lines, ncm_codes=[("30043929", "Outros")],
        landed_files=[landing(1, 2019, "2025-01-06 08:00:00"), landing(2, 2020, "2025-01-06 08:00:00")],
    )
    rows = jobs.product_monthly_series(spark, folder).orderBy("year", "month").collect()
    assert [tuple(r) for r in rows] == [(2019, 2, 6.0), (2019, 12, 0.5)]
