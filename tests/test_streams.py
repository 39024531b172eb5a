"""Streaming jobs over sources that arrive one file per micro-batch, with a
stop and a restart from the checkpoint part-way through."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq


from tables import collect_sorted, landing, line, write_tables
from tradelake import schemas
from tradelake.operators.silver import silver_rows, weighted_lines
from tradelake.plans import gold as gold_plans
from tradelake.plans.lake import Lake
from tradelake.sources.landings import current_lines
from tradelake.sources.nomenclature import nomenclature_dim
from tradelake.sources.tables import load_tables
from tradelake.streaming import landing_stream, run_stream

NCM = [("30043929", "Outros"), ("27101921", "Óleo diesel"), ("27101921", "Oleo diesel")]

# Arrival order of the landing log; 2019's older landing arrives last.
ARRIVALS = [
    landing(12, 2019, "2025-01-06 10:31:12"),
    landing(21, 2020, "2025-01-06 08:35:00"),
    landing(31, 2021, "2026-01-05 06:00:04", 503),
    landing(22, 2020, "2026-01-12 06:21:40"),
    landing(32, 2021, "2026-01-12 06:00:09"),
    landing(11, 2019, "2025-01-06 08:30:00"),
]

LINES = [
    line("IMP_2019.csv", 11, co_ncm="30043929", vl_fob=1),
    line("IMP_2019.csv", 12, co_ncm="30043929", vl_fob=100),
    line("IMP_2019.csv", 12, co_ncm="27101921", vl_fob=200, sg_uf_ncm=None),
    line("IMP_2020.csv", 21, co_ano=2020, co_ncm="30043929", vl_fob=500),
    line("IMP_2020.csv", 21, co_ano=2020, co_ncm="27101921", vl_fob=800, sg_uf_ncm="RJ"),
    line("IMP_2020.csv", 22, co_ano=2020, co_ncm="30043929", vl_fob=600),
    line("IMP_2020.csv", 22, co_ano=2019, co_mes=12, co_ncm="27101921", vl_fob=7),
    line("IMP_2021.csv", 32, co_ano=2021, co_ncm="99999999", vl_fob=15),
]


_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def _drop(spark, folder, name, rows, schema):
    """Land one Parquet file holding ``rows`` in the stream's source folder."""
    os.makedirs(folder, exist_ok=True)
    arrow_schema = pa.schema(
        [pa.field(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in schema.fields]
    )
    columns = list(zip(*rows)) if rows else [[] for _ in schema.fields]
    table = pa.table(
        {f.name: pa.array(list(col), type=arrow_schema.field(f.name).type) for f, col in zip(schema.fields, columns)},
        schema=arrow_schema,
    )
    pq.write_table(table, f"{folder}/{name}.parquet")
    time.sleep(0.05)


def _tables(spark, workdir):
    return load_tables(
        spark,
        write_tables(spark, f"{workdir}/tables", import_rows=LINES, landed_files=ARRIVALS, ncm_codes=NCM),
    )


def _feed(spark, folder, rows, schema, start, stop):
    for i in range(start, stop):
        _drop(spark, folder, f"part-{i:03d}", [rows[i]], schema)


def test_landing_stream_matches_batch_load_after_restart(spark, workdir):
    tables = _tables(spark, workdir)
    source = f"{workdir}/landing_log"
    lake = Lake(f"{workdir}/lake")
    _feed(spark, source, ARRIVALS, schemas.LANDED_FILES, 0, 3)
    landing_stream.landing_stream_silver(tables, lake, source, files_per_batch=1)
    _feed(spark, source, ARRIVALS, schemas.LANDED_FILES, 3, len(ARRIVALS))
    result = landing_stream.landing_stream_silver(tables, lake, source, files_per_batch=1)
    expected = silver_rows(
        current_lines(tables.import_rows, tables.landed_files), nomenclature_dim(tables.ncm_codes)
    )
    assert collect_sorted(result, schemas.SILVER_COLUMNS) == collect_sorted(expected, schemas.SILVER_COLUMNS)
    # the late, older 2019 landing (vl_fob 1) was ignored
    assert 1 not in {r.value_usd for r in result.collect()}


def test_run_trigger_stream_serves_and_rejects(spark, workdir):
    requests = [
        (1, "manual__a", "manual", _ts("2026-01-01"), _ts("2019-12-31"), '{"target_year": "2020"}', "success"),
        (2, "scheduled__b", "scheduled", _ts("2026-01-02"), _ts("2019-12-31"), None, "success"),
        (3, "manual__c", "manual", _ts("2026-01-03"), _ts("2019-12-31"), '{"target_year": "20x0"}', "failed"),
        (4, "manual__d", "manual", _ts("2026-01-04"), _ts("2019-12-31"), '{"target_year": 2020}', "queued"),
    ]
    folder = write_tables(
        spark, f"{workdir}/tables", import_rows=LINES, landed_files=ARRIVALS, ncm_codes=NCM,
        run_requests=requests,
    )
    tables = load_tables(spark, folder)
    source = f"{workdir}/requests"
    lake = Lake(f"{workdir}/lake")
    _feed(spark, source, requests, schemas.RUN_REQUESTS, 0, 2)
    run_stream.run_trigger_stream(tables, lake, "SP", source, files_per_batch=1)
    _feed(spark, source, requests, schemas.RUN_REQUESTS, 2, 4)
    served = run_stream.run_trigger_stream(tables, lake, "SP", source, files_per_batch=1)
    batch = gold_plans.refresh_gold_for_runs(tables, Lake(f"{workdir}/batch"), "SP")
    assert collect_sorted(served, schemas.GOLD_COLUMNS) == collect_sorted(batch, schemas.GOLD_COLUMNS)
    rejected = spark.read.parquet(lake.rejected_requests).collect()
    assert [(r.dag_run_id, r.source) for r in rejected] == [(3, "invalid")]


def _ts(text):
    from datetime import datetime

    return datetime.fromisoformat(text if " " in text else text + " 00:00:00")


def test_landing_stream_result_does_not_depend_on_arrival_order(spark, workdir):
    tables = _tables(spark, workdir)
    expected = collect_sorted(
        silver_rows(current_lines(tables.import_rows, tables.landed_files), nomenclature_dim(tables.ncm_codes)),
        schemas.SILVER_COLUMNS,
    )
    orders = {"reversed": list(reversed(ARRIVALS)), "one_batch": ARRIVALS}
    for label, arrivals in orders.items():
        source = f"{workdir}/log_{label}"
        lake = Lake(f"{workdir}/lake_{label}")
        if label == "one_batch":
            _drop(spark, source, "all", arrivals, schemas.LANDED_FILES)
        else:
            _feed(spark, source, arrivals, schemas.LANDED_FILES, 0, len(arrivals))
        result = landing_stream.landing_stream_silver(tables, lake, source, files_per_batch=1)
        assert collect_sorted(result, schemas.SILVER_COLUMNS) == expected, label


def _land(spark, tables, rows):
    spark.createDataFrame(rows, schemas.IMPORT_ROWS).write.mode("append").parquet(f"{tables.folder}/import_rows.parquet")


def test_streams_see_lines_that_land_after_their_first_run(spark, workdir):
    """The same table object serves both runs; a revision and a new year land in between."""
    folder = write_tables(
        spark, f"{workdir}/tables", import_rows=LINES[1:3], landed_files=[ARRIVALS[0]], ncm_codes=NCM
    )
    tables, source = load_tables(spark, folder), f"{workdir}/log"
    log = [ARRIVALS[0], landing(13, 2019, "2025-02-01 00:00:00"), ARRIVALS[1]]
    silver_lake, totals_lake = Lake(f"{workdir}/silver-lake"), Lake(f"{workdir}/totals-lake")
    _feed(spark, source, log, schemas.LANDED_FILES, 0, 1)
    assert landing_stream.landing_stream_silver(tables, silver_lake, source).count() == 3
    landing_stream.state_totals_stream(tables, totals_lake, source)
    _land(spark, tables, [line("IMP_2019.csv", 13, vl_fob=250), LINES[3]])
    _feed(spark, source, log, schemas.LANDED_FILES, 1, 3)
    silver = landing_stream.landing_stream_silver(tables, silver_lake, source)
    assert sorted((r.source_year, r.value_usd) for r in silver.collect()) == [(2019, 250), (2020, 500)]
    totals = landing_stream.state_totals_stream(tables, totals_lake, source)
    assert collect_sorted(totals, ["year", "state", "total_usd"]) == [(2019, "SP", 2.5e-7), (2020, "SP", 5e-7)]


def test_requests_after_a_new_landing_use_its_lines(spark, workdir):
    folder = write_tables(spark, f"{workdir}/tables", import_rows=LINES[1:3], landed_files=[ARRIVALS[0]], ncm_codes=NCM)
    tables, source, lake = load_tables(spark, folder), f"{workdir}/requests", Lake(f"{workdir}/lake")
    at = _ts("2020-12-31")
    requests = [(n, f"run{n}", "manual", at, at, '{"target_year": 2019}', "queued") for n in (1, 2)]

    def serve(n):
        _feed(spark, source, requests, schemas.RUN_REQUESTS, n, n + 1)
        return [(r.ncm_code, r.total_usd) for r in run_stream.run_trigger_stream(tables, lake, "SP", source).collect()]

    assert serve(0) == [("30043929", 1e-4)]
    _land(spark, tables, [line("IMP_2019.csv", 13, vl_fob=5_000_000)])
    spark.createDataFrame([landing(13, 2019, "2025-02-01 00:00:00")], schemas.LANDED_FILES).write.mode("append").parquet(
        f"{folder}/landed_files.parquet"
    )
    assert serve(1) == [("30043929", 5.0)]
