"""Small input tables built by tests, written as a table folder.

All values are made up. Lines are given as dicts with the record columns
the test cares about; the rest default to plausible values.
"""

from __future__ import annotations

from datetime import datetime

from tradelake import schemas

LINE_DEFAULTS = {
    "co_ano": 2019,
    "co_mes": 1,
    "co_ncm": "30043929",
    "co_unid": 10,
    "co_pais": "249",
    "sg_uf_ncm": "SP",
    "co_via": "01",
    "co_urf": "0817600",
    "qt_estat": 1,
    "kg_liquido": 1,
    "vl_fob": 1000,
    "vl_frete": None,
    "vl_seguro": None,
}


def line(source_file: str, landing_id: int, **values) -> tuple:
    row = dict(LINE_DEFAULTS, **values)
    row["source_file"] = source_file
    row["landing_id"] = landing_id
    return tuple(row[f] for f in schemas.IMPORT_ROWS.fieldNames())


def landing(landing_id: int, year: int, at: str, status: int = 200) -> tuple:
    return (landing_id, f"IMP_{year}.csv", datetime.fromisoformat(at), status)


def write_tables(spark, folder: str, **tables) -> str:
    """Write each given table (list of tuples) as <folder>/<name>.parquet."""
    layouts = {
        "import_rows": schemas.IMPORT_ROWS,
        "landed_files": schemas.LANDED_FILES,
        "ncm_codes": schemas.NCM_CODES,
        "nomenclature_history": schemas.NOMENCLATURE_HISTORY,
        "run_requests": schemas.RUN_REQUESTS,
        "roster_payloads": schemas.ROSTER_PAYLOADS,
    }
    for name, schema in layouts.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


def collect_sorted(df, columns=None):
    columns = columns or df.columns
    rows = [tuple(r[c] for c in columns) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))
