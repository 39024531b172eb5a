"""Column names and types of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen record columns of a landed line, in file order.
RECORD_COLUMNS = [
    "co_ano",
    "co_mes",
    "co_ncm",
    "co_unid",
    "co_pais",
    "sg_uf_ncm",
    "co_via",
    "co_urf",
    "qt_estat",
    "kg_liquido",
    "vl_fob",
    "vl_frete",
    "vl_seguro",
]

# Typed landed line: the record columns plus where it came from.
IMPORT_ROWS = T.StructType(
    [
        T.StructField("co_ano", T.IntegerType()),
        T.StructField("co_mes", T.IntegerType()),
        T.StructField("co_ncm", T.StringType()),
        T.StructField("co_unid", T.IntegerType()),
        T.StructField("co_pais", T.StringType()),
        T.StructField("sg_uf_ncm", T.StringType()),
        T.StructField("co_via", T.StringType()),
        T.StructField("co_urf", T.StringType()),
        T.StructField("qt_estat", T.LongType()),
        T.StructField("kg_liquido", T.LongType()),
        T.StructField("vl_fob", T.LongType()),
        T.StructField("vl_frete", T.LongType()),
        T.StructField("vl_seguro", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landing_id", T.LongType()),
    ]
)

LANDED_FILES = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
    ]
)

NCM_CODES = T.StructType(
    [
        T.StructField("codigo_ncm", T.StringType()),
        T.StructField("descricao_ncm", T.StringType()),
    ]
)

# Dated snapshots of the nomenclature, one row per record and snapshot.
NOMENCLATURE_HISTORY = T.StructType([T.StructField("snapshot_date", T.DateType()), *NCM_CODES.fields])

RUN_REQUESTS = T.StructType(
    [
        T.StructField("dag_run_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("run_type", T.StringType()),
        T.StructField("logical_date", T.TimestampType()),
        T.StructField("data_interval_start", T.TimestampType()),
        T.StructField("conf", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

ROSTER_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Silver import table; partitioned on disk by source_year.
SILVER = T.StructType(
    [
        T.StructField("source_year", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("value_usd", T.LongType()),
        T.StructField("flow_type", T.StringType()),
        T.StructField("ncm_code", T.StringType()),
        T.StructField("ncm_description", T.StringType()),
    ]
)
SILVER_COLUMNS = SILVER.fieldNames()

# Gold product ranking; partitioned on disk by source_year.
GOLD = T.StructType(
    [
        T.StructField("source_year", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("ncm_code", T.StringType()),
        T.StructField("ncm_description", T.StringType()),
        T.StructField("total_usd", T.DoubleType()),
        T.StructField("position", T.IntegerType()),
    ]
)
GOLD_COLUMNS = GOLD.fieldNames()

# Value every silver row carries in flow_type: only imports are loaded.
FLOW_TYPE = "IMPORT"
