"""Readers for the stored input tables.

Each input is a Parquet dataset named after the table inside one folder
(``<folder>/<name>.parquet``). Columns are selected by name and cast to the
library's types, so extra columns are ignored and a missing column fails at
analysis time, before anything runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake import schemas
from tradelake.operators.sizing import DIMENSION_ROWS, SMALL_LOOKUP_ROWS, has_at_most


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def select_typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Pick the schema's columns by name, cast to the schema's types.

    A table already stored with exactly these columns and types is returned
    as it is; a missing column fails here, at analysis time.
    """
    stored = [(f.name, f.dataType) for f in df.schema.fields]
    if stored == [(f.name, f.dataType) for f in schema.fields]:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    return select_typed(spark.read.parquet(table_path(folder, name)), schema)


@dataclass
class TradeTables:
    """The raw inputs of the import flow, read lazily from one folder.

    ``import_rows``      every line of every landing of a yearly file
    ``landed_files``     the log of landing attempts
    ``ncm_codes``        the product nomenclature snapshot
    ``nomenclature_history``  dated snapshots of the nomenclature
    ``run_requests``     requests to recompute yearly summaries
    ``roster_payloads``  fetched JSON rosters

    Tables list their files once, when first used. A job that reads after
    new files have landed loads the tables anew.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def import_rows(self) -> DataFrame:
        return read_table(self.spark, self.folder, "import_rows", schemas.IMPORT_ROWS)

    @cached_property
    def landed_files(self) -> DataFrame:
        return read_table(self.spark, self.folder, "landed_files", schemas.LANDED_FILES)

    @cached_property
    def ncm_codes(self) -> DataFrame:
        return read_table(self.spark, self.folder, "ncm_codes", schemas.NCM_CODES)

    @cached_property
    def nomenclature_history(self) -> DataFrame:
        return read_table(self.spark, self.folder, "nomenclature_history", schemas.NOMENCLATURE_HISTORY)

    @cached_property
    def run_requests(self) -> DataFrame:
        return read_table(self.spark, self.folder, "run_requests", schemas.RUN_REQUESTS)

    @cached_property
    def roster_payloads(self) -> DataFrame:
        return read_table(self.spark, self.folder, "roster_payloads", schemas.ROSTER_PAYLOADS)

    @cached_property
    def landing_log_is_small(self) -> bool:
        """Whether sets of landings may be broadcast.

        Every set of landings (current, latest two, successful) has at most
        as many rows as the landing log, so one count of the log decides for
        all of them.
        """
        return has_at_most(self.landed_files, SMALL_LOOKUP_ROWS)

    @cached_property
    def nomenclature_is_small(self) -> bool:
        """Whether the product dimension and its per-code statistics may be
        broadcast; both have at most as many rows as the snapshot."""
        return has_at_most(self.ncm_codes, DIMENSION_ROWS)


def stream_source(folder: str, name: str) -> str:
    """Path to follow a stored table as a file stream.

    A file stream needs a folder or a glob; the glob matches the table's own
    file (or folder) by name, so other tables beside it are not picked up.
    """
    return f"{table_path(folder, name)}*"


def load_tables(spark: SparkSession, folder: str) -> TradeTables:
    return TradeTables(spark, folder)
