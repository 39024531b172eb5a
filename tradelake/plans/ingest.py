"""Loading landed yearly files into the silver table.

``ingest_years`` is the one load: current lines of the requested years,
value filter, nomenclature join, then a write that replaces exactly those
years' partitions (and the quarantine of rejected lines beside them). Every
other entry point is a way of calling it:

* ``catchup_backfill``: one year per run, ascending, like scheduled
  catch-up runs; stops at the first year without a landing and can resume;
* ``resume_ingest``: rerun after a stop; partition replacement makes the
  result equal to one uninterrupted load;
* ``ingest_year_and_trigger``: the yearly run, which also asks for the gold
  recompute of its year.

The lines are never shuffled: the landing log and the product dimension are
broadcast (after a size check) and the write keeps the scan's partitioning.
"""

from __future__ import annotations

import json
import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake import schemas
from tradelake.functions.codes import file_name_for_year, file_year
from tradelake.operators.silver import rejected_value_rows, silver_rows
from tradelake.plans.lake import (
    PARTITION,
    QUARANTINE,
    REQUESTS,
    Lake,
    read_partitioned,
    write_year_partitions,
)
from tradelake.sources.landings import (
    bronze_preview,
    current_landings,
    landed_years,
    lines_of,
    require_landed_years,
)
from tradelake.sources.nomenclature import nomenclature_dim, nomenclature_key_check
from tradelake.sources.tables import TradeTables

log = logging.getLogger(__name__)


def current_lines_of_years(tables: TradeTables, years: list[int]) -> DataFrame:
    """Current lines of the files of ``years``, with the ``file_year`` of their landing."""
    names = [file_name_for_year(y) for y in years]
    current = current_landings(tables.landed_files).where(F.col("file_name").isin(names))
    return lines_of(tables.import_rows, current, "file_year", small=tables.landing_log_is_small)


def report_duplicate_codes(tables: TradeTables, lake: Lake) -> int:
    """Write eight-digit codes held by several nomenclature records to the lake.

    Such codes multiply the silver rows of their import lines; the load
    keeps plain join semantics, so they are reported, not merged. The report
    replaces the last one; its number of codes is logged and returned.
    """
    nomenclature_key_check(tables.ncm_codes).write.mode("overwrite").parquet(lake.repeated_codes)
    repeated = tables.spark.read.parquet(lake.repeated_codes).count()
    if repeated:
        log.warning("%d product codes have several nomenclature records: %s", repeated, lake.repeated_codes)
    return repeated


def read_silver(lake: Lake, spark, years: list[int] | None = None) -> DataFrame:
    df = read_partitioned(spark, lake.silver, schemas.SILVER)
    return df if years is None else df.where(F.col(PARTITION).isin(years))


def ingest_years(
    tables: TradeTables,
    lake: Lake,
    years: list[int] | None = None,
    checked: bool = False,
    reject_duplicate_codes: bool = False,
) -> DataFrame:
    """Load the current landings of ``years`` into silver; return their rows.

    ``years`` defaults to every year with a successful landing. A requested
    year without one fails the load before anything is written. The rejected
    lines are written beside silver, in the quarantine table. ``checked``
    skips the landing check and the nomenclature report when the caller has
    done both (as the catch-up loop does once for all its runs).
    ``reject_duplicate_codes`` turns the report of product codes with several
    nomenclature records into a failure, before anything is written.
    """
    if years is None:
        years = landed_years(tables.landed_files)
    else:
        years = sorted(set(years))
        if not checked:
            require_landed_years(tables.landed_files, years)
    if not checked or reject_duplicate_codes:
        repeated = report_duplicate_codes(tables, lake)
        if repeated and reject_duplicate_codes:
            example = tables.spark.read.parquet(lake.repeated_codes).agg(F.min("ncm_code")).first()[0]
            raise ValueError(f"nomenclature repeats {repeated} product codes such as {example}: {lake.repeated_codes}")
    lines = current_lines_of_years(tables, years)
    rows = silver_rows(lines, nomenclature_dim(tables.ncm_codes), tables.nomenclature_is_small)
    write_year_partitions(rows, lake.silver, schemas.SILVER, years)
    write_quarantine(lines, lake, years)
    return read_silver(lake, tables.spark, years)


def write_quarantine(lines: DataFrame, lake: Lake, years: list[int]) -> None:
    """Write the lines that the value filter drops, with the reason, beside silver."""
    rejected = rejected_value_rows(lines).withColumn(PARTITION, file_year("source_file"))
    write_year_partitions(rejected, lake.quarantine, QUARANTINE, years)


def quarantine_rejected(tables: TradeTables, lake: Lake) -> DataFrame:
    """Quarantine the rejected lines of every landed year; return them as stored."""
    years = landed_years(tables.landed_files)
    write_quarantine(current_lines_of_years(tables, years), lake, years)
    return read_partitioned(tables.spark, lake.quarantine, QUARANTINE).drop(PARTITION)


def resume_ingest(tables: TradeTables, lake: Lake, years: list[int] | None = None) -> DataFrame:
    """Rerun a load that stopped part-way.

    Each year's partition is swapped in whole at commit, and the rerun
    replaces every requested year, so rows of the stopped attempt cannot
    survive and no year is doubled.
    """
    return ingest_years(tables, lake, years)


def catchup_backfill(
    tables: TradeTables,
    lake: Lake,
    first_year: int = 2015,
    last_year: int | None = None,
    start_year: int | None = None,
) -> DataFrame:
    """Load one year per run, from ``first_year`` (or ``start_year`` when
    resuming) to the last landed year, ascending; return the silver table.

    A year without a successful landing raises at that year; the years before
    it stay written, and calling again with ``start_year`` resumes there.
    """
    landed = set(landed_years(tables.landed_files))
    if last_year is None:
        last_year = max(landed) if landed else first_year - 1
    report_duplicate_codes(tables, lake)
    for year in range(start_year or first_year, last_year + 1):
        if year not in landed:
            raise ValueError(f"no successful landing for {file_name_for_year(year)}")
        log.info("catch-up run for %s", year)
        ingest_years(tables, lake, [year], checked=True)
    return read_silver(lake, tables.spark)


def emit_recompute_request(tables: TradeTables, lake: Lake, year: int) -> str:
    """Append one recompute request for ``year``; returns its id.

    The request is written, not awaited: whoever serves requests picks it up.
    """
    request_id = f"ingest__{year}__{uuid.uuid4().hex[:8]}"
    conf = json.dumps({"target_year": f"{int(year):04d}"})
    row = [(request_id, datetime.now(timezone.utc).replace(tzinfo=None), conf)]
    tables.spark.createDataFrame(row, REQUESTS).write.mode("append").parquet(lake.requests)
    return request_id


def ingest_year_and_trigger(tables: TradeTables, lake: Lake, run_year: int) -> DataFrame:
    """The yearly run: preview, load year ``run_year``, request its gold.

    The preview is informational. The request is emitted only after the
    silver write succeeded; a failed load raises before it.
    """
    preview = bronze_preview(
        tables.import_rows, tables.landed_files, run_year, small=tables.landing_log_is_small
    )
    for row in preview.collect():
        log.info("preview: %s", row.asDict())
    report_duplicate_codes(tables, lake)
    rows = ingest_years(tables, lake, [run_year], checked=True)
    emit_recompute_request(tables, lake, run_year)
    return rows
