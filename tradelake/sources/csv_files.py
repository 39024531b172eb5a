"""Reader for landed yearly CSV files (``IMP_<year>.csv``).

The published files are ``;``-separated, ISO-8859-1 encoded, with a header
row and quoted fields. Columns are read as text and chosen by header name,
then cast: type inference would turn ``01012100`` into ``1012100`` and a
positional schema would silently misalign files whose columns moved.
``enforceSchema=False`` makes differing headers within one read an error.

An empty field is NULL and a quoted empty one is empty text. Spark reads both
as NULL, so quoted ones are read as a character that Latin-1 cannot hold and
turned into empty text afterwards. ``write_landed_csv`` writes the same format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.codes import file_name_for_year, file_year
from tradelake.schemas import RECORD_COLUMNS

FORMAT = {"sep": ";", "header": "true", "encoding": "ISO-8859-1", "quote": '"', "escape": '"'}
# Stands for a quoted empty field while reading; no Latin-1 file can hold it.
QUOTED_EMPTY = "\uffff"
READ_OPTIONS = FORMAT | {"enforceSchema": "false", "mode": "FAILFAST", "emptyValue": QUOTED_EMPTY}
WRITE_OPTIONS = FORMAT | {
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # parts that several tasks can read at once, also if text holds line breaks
    "maxRecordsPerFile": "250000",
}
# A line that ends outside quotes, whatever stands before it.
_FIELD = r'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^";\r]*+)'
WHOLE_LINE = rf"^{_FIELD}(?:;{_FIELD})*+\r?$"

# Types of the record columns after casting from text.
_RECORD_TYPES = {
    "co_ano": "int",
    "co_mes": "int",
    "co_ncm": "string",
    "co_unid": "int",
    "co_pais": "string",
    "sg_uf_ncm": "string",
    "co_via": "string",
    "co_urf": "string",
    "qt_estat": "bigint",
    "kg_liquido": "bigint",
    "vl_fob": "bigint",
    "vl_frete": "bigint",
    "vl_seguro": "bigint",
}

# The columns a load needs; a file without one of them fails the read.
REQUIRED_COLUMNS = ["co_ano", "co_mes", "co_ncm", "co_pais", "sg_uf_ncm", "vl_fob"]


# What the error of a field with text in place of a number starts with.
BAD_VALUE = "not a number in column"


class MissingColumns(ValueError):
    """A landed file lacks columns that a load needs."""


def _text(column: Column) -> Column:
    return F.when(column == QUOTED_EMPTY, "").otherwise(column)


def _number(column: Column, name: str, kind: str) -> Column:
    """The field as a number; empty is NULL, anything else that is no number fails the job."""
    complaint = F.concat(F.lit(f"{BAD_VALUE} {name}: "), column)
    return F.when(column != QUOTED_EMPTY, F.coalesce(column.try_cast(kind), F.raise_error(complaint).cast(kind)))


def has_line_breaks(spark: SparkSession, paths: list[str]) -> bool:
    """Whether quoted text of the files may hold line breaks: some line ends inside a field."""
    return not spark.read.text(paths, lineSep="\n").where(~F.col("value").rlike(WHOLE_LINE)).isEmpty()


def more_tasks_by_splitting(spark: SparkSession, paths: list[str]) -> bool:
    """Whether more tasks could read the files if large ones were split between them.

    Files that come in parts of moderate size are read by as many tasks whole.
    """
    split, whole = (spark.read.text(paths, wholetext=w).rdd.getNumPartitions() for w in (False, True))
    return split > whole


def read_landed_csv(
    spark: SparkSession, paths: list[str], columns: list[str] | None = None, line_breaks: bool = True
) -> DataFrame:
    """Read landed yearly CSV files into typed record columns.

    Header names are matched case-insensitively (the published headers are
    upper case). Only ``columns`` (default: every record column the files
    have, at least the required ones) are kept. ``source_file`` is the file
    name and ``file_year`` the year it names.

    Quoted text may hold line breaks, so a file is read by one task. Turn
    ``line_breaks`` off to split large files that have none (see ``has_line_breaks``).
    """
    raw = spark.read.options(**READ_OPTIONS, multiLine=line_breaks).csv(paths)
    by_lower = {c.lower(): c for c in raw.columns}
    wanted = columns or [c for c in RECORD_COLUMNS if c in by_lower or c in REQUIRED_COLUMNS]
    missing = [c for c in wanted if c not in by_lower]
    if missing:
        raise MissingColumns(f"landed file lacks required columns: {missing}")
    fields = {c: F.col("`" + by_lower[c].replace("`", "``") + "`") for c in wanted}
    name = F.element_at(F.split(F.col("_metadata.file_name"), "/"), -1)
    return raw.select(
        *[
            (_text(field) if _RECORD_TYPES[c] == "string" else _number(field, c, _RECORD_TYPES[c])).alias(c)
            for c, field in fields.items()
        ],
        name.alias("source_file"),
        file_year(name).alias("file_year"),
    )


def _records(lines: DataFrame) -> list[Column]:
    return [F.col(c).alias(c.upper()) for c in RECORD_COLUMNS if c in lines.columns]


def write_landed_csv(lines: DataFrame, path: str) -> None:
    """Write the record columns of ``lines`` in the format of the published files.

    ``path`` becomes a folder of parts, each with the header; it is read like
    a single file. Characters outside Latin-1 become '?', all other text
    survives unchanged.
    """
    lines.select(*_records(lines)).write.options(**WRITE_OPTIONS).csv(path)


def write_landed_csv_each(lines: DataFrame, folder: str, names: list[str]) -> list[str]:
    """Write the lines of each source file of ``names`` as a file of its own, all in one pass.

    Returns the paths in the order of ``names``: ``<folder>/source_file=<name>``.
    A file without lines holds only the header.
    """
    written = Observation("written_files")
    (
        lines.where(F.col("source_file").isin(names))
        .select(*_records(lines), "source_file")
        .observe(written, F.collect_set("source_file").alias("names"))
        .write.options(**WRITE_OPTIONS).partitionBy("source_file").csv(folder)
    )
    paths = {name: f"{folder}/source_file={name}" for name in names}
    for name in set(names).difference(written.get["names"]):
        write_landed_csv(lines.limit(0), paths[name])
    return [paths[name] for name in names]


def read_landed_csv_each(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read yearly files one by one and union them by column name.

    For files whose headers list the columns in different orders, which a
    single read rejects; each file is still read by header name.
    """
    frames = [read_landed_csv(spark, [p]) for p in paths]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def landed_csv_paths(folder: str, years: list[int]) -> list[str]:
    """Paths of the yearly files of ``years`` inside a landing folder."""
    return [f"{folder.rstrip('/')}/{file_name_for_year(y)}" for y in years]
