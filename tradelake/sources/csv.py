"""Reading headed CSV exports.

Exports quote fields that hold commas, quotes (doubled) or line breaks, end
lines with CR LF or LF, may start with a byte-order mark, and write a null as
an empty field.  Reading follows these rules:

* every field is read as text first, with the column names of the header;
  nothing is inferred, so a postal prefix ``01310`` keeps its zero;
* text columns keep ``''`` for an empty field, and ``NA`` stays ``NA``;
* typed columns (numbers, money, times) turn an empty field into null and
  cast the rest; a value that does not parse fails the load;
* a row with too few or too many fields fails the load, whatever columns are
  selected later;
* files read together must have the same header and line ends; otherwise the
  load fails.

Quoted fields may span lines, so Spark's reader gives a file whole to one
task (``multiLine``).  When one of the files is larger than ``RANGE_BYTES``, they
are read in ranges of that size instead (``csv_ranges``).  Exports
whose text never holds a line break may pass ``multi_line=False`` to let
Spark split large files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.sources.csv_ranges import read_in_ranges
from tradelake.sources.storage import first_line, stored_files

BOM = "\ufeff"
#: How much of an export with line breaks inside fields one task reads.
RANGE_BYTES = 64 << 20

READ_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "escape": '"',
    "quote": '"',
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    # With pruning, a count or a one-column select would accept ragged rows.
    "columnPruning": "false",
}


def line_end(spark: SparkSession, paths: str | Sequence[str]) -> str:
    """How the lines of an export end, CR LF or LF, told from the header of one of its files."""
    first = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths)).first()
    return "\r\n" if first is not None and first["value"].endswith("\r") else "\n"


def read_text_fields(
    spark: SparkSession,
    paths: str | Sequence[str],
    multi_line: bool = True,
    line_sep: str | None = None,
) -> DataFrame:
    """The rows of headed CSV files as text columns named by the header.

    Naming the line separator keeps line breaks inside quoted fields byte
    for byte; left to Spark, a CR LF inside a field would become LF.  It is
    taken from the header unless ``line_sep`` gives it.
    """
    reader = (
        spark.read.options(**READ_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("lineSep", line_sep or line_end(spark, paths))
        .option("enforceSchema", "false")
    )
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = reader.csv(paths)
    files = [f for f in stored_files(spark, paths) if f[1]] if multi_line else []
    if any(size > RANGE_BYTES for _, size in files):
        if len({first_line(spark, path).lstrip(BOM) for path, _ in files}) > 1:
            raise ValueError(f"files read together have different headers or line ends: {paths}")
        return read_in_ranges(spark, files, [c.lstrip(BOM) for c in df.columns], RANGE_BYTES)
    renamed = {c: c.lstrip(BOM) for c in df.columns if c.startswith(BOM)}
    for old, new in renamed.items():
        df = df.withColumnRenamed(old, new)
    return df


def typed(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    """Apply a table schema to text columns read from CSV.

    Columns of the schema come first, in its order and types; columns the
    schema does not know follow as text.  A schema column missing from the
    file is an error.
    """
    if schema is None:
        return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"CSV lacks columns {missing}")
    known = {f.name for f in schema.fields}
    cols = []
    for f in schema.fields:
        raw = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            cols.append(F.coalesce(raw, F.lit("")).alias(f.name))
        else:
            blank = raw.isNull() | (F.trim(raw) == F.lit(""))
            cols.append(F.when(~blank, raw.cast(f.dataType)).alias(f.name))
    extra = [F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns if c not in known]
    return df.select(*cols, *extra)


def csv_scan(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | None = None,
    multi_line: bool = True,
    line_sep: str | None = None,
) -> DataFrame:
    """Read headed CSV exports into typed rows (see the module notes for the rules)."""
    return typed(read_text_fields(spark, paths, multi_line, line_sep), schema)


def alike(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """The files in groups that share header and line ends, so that each can be read together.  Empty files are left out."""
    groups: dict[str, list[str]] = {}
    for path in paths:
        if header := first_line(spark, path):
            groups.setdefault(header, []).append(path)
    return list(groups.values())
