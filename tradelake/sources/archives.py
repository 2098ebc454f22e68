"""Zip archives of CSV exports, read in parallel.

The archives are listed by a ``binaryFile`` scan that reads no content.  A
first pass opens each archive's central directory (a few kilobytes at its
end) and emits one row per CSV member; those rows are spread over tasks,
and each task streams its member straight from storage through Python's
``csv`` reader, emitting Arrow batches of bounded size.  No archive is ever
held in memory whole, work spreads over members as well as archives, and one
table may be split over members of several archives, each with its own
header.  The parsed records are staged once as Parquet in the session's
shared work folder, so each lake table is written from the staged rows
without unzipping again, and a lost executor only repeats its own members.

Records are typed as the loaders type plain exports.  A member with only a
header counts 0 rows, and its table is written empty if no other member has
rows.  A corrupt archive or a ragged row fails the job.  Input archives are only
read, never moved or deleted.
"""

from __future__ import annotations

import csv
import io
import posixpath
import sys
import zipfile
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions import files
from tradelake.functions.files import table_name_from_file_py
from tradelake.schemas import RAW_SCHEMAS
from tradelake.session import fresh_folder, pickle_by_value
from tradelake.sources import catalog, storage
from tradelake.sources.csv import typed
from tradelake.sources.snapshot import lake_rows
from tradelake.sources.storage import open_stored

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("record", T.MapType(T.StringType(), T.StringType())),
    ]
)

_ARROW_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("member", pa.string()),
        ("table_name", pa.string()),
        ("header", pa.list_(pa.string())),
        ("record", pa.map_(pa.string(), pa.string())),
    ]
)

ARCHIVE_REPORT = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def _member_records(
    archive: str, zf: zipfile.ZipFile, info: zipfile.ZipInfo, table: str, batch_rows: int
) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)  # Python's default refuses texts beyond 131,072 characters
    with zf.open(info) as raw:
        reader = csv.reader(io.TextIOWrapper(raw, encoding="utf-8-sig", newline=""))
        header = next(reader, [])
        yield _batch(archive, info.filename, table, [None], header)
        width = len(header)
        records: list[list[tuple[str, str]]] = []
        for number, fields in enumerate(reader, start=2):
            if not fields:
                continue
            if len(fields) != width:
                raise ValueError(
                    f"{archive}:{info.filename} line {number}: {len(fields)} fields, header has {width}"
                )
            records.append(list(zip(header, fields)))
            if len(records) >= batch_rows:
                yield _batch(archive, info.filename, table, records)
                records = []
        if records:
            yield _batch(archive, info.filename, table, records)


def _batch(archive: str, member: str, table: str, records, header: list[str] | None = None) -> pa.RecordBatch:
    n = len(records)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([archive] * n, pa.string()),
            pa.array([member] * n, pa.string()),
            pa.array([table] * n, pa.string()),
            pa.array([header] * n, pa.list_(pa.string())),
            pa.array(records, pa.map_(pa.string(), pa.string())),
        ],
        schema=_ARROW_SCHEMA,
    )


_MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("size", T.LongType()),
    ]
)


def _list_members(prefix: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"path": [], "member": [], "table_name": [], "size": []}
            for path in batch.column("path").to_pylist():
                with open_stored(path) as raw, zipfile.ZipFile(raw) as zf:
                    for info in zf.infolist():
                        name = posixpath.basename(info.filename)
                        if info.is_dir() or not name.endswith(".csv"):
                            continue
                        rows["path"].append(path)
                        rows["member"].append(info.filename)
                        rows["table_name"].append(table_name_from_file_py(name, prefix))
                        rows["size"].append(info.file_size)
            yield pa.RecordBatch.from_pydict(
                rows,
                schema=pa.schema(
                    [("path", pa.string()), ("member", pa.string()), ("table_name", pa.string()), ("size", pa.int64())]
                ),
            )

    return run


def _read_members(batch_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, member, table in zip(
                batch.column("path").to_pylist(),
                batch.column("member").to_pylist(),
                batch.column("table_name").to_pylist(),
            ):
                with open_stored(path) as raw, zipfile.ZipFile(raw) as zf:
                    info = zf.getinfo(member)
                    yield from _member_records(posixpath.basename(path), zf, info, table, batch_rows)

    return run


def archive_records(spark: SparkSession, folder: str, prefix: str, batch_rows: int = 10_000) -> DataFrame:
    """The header and the records of every CSV member of the ``*.zip`` archives directly in ``folder``.

    Columns: ``archive`` (file name), ``member`` (path inside the archive),
    ``table_name``, ``header`` (the member's column names, in one row per
    member) and ``record`` (column name -> text, in all other rows).
    """
    pickle_by_value(sys.modules[__name__], files, storage)
    archives = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*.zip").select("path")
    members = archives.mapInArrow(_list_members(prefix), _MEMBER_SCHEMA)
    # One member per task: members are what can be read in parallel.  The
    # member list is tiny, so its partition count is fixed explicitly (a
    # size-based coalesce would put every member into one task).
    n = max(1, members.count())
    return members.repartition(n).mapInArrow(_read_members(batch_rows), RECORD_SCHEMA)


def ingest_archives(
    spark: SparkSession,
    folder: str,
    lake: str,
    prefix: str,
    schemas: Mapping[str, T.StructType] = RAW_SCHEMAS,
) -> DataFrame:
    """Load every table found in the archives into the lake; one report row per member.

    Each lake table equals what loading the same CSV files unzipped gives:
    text columns keep ``''``, typed columns turn blanks into null, product
    measures become numbers and unknown columns follow as text.
    """
    staging = fresh_folder(spark, "archive-records")
    # Each task reads one member, so a file holds rows of one table and readers of the others pass over it.
    # Partitioning by table would first sort all rows of the member in memory.
    archive_records(spark, folder, prefix).write.parquet(staging)
    staged = spark.read.schema(RECORD_SCHEMA).parquet(staging)

    headers: dict[str, list[list[str]]] = {}
    for r in staged.where("size(header) > 0").select("table_name", "header").distinct().collect():
        headers.setdefault(r["table_name"], []).append(r["header"])
    for table, found in sorted(headers.items()):
        if any(set(h) != set(found[0]) for h in found):
            raise ValueError(f"members of table {table} have different columns")
        records = staged.where((F.col("table_name") == table) & F.col("record").isNotNull())
        text = records.select(*[F.col("record")[c].alias(c) for c in min(found)])
        catalog.replace_table(lake_rows(typed(text, schemas.get(table)), table), lake, table)

    report = staged.groupBy("archive", "member", "table_name").agg(F.count("record").alias("row_count")).collect()
    _remove(spark, staging)
    return spark.createDataFrame([tuple(r) for r in report], ARCHIVE_REPORT)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
