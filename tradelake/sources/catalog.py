"""Lake and warehouse tables: write, read, probe and publish.

A lake or a warehouse is a database of the Spark catalog whose tables are
Parquet folders below the database's location.  Every write of a table goes
to a new folder, and the table points there only once all rows are written:
a write that fails half-way leaves the table as it was, and a table may be
replaced with rows read from itself.  A warehouse
may instead be a JDBC database; then ``jdbc_url`` and connection properties
are passed and the rows are written from the executors in parallel.

The folder of the rows just replaced stays, for queries that still read it.
It is removed at the table's next replacement, if the same process wrote
it; folders that earlier runs left behind are for the lake's owner to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.sources.storage import remove_own_folder

#: Table -> the folders with its rows that this process wrote and has not removed, oldest first.
_own_folders: dict[str, list[str]] = {}

#: Spark stores no table in more than 100,000 buckets.
MAX_BUCKETS = 1 << 16


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the catalog database if it does not exist yet."""
    if spark.catalog.databaseExists(database):
        return
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}")


def database_location(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{_q(database)}.{_q(table)}")


def replace_table(
    df: DataFrame, database: str, table: str, buckets: tuple[str, int] | None = None
) -> DataFrame:
    """Write ``df`` as ``database.table``, replacing earlier rows and schema.

    No index column is added and an empty frame leaves an empty table with
    the frame's columns.  ``buckets=(column, n)`` stores the rows
    hash-bucketed and sorted on ``column``: tables bucketed alike on a join
    key are later joined without shuffling either side.  Returns the stored
    table.
    """
    return _write_table(_by_bucket(df, buckets), database, table, buckets)


def _by_bucket(df: DataFrame, buckets: tuple[str, int] | None) -> DataFrame:
    """One task per bucket, so that every bucket becomes one file."""
    return df if buckets is None else df.repartition(buckets[1], buckets[0])


def _layout(spark: SparkSession, table: str) -> tuple:
    """What tables must have in common for one to take over the files of the other."""
    described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    return spark.table(table).schema, *(described.get(k) for k in ("Type", "Provider", "Num Buckets", "Bucket Columns", "Sort Columns"))


def _switch(spark: SparkSession, table: str, new: str, aside: str, path: str) -> None:
    """Give ``table`` the rows and the schema of the table ``new``, which lies at ``path`` and goes."""
    if not spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {new} RENAME TO {table}")
    elif _layout(spark, table) == _layout(spark, new):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.sql(f"DROP TABLE {new}")
    else:
        spark.sql(f"ALTER TABLE {table} RENAME TO {aside}")
        spark.sql(f"ALTER TABLE {new} RENAME TO {table}")
        spark.sql(f"DROP TABLE {aside}")
    spark.catalog.refreshTable(table)


def _write_table(df: DataFrame, database: str, table: str, buckets: tuple[str, int] | None = None) -> DataFrame:
    spark = df.sparkSession
    ensure_database(spark, database)
    version = uuid.uuid4().hex[:12]
    path = f"{database_location(spark, database)}/{table}/{version}"
    name, new, aside = (f"{_q(database)}.{_q(t)}" for t in (table, f"{table}_{version}", f"{table}_{version}_old"))
    # Ids are hexadecimal text, which zstd halves and Spark's default codec leaves as long as it is.
    # Its higher levels take more time and pack these tables no better.
    writer = df.write.format("parquet").options(**{"path": path, "compression": "zstd", "parquet.compression.codec.zstd.level": "1"})
    if buckets is not None:
        column, n = buckets
        writer = writer.bucketBy(n, column).sortBy(column)
    try:
        writer.saveAsTable(new)
    except BaseException:
        remove_own_folder(spark, path)
        raise
    _switch(spark, name, new, aside, path)
    written = _own_folders.setdefault(f"{path.rsplit('/', 1)[0]}", [])
    written.append(path)
    if len(written) > 2:
        remove_own_folder(spark, written.pop(0))
    return spark.table(name)


def replace_table_counted(
    df: DataFrame, database: str, table: str, buckets: tuple[str, int] | None = None
) -> int:
    """``replace_table`` that also returns the number of rows written.

    The rows are counted while they are written (an observed metric), so
    no second pass over the stored table is needed.
    """
    rows = Observation(f"rows_{table}")
    counted = _by_bucket(df, buckets).observe(rows, F.count(F.lit(1)).alias("rows"))
    _write_table(counted, database, table, buckets)
    return int(rows.get["rows"])


def bucket_count(total_bytes: int, bytes_per_bucket: int = 32 * 1024 * 1024) -> int:
    """A power-of-two bucket count giving about ``bytes_per_bucket`` of input per bucket, ``MAX_BUCKETS`` at most.

    One task writes a bucket and one task joins it, so few large buckets leave cores idle.
    """
    n = 1
    while n * bytes_per_bucket < total_bytes and n < MAX_BUCKETS:
        n *= 2
    return n


def create_if_absent(df: DataFrame, database: str, table: str) -> DataFrame:
    """Write ``df`` as ``database.table`` only when that table does not exist.

    An existing table keeps its rows and no error is raised.  Returns the
    stored table.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    if not table_exists(spark, database, table):
        return _write_table(df, database, table)
    return read_table(spark, database, table)


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(f"{_q(database)}.{_q(table)}")


@dataclass(frozen=True)
class JdbcTarget:
    """Connection to a JDBC database: URL plus driver properties (user, password, driver)."""

    url: str
    properties: dict[str, str]


def jdbc_scan(
    spark: SparkSession,
    target: JdbcTarget,
    table: str,
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Read a database table, in ``slices`` parallel range queries on ``column``.

    The bounds only split the work: Spark's first and last slices are open
    ended and every row, including one with a null slicing value, is read
    exactly once.
    """
    if column is None:
        return spark.read.jdbc(target.url, table, properties=target.properties)
    return spark.read.jdbc(
        target.url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=slices,
        properties=target.properties,
    )


def jdbc_replace(df: DataFrame, target: JdbcTarget, table: str) -> None:
    """Replace a database table with ``df``, writing from the executors."""
    df.write.mode("overwrite").jdbc(target.url, table, properties=target.properties)


def table_scan(
    spark: SparkSession,
    table: str,
    database: str | None = None,
    jdbc: JdbcTarget | None = None,
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Read a stored table, from the catalog or in parallel slices from JDBC.

    Catalog tables are Parquet and split by file and row group on their own;
    the slicing arguments apply to JDBC sources, where they only divide the
    work and never filter rows.
    """
    if jdbc is not None:
        return jdbc_scan(spark, jdbc, table, column, lower, upper, slices)
    return read_table(spark, database, table) if database else spark.table(table)


POPULATED_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("populated", T.BooleanType())]
)


def tables_populated(spark: SparkSession, database: str, tables: Iterable[str]) -> DataFrame:
    """For each listed table: does it exist and hold at least one row?

    A missing table, an empty table or an error while reading gives false;
    the probe itself never fails.  Each probe reads at most one row.
    """
    rows = []
    for name in tables:
        try:
            populated = table_exists(spark, database, name) and not read_table(spark, database, name).isEmpty()
        except Exception:  # any failure to read means "not populated"
            populated = False
        rows.append((name, bool(populated)))
    return spark.createDataFrame(rows, POPULATED_SCHEMA)


PUBLISH_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def publish_tables(
    spark: SparkSession,
    lake: str,
    tables: Iterable[str],
    warehouse: str | None = None,
    jdbc: JdbcTarget | None = None,
) -> DataFrame:
    """Copy lake tables to the warehouse one by one and report each outcome.

    Each table is replaced in the warehouse with the lake table's columns and
    rows (no index column; an empty table keeps its columns).  A failure is
    recorded with its message and the remaining tables are still copied.
    The row count is read back from the warehouse table.  Rows move from
    executors to the target; nothing passes through the driver.
    """
    if (warehouse is None) == (jdbc is None):
        raise ValueError("give exactly one of warehouse (catalog database) or jdbc")
    report = []
    for name in tables:
        try:
            source = read_table(spark, lake, name)
            if jdbc is not None:
                # Rows are counted while they are written; no second scan over JDBC.
                rows = Observation(f"rows_{name}")
                jdbc_replace(source.observe(rows, F.count(F.lit(1)).alias("rows")), jdbc, name)
                count = int(rows.get["rows"])
            else:
                count = replace_table_counted(source, warehouse, name)
            report.append((name, "ok", int(count), None))
        except Exception as exc:  # report and continue with the next table
            message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
            report.append((name, "failed", None, message or type(exc).__name__))
    return spark.createDataFrame(report, PUBLISH_SCHEMA)
