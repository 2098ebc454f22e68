"""Large CSV exports with line breaks inside quoted fields, read by many tasks each.

Where a byte range starts, nothing tells whether a line break ends a record or
stands inside a field.  The number of quotes before it does: it is odd inside a
quoted field, as quotes within fields are doubled.  A first pass counts the
quotes of every range, a running sum per file gives each range its state, and a
second pass parses the records of each range, from the first that begins there to
the end of the last.  A task holds a few megabytes of its range at a time, or one record if that is longer.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.session import pickle_by_value
from tradelake.sources import storage
from tradelake.sources.storage import open_stored

_CHUNK = 1 << 20
#: How much of a range is parsed at a time; a longer record is parsed whole.
_PIECE = 4 << 20
_BATCH_ROWS = 10_000


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = []
        for r in batch.to_pylist():
            with open_stored(r["path"]) as file:
                file.seek(r["start"])
                left, quotes = r["end"] - r["start"], 0
                while left > 0 and (chunk := file.read(min(left, _CHUNK))):
                    quotes += chunk.count(b'"')
                    left -= len(chunk)
            counts.append(quotes)
        yield batch.append_column("quotes", pa.array(counts, pa.int64()))


def record_start(file, start: int, quoted: bool) -> int:
    """Where the record begins that follows the first end of a record at ``start`` or later; the end of the file if none does.

    ``quoted`` says whether ``start`` lies inside a quoted field.
    """
    file.seek(start)
    at = start
    while chunk := file.read(_CHUNK):
        parts = chunk.split(b'"')
        for i, part in enumerate(parts):
            if not quoted and (found := part.find(b"\n")) >= 0:
                return at + found + 1
            at += len(part)
            if i < len(parts) - 1:  # a quote follows
                at += 1
                quoted = not quoted
    return at


def whole_records(file, start: int, end: int, size: int = _PIECE) -> Iterator[bytes]:
    """The bytes from ``start`` to ``end``, both of them starts of records, in pieces of whole records, each about ``size`` long."""
    while start < end:
        file.seek(start)
        piece = file.read(min(size, end - start))
        if start + len(piece) < end:
            # The piece begins with a record, so its own quotes tell whether it ends inside a field.
            after = record_start(file, start + len(piece), piece.count(b'"') % 2 == 1)
            file.seek(start + len(piece))
            piece += file.read(after - start - len(piece))
        yield piece
        start += len(piece)


def _parse(names: list[str]):
    text = dict.fromkeys(names, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                with open_stored(r["path"]) as file:
                    first = record_start(file, r["start"], r["before"] % 2 == 1) if r["start"] else 0
                    last = record_start(file, r["end"], r["through"] % 2 == 1)
                    if r["end"] == r["size"] and r["through"] % 2:
                        raise ValueError(f"{r['path']}: a quoted field does not end")
                    header = int(not r["start"])  # the first record of the first range
                    for data in whole_records(file, first, last):
                        rows = csv.read_csv(
                            pa.BufferReader(data),
                            csv.ReadOptions(use_threads=False, block_size=len(data) + 1, column_names=names, skip_rows_after_names=header),
                            csv.ParseOptions(newlines_in_values=True),
                            csv.ConvertOptions(column_types=text, strings_can_be_null=False),
                        )
                        header = 0
                        yield from rows.to_batches(max_chunksize=_BATCH_ROWS)

    return run


def read_in_ranges(spark: SparkSession, files: Sequence[tuple[str, int]], names: list[str], range_bytes: int) -> DataFrame:
    """The records of headed CSV files (path and size each) as text columns ``names``, read ``range_bytes`` at a time.

    Files are UTF-8 and hold the columns in the order of ``names``.  Empty fields
    are empty texts, and blank lines are passed over.  A record with too few or too many fields fails the job.
    """
    pickle_by_value(sys.modules[__name__], storage)
    rows, n = [], 0
    for path, size in files:
        rows.append((path, size, n))
        n += -(-size // range_bytes)
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))
    ranges = (
        spark.createDataFrame([r for r in rows if r[1]], "path string, size long, first int")
        .select("path", "size", "first", F.posexplode(starts).alias("i", "start"))
        .select("path", "size", "start", F.least("size", F.col("start") + range_bytes).alias("end"), (F.col("first") + F.col("i")).alias("number"))
    )
    # One range per task, in both passes.
    counted = ranges.repartitionById(max(n, 1), "number").mapInArrow(
        _count_quotes, "path string, size long, start long, end long, number int, quotes long"
    )
    through = F.sum("quotes").over(Window.partitionBy("path").orderBy("start"))
    located = counted.withColumn("through", through).withColumn("before", F.col("through") - F.col("quotes"))
    columns = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    return located.repartitionById(max(n, 1), "number").mapInArrow(_parse(names), columns)
