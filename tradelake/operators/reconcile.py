"""Comparison of two copies of a table, row by row, without joining them.

Both tables are parted into ranges of keys by a hash.  The digests of a range's
rows, added up, don't depend on the order of rows, and differ when the rows do.
Only ranges with differing sums are looked into: their rows are counted by key and digest, up on
one side and down on the other, and what does not come to zero is a difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.rows import row_digest

#: Ranges of keys.  At most one small row for each is held at a time.
RANGES = 16_384


def differing_keys(left: DataFrame, right: DataFrame, ranges: int = RANGES) -> DataFrame:
    """The values of the first column whose rows differ, with the rows left over on each side.

    Rows are equal when all columns are, null only to null.  Copies count:
    each row is paired with one equal row of the other side.  Columns:
    ``key_value`` (text), ``left_only``, ``right_only``.
    """
    if left.columns != right.columns:
        raise ValueError(f"columns differ: {left.columns} and {right.columns}")
    key = F.col(f"`{left.columns[0]}`")
    sides = [
        rows.select(F.pmod(F.xxhash64(key), F.lit(ranges)).alias("range"), key.cast("string").alias("key_value"), row_digest(rows.columns).alias("row"), F.lit(sign).alias("side"))
        for rows, sign in ((left, 1), (right, -1))
    ]
    both = sides[0].unionByName(sides[1])
    signed = lambda part: F.sum(F.col(f"row.{part}").cast("decimal(20, 0)") * F.col("side"))
    sums = both.groupBy("range").agg(F.sum("side").alias("n"), signed("a").alias("a"), signed("b").alias("b"))
    differing = sums.where("n <> 0 or a <> 0 or b <> 0").select("range")
    # At most ``ranges`` numbers, so a broadcast.
    counts = both.join(F.broadcast(differing), "range", "left_semi").groupBy("key_value", "row").agg(F.sum("side").alias("n")).where("n <> 0")
    return counts.groupBy("key_value").agg(
        F.sum(F.greatest("n", F.lit(0))).cast("bigint").alias("left_only"), F.sum(F.greatest(-F.col("n"), F.lit(0))).cast("bigint").alias("right_only")
    )
