"""Keys of a table, and columns that follow from other columns.

A set of columns fixes a column when rows that agree in the set agree in the column too.
One pair of rows can refute this for many sets at once, so the search learns from such pairs.
It proposes the smallest sets that no pair found so far speaks
against, groups the rows by each of them, and notes which columns differ within a
group.  A share of the groups refutes most wrong sets.  Those left are checked on all groups, with
one hash for all columns that a set may fix, so that little is shuffled; only where this hash differs within a
group are all groups compared column by column.  Once all sets have passed, the answer is exact.

The rows stay in Spark.  The driver holds sets of columns only, as bits of a number; in the worst case
their number doubles with each column, but not with the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.rows import row_digest

#: Rows compared pair by pair at first, to rule out most sets before all rows are read.
FIRST_ROWS = 1_000
#: Sets that one pass over the rows looks at; more take more passes.
SETS_PER_PASS = 32
#: One in so many groups is looked at first, before a set is checked on all of them.
FIRST_GROUPS = 16

DEPENDENCIES_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("table_name", "determinant", "dependent")])


def _bits(columns: int) -> list[int]:
    return [i for i in range(columns.bit_length()) if columns >> i & 1]


def _smallest_meeting(groups: Iterable[int]) -> list[int]:
    """The minimal sets that share a member with every one of ``groups``."""
    found = [0]
    for group in sorted(set(groups), key=int.bit_count):
        meeting = [s for s in found if s & group]
        grown = {s | 1 << i for s in found if not s & group for i in _bits(group)}
        found = meeting + [g for g in grown if not any(s & g == s for s in meeting)]
    return found


def _proposals(agreeing: set[int], width: int) -> dict[int, int]:
    """Minimal sets of columns that ``agreeing`` allows, each with the columns it may fix; bit ``width`` stands for the whole row."""
    everything = (1 << width) - 1
    proposed: dict[int, int] = {}
    for target in range(width + 1):
        others = everything & ~(1 << target)
        for columns in _smallest_meeting(others & ~agree for agree in agreeing if not agree >> target & 1):
            proposed[columns] = proposed.get(columns, 0) | 1 << target
    return proposed


def _hashed(rows: DataFrame) -> DataFrame:
    """Two hashes of each column's value, as columns ``a0, b0, a1, b1, ...``."""
    digests = [row_digest([c]) for c in rows.columns]
    return rows.select(*[digest[part].alias(f"{part}{i}") for i, digest in enumerate(digests) for part in "ab"])


def _first_agreements(hashed: DataFrame, width: int) -> set[int]:
    """The sets of columns in which two different rows among the first ones agree."""
    first = hashed.select(F.array(*[f"a{i}" for i in range(width)]).alias("hashes")).limit(FIRST_ROWS).collect()
    values = np.array([row["hashes"] for row in first], np.int64).reshape(-1, width)
    agree = np.zeros((len(values), len(values)), object if width > 62 else np.int64)
    for i in range(width):
        agree += (values[:, None, i] == values[None, :, i]) * (1 << i)
    return {int(a) for a in np.unique(agree)} - {(1 << width) - 1}


def _fixable(columns: int, agreeing: set[int], width: int) -> int:
    """The columns outside of ``columns`` that these may fix, for all that ``agreeing`` tells."""
    fixable = (1 << width) - 1
    for agree in agreeing:
        if columns & agree == columns:
            fixable &= agree
    return fixable & ~columns


def _by_set(sets: Iterable[int]) -> Column:
    """For each of ``sets``, its number and a digest of the row's values in it."""
    digest = lambda columns: [F.xxhash64(F.lit(0), *[f"{part}{i}" for i in _bits(columns)]).alias(part) for part in "ab"]
    return F.explode(F.array(*[F.struct(F.lit(n).alias("set"), *digest(s)) for n, s in enumerate(sets)])).alias("by")


def _agreements(hashed: DataFrame, width: int, sets: list[int], one_in: int = 1) -> set[int]:
    """For each of ``sets``, the columns that groups of rows agreeing in it have in common, if these are not all.

    Where such a group differs in a column, two of its rows agree in everything it has in common and not in that column.
    Only one in so many groups is looked at.
    """
    names = [f"a{i}" for i in range(width)]
    dealt = hashed.select(_by_set(sets), *names).where(F.pmod("by.a", F.lit(one_in)) == 0)
    ends = [f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)]
    groups = dealt.groupBy("by.set", "by.a", "by.b").agg(*ends)
    same = [F.col(f"min_{n}") == F.col(f"max_{n}") for n in names]
    common = groups.select("set", F.array(*same).alias("common")).where(F.exists("common", lambda equal: ~equal)).distinct()
    # For each set and column that it does not fix, the groups with most in common rule out most other sets.
    most = F.struct(F.size(F.filter("common", lambda equal: equal)).alias("size"), "common")
    found = common.groupBy("set").agg(*[F.max(F.when(~F.col("common")[i], most)).alias(n) for i, n in enumerate(names)])
    return {sum(1 << i for i, equal in enumerate(row[n]["common"]) if equal) for row in found.collect() for n in names if row[n]}


def _refuted(hashed: DataFrame, fixable: Mapping[int, int]) -> list[int]:
    """The sets in whose groups the columns that they may fix, given for each set, are not all the same."""
    sets = list(fixable)
    values = F.array(*[F.xxhash64(F.lit(0), *[f"a{i}" for i in _bits(fixable[s])]) for s in sets])
    dealt = hashed.select(_by_set(sets), values.alias("values")).select("by", F.col("values")[F.col("by.set")].alias("value"))
    groups = dealt.groupBy("by.set", "by.a", "by.b").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    return [sets[row["set"]] for row in groups.where("low != high").select("set").distinct().collect()]


def dependencies(rows: DataFrame) -> list[tuple[str, str | None]]:
    """Minimal sets of columns and the column that each fixes; None where the set is a key.

    A set is written as its columns' names in table order, joined by ', '; the empty set fixes columns that hold
    one value throughout.  It is minimal when no smaller part of it does the same.  Null equals null, but not ''.  Copies of a row
    count once, and an empty table or one with equal rows only has the empty set as its key.
    """
    width = len(rows.columns)
    hashed = _hashed(rows)
    agreeing = _first_agreements(hashed, width)
    seen: set[int] = set()
    settled: set[int] = set()
    while True:
        proposed = _proposals(agreeing, width)
        by_size = sorted(proposed, key=lambda s: (s.bit_count(), s))
        if new := [s for s in by_size if s not in seen][:SETS_PER_PASS]:
            agreeing |= _agreements(hashed, width, new, FIRST_GROUPS)
            seen.update(new)
        elif left := [s for s in by_size if s not in settled][:SETS_PER_PASS]:
            if refuted := _refuted(hashed, {s: _fixable(s, agreeing, width) for s in left}):
                agreeing |= _agreements(hashed, width, refuted)
            # A settled set is not read again: all that it does not fix is known.
            settled.update(left)
        else:
            break
    named = lambda columns: ", ".join(rows.columns[i] for i in _bits(columns))
    return [(named(s), None if i == width else rows.columns[i]) for s, fixed in proposed.items() for i in _bits(fixed)]


def column_dependencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``dependencies`` of each table: ``table_name, determinant, dependent``.  Tables are searched side by side."""
    with ThreadPoolExecutor(8) as pool:
        found = pool.map(dependencies, tables.values())
        report = [(name, *row) for name, rows in zip(tables, found, strict=True) for row in rows]
    return next(iter(tables.values())).sparkSession.createDataFrame(report, DEPENDENCIES_SCHEMA)
