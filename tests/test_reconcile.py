"""Differences between two copies of a table against counting the rows.  All rows are made up."""

import random
from collections import Counter

import pytest

from tradelake.operators.reconcile import differing_keys

SCHEMA = "id string, a string, b string, n int"


@pytest.mark.parametrize("ranges", [1, 8, 16_384])
def test_differences_equal_counting_rows(spark, ranges):
    rng = random.Random(2)
    left = [(rng.choice([None, "", *"abcdefgh"]), rng.choice([None, "", "x"]), rng.choice([None, "", "x"]), rng.randrange(2)) for _ in range(300)]
    right = rng.sample(left, len(left))
    right = [*right[3:], right[5], ("a", None, "x", None), ("new", "", None, 1)]
    left.append(("a", "x", None, None))
    more, fewer = Counter(left) - Counter(right), Counter(right) - Counter(left)
    keys = {row[0] for row in (*more, *fewer)}
    count = lambda rows, key: sum(n for row, n in rows.items() if row[0] == key)
    found = differing_keys(spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA), ranges).collect()
    assert {tuple(r) for r in found} == {(key, count(more, key), count(fewer, key)) for key in keys}


def test_equal_tables_give_no_row(spark):
    rows = spark.createDataFrame([("a", "x", None, 1)] * 3 + [(None, None, None, None)], SCHEMA)
    assert differing_keys(rows, rows.orderBy("n")).count() == 0
    assert differing_keys(rows.limit(0), rows.limit(0)).count() == 0
    with pytest.raises(ValueError, match="columns differ"):
        differing_keys(rows, rows.drop("n"))
