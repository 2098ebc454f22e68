"""Keys and dependent columns against trying every set of columns.  All rows are made up."""

import random
from itertools import combinations

import pytest

from tradelake.operators import dependencies as module
from tradelake.operators.dependencies import column_dependencies, dependencies


def _by_trying(rows, names):
    rows, found = set(rows), []
    for target in [*range(len(names)), None]:
        smaller = []
        others = [i for i in range(len(names)) if i != target]
        for size in range(len(others) + 1):
            for columns in combinations(others, size):
                if any(set(s) <= set(columns) for s in smaller):
                    continue
                seen = {}
                value = lambda row: row if target is None else row[target]
                if all(seen.setdefault(tuple(row[i] for i in columns), value(row)) == value(row) for row in rows):
                    smaller.append(columns)
                    found.append((", ".join(names[i] for i in columns), None if target is None else names[target]))
    return sorted(found, key=str)


@pytest.mark.parametrize("first_rows", [0, 5, 1_000])
def test_equal_to_trying_every_set(spark, monkeypatch, first_rows):
    monkeypatch.setattr(module, "FIRST_ROWS", first_rows)
    monkeypatch.setattr(module, "SETS_PER_PASS", 4)
    rng = random.Random(first_rows)
    names = ["id", "a", "b c", "d", "e"]
    rows = []
    for n in range(60):
        a, b = rng.choice([None, "", "x", "y"]), rng.choice([None, "", "x"])
        rows.append((n // 2 if n < 50 else None, a, b, f"{a}{b}", "same"))
    frame = spark.createDataFrame(rows + rows[:7], "id int, a string, `b c` string, d string, e string")
    found = dependencies(frame)
    assert sorted(found, key=str) == _by_trying(rows, names)
    assert ("", "e") in found


@pytest.mark.parametrize("first_groups", [1, 3, 1 << 60])
def test_sets_that_the_first_groups_do_not_refute(spark, monkeypatch, first_groups):
    monkeypatch.setattr(module, "FIRST_ROWS", 2)
    monkeypatch.setattr(module, "FIRST_GROUPS", first_groups)
    rng = random.Random(1)
    rows = [(a, b, rng.choice([a, b]), (a + b) % 3) for a in range(6) for b in range(6)]
    names = ["a", "b", "c", "d"]
    assert sorted(dependencies(spark.createDataFrame(rows, names)), key=str) == _by_trying(rows, names)
    pairs = [row[:2] for row in rows]
    assert dependencies(spark.createDataFrame(pairs, names[:2])) == [("a, b", None)]


def test_sets_that_hold_are_not_compared_column_by_column_on_all_groups(spark, monkeypatch):
    compared = []
    agreements = module._agreements
    monkeypatch.setattr(module, "_agreements", lambda *args: compared.append(args[3:]) or agreements(*args))
    rows = spark.range(2_000).selectExpr("id", "id % 10 AS shelf", "id % 10 % 2 AS side")
    assert set(dependencies(rows)) == {("id", None), ("id", "shelf"), ("id", "side"), ("shelf", "side")}
    assert set(compared) == {(module.FIRST_GROUPS,)}


def test_tables_without_differing_rows(spark):
    one = spark.createDataFrame([("x", None)] * 3, "a string, b string")
    found = {tuple(r) for r in column_dependencies({"one": one, "none": one.limit(0)}).collect()}
    assert found == {(t, "", c) for t in ("one", "none") for c in ("a", "b", None)}
