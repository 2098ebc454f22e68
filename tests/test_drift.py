"""Drift between loads against sorting all values.  All rows are made up."""

import datetime as dt
import random
from bisect import bisect_right

from tradelake.operators.drift import drift, read_summaries, store_summaries, summarise_loads
from tradelake.session import fresh_folder

DAYS = [dt.date(2024, m, 1) for m in (1, 2, 4, 5)]


def _loads():
    rng = random.Random(4)
    draw = lambda n, factor: [(round(rng.lognormvariate(3, 1) * factor, 2), rng.choice([1, 4, 5, 5])) for _ in range(n)]
    return dict(zip(DAYS, [draw(3000, 1), draw(2500, 1), draw(4000, 2), draw(1, 2)], strict=True))


def _distance(a, b):
    a, b = sorted(a), sorted(b)
    return max(abs(bisect_right(a, x) / len(a) - bisect_right(b, x) / len(b)) for x in {*a, *b})


def _frame(spark, loads):
    rows = [(day, *row) for day, values in loads.items() for row in values]
    return spark.createDataFrame([*rows, (DAYS[0], None, None), (None, 1.0, 1)], "day date, price double, score int")


def test_distances_equal_those_of_sorted_values(spark):
    loads = _loads()
    found = {(r.column_name, r.load): r for r in drift(summarise_loads(_frame(spark, loads), "t", "day", ["price", "score"])).collect()}
    assert len(found) == 8
    for i, column in enumerate(["price", "score"]):
        first = found[column, DAYS[0]]
        assert (first.row_count, first.previous_rows, first.distance, first.drifted) == (3000, None, None, False)
        for before, day in zip(DAYS, DAYS[1:]):
            expected = _distance([r[i] for r in loads[before]], [r[i] for r in loads[day]])
            assert abs(found[column, day].distance - expected) <= 0.01
            assert found[column, day].previous_rows == len(loads[before])
    assert {key for key, row in found.items() if row.drifted} == {("price", DAYS[2])}


def test_loads_are_stored_one_by_one_and_replaced(spark):
    loads, folder = _loads(), fresh_folder(spark, "summaries")
    for day in [DAYS[1], DAYS[0], DAYS[2], DAYS[1]]:
        store_summaries(summarise_loads(_frame(spark, {day: loads[day]}).where(f"day = '{day}'"), "t", "day", ["price"]), folder)
    stored = read_summaries(spark, folder)
    assert [(r.load, r.row_count) for r in stored.orderBy("load").collect()] == [(d, len(loads[d])) for d in DAYS[:3]]
    assert [r.drifted for r in drift(stored).orderBy("load").collect()] == [False, False, True]
    assert drift(stored.limit(0)).count() == 0
