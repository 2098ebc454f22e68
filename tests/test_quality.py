"""Data-quality checks and integrity reports on small frames, edge cases included."""

from __future__ import annotations

from tradelake.operators import integrity, quality


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_not_null(spark):
    df = spark.createDataFrame([("s1", ""), (None, "x")], "seller_id string, name string")
    got = {r["column_name"]: (r["null_count"], r["success"]) for r in quality.expect_not_null(df).collect()}
    assert got == {"seller_id": (1, False), "name": (0, True)}
    empty = spark.createDataFrame([], "seller_id string")
    assert [tuple(r) for r in quality.expect_not_null(empty).collect()] == [("seller_id", 0, True)]


def test_between_checks(spark):
    cases = [([0, 5, None], True, True), ([-1, 4], True, False), ([3, 6], False, False), ([None], False, True), ([], False, True)]
    for values, max_ok, all_ok in cases:
        df = spark.createDataFrame([(v,) for v in values], "score int")
        assert _one(quality.expect_max_between(df, "score", 0, 5))["success"] is max_ok, values
        assert _one(quality.expect_values_between(df, "score", 0, 5))["success"] is all_ok, values


def test_validate_sellers_performance(spark):
    good = spark.createDataFrame([("s1", 4.5), ("s2", None)], "seller_id string, avg_review_score double")
    assert all(r["success"] for r in quality.validate_sellers_performance(good).collect())
    bad = spark.createDataFrame([(None, 60.0), ("s2", 4.0)], "seller_id string, avg_review_score double")
    got = {r["check"]: (r["observed"], r["success"]) for r in quality.validate_sellers_performance(bad).collect()}
    assert got == {"not_null": (1.0, False), "max_between": (60.0, False), "values_between": (1.0, False)}
    empty = spark.createDataFrame([], "seller_id string, avg_review_score double")
    got = {r["check"]: r["success"] for r in quality.validate_sellers_performance(empty).collect()}
    assert got == {"not_null": True, "max_between": False, "values_between": True}


def test_profile_columns(spark):
    df = spark.createDataFrame([("a", None), ("", 2)], "name string, n int")
    got = sorted(tuple(r) for r in quality.profile_columns({"t": df}).collect())
    assert got == [("t", "n", "int", 2, 1), ("t", "name", "string", 2, 2)]


def test_duplicates_and_orphans(spark):
    child = spark.createDataFrame(
        [("o1", 1), ("o1", 1), ("o1", 2), ("o2", 1), ("o3", 1), (None, 1)], "order_id string, n int"
    )
    parent = spark.createDataFrame([("o1",), ("o2",)], "order_id string")
    dup = _one(integrity.duplicate_summary(child))
    assert tuple(dup) == (6, 5, 1, 3, 1)
    orphans = _one(integrity.orphans(child, "order_id", parent, "order_id"))
    assert tuple(orphans) == (5, 1, 1)
