"""The whole job on a landing folder the test writes: publish, rerun, and a failed check."""

from __future__ import annotations

import csv
import os

import pytest

from tests.fixture_rows import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS, SELLERS
from tradelake import schemas
from tradelake.plans.etl import JobFailed, run_etl
from tradelake.sources import catalog

PREFIX = "shop"
TABLES = {
    "orders": (schemas.ORDERS, ORDERS),
    "order_items": (schemas.ORDER_ITEMS, ITEMS),
    "order_payments": (schemas.ORDER_PAYMENTS, PAYMENTS),
    "order_reviews": (schemas.ORDER_REVIEWS, REVIEWS),
    "customers": (schemas.CUSTOMERS, CUSTOMERS),
    "sellers": (schemas.SELLERS, SELLERS),
    "products": (schemas.PRODUCTS_RAW, PRODUCTS),
}


def write_landing(folder, overrides=None):
    os.makedirs(folder, exist_ok=True)
    for table, (schema, rows) in TABLES.items():
        rows = (overrides or {}).get(table, rows)
        with open(os.path.join(folder, f"{PREFIX}_{table}_dataset.csv"), "w", newline="", encoding="utf-8") as f:
            w = csv.writer(f, lineterminator="\r\n")
            w.writerow([field.name for field in schema.fields])
            for r in rows:
                w.writerow(["" if v is None else v for v in r])


def _dbs(spark, tmp_path, label):
    lake, wh = f"lake_{label}", f"wh_{label}"
    catalog.ensure_database(spark, lake, str(tmp_path / lake))
    catalog.ensure_database(spark, wh, str(tmp_path / wh))
    return lake, wh


def test_run_and_rerun(spark, tmp_path):
    landing = str(tmp_path / "landing")
    write_landing(landing)
    lake, wh = _dbs(spark, tmp_path, "etl")
    report = {r["table_name"]: (r["status"], r["row_count"]) for r in run_etl(spark, landing, lake, PREFIX, wh).collect()}
    assert report == {
        "order_items_detailed": ("ok", 7),
        "sellers_performance": ("ok", 6),
        "customers": ("ok", 4),
        "customer_experience": ("ok", 4),
        "order_reviews": ("ok", 3),
    }
    # Changed exports: one more review.  A rerun rebuilds every mart.
    extra = REVIEWS + [("r4", "o3", 2, "", "", REVIEWS[0][5], REVIEWS[0][6])]
    write_landing(landing, {"order_reviews": extra})
    again = {r["table_name"]: r["row_count"] for r in run_etl(spark, landing, lake, PREFIX, wh).collect()}
    assert again["order_reviews"] == 4
    c3 = [r for r in catalog.read_table(spark, wh, "customer_experience").collect() if r["customer_id"] == "c3"][0]
    assert c3["qty_reviews"] == 1


def test_failed_check_publishes_nothing(spark, tmp_path):
    landing = str(tmp_path / "landing")
    # A made-up review score of 60 on the order of s4's only line.
    bad_reviews = REVIEWS + [("r9", "o9", 60, "", "", REVIEWS[0][5], REVIEWS[0][6])]
    orders = ORDERS + [("o9", "c4", "delivered") + ORDERS[0][3:]]
    write_landing(landing, {"order_reviews": bad_reviews, "orders": orders})
    lake, wh = _dbs(spark, tmp_path, "bad")
    with pytest.raises(JobFailed):
        run_etl(spark, landing, lake, PREFIX, wh)
    assert spark.sql(f"SHOW TABLES IN {wh}").count() == 0
    # After a good run, a failing run leaves the published tables as they were.
    write_landing(landing)
    run_etl(spark, landing, lake, PREFIX, wh)
    before = {t: catalog.read_table(spark, wh, t).count() for t in ("order_reviews", "sellers_performance")}
    write_landing(landing, {"order_reviews": bad_reviews, "orders": orders})
    with pytest.raises(JobFailed, match="checks"):
        run_etl(spark, landing, lake, PREFIX, wh)
    after = {t: catalog.read_table(spark, wh, t).count() for t in ("order_reviews", "sellers_performance")}
    assert after == before


def test_missing_export_stops_the_job(spark, tmp_path):
    landing = str(tmp_path / "landing")
    write_landing(landing)
    os.remove(os.path.join(landing, f"{PREFIX}_sellers_dataset.csv"))
    lake, wh = _dbs(spark, tmp_path, "missing")
    with pytest.raises(JobFailed, match="sellers"):
        run_etl(spark, landing, lake, PREFIX, wh)


def test_build_keeps_existing_marts_when_asked(spark, tmp_path):
    from tradelake.plans.etl import build_analytical_tables, load_landed_tables

    landing = str(tmp_path / "landing")
    write_landing(landing)
    lake, _ = _dbs(spark, tmp_path, "keep")
    load_landed_tables(spark, landing, lake, PREFIX).collect()
    catalog.replace_table(spark.createDataFrame([("stale",)], "note string"), lake, "paid_orders")
    kept = dict(tuple(r) for r in build_analytical_tables(spark, lake, keep_existing=True).collect())
    assert kept["paid_orders"] == 1 and kept["order_items_detailed"] == 7
    assert catalog.read_table(spark, lake, "paid_orders").columns == ["note"]
    rebuilt = dict(tuple(r) for r in build_analytical_tables(spark, lake).collect())
    assert rebuilt["paid_orders"] == 6
    assert "order_id" in catalog.read_table(spark, lake, "paid_orders").columns


def test_bucketed_lake_gives_the_same_marts(spark, tmp_path):
    from tests.compare import spark_rows
    from tradelake.plans.etl import _mart_builders, load_landed_tables

    landing = str(tmp_path / "landing")
    write_landing(landing)
    plain, _ = _dbs(spark, tmp_path, "plain")
    bucketed, _ = _dbs(spark, tmp_path, "bucketed")
    load_landed_tables(spark, landing, plain, PREFIX, order_buckets=1).collect()
    load_landed_tables(spark, landing, bucketed, PREFIX, order_buckets=4).collect()
    details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {bucketed}.order_items").collect()}
    assert details.get("Num Buckets") == "4" and "order_id" in details.get("Bucket Columns", "")
    expected, actual = _mart_builders(spark, plain), _mart_builders(spark, bucketed)
    for name in expected:
        assert spark_rows(actual[name]()) == spark_rows(expected[name]()), name


def test_order_tables_have_buckets_for_every_core():
    """One task writes and joins a bucket, so a few hundred megabytes already take several."""
    assert catalog.bucket_count(0) == 1
    assert catalog.bucket_count(256 << 20) == 8
    assert catalog.bucket_count(1 << 60) == catalog.MAX_BUCKETS


def test_command_line_runs_the_job(spark, tmp_path):
    from tradelake.__main__ import main

    landing = str(tmp_path / "landing")
    write_landing(landing)
    args = ["etl", "--landing", landing, "--lake", "cli_lake", "--warehouse", "cli_wh", "--prefix", PREFIX,
            "--lake-location", str(tmp_path / "cli_lake"), "--warehouse-location", str(tmp_path / "cli_wh")]
    assert main(args) == 0
    assert catalog.read_table(spark, "cli_wh", "order_reviews").count() == len(REVIEWS)


def test_command_line_takes_a_database(spark, tmp_path, monkeypatch):
    """The options reach the job as a connection; the properties here are made up."""
    from tradelake import __main__ as command

    properties = tmp_path / "connection.json"
    properties.write_text('{"user": "etl"}')
    seen = {}

    def job(session, landing, lake, prefix, **target):
        seen.update(target)
        return session.range(1)

    monkeypatch.setattr(command, "run_etl", job)
    args = ["etl", "--landing", "x", "--lake", "cli_db_lake", "--prefix", PREFIX, "--lake-location", str(tmp_path / "lake")]
    assert command.main([*args, "--jdbc-url", "jdbc:made-up", "--jdbc-properties", str(properties)]) == 0
    assert seen == {"warehouse": None, "jdbc": catalog.JdbcTarget("jdbc:made-up", {"user": "etl"})}
