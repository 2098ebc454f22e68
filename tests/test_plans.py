"""Physical plans of the marts and reports: no Python in the hot path, no cartesian
products, no window over the whole table, and scans that read only needed columns."""

from __future__ import annotations

import os
import re

import pytest

from tradelake.plans import block_jobs, mart_jobs, marts, report_jobs
from tradelake.sources.snapshot import clean_products, read_tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _first_argument(text: str) -> str:
    """The first top-level argument of a call whose text starts after its ``(``."""
    depth = 0
    for i, ch in enumerate(text):
        if ch in "([":
            depth += 1
        elif ch in ")]":
            if depth == 0:
                return text[:i]
            depth -= 1
        elif ch == "," and depth == 0:
            return text[:i]
    return text


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs with no partition columns (they start with an ordering or the frame)."""
    found = []
    for line in plan.splitlines():
        for part in line.split("windowspecdefinition(")[1:]:
            first = _first_argument(part)
            if first.startswith("specifiedwindowframe") or " ASC" in first or " DESC" in first:
                found.append(line.strip())
    return found


def _check(plan: str, name: str):
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"
    # A window without a partition list would pull every row into one task.
    assert not unpartitioned_windows(plan), f"{name}: unpartitioned window"


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def shuffle_joins(spark):
    """Plan as at scale: no broadcast from small test tables, no run-time re-planning."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


def test_marts_have_clean_plans(spark, folder, shuffle_joins):
    items, orders, sellers, customers, payments, reviews, products = read_tables(
        spark, folder, "order_items", "orders", "sellers", "customers", "order_payments", "order_reviews", "products"
    )
    frames = {
        "paid_orders": marts.paid_orders(items, orders, sellers, customers, payments),
        "sellers_performance": marts.sellers_performance(sellers, items, orders, reviews, products),
        "sellers_performance_documented": marts.sellers_performance(
            sellers, items, orders, reviews, products, documented=True
        ),
        "customer_experience": marts.customer_experience(customers, orders, reviews, items),
        "order_items_detailed": marts.order_items_detailed(items, clean_products(products), sellers, orders, customers),
    }
    for name, df in frames.items():
        _check(_plan(df), name)


REPORTS = [
    (module, n)
    for module in (report_jobs, block_jobs)
    for n in dir(module)
    if n.endswith("_job") and n not in ("customer_segments_job", "approx_top_products_job")
]


@pytest.mark.parametrize("module,job", REPORTS, ids=[n for _, n in REPORTS])
def test_reports_have_clean_plans(spark, folder, shuffle_joins, module, job):
    name = job[: -len("_job")]
    df = getattr(module, job)(spark, folder)
    plan = _plan(df)
    if name == "top_sellers_by_revenue":
        # The ranking window runs over the ten rows kept by the limit only.
        assert "TakeOrderedAndProject" in plan and len(unpartitioned_windows(plan)) == 1
        plan = "\n".join(line for line in plan.splitlines() if "Window [" not in line)
    if name == "open_orders_per_day":
        # Its two running sums cover one row per calendar day, after all orders are added up.
        assert len(unpartitioned_windows(plan)) == 2
        plan = "\n".join(line for line in plan.splitlines() if "Window [" not in line)
    if name == "city_directory":
        # Python sees each spelling with accents once.
        lines = plan.splitlines()
        python = [i for i, line in enumerate(lines) if "ArrowEvalPython" in line]
        assert len(python) == 1 and "HashAggregate" in lines[python[0] + 1] + lines[python[0] + 2]
        plan = "\n".join(line for line in lines if "pythonUDF" not in line)
    _check(plan, name)


def test_scans_read_only_needed_columns(spark, folder):
    plan = report_jobs.seller_activity_by_state_job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    item_scans = [line for line in plan.splitlines() if "order_items.parquet" in line or "ReadSchema" in line]
    assert any("struct<seller_id:string,price:decimal(12,2)>" in line for line in item_scans), item_scans


def test_status_filters_reach_the_scan(spark, folder):
    df = report_jobs.delivery_delay_by_state_job(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_delivered_customer_date)" in plan


def test_mart_job_saves_lake_table(spark, folder):
    stored = mart_jobs.order_items_detailed_job(spark, folder, lake="plan_check_lake")
    assert spark.catalog.tableExists("plan_check_lake.order_items_detailed")
    assert stored.count() == read_tables(spark, folder, "order_items")[0].count()


@pytest.mark.parametrize("documented", [False, True])
def test_scorecard_scans_the_lines_twice(spark, folder, shuffle_joins, documented):
    """Once for the measures, once for the categories."""
    tables = read_tables(spark, folder, "sellers", "order_items", "orders", "order_reviews", "products")
    plan = _plan(marts.sellers_performance(*tables, documented=documented))
    assert plan.count("order_items.parquet") == 2


def test_orders_find_their_buyer_record_without_a_join(spark, folder, shuffle_joins):
    """The order headers name it, so the buyers are read once, for their keys."""
    tables = read_tables(spark, folder, "customers", "orders", "order_reviews", "order_items")
    assert _plan(marts.customer_experience(*tables)).count("customers.parquet") == 1
