"""Row checks of the raw tables: every row is either trusted or quarantined with its reasons.

The marts join the raw tables on keys that nothing enforces.  This step tells
beforehand which rows will find no parent, repeat another row or hold values
that can't be right, without dropping any of them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.measures import parse_measure
from tradelake.operators.integrity import LINKS
from tradelake.operators.joins import hot_keys, lookup_join
from tradelake.schemas import PRODUCT_MEASURES

SCORE_BOUNDS = (0, 5)
ORDER_STEPS = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
)
#: Second key column of the tables whose first one does not name a row; reviews are named by review and order.
SECOND_KEYS = {"order_items": "order_item_id", "order_payments": "payment_sequential", "order_reviews": "order_id"}


def _value_reasons(table: str) -> dict[str, Column]:
    """What can be wrong with the values of one row, by reason."""
    if table == "order_reviews":
        return {"score_range": ~F.col("review_score").between(*SCORE_BOUNDS)}
    if table == "orders":
        steps = F.array_compact(F.array(*ORDER_STEPS))
        return {"time_order": steps != F.array_sort(steps)}
    if table == "products":
        unreadable = [parse_measure(c).isNull() & (F.trim(c) != "") for c in PRODUCT_MEASURES]
        return {"unreadable_number": reduce(lambda a, b: a | b, [F.coalesce(u, F.lit(False)) for u in unreadable])}
    return {}


def check_rows(tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    """All rows of ``tables[table]`` with ``reasons``, the sorted list of what is wrong with each.

    ``missing_parent``: a key has no row in its parent table, quarantined
    parents included; a null key has none.  ``repeated_row``: a copy, equal in all columns, beyond the first.
    ``score_range``, ``time_order`` and ``unreadable_number`` concern review
    scores, the times of an order and product measures; nulls are never wrong there.
    """
    rows = tables[table]
    columns = rows.columns
    # Copies are counted on each task first, and written out again once their parents are looked up.
    checked = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    missing = F.lit(False)
    for child, key, parent, parent_key in LINKS:
        if child == table:
            found = f"_{parent}"
            parents = tables[parent].select(F.col(parent_key).alias(found)).where(F.col(found).isNotNull()).distinct()
            # Orders and buyers have few rows each; a product or seller may hold a large share of the lines.
            hot = hot_keys(rows, key) if parent in ("products", "sellers") else None
            checked = lookup_join(checked, parents, key, found, hot=hot)
            missing = missing | F.col(found).isNull()
    copy = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))
    checked = checked.withColumn("_missing", missing).withColumn("_copy", copy)
    reasons = {"missing_parent": F.col("_missing"), "repeated_row": F.col("_copy") > 1, **_value_reasons(table)}
    listed = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in sorted(reasons.items())]))
    return checked.select(*columns, listed.alias("reasons"))


def split_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Write every table below ``folder`` and return its trusted rows, and its quarantined rows with ``reasons``.

    Each table is checked and written once, as ``<folder>/<table>`` with the
    partitions ``quarantined=false`` and ``quarantined=true``.
    """
    out = {}
    for table, rows in tables.items():
        checked = check_rows(tables, table).withColumn("quarantined", F.size("reasons") > 0)
        checked.write.partitionBy("quarantined").parquet(f"{folder}/{table}")
        saved = rows.sparkSession.read.schema(checked.schema).parquet(f"{folder}/{table}")
        trusted = saved.where(~F.col("quarantined")).select(rows.columns)
        out[table] = trusted, saved.where("quarantined").drop("quarantined")
    return out


def quarantine_report(quarantined: Mapping[str, DataFrame], display_names: Mapping[str, str] | None = None) -> DataFrame:
    """One row per quarantined row of all tables: its table, its key as text and its reasons."""
    names = display_names or {}

    def keys(table: str, rows: DataFrame) -> DataFrame:
        second = F.col(SECOND_KEYS[table]) if table in SECOND_KEYS else F.lit(None)
        return rows.select(
            F.lit(names.get(table, table)).alias("table_name"), F.col(rows.columns[0]).cast("string").alias("key_1"),
            second.cast("string").alias("key_2"), "reasons",
        )

    return reduce(DataFrame.unionByName, [keys(table, rows) for table, rows in quarantined.items()])
