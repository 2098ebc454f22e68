"""Referential-integrity and duplicate-row reports over the raw tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.rows import row_digest

# (child table, child column, parent table, parent column) for every link
# the marts rely on.
LINKS = (
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_payments", "order_id", "orders", "order_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
)


def orphans(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: child rows with a value, those pointing to no parent, and distinct such values.

    Child rows are first counted per value, so a value held by a large share
    of the rows (one dominant seller, say) becomes a single row before the
    anti-join's shuffle.
    """
    per_value = (
        child.where(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    parents = parent.select(F.col(parent_column).alias("_parent")).distinct()
    flagged = per_value.join(parents, F.col("_value") == F.col("_parent"), "left")
    missing = F.col("_parent").isNull()
    return flagged.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(missing, F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(missing).cast("bigint").alias("orphan_keys"),
    )


def orphan_report(
    tables: Mapping[str, DataFrame],
    links: Sequence[tuple[str, str, str, str]] = LINKS,
    display_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per parent-child link: child rows, orphan rows and orphan keys.

    ``display_names`` renames tables in the report (for example ``orders``
    shown as ``order_headers``).
    """
    names = dict(display_names or {})
    frames = []
    for child, child_col, parent, parent_col in links:
        frames.append(
            orphans(tables[child], child_col, tables[parent], parent_col).select(
                F.lit(names.get(child, child)).alias("child_table"),
                F.lit(child_col).alias("child_column"),
                F.lit(names.get(parent, parent)).alias("parent_table"),
                "child_rows",
                "orphan_rows",
                "orphan_keys",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_summary(df: DataFrame) -> DataFrame:
    """One row: rows, distinct rows, exact repeats, first-column values and shared first-column values.

    Exact copies are found by grouping on the first column and a digest of the whole row (nulls equal),
    so long texts stay where they are.  A first-column value is shared when
    two or more *different* rows carry it.
    """
    rows = df.select(F.col(f"`{df.columns[0]}`").alias("_key"), row_digest(df.columns).alias("_row"))
    distinct_rows = rows.groupBy("_key", "_row").agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy("_key").agg(
        F.count(F.lit(1)).alias("_variants"), F.sum("_copies").alias("_rows")
    )
    known = F.col("_key").isNotNull()
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(known).cast("bigint").alias("key_values"),
        F.count_if(known & (F.col("_variants") >= 2)).cast("bigint").alias("shared_keys"),
    ).select(
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
        "key_values",
        "shared_keys",
    )


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``duplicate_summary`` for each table, one row per table."""
    frames = [duplicate_summary(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
