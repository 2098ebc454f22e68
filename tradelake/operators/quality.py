"""Data-quality checks and table profiles.

Every check is a single aggregation over the table (one pass, partial
aggregation on each task), whose one-row result is turned into report rows
with ``stack``.  Nothing but the final handful of numbers reaches the driver.

Edge rules: bounds are inclusive, nulls never count as out of range, a
not-null or values-between check passes on an empty table, and a
max-between check fails when there is no maximum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stack(agg_row: DataFrame, rows: Sequence[Sequence[Column]], names: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate into several rows, one per entry of ``rows``."""
    structs = [F.struct(*[c.alias(names[i]) for i, c in enumerate(r)]) for r in rows]
    return agg_row.select(F.inline(F.array(*structs)))


def expect_not_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: how many nulls, and whether there are none.  ``''`` is not null."""
    columns = list(columns or df.columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    rows = [
        [F.lit(c), F.col(f"_n{i}").cast("bigint"), F.col(f"_n{i}") == 0]
        for i, c in enumerate(columns)
    ]
    return _stack(agg, rows, ["column_name", "null_count", "success"])


def expect_max_between(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """The column's maximum must lie in ``[low, high]``; only the maximum is tested."""
    observed = F.max(F.col(column)).cast("double")
    return df.agg(observed.alias("observed_max")).select(
        F.lit(column).alias("column_name"),
        "observed_max",
        F.coalesce(F.col("observed_max").between(low, high), F.lit(False)).alias("success"),
    )


def expect_values_between(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Every non-null value must lie in ``[low, high]``."""
    c = F.col(column)
    out = F.count_if(c.isNotNull() & ((c < F.lit(low)) | (c > F.lit(high))))
    return df.agg(out.cast("bigint").alias("out_of_range")).select(
        F.lit(column).alias("column_name"), "out_of_range", (F.col("out_of_range") == 0).alias("success")
    )


def validate_sellers_performance(scorecard: DataFrame, low: float = 0.0, high: float = 5.0) -> DataFrame:
    """The three checks on the seller scorecard, computed in one pass.

    ``not_null`` on ``seller_id`` (observed: null count), ``max_between`` on
    ``avg_review_score`` (observed: the maximum) and ``values_between`` on
    ``avg_review_score`` (observed: values outside the bounds).
    """
    score = F.col("avg_review_score")
    agg = scorecard.agg(
        F.count_if(F.col("seller_id").isNull()).alias("_nulls"),
        F.max(score).cast("double").alias("_max"),
        F.count_if(score.isNotNull() & ((score < F.lit(low)) | (score > F.lit(high)))).alias("_out"),
    )
    rows = [
        [F.lit("not_null"), F.lit("seller_id"), F.col("_nulls").cast("double"), F.col("_nulls") == 0],
        [
            F.lit("max_between"),
            F.lit("avg_review_score"),
            F.col("_max"),
            F.coalesce(F.col("_max").between(low, high), F.lit(False)),
        ],
        [F.lit("values_between"), F.lit("avg_review_score"), F.col("_out").cast("double"), F.col("_out") == 0],
    ]
    return _stack(agg, rows, ["check", "column", "observed", "success"])


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): the column's type, the table's rows and the non-null count.

    One aggregation per table; ``''`` counts as present.
    """
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        agg = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)],
        )
        rows = [
            [F.lit(name), F.lit(f.name), F.lit(f.dataType.simpleString()), F.col("_rows"), F.col(f"_c{i}")]
            for i, f in enumerate(fields)
        ]
        frames.append(_stack(agg, rows, ["table_name", "column_name", "data_type", "row_count", "non_null"]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
