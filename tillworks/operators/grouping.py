"""Grouped aggregation and top-N helpers that take SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by(
    df: DataFrame, keys: Sequence[str | Column], **aggregations: str
) -> DataFrame:
    """Group by ``keys``, with one column for each named SQL aggregate."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )


def top_n_per_group(
    df: DataFrame, partition_by: str, order_by: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their ``rank``.

    Spark also applies the limit before the shuffle, so a large group is never sent to one task in full.
    """
    rank_sql = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS rank"
    )
    return df.selectExpr("*", rank_sql).filter(f"rank <= {n}")
