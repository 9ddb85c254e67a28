"""Skew-resistant running aggregates and consecutive row numbering.

A plain window sorts all rows of a key in one task, which fails on a hot key such as a dominant
commodity, user or currency. These operators split the ordered rows into slices, run a window within
each slice, and propagate only one summary row per slice to the later slices.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillworks.operators.grouping import aggregate_by
from tillworks.scratch import checkpoint, materialize_with_metric

SLICE_COLUMN = "_slice"
BLOCK_BITS = 14
# monotonically_increasing_id() stores the row index within a partition in this many low bits.
ROW_BITS = 33

SortOrder = Sequence[str | Column]
Measure = tuple[Callable[[str], Column], str]


def slice_by_counter(counter_col: str) -> Column:
    """Assign slices of bounded size, without sampling, from a counter that is unique within its key."""
    return F.shiftright(counter_col, BLOCK_BITS)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    slice_expr: Column | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add aggregates over the strictly preceding rows with the same key, or null if there are none.

    A measure pairs ``F.sum``, ``F.min`` or ``F.max`` with the SQL expression to aggregate.
    ``slice_expr`` must be non-decreasing in ``order_by``. By default the rows are range-partitioned
    and checkpointed, because Spark would sample different boundaries on each evaluation.
    """
    if slice_expr is None:
        partitioned = df.repartitionByRange(*keys, *order_by)
        sliced = checkpoint(
            partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id())
        )
    else:
        sliced = df.withColumn(SLICE_COLUMN, slice_expr)
    inputs = sliced.selectExpr(
        "*",
        "true AS _own",
        *(f"{sql} AS {name}" for name, (_, sql) in measures.items()),
    )
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in measures.items()}

    def aggregate_preceding(
        input_df: DataFrame, partition_cols: Sequence[str], sort_cols: SortOrder
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumns(
            {name: expr.over(window) for name, expr in agg_exprs.items()}
        )

    slice_summaries = inputs.groupBy(*keys, SLICE_COLUMN).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    seed_rows = aggregate_preceding(slice_summaries, keys, [SLICE_COLUMN]).dropna(
        how="all", subset=list(measures)
    )
    # A seed row holds the aggregates of the preceding slices. It sorts first in its slice and is dropped afterwards.
    seeded = inputs.unionByName(seed_rows, allowMissingColumns=True)
    if slice_expr is None:
        seeded = _one_task_per_slice(seeded, sliced)
    aggregated = aggregate_preceding(seeded, [SLICE_COLUMN, *keys], ["_own", *order_by])
    return aggregated.filter("_own").drop("_own", SLICE_COLUMN)


def with_sort_key(
    df: DataFrame, order_by: SortOrder, output_col: str, num_slices: int | None = None
) -> DataFrame:
    """Add a non-consecutive key that increases with ``order_by``. Materialize the result before reusing it.

    Spark sizes the slices by input bytes. Set ``num_slices`` if the rows will get much wider downstream.
    """
    if num_slices == 1:
        partitioned = df.coalesce(1)
    else:
        partitioned = (
            df.repartitionByRange(num_slices, *order_by)
            if num_slices
            else df.repartitionByRange(*order_by)
        )
    return partitioned.sortWithinPartitions(*order_by).selectExpr(
        "*",
        f"spark_partition_id() AS {SLICE_COLUMN}",
        f"monotonically_increasing_id() AS {output_col}",
    )


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers from 1, sorted by ``order_by``. Return the rows and their count."""
    sorted_df = checkpoint(with_sort_key(df, order_by, output_col))
    slice_counts = aggregate_by(
        sorted_df, [SLICE_COLUMN], **{output_col: "count(1)"}
    ).collect()
    offset_sql, row_count = _build_slice_offset_sql(slice_counts, output_col)
    return (
        sorted_df.withColumn(
            output_col, F.expr(f"{offset_sql} + ({output_col} & {2**ROW_BITS - 1}) + 1")
        ).drop(SLICE_COLUMN),
        row_count,
    )


def repartition_by_slice(
    df: DataFrame, sorted_df: DataFrame, sort_key: str
) -> DataFrame:
    """Repartition by the slice encoded in ``sort_key`` to match ``sorted_df``, a materialized `with_sort_key` result."""
    sliced = df.withColumn(
        SLICE_COLUMN, F.expr(f"int(shiftright({sort_key}, {ROW_BITS}))")
    )
    return (
        sliced.coalesce(1)
        if sorted_df.rdd.getNumPartitions() == 1
        else _one_task_per_slice(sliced, sorted_df)
    )


def with_running_counters(
    df: DataFrame, sort_key: str, **counters: str
) -> tuple[DataFrame, dict[str, int]]:
    """Add gapless running counters to the output of `repartition_by_slice`, without another shuffle.

    Each counter is a SQL condition: matching rows get its next number, and other rows get null.
    Returns the checkpointed rows and the final value of each counter.
    """
    window_sql = f"PARTITION BY {SLICE_COLUMN} ORDER BY {sort_key}"
    counted = df.selectExpr(
        "*",
        f"lead({sort_key}) OVER ({window_sql}) IS NULL AS _last",
        *(
            f"count_if({condition}) OVER ({window_sql} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name, condition in counters.items()
        ),
    )
    slice_counts_sql = (
        f"collect_list(IF(_last, struct({SLICE_COLUMN}, {', '.join(counters)}), NULL))"
    )
    checkpointed, slice_counts = materialize_with_metric(
        counted, slice_counts_sql, store=checkpoint
    )
    counter_exprs, totals = {}, {}
    for name, condition in counters.items():
        offset_sql, totals[name] = _build_slice_offset_sql(slice_counts, name)
        counter_exprs[name] = F.expr(f"IF({condition}, {offset_sql} + {name}, NULL)")
    return checkpointed.withColumns(counter_exprs).drop(SLICE_COLUMN, "_last"), totals


def _one_task_per_slice(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Partition directly by slice id, since hashing would give some tasks several slices and others none."""
    return df.repartitionById(max(reference_df.rdd.getNumPartitions(), 1), SLICE_COLUMN)


def _build_slice_offset_sql(
    slice_counts: list[Row], counter_col: str
) -> tuple[str, int]:
    """Return SQL for a counter's starting offset in each row's slice, and the counter's overall total.

    ``slice_counts`` has one row per slice (shuffle partition), regardless of data volume.
    """
    counts = {row[SLICE_COLUMN]: row[counter_col] for row in slice_counts}
    offsets = [
        0,
        *accumulate(counts.get(i, 0) for i in range(max(counts, default=0) + 1)),
    ]
    return (
        f"get(array({', '.join(f'{offset}L' for offset in offsets)}), {SLICE_COLUMN})",
        offsets[-1],
    )
