"""Establish a global processing order (the service order) for messages across all topic partitions."""

from bisect import bisect_left
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillworks.operators.grouping import aggregate_by
from tillworks.operators.running import (
    SLICE_COLUMN,
    slice_by_counter,
    number_rows,
    with_preceding_aggregates,
)
from tillworks.scratch import materialize

MESSAGE_KEY = ["msg_partition", "msg_offset"]
SERVICE_ORDER = ["service_ts", *MESSAGE_KEY]

MESSAGES_PER_SLICE = 150_000
# Slice boundaries fall at the ends of runs of offsets. About this many runs are sampled per slice.
RUNS_PER_SLICE = 256
# A run with more rows per offset than this has enough duplicates to overload its slice.
SKEW_THRESHOLD = 16


def deduplicate_messages(raw_messages: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages by topic partition and offset."""
    return raw_messages.dropDuplicates(MESSAGE_KEY)


def with_partition_history(messages: DataFrame) -> DataFrame:
    """Add ``previous_offset`` and ``clock_before``, the latest arrival time at any lower offset in the partition."""
    return with_preceding_aggregates(
        messages,
        ["msg_partition"],
        ["msg_offset"],
        slice_by_counter("msg_offset"),
        previous_offset=(F.max, "msg_offset"),
        clock_before=(F.max, "arrival_ts"),
    )


def with_service_time(messages: DataFrame) -> DataFrame:
    """Add ``service_ts``, the running maximum of the arrival time within each topic partition."""
    return (
        with_partition_history(messages)
        .selectExpr("*", "greatest(arrival_ts, clock_before) AS service_ts")
        .drop("previous_offset", "clock_before")
    )


def sequence_messages(messages: DataFrame) -> DataFrame:
    """Add ``service_ts`` and ``seq``, a consecutive sequence number in service order."""
    numbered, _ = number_rows(with_service_time(messages), SERVICE_ORDER, "seq")
    return numbered


def in_service_order(
    raw_messages: DataFrame, estimated_rows: int, due_time: Column
) -> DataFrame:
    """Deduplicate messages and add ``service_ts`` and a `with_sort_key`-style ``seq``, shuffling payloads once.

    ``due_time`` is used as the arrival time. Each task processes one slice of the service order independently,
    because earlier slices can delay a message at most until the start time of its own slice.
    ``estimated_rows`` affects only how the work is partitioned. Materialize the result before reusing it.
    """
    spark = raw_messages.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    num_slices = parallelism * ceil(estimated_rows / (parallelism * MESSAGES_PER_SLICE))
    messages = raw_messages.dropna(subset=MESSAGE_KEY).withColumn(
        "_due", F.unix_micros(due_time)
    )
    boundaries = []
    if num_slices > 1:
        run_width = ceil(estimated_rows / (num_slices * RUNS_PER_SLICE))
        runs = _sample_offset_runs(messages, run_width)
        boundaries = _choose_slice_boundaries(
            runs,
            [min(max(run.size, run_width), SKEW_THRESHOLD * run_width) for run in runs],
            num_slices,
        )
        if any(run.size > SKEW_THRESHOLD * run_width for run in runs):
            messages = deduplicate_messages(messages)
    window_sql = f"PARTITION BY msg_partition, {SLICE_COLUMN} ORDER BY msg_offset"
    return (
        _partition_by_service_slice(messages, boundaries)
        .selectExpr(
            *raw_messages.columns,
            f"timestamp_micros(max(_due) OVER ({window_sql} ROWS UNBOUNDED PRECEDING)) AS service_ts",
            f"lag(msg_offset) OVER ({window_sql}) <=> msg_offset AS _copy",
        )
        .filter("NOT _copy")
        .drop("_copy")
        .sortWithinPartitions(*SERVICE_ORDER)
        .selectExpr(
            "*",
            f"spark_partition_id() AS {SLICE_COLUMN}",
            "monotonically_increasing_id() AS seq",
        )
    )


def with_service_period(raw_messages: DataFrame, boundaries: list[int]) -> DataFrame:
    """Add ``period``, the number of ``boundaries`` (epoch microseconds) at or before a row's service time.

    A topic partition crosses a boundary at its first offset that arrives at or after it, so the messages
    themselves need no sorting.
    """
    if not boundaries:
        return raw_messages.withColumn("period", F.lit(0))
    offsets_sql = ", ".join(
        f"min(msg_offset) FILTER (WHERE unix_micros(arrival_ts) >= {boundary})"
        for boundary in boundaries
    )
    boundary_offsets = materialize(
        aggregate_by(raw_messages, ["msg_partition"], borders=f"array({offsets_sql})")
    )
    return raw_messages.join(boundary_offsets, "msg_partition").selectExpr(
        *raw_messages.columns,
        "size(filter(borders, border -> border <= msg_offset)) AS period",
    )


def _sample_offset_runs(messages: DataFrame, run_width: int) -> list[Row]:
    """Sample runs of ``run_width`` offsets, sorted by the service order of their last message.

    A run with fewer rows than offsets is sampled with proportional probability, and then represents a full run.
    """
    run_id = F.expr(f"msg_offset div {run_width} AS run")
    runs = aggregate_by(
        messages,
        ["msg_partition", run_id],
        latest="max(_due)",
        last="max(msg_offset)",
        size="count(1)",
    )
    run_ends = runs.selectExpr(
        "max(latest) OVER (PARTITION BY msg_partition ORDER BY run) AS served",
        "msg_partition",
        "last",
        "size",
    )
    return sorted(
        run_ends.filter(
            f"served IS NOT NULL AND pmod(xxhash64(msg_partition, last), {run_width}) < size"
        ).collect()
    )


def _choose_slice_boundaries(
    runs: list[Row], weights: list[int], num_slices: int
) -> list[Row]:
    cumulative_weights = list(accumulate(weights))
    boundary_indices = {
        bisect_left(cumulative_weights, cumulative_weights[-1] * i / num_slices)
        for i in range(1, num_slices)
        if runs
    }
    return [runs[index] for index in sorted(boundary_indices)]


def _partition_by_service_slice(
    messages: DataFrame, boundaries: list[Row]
) -> DataFrame:
    """Create one Spark partition per slice between ``boundaries``, and clamp ``_due`` to at least the slice's start.

    As in `with_service_period`, a topic partition crosses a boundary at its first offset due at or after it.
    """
    if not boundaries:
        return messages.coalesce(1).withColumn(SLICE_COLUMN, F.spark_partition_id())
    format_sort_key = "struct({} AS _due, {} AS msg_partition, {} AS msg_offset)".format
    boundaries_sql = f"array({', '.join(format_sort_key(f'{boundary.served}L', boundary.msg_partition, f'{boundary.last}L') for boundary in boundaries)})"
    # A boundary message's service time may be later than its due time, so also include it under its service time.
    sort_keys = messages.select("_due", *MESSAGE_KEY).union(
        messages.sparkSession.sql(f"SELECT inline({boundaries_sql})")
    )
    bucketed_keys = _with_bucket_index(
        sort_keys,
        boundaries_sql,
        format_sort_key("_due", *MESSAGE_KEY),
        len(boundaries),
    )
    slice_starts = aggregate_by(
        bucketed_keys, ["msg_partition", "_passed"], start="min(msg_offset)"
    ).selectExpr(
        "msg_partition",
        "start",
        "max(_passed) OVER (PARTITION BY msg_partition ORDER BY start) AS slice",
    )
    boundary_offsets = aggregate_by(
        slice_starts,
        ["msg_partition"],
        _starts="sort_array(collect_list(start))",
        _slices="sort_array(collect_list(slice))",
    )
    return (
        _with_bucket_index(
            messages.join(F.broadcast(boundary_offsets), "msg_partition"),
            "_starts",
            "msg_offset",
            len(boundaries) + 1,
        )
        .selectExpr(
            *messages.columns, f"element_at(_slices, _passed) AS {SLICE_COLUMN}"
        )
        .withColumn(
            "_due",
            F.expr(f"greatest(_due, get({boundaries_sql}, {SLICE_COLUMN} - 1)._due)"),
        )
        .repartitionById(len(boundaries) + 1, SLICE_COLUMN)
    )


def _with_bucket_index(
    df: DataFrame, boundaries_sql: str, value_sql: str, max_boundaries: int
) -> DataFrame:
    """Binary search up to ``max_boundaries`` sorted boundaries and add ``_passed``, the count at or below the value."""
    df = df.withColumn("_passed", F.lit(0))
    for step in (2**bit for bit in reversed(range(max_boundaries.bit_length()))):
        increment_sql = (
            f"IF(get({boundaries_sql}, _passed + {step - 1}) <= {value_sql}, {step}, 0)"
        )
        df = df.withColumn("_passed", F.expr(f"_passed + {increment_sql}"))
    return df
