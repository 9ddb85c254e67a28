"""Streaming jobs that archive and monitor the order topic.

Messages may be out of order, duplicated or arbitrarily late. Each job keeps aggregates that
merge by sum, min and max, so results are independent of delivery order and micro-batch boundaries.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_start,
    utc_day,
)
from tillworks.operators.decoding import decode
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.pricing import quote
from tillworks.operators.skew import lookup
from tillworks.plans.inputs import read_rates
from tillworks.scratch import checkpoint, materialize_with_metric
from tillworks.sources.store import Store, Table
from tillworks.sources.tables import SCHEMAS, read_table
from tillworks.streaming.batches import (
    TRIGGER_EVERY_3_SECONDS,
    Trigger,
    commit_each_batch,
)
from tillworks.streaming.receipts import MESSAGE_ID_SPEC
from tillworks.streaming.replay import Replay, create_empty_store, replay_with_restart

BATCH_SECONDS = 3
WINDOWS_PER_MINUTE = range(MINUTE // BATCH_SECONDS)
TIMEOUT_SECONDS = 50

ARCHIVE = Table(
    "archive",
    f"{SCHEMAS['raw_orders']}, status string, day date",
    partition_by=("day",),
)
TRAFFIC = Table(
    "traffic",
    "minute_start timestamp, partitions array<int>, unusable bigint, line_count bigint, "
    "loads array<bigint>",
    key=("minute_start",),
    merge={
        "partitions": "array_distinct(flatten(collect_set(partitions)))",
        "unusable": "sum(unusable)",
        "line_count": "sum(line_count)",
        "loads": f"array({', '.join(f'sum(loads[{i}])' for i in WINDOWS_PER_MINUTE)})",
    },
)
REQUESTS = Table(
    "requests",
    "rid string, first struct<arrival_ts: timestamp, msg_partition: int, msg_offset: bigint>, "
    "last_ts timestamp, messages bigint, lowest_digest binary, highest_digest binary",
    key=("rid",),
    merge={
        "first": "min(first)",
        "last_ts": "max(last_ts)",
        "messages": "sum(messages)",
        "lowest_digest": "min(lowest_digest)",
        "highest_digest": "max(highest_digest)",
    },
)
HOURLY_QUOTES = Table(
    "hourly_quotes",
    "hour_start timestamp, initiator string, orders bigint, quoted decimal(32,2), "
    "largest_quote decimal(30,2)",
    key=("hour_start", "initiator"),
    merge={
        "orders": "sum(orders)",
        "quoted": "CAST(sum(quoted) AS decimal(32,2))",
        "largest_quote": "max(largest_quote)",
    },
)
# ``micros`` stores the timestamp as an integer so that file skipping works regardless of session config.
WAITING_SLOTS = Table(
    "waiting_slots",
    "rid string, opened_ts timestamp, micros bigint",
    order_by=("micros",),
)
SEEN_MESSAGES = Table(
    "seen_messages",
    "rid string, arrival_ts timestamp, micros bigint",
    order_by=("micros",),
)
MATCHES = Table(
    "matches",
    "rid string, matches bigint, first_arrival_ts timestamp",
    key=("rid",),
    merge={"matches": "sum(matches)", "first_arrival_ts": "min(first_arrival_ts)"},
)


def start_archiving(
    messages: DataFrame, store: Store, trigger: Trigger = TRIGGER_EVERY_3_SECONDS
) -> StreamingQuery:
    """Archive deduplicated raw messages, partitioned by day, with a status of ``ok`` or the decoding error."""

    def build_archive_rows(new_messages: DataFrame) -> DataFrame:
        return decode(new_messages).withColumns(
            {"status": F.expr("coalesce(fault, 'ok')"), "day": utc_day("arrival_ts")}
        )

    return _start_table_sink(ARCHIVE, build_archive_rows, messages, store, trigger)


def archive_order_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the topic through `start_archiving`, and aggregate the archive by day and status."""
    return aggregate_by(
        _replay_topic(start_archiving, spark, data_dir, output_dir).read(ARCHIVE),
        ["day", "status"],
        messages="count(1)",
        payload_bytes="coalesce(sum(octet_length(payload)), 0)",
        null_rids="count_if(rid IS NULL)",
    )


def start_traffic_monitor(
    messages: DataFrame, store: Store, trigger: Trigger = TRIGGER_EVERY_3_SECONDS
) -> StreamingQuery:
    """Count messages per minute, bucketed by settlement batch window."""
    window_index_expr = (
        f"pmod(unix_micros(arrival_ts), {MINUTE * MICROS_PER_SECOND}) "
        f"div {BATCH_SECONDS * MICROS_PER_SECOND}"
    )

    def aggregate_traffic(new_messages: DataFrame) -> DataFrame:
        # Pre-aggregate with scalar sums, which is much faster than merging one array per message.
        window_counts = aggregate_by(
            decode(new_messages).withColumns(
                {
                    "minute_start": period_start("arrival_ts", MINUTE),
                    "slot": F.expr(window_index_expr),
                }
            ),
            ["minute_start", "slot", "msg_partition"],
            messages="count(1)",
            unusable="count(fault)",
            line_count="coalesce(sum(array_size(order_items)), 0)",
        )
        loads_sql = ", ".join(
            f"IF(slot = {i}, messages, 0)" for i in WINDOWS_PER_MINUTE
        )
        return TRAFFIC.merged(
            window_counts.selectExpr(
                "*",
                "array(msg_partition) AS partitions",
                f"array({loads_sql}) AS loads",
            )
        )

    return _start_table_sink(TRAFFIC, aggregate_traffic, messages, store, trigger)


def read_current_traffic(store: Store) -> DataFrame:
    """Return per-minute traffic metrics, including the peak message count per settlement batch."""
    return store.read(TRAFFIC).selectExpr(
        "minute_start",
        "aggregate(loads, 0L, (total, load) -> total + load) AS messages",
        "size(partitions) AS partitions",
        "unusable",
        "line_count",
        "array_max(loads) AS peak_3s",
    )


def stream_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the topic through `start_traffic_monitor`, and return per-minute traffic metrics."""
    return read_current_traffic(
        _replay_topic(start_traffic_monitor, spark, data_dir, output_dir)
    )


def start_request_tracking(
    messages: DataFrame, store: Store, trigger: Trigger = TRIGGER_EVERY_3_SECONDS
) -> StreamingQuery:
    """Keep one row for each request id. Payloads are compared by their SHA-256 digests."""

    def aggregate_requests(new_messages: DataFrame) -> DataFrame:
        return REQUESTS.merged(
            new_messages.filter("rid != ''").selectExpr(
                "rid",
                "struct(arrival_ts, msg_partition, msg_offset) AS first",
                "arrival_ts AS last_ts",
                "1L AS messages",
                "unhex(coalesce(sha2(payload, 256), '')) AS lowest_digest",
                "lowest_digest AS highest_digest",
            )
        )

    return _start_table_sink(REQUESTS, aggregate_requests, messages, store, trigger)


def current_requests(store: Store) -> DataFrame:
    """Return each request's first message, its retry count, and whether a retry changed the payload."""
    return store.read(REQUESTS).selectExpr(
        "rid",
        "first.msg_partition",
        "first.msg_offset",
        "first.arrival_ts AS first_ts",
        "last_ts",
        "messages - 1 AS retries",
        "lowest_digest != highest_digest AS changed",
    )


def stream_first_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the topic through `start_request_tracking`, and return the requests."""
    return current_requests(
        _replay_topic(start_request_tracking, spark, data_dir, output_dir)
    )


def start_quoting(
    messages: DataFrame,
    store: Store,
    current_catalog: Callable[[], DataFrame],
    current_rates: Callable[[], DataFrame],
    trigger: Trigger = TRIGGER_EVERY_3_SECONDS,
) -> StreamingQuery:
    """Price incoming orders and aggregate the quoted value by hour and currency."""

    def aggregate_hourly_quotes(new_messages: DataFrame) -> DataFrame:
        orders = checkpoint(
            decode(new_messages)
            .filter("fault IS NULL")
            .selectExpr(
                "monotonically_increasing_id() AS seq",
                "arrival_ts",
                "initiator",
                "order_items",
            )
        )
        return HOURLY_QUOTES.merged(
            quote(orders, current_catalog(), current_rates())
            .filter("status = 'ok'")
            .withColumn("hour_start", period_start("arrival_ts", HOUR))
            .selectExpr(
                "*", "1L AS orders", "quote AS quoted", "quote AS largest_quote"
            )
        )

    return _start_table_sink(
        HOURLY_QUOTES, aggregate_hourly_quotes, messages, store, trigger
    )


def stream_quote_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the topic through `start_quoting`, and return the hourly totals."""
    start = partial(
        start_quoting,
        current_catalog=partial(read_table, spark, data_dir, "commodity"),
        current_rates=partial(read_rates, spark, data_dir),
    )
    return _replay_topic(start, spark, data_dir, output_dir).read(HOURLY_QUOTES)


def start_timeout_monitor(
    slots: DataFrame,
    messages: DataFrame,
    store: Store,
    trigger: Trigger = TRIGGER_EVERY_3_SECONDS,
) -> StreamingQuery:
    """Join unanswered reply slots to messages that arrive within `TIMEOUT_SECONDS` of the slot opening.

    Either side may arrive first. Both are stored sorted by time, so a batch reads only the range it can match.
    """
    events = (
        slots.filter("reply IS NULL")
        .drop("reply")
        .unionByName(
            messages.filter("rid IS NOT NULL").drop("payload"), allowMissingColumns=True
        )
    )
    timeout_micros = TIMEOUT_SECONDS * MICROS_PER_SECOND

    def read_join_candidates(table: Table, bounds: Row) -> DataFrame:
        return store.read(table).filter(
            F.col("micros").between(
                F.lit(bounds[0]) - timeout_micros, F.lit(bounds[1]) + timeout_micros
            )
        )

    def join_within_timeout(messages_df: DataFrame, slots_df: DataFrame) -> DataFrame:
        return (
            lookup(messages_df, slots_df.drop("micros"), "rid", "micros")
            .filter(f"abs(micros - unix_micros(opened_ts)) <= {timeout_micros}")
            .selectExpr("rid", "1L AS matches", "arrival_ts AS first_arrival_ts")
        )

    def build_outputs(batch: DataFrame) -> dict[Table, DataFrame]:
        batch_messages = batch.filter("opened_ts IS NULL")
        inputs_by_time_col = {
            "opened_ts": batch.filter("opened_ts IS NOT NULL"),
            "arrival_ts": MESSAGE_ID_SPEC.unseen(batch_messages, store),
        }
        (new_slots, slot_bounds), (new_messages, message_bounds) = (
            materialize_with_metric(
                df.selectExpr("rid", time_col, f"unix_micros({time_col}) AS micros"),
                "struct(min(micros), max(micros))",
            )
            for time_col, df in inputs_by_time_col.items()
        )
        matches = join_within_timeout(
            new_messages,
            read_join_candidates(WAITING_SLOTS, message_bounds).union(new_slots),
        ).union(
            join_within_timeout(
                read_join_candidates(SEEN_MESSAGES, slot_bounds), new_slots
            )
        )
        outputs = {
            WAITING_SLOTS: new_slots,
            SEEN_MESSAGES: new_messages,
            MATCHES: MATCHES.merged(matches),
        }
        return MESSAGE_ID_SPEC.receipts(batch_messages) | outputs

    return commit_each_batch(events, store, trigger, build_outputs, rereads=True)


def read_current_timeouts(store: Store) -> DataFrame:
    """Return each unanswered slot, flagged as timed out if no message has matched it so far."""
    return (
        store.read(WAITING_SLOTS)
        .join(store.read(MATCHES), "rid", "left")
        .selectExpr(
            "rid",
            "coalesce(matches, 0) AS matches",
            "first_arrival_ts",
            "unix_millis(first_arrival_ts) - unix_millis(opened_ts) AS delay_ms",
            "matches IS NULL AS timed_out",
        )
    )


def stream_request_timeouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay slots and topic through `start_timeout_monitor`, and return the state of each slot."""
    store = create_empty_store(spark, output_dir)
    slot_replay = Replay.in_any_order(read_table(spark, data_dir, "reply_slots"))
    message_replay = Replay.in_any_order(
        read_table(spark, data_dir, "raw_orders").drop("payload")
    )
    return read_current_timeouts(
        replay_with_restart(start_timeout_monitor, store, slot_replay, message_replay)
    )


def _start_table_sink(
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
    messages: DataFrame,
    store: Store,
    trigger: Trigger,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch's unseen messages and write the result to ``table``."""

    def build_outputs(batch: DataFrame) -> dict[Table, DataFrame]:
        return {
            table: transform(MESSAGE_ID_SPEC.unseen(batch, store))
        } | MESSAGE_ID_SPEC.receipts(batch)

    return commit_each_batch(messages, store, trigger, build_outputs, rereads=True)


def _replay_topic(
    start: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> Store:
    store = create_empty_store(spark, output_dir)
    replay = Replay.in_any_order(read_table(spark, data_dir, "raw_orders"))
    return replay_with_restart(start, store, replay)
