"""Streaming jobs that apply external catalog changes: restocks, write-offs, price updates and new items."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators.books import (
    REPLIES,
    STOCK,
    number_outcomes,
    open_books,
    postings,
    queue_messages,
    sales_of,
)
from tillworks.operators.catalog import with_edit_structs, enrich_lines_live
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.lines import explode_order_lines
from tillworks.operators.rates import Rates, existing_rates
from tillworks.operators.settlement import settle_lines
from tillworks.plans.inputs import read_rates
from tillworks.scratch import materialize, scratch_scope
from tillworks.sources.arrivals import arrivals
from tillworks.sources.store import Store, Table
from tillworks.sources.tables import SCHEMAS, read_table
from tillworks.streaming.batches import (
    TRIGGER_EVERY_3_SECONDS,
    TRIGGER_NO_DELAY,
    Trigger,
    commit_each_batch,
)
from tillworks.streaming.receipts import CHANGE_ID_SPEC
from tillworks.streaming.replay import (
    Replay,
    create_empty_store,
    run_replay,
    replay_with_restart,
)
from tillworks.streaming.settlement import start_settlement

# Each value is stored with its change timestamp, so a backdated change never overwrites a newer one.
CATALOG = Table(
    "catalog",
    "id bigint, "
    "price_edit struct<changed_ts: timestamp, change_id: bigint, value: decimal(12,2)>, "
    "currency_edit struct<changed_ts: timestamp, change_id: bigint, value: string>, "
    "inventory bigint, changes bigint, last_changed_ts timestamp",
    key=("id",),
    merge={
        "price_edit": "max(price_edit)",
        "currency_edit": "max(currency_edit)",
        "inventory": "sum(inventory)",
        "changes": "sum(changes)",
        "last_changed_ts": "max(last_changed_ts)",
    },
)
# Deduplicated changes. ``due`` is the effective time in epoch microseconds.
CHANGE_FEED = Table(
    "change_feed", f"{SCHEMAS['commodity_changes']}, due bigint", order_by=("due",)
)
UPDATED_CATALOG = Table("updated_catalog", STOCK.schema, snapshot=True)
MIN_TIME_SENTINEL = -(2**62)


def start_merging_changes(
    changes: DataFrame,
    store: Store,
    opening: DataFrame,
    trigger: Trigger = TRIGGER_EVERY_3_SECONDS,
) -> StreamingQuery:
    """Deduplicate the change feed and upsert it into a stored copy of the ``opening`` catalog."""
    if not store.version:
        initial_df = opening.selectExpr(
            "id",
            "struct(price AS value) AS price_edit",
            "struct(currency AS value) AS currency_edit",
            "coalesce(inventory, 0) AS inventory",
            "0L AS changes",
        )
        store.commit({CATALOG: initial_df})

    def build_outputs(batch_df: DataFrame) -> dict[Table, DataFrame]:
        edits_df = with_edit_structs(CHANGE_ID_SPEC.unseen(batch_df, store)).selectExpr(
            "*", "added AS inventory", "1L AS changes", "changed_ts AS last_changed_ts"
        )
        return {CATALOG: CATALOG.merged(edits_df)} | CHANGE_ID_SPEC.receipts(batch_df)

    return commit_each_batch(changes, store, trigger, build_outputs, rereads=True)


def read_current_catalog(store: Store) -> DataFrame:
    """Read the catalog maintained by `start_merging_changes`."""
    return store.read(CATALOG).selectExpr(
        "id",
        "price_edit.value AS price",
        "currency_edit.value AS currency",
        "inventory",
        "changes",
        "last_changed_ts",
    )


def merge_commodity_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the change feed through `start_merging_changes`, and return the final catalog."""
    store = create_empty_store(spark, output_dir)
    opening = read_table(spark, data_dir, "commodity")
    replay = Replay.in_any_order(read_table(spark, data_dir, "commodity_changes"))
    start = partial(start_merging_changes, opening=opening)
    return read_current_catalog(replay_with_restart(start, store, replay))


def post_with_changes(
    books: Store,
    raw: DataFrame,
    versions: Rates,
    current_changes: Callable[[], DataFrame],
) -> None:
    """Settle each message in a batch against the catalog as of its service time.

    Changes up to the batch's last message are then applied to the stored stock. A late-arriving
    change takes effect from the next batch.
    """
    with scratch_scope(books.spark):
        if not (queue := queue_messages(raw, books, versions)):
            return
        ingest_changes(books, current_changes())
        start_us = books.state.get("changed_through", MIN_TIME_SENTINEL)
        end_us = max(queue.progress["clocks"].values())
        due_changes_df = materialize(
            books.read(CHANGE_FEED).filter(f"due > {start_us} AND due <= {end_us}")
        )
        stock_df = books.lookup(
            STOCK, queue.ordered_ids().union(due_changes_df.select("commodity_id"))
        )
        lines_df = explode_order_lines(
            queue.messages, "arrival_ts", "service_ts", "initiator", "rates"
        )
        settlement = settle_lines(
            queue.messages,
            enrich_lines_live(lines_df, stock_df, due_changes_df),
            existing_rates(),
        )
        batch = number_outcomes(queue, settlement)
        outputs = postings(batch.messages, books) | {
            STOCK: _compute_stock_updates(
                stock_df, due_changes_df, sales_of(batch.messages)
            )
        }
        books.commit(outputs, **batch.progress | {"changed_through": end_us})


def ingest_changes(books: Store, changes: DataFrame) -> None:
    """Append unseen changes from newly arrived files to the stored change feed."""
    if incoming := arrivals(changes, books):
        due_expr = f"greatest(unix_micros(changed_ts), {books.state.get('changed_through', MIN_TIME_SENTINEL) + 1}) AS due"
        unseen_df = CHANGE_ID_SPEC.unseen(incoming.rows, books).selectExpr(
            "*", due_expr
        )
        books.commit(
            {CHANGE_FEED: unseen_df}
            | CHANGE_ID_SPEC.receipts(incoming.rows)
            | incoming.receipt
        )


def publish_catalog(books: Store, changes: DataFrame) -> DataFrame:
    """Write a catalog snapshot with all known changes applied, including those still pending.

    The stock table used for settlement is unchanged, since a message with an earlier time may still arrive.
    """
    with scratch_scope(books.spark):
        ingest_changes(books, changes)
    stock_df = books.read(STOCK)
    pending_df = books.read(CHANGE_FEED).filter(
        f"due > {books.state.get('changed_through', MIN_TIME_SENTINEL)}"
    )
    zero_sales_df = stock_df.selectExpr(
        "id", "0L AS sold", "last_result_id AS last_sale"
    )
    books.commit(
        {UPDATED_CATALOG: _compute_stock_updates(stock_df, pending_df, zero_sales_df)}
    )
    return books.read(UPDATED_CATALOG)


def settle_with_live_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Settle the replayed topic while stock, prices and rates change, and return the outcomes."""
    books = open_books(
        create_empty_store(spark, output_dir), read_table(spark, data_dir, "commodity")
    )
    replay = Replay.in_service_order(read_table(spark, data_dir, "raw_orders"))
    load_rates = partial(read_rates, spark, data_dir)
    load_changes = partial(read_table, spark, data_dir, "commodity_changes")
    post_batch = partial(post_with_changes, current_changes=load_changes)
    run_replay(
        start_settlement(
            replay.stream, books, load_rates, TRIGGER_NO_DELAY, post_batch
        ),
        replay,
    )
    publish_catalog(books, load_changes())
    return books.read(REPLIES).select("seq", "rid", "outcome", "reason", "paid")


def _compute_stock_updates(
    stock_df: DataFrame, changes: DataFrame, sales_df: DataFrame
) -> DataFrame:
    edits_df = aggregate_by(
        with_edit_structs(changes),
        ["id"],
        added="sum(added)",
        new_price="max(price_edit).value",
        new_currency="max(currency_edit).value",
    )
    return (
        edits_df.join(sales_df, "id", "full")
        .join(stock_df, "id", "left")
        .selectExpr(
            "id",
            "coalesce(new_price, IF(inventory IS NULL, 0BD, price)) AS price",
            "coalesce(new_currency, currency) AS currency",
            "coalesce(inventory, 0) + coalesce(added, 0) - coalesce(sold, 0) AS inventory",
            "coalesce(units_sold, 0) + coalesce(sold, 0) AS units_sold",
            "coalesce(last_sale, last_result_id) AS last_result_id",
        )
    )
