"""Settlement against a relational database that holds ``commodity``, ``result`` and ``total_amount``.

Each batch is first committed to the books, and then applied to the database in one transaction
that also advances ``settlement_progress``. After a crash the database lags the books by at most
one batch, and catches up before stock is read again. External writers may update stock, prices and
totals at any time, and insert ledger rows between batches.
"""

from contextlib import nullcontext
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.books import (
    RESULTS,
    TOTALS,
    number_outcomes,
    open_books,
    postings,
    queue_messages,
    sales_of,
)
from tillworks.operators.catalog import require_unique_ids
from tillworks.operators.ledger import last_result_id
from tillworks.operators.rates import Rates, existing_rates
from tillworks.operators.replies import answer_opening_slots
from tillworks.operators.settlement import settle
from tillworks.plans.inputs import read_rates
from tillworks.scratch import materialize, scratch_scope
from tillworks.sources.database import Database, embedded_database
from tillworks.sources.store import Store, Table
from tillworks.sources.tables import read_table
from tillworks.streaming.batches import TRIGGER_NO_DELAY
from tillworks.streaming.replay import Replay, create_empty_store, run_replay
from tillworks.streaming.settlement import start_settlement
from tillworks.streaming.subscription import follow_from_latest

SALES = Table("sales", "through_seq bigint, id bigint, sold bigint")

JDBC_URL_SETTING = "spark.tillworks.rehearsal.jdbcUrl"
# Up to this many ids are fetched with an IN filter; a batch with more scans the full catalog.
MAX_LOOKUP_IDS = 500


def open_database_books(
    store: Store, database: Database, opening_totals: DataFrame
) -> Store:
    """Open books that continue the database's ledger, creating the totals and progress tables if missing."""
    require_unique_ids(_read_catalog(database))
    open_books(store, None, _read_ledger(database), opening_totals)
    if not database.has_table("total_amount"):
        totals_df = store.read(TOTALS).select("initiator", "total")
        database.create(
            "total_amount", totals_df, createTableColumnTypes="INITIATOR VARCHAR(255)"
        )
    if not database.has_table("settlement_progress"):
        database.create("settlement_progress", store.spark.sql("SELECT 0L AS last_seq"))
    return store


def update_database(books: Store, database: Database) -> None:
    """Apply committed results that have not yet been synced to the database, exactly once.

    Stock and totals are updated by deltas, not overwritten, to preserve concurrent restocks and corrections.
    """
    synced_seq = database.read("settlement_progress").collect()[0].last_seq
    settled_seq = books.state["last_seq"]
    if synced_seq > settled_seq:
        raise RuntimeError("the database has been settled further than these books")
    if synced_seq == settled_seq:
        return
    results_df = books.read(RESULTS).filter(f"seq > {synced_seq}")
    ledger_df = results_df.selectExpr(
        "string(id) AS id", "user_id", "initiator", "success", "paid"
    )
    sales_df = (
        books.read(SALES)
        .filter(f"through_seq > {synced_seq} AND sold > 0")
        .select("id", "sold")
    )
    # Safe to collect: successful payments can only use the few known currency codes.
    payments = (
        results_df.filter("success = 1").groupBy("initiator").sum("paid").collect()
    )
    with (
        database.staged(ledger_df) as staged_results,
        database.staged(sales_df, index="id") as staged_sales,
        database.transaction() as execute,
    ):
        if not execute(
            f"UPDATE settlement_progress SET last_seq = {settled_seq} WHERE last_seq = {synced_seq}"
        ):
            raise RuntimeError("another job is settling into this database")
        execute(f"INSERT INTO result SELECT * FROM {staged_results}")
        execute(f"""UPDATE commodity
                SET inventory = inventory - (SELECT SUM(s.sold) FROM {staged_sales} s WHERE s.id = commodity.id)
                WHERE id IN (SELECT id FROM {staged_sales})""")
        for code, paid in payments:
            if not execute(
                f"UPDATE total_amount SET total = COALESCE(total, 0) + {paid} WHERE initiator = '{code}'"
            ):
                execute(f"INSERT INTO total_amount VALUES ('{code}', {paid})")


def post_to_database(
    books: Store, raw: DataFrame, versions: Rates, database: Database
) -> None:
    """Settle a batch against the database's current stock and prices."""
    update_database(books, database)
    with scratch_scope(books.spark):
        if queue := queue_messages(raw, books, versions):
            catalog_df = _lookup_catalog_rows(queue.ordered_ids(), database)
            settlement = settle(queue.messages, catalog_df, existing_rates())
            max_id = _read_max_result_id(database, queue.progress["last_result_id"])
            batch = number_outcomes(
                replace(queue, progress=queue.progress | {"last_result_id": max_id}),
                settlement,
            )
            through_seq_expr = f"{batch.progress['last_seq']}L AS through_seq"
            outputs = postings(batch.messages, books)
            outputs[SALES] = sales_of(batch.messages).selectExpr("*", through_seq_expr)
            books.commit(outputs, **batch.progress)
    update_database(books, database)


def settle_live_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Simulate a deployment: seed an empty database, subscribe to a topic, replay orders, and return the ledger.

    The default database is embedded and works only in local mode. On a cluster, pass one that the
    executors can reach, or set `JDBC_URL_SETTING` in the session config.
    """
    if database is None and (url := spark.conf.get(JDBC_URL_SETTING, None)):
        database = Database(spark, url)
    with nullcontext(database) if database else embedded_database(spark) as database:
        database.create(
            "commodity", read_table(spark, data_dir, "commodity"), index="id"
        )
        database.create("result", read_table(spark, data_dir, "past_results"))
        books = open_database_books(
            create_empty_store(spark, output_dir),
            database,
            read_table(spark, data_dir, "opening_totals"),
        )
        replay = Replay.in_service_order(read_table(spark, data_dir, "raw_orders"))
        load_rates = partial(read_rates, spark, data_dir)
        post_batch = partial(post_to_database, database=database)
        answer = partial(
            answer_opening_slots,
            current_slots=partial(read_table, spark, data_dir, "reply_slots"),
        )
        messages_df = follow_from_latest(books, replay.topic)
        run_replay(
            start_settlement(
                messages_df,
                books,
                load_rates,
                TRIGGER_NO_DELAY,
                post_batch,
                answer=answer,
            ),
            replay,
        )
        return materialize(_read_ledger(database))


def _read_ledger(database: Database) -> DataFrame:
    """Read the ledger, partitioned by the last character of the id because ids are strings."""
    predicates = [f"id LIKE '%{digit}'" for digit in range(10)]
    return database.read_where(
        "result", [*predicates, f"id IS NULL OR NOT ({' OR '.join(predicates)})"]
    )


def _read_max_result_id(database: Database, known_max: int) -> int:
    """Return the max result id, fetching only ids longer than ``known_max``, or equally long and sorting after it."""
    digits = len(str(known_max))
    predicate = f"LENGTH(id) > {digits} OR LENGTH(id) = {digits} AND CAST(id AS CHAR({digits})) > '{known_max}'"
    return max(known_max, last_result_id(database.read_where("result", [predicate])))


def _read_catalog(database: Database, split_by: str | None = "id") -> DataFrame:
    return database.read("commodity", split_by).selectExpr(
        "bigint(id) AS id",
        "CAST(price AS decimal(12,2)) AS price",
        "currency",
        "bigint(inventory) AS inventory",
    )


def _lookup_catalog_rows(commodity_ids_df: DataFrame, database: Database) -> DataFrame:
    """Read the catalog rows for the given ids, or the full catalog if there are more than `MAX_LOOKUP_IDS`."""
    id_rows = commodity_ids_df.distinct().take(MAX_LOOKUP_IDS + 1)
    if len(id_rows) > MAX_LOOKUP_IDS:
        return _read_catalog(database)
    id_literals = ", ".join(f"{row.id}L" for row in id_rows) or "NULL"
    return _read_catalog(database, split_by=None).filter(f"id IN ({id_literals})")
