"""Tests for the output tables that jobs write in addition to the rows they return."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import SCENARIO_MESSAGES, START, arrow_table, frame
from tests.by_hand import ReferenceJobs
from tests.compare import assert_same_rows, collect_rows
from tillworks.cli import main
from tillworks.jobs import discover_jobs
from tillworks.operators.decoding import decode
from tillworks.plans.intake import decode_orders, route_errors
from tillworks.plans.ledger import append_results, running_totals
from tillworks.plans.publishing import publish
from tillworks.sources.store import Store
from tillworks.sources.tables import read_table
from tillworks.streaming.topic_monitors import ARCHIVE, stream_traffic


@pytest.fixture(scope="module")
def shop(awkward_dir):
    return ReferenceJobs(awkward_dir)


def test_typed_orders_preserve_nested_line_items(spark, shop, tmp_path):
    decode_orders(spark, shop.data_dir, str(tmp_path))
    stored_rows = pq.read_table(tmp_path / "typed_orders.parquet").to_pylist()
    assert {
        (row["msg_partition"], row["msg_offset"]): [
            tuple(item.values()) for item in row["order_items"]
        ]
        for row in stored_rows
    } == {
        message.place: message.items for message in shop.messages if not message.fault
    }


def test_every_message_either_passes_or_is_quarantined(spark, shop, tmp_path):
    route_errors(spark, shop.data_dir, str(tmp_path))
    combined_df = spark.read.parquet(
        f"{tmp_path}/passing.parquet", f"{tmp_path}/quarantine.parquet"
    )
    assert_same_rows(
        collect_rows(combined_df.select("msg_partition", "msg_offset", "payload")),
        [(*message.place, message.payload) for message in shop.messages],
    )


def test_closing_inventory_writes_updated_catalog_snapshot(spark, shop, tmp_path):
    main(
        [
            "run",
            "closing_inventory",
            "--input",
            shop.data_dir,
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    closing_stock = {row[0]: row[3] for row in shop.closing_inventory()}
    assert_same_rows(
        collect_rows(read_table(spark, f"{tmp_path}/tables", "commodity")),
        [
            (key, entry.price, entry.currency, closing_stock[key])
            for key, entry in shop.catalog.items()
        ],
    )


def test_append_results_is_idempotent(spark, shop, tmp_path):
    first_df = append_results(spark, shop.data_dir, str(tmp_path))
    second_df = append_results(spark, shop.data_dir, str(tmp_path))
    assert sorted(second_df.inputFiles()) == sorted(first_df.inputFiles())
    assert_same_rows(collect_rows(second_df), shop.append_results())


def test_republishing_appends_only_new_orders_to_streamable_topic(spark, tmp_path):
    orders = [
        (seq, "retried", START, 'say "é"', "USD", 5, [(1, seq)]) for seq in (3, 7, 1)
    ]
    for count in (2, 2, 3):
        publish(frame(spark, "queued_orders", orders[:count]), str(tmp_path / "topic"))
    archive_dir = str(tmp_path / "archive")
    main(
        [
            "monitor",
            "archive",
            "--store",
            archive_dir,
            "--folder",
            str(tmp_path / "topic"),
            "--drain",
        ],
        spark,
    )
    archived_df = decode(Store(spark, archive_dir).read(ARCHIVE)).selectExpr(
        "msg_offset", "user_id", "order_items[0].number"
    )
    assert_same_rows(
        collect_rows(archived_df),
        [(0, 'say "é"', 3), (1, 'say "é"', 7), (2, 'say "é"', 1)],
    )


def test_archive_deduplicates_messages_across_restarts(spark, shop, tmp_path):
    topic_dir = tmp_path / "topic"
    archive_dir = str(tmp_path / "archive")
    topic_dir.mkdir()
    for name, messages in (
        ("late", SCENARIO_MESSAGES[5:]),
        ("early", SCENARIO_MESSAGES[:8] * 2),
    ):
        pq.write_table(
            arrow_table("raw_orders", messages), topic_dir / f"{name}.parquet"
        )
        main(
            [
                "monitor",
                "archive",
                "--store",
                archive_dir,
                "--folder",
                str(topic_dir),
                "--drain",
            ],
            spark,
        )
    assert_same_rows(
        collect_rows(Store(spark, archive_dir).read(ARCHIVE).drop("status", "day")),
        SCENARIO_MESSAGES,
    )
    with pytest.raises(FileExistsError):
        stream_traffic(spark, shop.data_dir, archive_dir)


def test_every_job_is_listed_in_cli_and_readme(capsys):
    main(["list"])
    listed_jobs = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert listed_jobs == list(discover_jobs())
    assert [name for name in listed_jobs if f"`{name}`" not in readme] == []
