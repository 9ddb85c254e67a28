"""Tests for the Kafka source and sink, using a fake connector that needs no broker."""

from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.builders import SCENARIO_MESSAGES, SCENARIO_REPLIES, write_scenario
from tillworks.cli import main


def make_fake_connector(messages, output_dir):
    """Build a connector that serves ``messages`` on topic ``orders`` and writes ``replies`` to files.

    The classes are defined locally so that they are pickled by value for Spark's Python workers.
    """
    records = [
        (request_id.encode(), body.encode(), *metadata)
        for request_id, body, *metadata in messages
    ]

    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(records[start["next"] :]), {"next": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(records[start["next"] : end["next"]])

    class Writer(DataSourceWriter):
        def write(self, iterator):
            for record in iterator:
                Path(output_dir, record.key).write_text(record.value)
            return WriterCommitMessage()

    class Connector(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def simpleStreamReader(self, schema):
            self.expect(
                subscribe="orders", startingOffsets="latest", maxOffsetsPerTrigger="50"
            )
            return Reader()

        def writer(self, schema, overwrite):
            self.expect(topic="replies")
            return Writer()

        def expect(self, **options):
            for name, value in (
                options | {"kafka.bootstrap.servers": "broker"}
            ).items():
                assert self.options[name] == value

    return Connector


def test_stream_consumes_orders_and_publishes_to_reply_topic(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillworks.sources.topic.CONNECTOR", "stand_in")
    output_dir = tmp_path / "outbox"
    output_dir.mkdir()
    spark.dataSource.register(make_fake_connector(SCENARIO_MESSAGES, str(output_dir)))
    path_args = [
        "--input",
        write_scenario(tmp_path / "in"),
        "--books",
        str(tmp_path / "books"),
    ]
    kafka_args = "--kafka broker orders --option maxOffsetsPerTrigger=50 --reply-to broker replies"
    main(["stream", *path_args, *kafka_args.split(), "--drain"], spark)
    assert {reply.name: reply.read_text() for reply in output_dir.iterdir()} == {
        message[0]: reply for message, reply in zip(SCENARIO_MESSAGES, SCENARIO_REPLIES)
    }
