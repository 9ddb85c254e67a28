"""Read and write WARC archives with per-record compression and a shared Zstandard dictionary.

A single record compresses poorly because its headers and markup do not repeat within it. A dictionary
trained on sample records captures that common content while preserving random access by offset. Each
archive embeds the dictionary in a leading skippable frame.

Tasks write through PyArrow, so the folder may be on a shared mount, HDFS, S3, GCS or Azure.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import warc_format
from tillworks.llm.rows import map_rows
from tillworks.llm.tables import bounded_sample
from tillworks.operators.skew import lookup
from tillworks.scratch import materialize
from tillworks.sources.files import Folder

MAX_ARCHIVE_BYTES = 1 << 30
DICTIONARY_BYTES = 110 << 10
DICTIONARY_RECORDS = 1_000
SAMPLE_PAYLOAD_BYTES = 32 << 10
COMPRESSION_LEVEL = 6
ARCHIVE_SUFFIX = ".warc.zst"
INDEX_SCHEMA = (
    "page_id bigint, url string, archive string, offset bigint, length bigint"
)
RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to_record string, "
    "payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = MAX_ARCHIVE_BYTES,
    dictionary_records: int = DICTIONARY_RECORDS,
    level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write ``(page_id, url, html)`` rows to archives in a new folder and return the record index.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` is written as a response and the rest
    as revisits. Every row produces a record, including duplicate rows, which revisit their first copy.
    Null ids sort lowest, and a null URL becomes ``about:blank``. Other columns are ignored. Empty input
    produces an empty folder.

    The dictionary is trained on at most ``dictionary_records`` records with truncated payloads.

    Each archive is written to a temporary path and renamed on completion. Its content is deterministic,
    so a task retried after executor loss publishes the same files.
    """
    target = Folder(pages.sparkSession, folder)
    if target.filesystem.exists(target.root):
        raise FileExistsError(f"{folder} exists already")
    target.filesystem.mkdirs(target.root)
    render = partial(
        _serialize_record,
        crawl=uuid.uuid4(),
        date=f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )

    captures = (
        pages.selectExpr(
            "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
        )
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("capture", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    )
    metadata = materialize(
        captures.withColumn("size", F.length("payload")).drop("payload")
    )
    dictionary = _train_dictionary(captures, metadata, dictionary_records, render)
    records = (
        captures.repartition("capture")
        .join(
            _find_original_captures(
                metadata.filter(F.col("size") >= min_revisit_bytes)
            ),
            "capture",
            "left",
        )
        .selectExpr(
            "* EXCEPT (digest)",
            "row_number() OVER (PARTITION BY capture ORDER BY page_id) AS repeat",
        )
        .sortWithinPartitions("capture")
    )
    write = partial(
        _write_partition,
        uri=_qualified_uri(target),
        render=render,
        dictionary=dictionary,
        level=level,
        limit=archive_bytes,
    )
    return materialize(map_rows(records, write, INDEX_SCHEMA))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records in a folder, streaming each archive within a single task.

    Revisits have a null ``payload``. A response whose payload does not match its digest fails the job.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(folder)
    )
    read = partial(_read_files, uri=_qualified_uri(Folder(spark, folder)))
    return map_rows(files.select("_metadata.file_name"), read, RECORDS_SCHEMA)


def with_responses(records: DataFrame, *columns: str) -> DataFrame:
    """Add a ``response`` struct of ``columns`` from the response that stores each record's payload.

    ``records`` is scanned more than once, so materialize it first.
    """
    responses = records.filter("record_type = 'response'").select(
        F.col("record_id").alias("response_id"), F.struct(*columns).alias("response")
    )
    keyed_records = records.withColumn(
        "response_id", F.coalesce("refers_to_record", "record_id")
    )
    return lookup(keyed_records, responses, "response_id", "record_id", "left").drop(
        "response_id"
    )


def _qualified_uri(folder: Folder) -> str:
    return folder.filesystem.makeQualified(folder.root).toUri().toASCIIString()


def _find_original_captures(metadata: DataFrame) -> DataFrame:
    """Map each ``capture`` with a duplicated payload to the ``original`` capture that stores it."""
    latest = F.max(F.struct("page_id", "url", "capture")).alias("original")
    duplicates = materialize(
        metadata.groupBy("digest")
        .agg(latest, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        lookup(metadata, duplicates, "digest", "capture")
        .groupBy("capture")
        .agg(F.first("original").alias("original"))
    )


def _train_dictionary(
    captures: DataFrame, metadata: DataFrame, limit: int, render: partial
) -> bytes:
    sample_keys = F.broadcast(
        bounded_sample(metadata, "capture", limit).selectExpr(
            "struct(page_id, url) AS page"
        )
    )
    rows = (
        captures.join(
            sample_keys, F.struct("page_id", "url") == F.col("page"), "left_semi"
        )
        .select(
            "page_id",
            "url",
            "capture",
            F.substring("payload", 1, SAMPLE_PAYLOAD_BYTES).alias("payload"),
        )
        .orderBy("capture")
        .take(limit)
    )
    samples = [render(row.asDict() | {"repeat": 1, "original": None}) for row in rows]
    if not samples:
        return b""
    # Dictionary training fails with too few samples, so repeat them if needed.
    samples *= 1 + 16 // len(samples)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=256, d=8, split_point=1.0
    ).as_bytes()


def _serialize_record(row: dict, crawl: uuid.UUID, date: str) -> bytes:
    def make_record_id(capture: str, occurrence: int = 1) -> str:
        return f"<{uuid.uuid5(crawl, f'{capture}/{occurrence}').urn}>"

    payload = row["payload"]
    original = row["original"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(row["capture"], row["repeat"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_uri(row["url"]),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if (
        original is None
        or make_record_id(original["capture"]) == headers["WARC-Record-ID"]
    ):
        return warc_format.format_record(headers, http_header.encode() + payload)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": warc_format.REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original["capture"]),
        "WARC-Refers-To-Target-URI": _escape_header_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return warc_format.format_record(headers, http_header.encode())


def _escape_header_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _write_partition(
    rows: Iterator[dict],
    uri: str,
    render: partial,
    dictionary: bytes,
    level: int,
    limit: int,
) -> Iterator[tuple]:
    filesystem, root = FileSystem.from_uri(uri)
    for file_index, first_row in zip(count(), rows):
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        file_name = f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}{ARCHIVE_SUFFIX}"
        temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}.open"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            offset = archive.write(warc_format.build_dictionary_frame(dictionary))
            for row in chain([first_row], rows):
                length = archive.write(compressor.compress(render(row)))
                yield row["page_id"], row["url"], file_name, offset, length
                if (offset := offset + length) >= limit:
                    break
        filesystem.move(temp_path, f"{root}/{file_name}")


def _read_files(files: Iterable[dict], uri: str) -> Iterator[tuple]:
    filesystem, root = FileSystem.from_uri(uri)
    for file in files:
        with filesystem.open_input_file(f"{root}/{file['file_name']}") as archive:
            for headers, block in warc_format.read_records(archive):
                if headers["warc-type"] in ("response", "revisit"):
                    yield _record_to_row(headers, block)


def _record_to_row(headers: dict[str, str], block: bytes) -> tuple:
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    payload = (
        block.partition(warc_format.BLANK_LINE)[2]
        if headers["warc-type"] == "response"
        else None
    )
    if (
        payload is not None
        and algorithm == "sha1"
        and warc_format.payload_digest(payload) != digest
    ):
        raise ValueError(
            f"the payload of {headers['warc-record-id']} does not match its digest"
        )
    page_id = int(headers["warc-page-id"]) if "warc-page-id" in headers else None
    header_values = (
        headers.get(f"warc-{name}")
        for name in ("target-uri", "type", "record-id", "refers-to")
    )
    return page_id, *header_values, digest or None, payload
