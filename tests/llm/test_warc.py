import base64
import hashlib
import io
from collections import Counter

import pytest
import zstandard

from tests.llm.samples import generate_text, table, with_conflicting_columns
from tillworks.llm import warc_format
from tillworks.llm.jobs import archive_pages
from tillworks.llm.warc import read_archives, write_archives

# A synthetic payload that mimics a WARC record boundary.
FAKE_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def page(id_):
    html = f"<html><head><title>Page {id_}</title></head><body><nav>{generate_text(0, 60)}</nav>{generate_text(id_, 40)}</body></html>"
    return id_, f"https://example.com/{id_}", html


@pytest.fixture(scope="module")
def archived(sliced_spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    rows = [
        *map(page, range(120)),
        (200, "u", "tiny"),
        (201, "u", "tiny"),
        (202, "u", page(5)[2]),
    ]
    pages_df = with_conflicting_columns(table(sliced_spark, "pages", rows))
    return (
        rows,
        archive_dir,
        write_archives(
            pages_df, str(archive_dir), min_revisit_bytes=5, archive_bytes=20_000
        ).collect(),
    )


def test_report_classifies_response_and_revisit_records(spark, tmp_path):
    rows = [
        page(1),
        page(2),
        page(2),
        (3, None, page(1)[2]),
        (None, "x", page(1)[2]),
        (4, "a", None),
        (5, "b", ""),
    ]
    rows += [
        (6, "line\r\nWARC-Type: revisit", FAKE_WARC_HEADER),
        (7, "", generate_text(1, 60_000)),
    ]
    table(spark, "pages", rows).write.parquet(f"{tmp_path}/pages.parquet")
    refers_to = [3, None, 2, None, 3, 5, None, None, None]
    payloads = [(html or "").encode() for *_, html in rows]
    digests = [
        base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for payload in payloads
    ]
    record_types = ["response" if target is None else "revisit" for target in refers_to]
    expected = zip(
        [row[0] for row in rows], map(len, payloads), digests, record_types, refers_to
    )
    assert Counter(
        map(tuple, archive_pages(spark, str(tmp_path)).collect())
    ) == Counter(expected)


def test_payloads_round_trip_and_small_payloads_are_not_deduplicated(spark, archived):
    rows, archive_dir, _ = archived
    actual = {
        row.page_id: (row.url, row.payload)
        for row in read_archives(spark, str(archive_dir)).collect()
    }
    assert actual == {
        id_: (url, None if id_ == 5 else html.encode()) for id_, url, html in rows
    }


def test_each_record_is_one_zstd_frame_using_embedded_dictionary(archived):
    _, archive_dir, index = archived
    assert {entry.archive for entry in index} == {
        path.name for path in archive_dir.iterdir()
    }
    size_without_dictionary = 0
    for entry in index:
        content = (archive_dir / entry.archive).read_bytes()
        assert content.startswith(bytes.fromhex("5d2a4d18"))
        dictionary = warc_format.read_dictionary(io.BytesIO(content))
        frame = content[entry.offset : entry.offset + entry.length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(frame)
        assert f"WARC-Page-ID: {entry.page_id}\r\n".encode() in record
        size_without_dictionary += len(zstandard.compress(record, 6))
    assert sum(entry.length for entry in index) < size_without_dictionary / 2


def test_truncated_archive_raises(archived):
    _, archive_dir, index = archived
    with pytest.raises(ValueError, match="ends inside"):
        list(
            warc_format.read_records(
                io.BytesIO((archive_dir / index[0].archive).read_bytes()[:-3])
            )
        )


def test_writing_to_existing_directory_raises(spark, archived):
    with pytest.raises(FileExistsError):
        write_archives(table(spark, "pages", [page(1)]), str(archived[1]))


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_too_few_pages_for_dictionary_training(spark, tmp_path, rows):
    write_archives(table(spark, "pages", rows), f"{tmp_path}/out")
    assert read_archives(spark, f"{tmp_path}/out").count() == len(rows)
