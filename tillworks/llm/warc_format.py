"""Serialize and parse WARC 1.1 records (ISO 28500) and ``.warc.zst`` files with an embedded dictionary."""

import base64
import hashlib
import io
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# The dictionary is stored in a skippable frame whose header is this magic number followed by the length.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
FRAME_HEADER_FORMAT = "<II"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build an archive's leading dictionary frame, which generic Zstandard decoders skip."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        struct.pack(FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(compressed))
        + compressed
    )


def read_dictionary(archive: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    """Read the embedded dictionary, if present, and position the stream at the first record."""
    magic, length = struct.unpack(
        FRAME_HEADER_FORMAT, archive.read(struct.calcsize(FRAME_HEADER_FORMAT))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        archive.seek(0)
        return None
    content = archive.read(length)
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompress(content)
    return zstandard.ZstdCompressionDict(content)


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and content block. Raise on corrupt data."""
    decompressor = zstandard.ZstdDecompressor(dict_data=read_dictionary(archive))
    for frame in _decompress_frames(archive, decompressor):
        yield from _parse_records(io.BytesIO(frame))


def _decompress_frames(
    archive: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> Iterator[bytes]:
    buffer = b""
    while buffer := buffer or archive.read(1 << 16):
        frame_decoder = decompressor.decompressobj()
        parts = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (chunk := archive.read(1 << 16)):
                raise ValueError("the archive ends inside a record")
            parts.append(frame_decoder.decompress(chunk))
        buffer = frame_decoder.unused_data
        yield b"".join(parts)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip(" \t")
        block = stream.read(int(headers["content-length"]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError("a record is not as long as it says")
        yield headers, block
