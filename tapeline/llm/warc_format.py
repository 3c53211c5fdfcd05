"""The Zstandard-compressed WARC file format: a dictionary in a skippable frame, followed by one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import zstandard

# Magic numbers from RFC 8878. Skippable frames may use any of 16 values; WARC reserves one for the dictionary.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_FRAME_MAGIC = 0x184D2A5D

VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
TYPES_WITH_TARGET = (
    "response",
    "revisit",
    "resource",
    "request",
    "conversion",
    "continuation",
)

_FRAME_START = struct.pack("<I", FRAME_MAGIC)
_NEXT_FRAME = re.compile(re.escape(_FRAME_START) + rb"|\Z")
_BLANK_LINE = b"\r\n\r\n"
_RUN_LENGTH_BLOCK = 1
_LENGTH = re.compile(r"[0-9]{1,18}")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")


@dataclass(frozen=True)
class Record:
    """A validated WARC record with lowercase header names.

    The size and digest describe the full payload. For revisit records, they are taken from the headers.
    """

    headers: dict[str, str]
    payload: bytes | None
    payload_bytes: int | None
    payload_digest: str | None


def skippable_header(magic: int, size: int) -> bytes:
    """Build a skippable frame header, which tells decompressors to ignore the next `size` bytes."""
    return struct.pack("<II", magic, size)


def labelled_digest(sha1_hex: str) -> str:
    """Convert a hexadecimal SHA-1 digest to the WARC `sha1:<base32>` format."""
    return f"sha1:{base64.b32encode(bytes.fromhex(sha1_hex)).decode()}"


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join([VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return b"".join([head.encode(), _BLANK_LINE, block, _BLANK_LINE])


def read_records(
    archive: bytes | memoryview, max_record_bytes: int
) -> Iterator[tuple[int, Record | str]]:
    """Yield each frame's offset with its parsed record or an error message.

    After corrupt data, reading resumes at the start of the next frame.
    """
    view = memoryview(archive)
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(archive):
        end = None
        try:
            magic, size = struct.unpack_from("<II", archive, offset)
            if magic == FRAME_MAGIC:
                size = _frame_size(view[offset:])
                data = _decompress_frame(
                    decompressor, view[offset : offset + size], max_record_bytes
                )
                end = offset + size
                yield offset, parse_record(data)
            elif magic >> 4 != SKIPPABLE_MAGIC >> 4:
                raise ValueError("not a Zstandard frame")
            elif offset + 8 + size > len(archive):
                raise ValueError("the frame is cut off")
            else:
                end = offset + 8 + size
                if magic == DICTIONARY_FRAME_MAGIC:
                    decompressor = _build_dictionary_decompressor(
                        bytes(view[offset + 8 : end]), max_record_bytes
                    )
        except (ValueError, struct.error, zstandard.ZstdError) as error:
            yield offset, str(error)
        offset = end or _NEXT_FRAME.search(view, offset + 1).start()


def parse_record(data: bytes) -> Record:
    """Parse one record, validating its headers, lengths and SHA-1 digests."""
    head, separator, rest = data.partition(_BLANK_LINE)
    version, headers = _parse_head(head)
    if version not in VERSIONS or not separator:
        raise ValueError("not a WARC record")
    record_type = headers.get("warc-type")
    for name in REQUIRED_HEADERS + ("warc-target-uri",) * (
        record_type in TYPES_WITH_TARGET
    ):
        if not headers.get(name):
            raise ValueError(f"header {name} is missing")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise ValueError("header warc-date is not a time")
    if _declared_length(headers) != len(rest) - len(_BLANK_LINE) or not rest.endswith(
        _BLANK_LINE
    ):
        raise ValueError("header content-length does not match the block")

    block = rest[: -len(_BLANK_LINE)]
    block_digest = _sha1_hex(headers.get("warc-block-digest", ""))
    if block_digest is not None and block_digest != hashlib.sha1(block).hexdigest():
        raise ValueError("header warc-block-digest does not match the block")

    payload, http_headers = block, {}
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
        _, http_headers = _parse_head(http_head)
    declared_digest = _sha1_hex(headers.get("warc-payload-digest", ""))
    if record_type == "revisit":
        return Record(headers, None, _declared_length(http_headers), declared_digest)
    digest = hashlib.sha1(payload).hexdigest()
    if declared_digest not in (None, digest) and "warc-truncated" not in headers:
        raise ValueError("header warc-payload-digest does not match the payload")
    return Record(headers, payload, len(payload), digest)


def _parse_head(head: bytes) -> tuple[str, dict[str, str]]:
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return start_line, {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _declared_length(headers: dict[str, str]) -> int | None:
    digits = headers.get("content-length", "")
    return int(digits) if _LENGTH.fullmatch(digits) else None


def _sha1_hex(digest_header: str) -> str | None:
    algorithm, _, value = digest_header.lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else base64.b32decode(value.upper()).hex()


def _frame_size(data: memoryview) -> int:
    """Return the compressed size of the frame at the start of `data` by scanning its block headers."""
    end = zstandard.frame_header_size(data)
    is_last = False
    while not is_last and end + 3 <= len(data):
        header = int.from_bytes(data[end : end + 3], "little")
        end += 3 + (1 if header >> 1 & 3 == _RUN_LENGTH_BLOCK else header >> 3)
        is_last = header & 1
    end += 4 * zstandard.get_frame_parameters(data).has_checksum
    if not is_last or end > len(data):
        raise ValueError("the frame is cut off")
    return end


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes | memoryview, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ValueError(f"the frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _build_dictionary_decompressor(
    content: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if content.startswith(_FRAME_START):
        content = _decompress_frame(zstandard.ZstdDecompressor(), content, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))
