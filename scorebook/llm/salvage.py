"""Recover every valid record from a WARC file, skipping corrupt data between records.

A valid record has a version line, a well-formed header with the mandatory fields, the declared
content length, the closing blank line and a matching block digest, if it declares one. A gzip member
must decompress and match its CRC and size. After a failed check, the reader resynchronises at the
next gzip member or version line that passes validation and reports the skipped bytes as one gap.

Records that decompress and pass their own checks are still recovered from a damaged member, so a
file gzipped as a whole loses only the affected records. If the member is corrupt rather than just
truncated, a record needs a block digest to be trusted, and a single-record member is quarantined.

The scan takes linear time on any input: once `MAX_OVERLAPS` failed attempts have read the same
bytes, further attempts read only as far as the next resync point.
"""

import base64
import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import BinaryIO

from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
LINE_END = re.compile(b"\r\n")
RESYNC_PATTERN = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)
HEADER_FIELD_PATTERN = re.compile(r"([!-9;-~]+):(.*)", re.DOTALL)
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

CHUNK_BYTES = 1 << 20
INFLATE_BYTES = 1 << 13
MARKER_BYTES = 16
MAX_OVERLAPS = 8
# Larger members are not cached in memory; they are decompressed again after validation.
HELD_MEMBER_BYTES = 8 << 20
# The decompressor may consume up to this many bytes more than its output required.
READ_AHEAD_BYTES = 8

TRUNCATED_MEMBER = "truncated gzip member"
CORRUPT_MEMBER = "corrupt gzip member"


@dataclass(frozen=True)
class Record:
    """A record that passed all checks, with its header `fields` keyed by lower-case name.

    `start, end` are byte offsets in the file. For a record inside a gzip member, they span the valid
    part of the member, and `inner_start, inner_end` are offsets in its decompressed data.
    """

    start: int
    end: int
    fields: dict[str, str]
    block: bytes
    inner_start: int | None = None
    inner_end: int | None = None
    in_damaged_member: bool = False

    @property
    def payload(self) -> bytes:
        """The content block, with any HTTP headers stripped."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


@dataclass(frozen=True)
class Gap:
    """A byte range with no valid record and the check that failed first. Offsets follow `Record`."""

    start: int
    end: int
    reason: str
    inner_start: int | None = None
    inner_end: int | None = None


def salvage_records(file: BinaryIO) -> Iterator[Record | Gap]:
    """Yield the records and gaps of a seekable file in order. Together they cover every byte."""

    def read_chunks(position: int) -> Iterator[bytes]:
        file.seek(position)
        return iter(lambda: file.read(CHUNK_BYTES), b"")

    return _scan_records(_BufferedSource(read_chunks, file.seek(0, 2)), RESYNC_PATTERN)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


class _ParseFailure(Exception):
    """A failed check, with how far it read (`reach`) and any decompressed range lost (`inner`)."""

    def __init__(self, reason: str, read_end: int, *inner_range: int):
        super().__init__(reason)
        self.reason = reason
        self.reach = read_end
        self.inner = inner_range


class _BufferedSource:
    """A sliding buffer over a source of `size` bytes that can be streamed from any position."""

    def __init__(self, read_chunks: Callable[[int], Iterator[bytes]], size: int):
        self.size = size
        self._chunks = read_chunks
        self._start = 0
        self._held = b""
        self._ahead = read_chunks(0)

    def read(self, position: int, count: int) -> bytes:
        offset = self._hold(position, count)
        return self._held[offset : offset + count]

    def find(self, pattern: re.Pattern, position: int, end: int) -> int:
        """Return the position of the next match, or `end` if there is none before it."""
        while position < end:
            offset = self._hold(position, 2 * MARKER_BYTES)
            if match := pattern.search(
                self._held, offset, end - self._start + MARKER_BYTES
            ):
                return min(self._start + match.start(), end)
            position = max(
                self._start + len(self._held) - MARKER_BYTES, position + MARKER_BYTES
            )
        return end

    def _hold(self, position: int, count: int) -> int:
        if not self._start <= position <= self._start + len(self._held) + CHUNK_BYTES:
            self._start, self._held, self._ahead = position, b"", self._chunks(position)
        missing = min(position + count, self.size) - self._start - len(self._held)
        if missing > 0:
            # Retain some earlier bytes, since the scan backtracks after a failed check.
            buffer_start = max(position - CHUNK_BYTES, self._start)
            parts = [self._held[buffer_start - self._start :]]
            while missing > 0:
                parts.append(next(self._ahead))
                missing -= len(parts[-1])
            self._start, self._held = buffer_start, b"".join(parts)
        return position - self._start


class _GzipMember:
    """A gzip member that is decompressed once as far as possible, then readable from any offset.

    The input up to `end` decompressed to `size` bytes. `fault` is None if all checks passed.
    """

    def __init__(self, data: _BufferedSource, start: int, limit: int):
        self.end, self.size, self.fault = start, 0, None
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        # Each mark is a checkpoint: (decompressed offset, file position, decompressor state).
        self._data = data
        self._marks = [(0, start, decompressor.copy())]
        cached_chunks = []
        while not decompressor.eof and not self.fault:
            compressed = self._packed(self.end, limit)
            snapshot = decompressor.copy()
            if self.size >= self._marks[-1][0] + HELD_MEMBER_BYTES:
                self._marks.append((self.size, self.end, decompressor.copy()))
            try:
                chunk = decompressor.decompress(compressed)
                self.fault = None if compressed else TRUNCATED_MEMBER
            except zlib.error:
                compressed, decompressor = (
                    compressed[: _count_inflatable_bytes(snapshot, compressed)],
                    snapshot,
                )
                chunk, self.fault = decompressor.decompress(compressed), CORRUPT_MEMBER
            self.end += len(compressed) - len(decompressor.unused_data)
            self.size += len(chunk)
            if self.size <= HELD_MEMBER_BYTES:
                cached_chunks.append(chunk)
        self._held = b"".join(cached_chunks)

    def chunks(self, offset: int) -> Iterator[bytes]:
        """Yield the decompressed bytes starting at `offset`."""
        if len(self._held) == self.size:
            starts = range(offset, self.size, CHUNK_BYTES)
            yield from (self._held[start : start + CHUNK_BYTES] for start in starts)
            return
        size, position, decompressor = self._mark_before(offset)
        while compressed := self._packed(position, self.end):
            chunk = decompressor.decompress(compressed)
            yield chunk[max(offset - size, 0) :]
            size = size + len(chunk)
            position = position + len(compressed)

    def position_of(self, offset: int) -> int:
        """Return the file position reached once `offset` bytes have been decompressed."""
        size, position, decompressor = self._mark_before(offset)
        while size < offset:
            compressed = self._packed(position, self.end)
            size += len(decompressor.decompress(compressed, offset - size))
            position += len(compressed) - len(decompressor.unconsumed_tail)
        return position

    def _mark_before(self, offset: int) -> tuple:
        index = (
            bisect_right(self._marks, offset, key=lambda checkpoint: checkpoint[0]) - 1
        )
        size, position, decompressor = self._marks[index]
        return size, position, decompressor.copy()

    def _packed(self, position: int, limit: int) -> bytes:
        return self._data.read(position, min(INFLATE_BYTES, limit - position))


# (end of the valid bytes, the records and gaps in them, the failure at that position if any)
_ParseResult = tuple[int, Iterable[Record | Gap], _ParseFailure | None]


def _scan_records(
    data: _BufferedSource, resync: re.Pattern, require_digest: bool = False
) -> Iterator[Record | Gap]:
    position, gap, failed_read_ends = 0, None, []
    while position < data.size:
        failed_read_ends, limit = [
            read_end for read_end in failed_read_ends if read_end > position
        ], data.size
        if len(failed_read_ends) >= MAX_OVERLAPS:
            limit = data.find(resync, position + 1, data.size)
        if (
            resync is RESYNC_PATTERN
            and data.read(position, len(GZIP_MAGIC)) == GZIP_MAGIC
        ):
            end, items, failure = _try_parse_member(data, position, limit)
        else:
            end, items, failure = _try_parse_record(
                data, position, limit, require_digest
            )

        if end > position:
            if gap:
                yield replace(gap, end=position)
            yield from items
            position, gap = end, None
        if failure:
            gap = gap or Gap(position, data.size, failure.reason, *failure.inner)
            failed_read_ends.append(failure.reach)
            position = data.find(resync, position + 1, data.size)
    if gap:
        yield gap


def _try_parse_member(data: _BufferedSource, start: int, limit: int) -> _ParseResult:
    member = _GzipMember(data, start, limit)
    size, end, failure = member.size, member.end, None
    if member.fault:
        if not (size := _find_salvageable_end(member)):
            return start, [], _ParseFailure(member.fault, member.end)
        end = member.position_of(size) - READ_AHEAD_BYTES
        failure = _ParseFailure(member.fault, member.end, size, member.size)

    def with_file_offsets(item: Record | Gap) -> Record | Gap:
        damage_flag = (
            {"in_damaged_member": bool(failure)} if isinstance(item, Record) else {}
        )
        inner_offsets = {"inner_start": item.start, "inner_end": item.end}
        return replace(item, start=start, end=end, **inner_offsets, **damage_flag)

    items = _scan_records(
        _BufferedSource(member.chunks, size),
        VERSION_LINE,
        member.fault == CORRUPT_MEMBER,
    )
    return end, map(with_file_offsets, items), failure


def _find_salvageable_end(member: _GzipMember) -> int:
    """Return the end offset of the last trusted record in a damaged member, or 0 if there is none."""
    decompressed = _BufferedSource(member.chunks, member.size)
    is_corrupt = member.fault == CORRUPT_MEMBER
    if is_corrupt and decompressed.find(VERSION_LINE, 1, member.size) == member.size:
        return 0
    items = _scan_records(decompressed, VERSION_LINE, is_corrupt)
    return max((item.end for item in items if isinstance(item, Record)), default=0)


def _count_inflatable_bytes(decompressor, compressed: bytes) -> int:
    """Return how many leading bytes the decompressor accepts before it raises an error."""

    def fails_at(index: int) -> bool:
        try:
            decompressor.copy().decompress(compressed[: index + 1])
        except zlib.error:
            return True
        return False

    return bisect_left(range(len(compressed)), True, key=fails_at)


def _try_parse_record(
    data: _BufferedSource, start: int, limit: int, require_digest: bool
) -> _ParseResult:
    try:
        fields, block_start = _parse_header(data, start, limit)
        block = _read_block(data, block_start, limit, fields, require_digest)
    except _ParseFailure as failure:
        return start, [], failure
    end = block_start + len(block) + len(BLANK_LINE)
    return end, [Record(start, end, fields, block)], None


def _parse_header(
    data: _BufferedSource, start: int, limit: int
) -> tuple[dict[str, str], int]:
    """Return the fields and end position of a header of any length. Fail on the first bad line."""
    if not (version := VERSION_LINE.match(data.read(start, MARKER_BYTES))):
        raise _ParseFailure("no version line", start)
    field_lines, name, position = {}, None, start + version.end()
    while (line_end := data.find(LINE_END, position, limit)) < limit:
        line = data.read(position, line_end - position).decode(errors="replace")
        position = line_end + len(LINE_END.pattern)
        if not line:
            return {
                name: " ".join(lines).strip() for name, lines in field_lines.items()
            }, position
        if name and line[0] in " \t":
            field_lines[name].append(line.strip())
            continue
        field = HEADER_FIELD_PATTERN.fullmatch(line)
        name = field and field[1].lower()
        # A duplicate mandatory field means the header was truncated and runs into the next record.
        if not field or (name in field_lines and name in MANDATORY_FIELDS):
            raise _ParseFailure("malformed header", position)
        field_lines[name] = [field[2]]
    raise _ParseFailure("unfinished header", limit)


def _read_block(
    data: _BufferedSource, start: int, limit: int, fields: dict, require_digest: bool
) -> bytes:
    if not all(map(fields.get, MANDATORY_FIELDS)):
        raise _ParseFailure("missing mandatory field", start)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _ParseFailure("wrong content length", start)
    end = start + int(fields["content-length"])
    if end + len(BLANK_LINE) > limit:
        raise _ParseFailure("truncated record", start)
    # Check the terminator first so that a wrong content length never causes a large block read.
    if data.read(end, len(BLANK_LINE)) != BLANK_LINE:
        raise _ParseFailure("wrong content length", end)

    block = data.read(start, end - start)
    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm not in DIGEST_ALGORITHMS:
        if require_digest:
            raise _ParseFailure("no block digest", end)
    elif expected_digest.rstrip("=") not in _encode_digest(
        hashlib.new(algorithm, block).digest()
    ):
        raise _ParseFailure("wrong block digest", end)
    return block


def _encode_digest(digest: bytes) -> tuple[str, str]:
    return digest.hex(), base64.b32encode(digest).decode().lower().rstrip("=")
