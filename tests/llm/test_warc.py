"""Test WARC round trips and record recovery from deliberately corrupted synthetic files."""

import base64
import gzip
import hashlib
import io
import random
import zlib
from itertools import accumulate
from pathlib import Path

import pytest

from scorebook.llm import jobs, salvage, warc
from scorebook.llm.salvage import Gap, Record
from tests.llm.support import random_text, with_extra_columns
from tests.support.tables import assert_same_rows, read_table, collect_dicts

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def sha1_base32(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_warc_record(record_id, block=None, length=None):
    block = random_text(record_id, 40).encode() if block is None else block
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID:\r\n {record_id}\r\n"
        f"WARC-Date: 2020-01-01T00:00:00Z\r\nWARC-Block-Digest: sha1:{sha1_base32(block)}\r\n"
        f"content-length: {length or len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def recover_records(data):
    entries = list(salvage.salvage_records(io.BytesIO(data)))
    spans = list(dict.fromkeys((entry.start, entry.end) for entry in entries))
    assert [start for start, _ in spans] + [len(data)] == [0] + [
        end for _, end in spans
    ]
    return [
        e if isinstance(e, Gap) else int(e.fields["warc-record-id"]) for e in entries
    ]


def corrupt_byte(data, offset):
    corrupted = bytearray(data)
    corrupted[offset] ^= 0x55
    return bytes(corrupted)


@pytest.fixture(params=["large buffers", "tiny buffers"])
def buffers(request, monkeypatch):
    if request.param == "tiny buffers":
        for name in ("CHUNK_BYTES", "INFLATE_BYTES", "HELD_MEMBER_BYTES"):
            monkeypatch.setattr(salvage, name, 37)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize(
    "reason, damaged",
    [
        ("no version line", b"junk \x1f\x8b\x08 WARC/1.0\r\n junk" * 9),
        ("wrong block digest", corrupt_byte(make_warc_record(9), -20)),
        ("wrong content length", make_warc_record(9, length=7)),
        ("wrong content length", make_warc_record(9)[:-90]),
        ("truncated record", make_warc_record(9, length=10**12)),
        ("malformed header", make_warc_record(9)[:26]),
        (
            "missing mandatory field",
            make_warc_record(9).replace(b"WARC-Date", b"WARC-Late"),
        ),
        (
            "corrupt gzip member",
            corrupt_byte(gzip.compress(make_warc_record(9), mtime=0), 90),
        ),
        (
            "corrupt gzip member",
            corrupt_byte(gzip.compress(make_warc_record(9), mtime=0), -6),
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_recovers_records_after_corruption(buffers, pack, reason, damaged):
    first = pack(make_warc_record(1))
    recovered = recover_records(
        first + damaged + make_warc_record(2) + pack(make_warc_record(3))
    )
    assert recovered == [1, Gap(len(first), len(first) + len(damaged), reason), 2, 3]


def test_random_truncation_loses_only_affected_members(buffers):
    rng = random.Random(0)
    members = [
        gzip.compress(make_warc_record(record_id), mtime=0) for record_id in range(40)
    ]
    for _ in range(20):
        truncated_ids = {*rng.sample(range(40), 8), 39}
        parts = [
            (
                member[: rng.randrange(1, len(member) - 4)]
                if record_id in truncated_ids
                else member
            )
            for record_id, member in enumerate(members)
        ]
        recovered = [
            entry
            for entry in recover_records(b"".join(parts))
            if not isinstance(entry, Gap)
        ]
        assert recovered == [
            record_id for record_id in range(40) if record_id not in truncated_ids
        ]


def test_reads_single_member_gzip_and_ignores_records_nested_in_payloads(buffers):
    uncompressed = (
        make_warc_record(1)
        + make_warc_record(2, make_warc_record(8) + gzip.compress(make_warc_record(9)))
        + make_warc_record(3, b"")
    )
    assert (
        recover_records(uncompressed)
        == recover_records(gzip.compress(uncompressed))
        == [1, 2, 3]
    )
    assert recover_records(b"") == []
    assert Record(0, 0, {}, b"a\r\n\r\nb").payload == b"a\r\n\r\nb"


@pytest.mark.parametrize("level", [0, 6])
def test_recovers_all_complete_records_from_truncated_single_member_gzip(
    buffers, level
):
    records = [make_warc_record(record_id) for record_id in range(1_000)]
    compressed = gzip.compress(b"".join(records), level)
    for cutoff in (len(compressed) - 4, len(compressed) * 9 // 10):
        inflated_size = len(zlib.decompressobj(31).decompress(compressed[:cutoff]))
        end_offsets = [
            end for end in accumulate(map(len, records)) if end <= inflated_size
        ]
        *recovered, gap = recover_records(compressed[:cutoff])
        assert recovered == list(range(len(end_offsets))) and len(end_offsets) >= 898
        assert gap == Gap(
            gap.start, cutoff, "truncated gzip member", end_offsets[-1], inflated_size
        )
        assert cutoff - gap.start < 2 * len(records[0])

        with_next_member = recover_records(
            compressed[:cutoff] + gzip.compress(make_warc_record(5_000))
        )
        assert [entry for entry in with_next_member if not isinstance(entry, Gap)] == [
            *recovered,
            5_000,
        ]


def test_gap_inside_gzip_member_reports_inner_offsets(buffers):
    first = make_warc_record(1)
    damaged = corrupt_byte(make_warc_record(2), -20)
    compressed = gzip.compress(first + damaged + make_warc_record(3))
    inner_offsets = len(first), len(first) + len(damaged)
    assert recover_records(compressed) == [
        1,
        Gap(0, len(compressed), "wrong block digest", *inner_offsets),
        3,
    ]


def test_records_in_corrupt_member_require_block_digest(buffers):
    without_digest = make_warc_record(2).replace(
        b"WARC-Block-Digest", b"WARC-Other-Digest"
    )
    compressed = corrupt_byte(
        gzip.compress(make_warc_record(1) + without_digest + make_warc_record(3)), -6
    )
    recovered = [
        getattr(entry, "reason", entry) for entry in recover_records(compressed)
    ]
    assert recovered == [1, "no block digest", 3, "corrupt gzip member"]
    assert next(salvage.salvage_records(io.BytesIO(compressed))).in_damaged_member


@pytest.mark.parametrize(
    "hostile",
    [
        lambda n: b"WARC/1.0\r\n" * n,
        lambda n: b"X: WARC/1.0\r\n" * n,
        lambda n: b"\x1f\x8b\x08\x08" * n,
        # Equal-sized headers whose blocks all end at the same blank line and fail the digest check.
        lambda n: b"".join(
            make_warc_record(
                7, b"", f"{remaining * len(make_warc_record(7, b'', '0' * 9)):09d}"
            )
            for remaining in range(n)[::-1]
        ),
    ],
    ids=["version lines", "fields", "gzip names", "blocks"],
)
def test_bytes_read_scale_linearly_on_adversarial_input(monkeypatch, hostile):
    original_read = salvage._BufferedSource.read
    bytes_read = []

    def read_spy(source, position, count):
        bytes_read[-1] += count
        return original_read(source, position, count)

    monkeypatch.setattr(salvage._BufferedSource, "read", read_spy)
    for repeats in (2_000, 4_000):
        bytes_read.append(0)
        assert (
            recover_records(hostile(repeats) + b"\r\n" + make_warc_record(1))[-1] == 1
        )
    assert bytes_read[1] < 2.2 * bytes_read[0]


def test_very_long_header_round_trips(spark, tmp_path):
    pages_df = spark.range(1).selectExpr(
        "id AS page_id", "repeat(id, 17000000) AS url", "'x' AS html"
    )
    result_df = warc.read_archives(warc.write_archives(pages_df, str(tmp_path)))
    assert_same_rows(
        result_df.selectExpr("length(url) AS length", "payload"), [(17_000_000, b"x")]
    )


def test_edge_case_pages_round_trip(spark, small_batches, tmp_path):
    embedded_warc = "é\r\n\r\n" + make_warc_record(7).decode()
    long_text = random_text(1, 200_000)
    rows = [
        (3, "http://a.example/é b\r\nX: y", embedded_warc),
        (-1, None, embedded_warc),
        (None, "u", embedded_warc),
    ]
    rows += [
        (5, "u", None),
        (6, "", ""),
        (7, "u", long_text),
        (8, "u", "twice"),
        (8, "u", "twice"),
    ]
    rows += [(100 + n, "u", "hot") for n in range(60)]
    pages_df = with_extra_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "payload", "digest", "record_id"
    )
    archives_df = warc.write_archives(
        pages_df, str(tmp_path / "a b"), 1, archive_bytes=2_000
    )
    assert sum(row["records"] for row in collect_dicts(archives_df)) == len(rows)

    result_df = warc.resolve_pages(warc.read_archives(archives_df.union(archives_df)))
    original_ids = {3: -1, None: -1, **dict.fromkeys(range(101, 160), 100)}
    expected = [
        (
            n,
            "revisit" if n in original_ids else "response",
            original_ids.get(n),
            (html or "").encode(),
        )
        for n, _, html in rows
    ]
    assert_same_rows(
        result_df.select("page_id", "record_type", "refers_to", "payload"), expected
    )


def test_quarantines_gaps_and_keeps_revisit_of_corrupt_response(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "u", "same"), (2, "u", "same"), (3, "u", "other")], PAGES_SCHEMA
    )
    archives_df = warc.write_archives(pages_df.coalesce(1), str(tmp_path))
    is_first_page = f"fields['{warc.PAGE_ID_FIELD.lower()}'] = '1'"
    (target_record,) = collect_dicts(
        warc.read_archives(archives_df).where(is_first_page)
    )
    archive_path = Path(target_record["path"].removeprefix("file:"))
    archive_path.write_bytes(
        corrupt_byte(archive_path.read_bytes(), target_record["end"] - 6)
    )

    entries_df = warc.read_archives(archives_df)
    whole_member_gap = {
        "damage": "corrupt gzip member",
        "inner_start": None,
        "inner_end": None,
    }
    assert_same_rows(
        warc.get_quarantined_gaps(entries_df), [target_record | whole_member_gap]
    )
    result_df = warc.resolve_pages(entries_df).select(
        "page_id", "payload", "payload_digest"
    )
    assert_same_rows(
        result_df,
        [(2, None, sha1_base32(b"same")), (3, b"other", sha1_base32(b"other"))],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    archives_df = warc.write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)
    )
    assert not warc.resolve_pages(warc.read_archives(archives_df)).collect()


def test_warc_round_trip_job_deduplicates_payloads(spark, small_dir):
    first_page_ids, expected = {}, []
    for page in sorted(
        read_table(small_dir, "pages"), key=lambda page: page["page_id"]
    ):
        payload = (page["html"] or "").encode()
        type_and_ref = (
            ("revisit", first_page_ids[payload])
            if payload in first_page_ids
            else ("response", None)
        )
        expected.append(
            (page["page_id"], len(payload), sha1_base32(payload), *type_and_ref)
        )
        first_page_ids.setdefault(payload, page["page_id"])
    assert_same_rows(jobs.warc_round_trip(spark, small_dir), expected)
