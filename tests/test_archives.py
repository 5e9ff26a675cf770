"""Tests for synthetic archives with oversized or corrupt members, or incorrect declared sizes."""

import hashlib
import io
import json
import tracemalloc
import zipfile

import pytest

from scorebook.plans import documents
from tests.support.brute_force import read_archive_members
from tests.support.tables import assert_same_rows

MEGABYTE = 1 << 20


@pytest.fixture(scope="module")
def large_archive(tmp_path_factory):
    """Write an archive with a member larger than 257 MB between two small members.

    Return the archive path and the large member's uncompressed size and SHA-256 digest.
    """
    innings = [{"overs": [{"deliveries": [{"runs": {"total": 4}}]}]}]
    prefix = '{"info": {"city": "Vast"},'
    suffix = f'"innings": {json.dumps(innings)}}}'
    chunks = [prefix.encode(), *[b" " * MEGABYTE] * 257, suffix.encode()]
    path = tmp_path_factory.mktemp("large") / "a.zip"
    digest = hashlib.sha256()
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        archive.writestr("first.json", "{}")
        with archive.open("vast.json", "w") as member:
            for chunk in chunks:
                member.write(chunk)
                digest.update(chunk)
        archive.writestr("last.json", "{}")
    return str(path), sum(map(len, chunks)), digest.hexdigest()


def make_archive_df(spark, actual_sizes, declared_sizes):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, size in actual_sizes.items():
            archive.writestr(name, " " * size)
        for name, size in declared_sizes.items():
            archive.getinfo(name).file_size = size
    schema = "archive_id BIGINT, path STRING, content BINARY"
    return spark.createDataFrame([(1, "a.zip", buffer.getvalue())], schema)


def test_archive_inventory(spark, data_dir):
    expected, seen = [], set()
    for archive_id, members in read_archive_members(data_dir).items():
        valid = [
            member["content"]
            for member in members or []
            if member["content"] is not None
        ]
        counts = len(members or []), len(members or []) - len(valid)
        sizes = sum(map(len, valid)), max(map(len, valid), default=0)
        expected.append(
            (archive_id, members is not None, *counts, *sizes, len(set(valid) - seen))
        )
        seen.update(valid)
    inventory_df = documents.archive_inventory(spark, data_dir)
    assert_same_rows(inventory_df.drop("path", "packed_bytes"), expected)
    assert inventory_df.where("unpacked_bytes > 0 AND packed_bytes = 0").isEmpty()
