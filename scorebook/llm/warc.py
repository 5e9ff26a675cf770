"""Write web pages to WARC archives and read archives, including corrupt ones.

Spark has no WARC data source, so tasks read and write the files directly, using any filesystem that
Arrow supports.
"""

import gzip
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scorebook.functions.values import or_blank
from scorebook.llm.batches import chunk_by_size, values
from scorebook.llm.salvage import BLANK_LINE, Gap, Record, salvage_records, sha1_base32
from scorebook.operators.scratch import materialize
from scorebook.operators.shipping import register_pickle_by_value
from scorebook.operators.skew import get_shuffle_partitions, spread_join
from scorebook.sources.filesystem import Location
from scorebook.sources.task_files import resolve_uri

register_pickle_by_value(__name__)

ARCHIVE_BYTES = 1 << 30
OUTPUT_BATCH_BYTES = 8 << 20
TYPICAL_HEADER_BYTES = 2_048
COMPRESSION_LEVEL = 3

PAGE_ID_FIELD = "Scorebook-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)

OFFSET_COLUMNS = ("start", "end", "inner_start", "inner_end")
ARCHIVE_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "size": pa.int64()}
)
ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        **dict.fromkeys(OFFSET_COLUMNS, pa.int64()),
        "damage": pa.string(),
        "in_damaged_member": pa.bool_(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one gzipped record per `page_id, url, html` row; return `path, records, size` per file.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id
    is written as a response and the others as revisits that refer to it. Null ids sort last and are
    omitted from the header. Null html becomes an empty payload, and a missing URL becomes
    `about:blank`. Duplicate rows produce duplicate records, other columns are ignored, and empty
    input writes no files.

    Files are written to a new subfolder of `folder`. Each is renamed to its final name only once
    complete, and a retried task overwrites its own files.
    """
    spark = pages.sparkSession
    row_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    uuid_text = F.regexp_replace(
        row_hash, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    records = (
        pages.select("page_id", "url", or_blank("html").cast("binary").alias("payload"))
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("record_id", F.format_string("<urn:uuid:%s>", uuid_text))
    )
    large_records = records.where(F.length("payload") >= min_revisit_bytes)
    revisits = materialize(
        _find_revisits(
            materialize(large_records.select("record_id", "page_id", "digest"))
        )
    )

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    output_folder = Location(spark, f"{folder}/{uuid.uuid4().hex}").qualified()
    write = partial(_write_partition, output_folder, date, archive_bytes)
    output_records = records.join(revisits, "record_id", "left").drop("digest")
    output_records = output_records.withColumn("url", F.make_valid_utf8("url"))
    return materialize(
        output_records.mapInArrow(write, from_arrow_schema(ARCHIVE_SCHEMA))
    )


def read_archives(archives: DataFrame, keep_payloads: bool = True) -> DataFrame:
    """Read the files listed in `path`, returning one row per valid record or quarantined gap.

    `damage` names the first failed check for a gap and is null for a record. `start, end` are byte
    offsets in the file. Inside a gzip member they are the member's offsets, and
    `inner_start, inner_end` are offsets in its decompressed data. `fields` holds the record's
    headers keyed by lowercase name; they are not checksum-verified if `in_damaged_member` is set.
    See the `salvage` module for the validation and recovery logic.

    Files may be uncompressed, gzipped per record or gzipped as a whole. A task streams one file at
    a time and buffers one record, which must fit Spark's 2 GB row limit. Duplicate paths are read
    once, null paths are skipped, and empty files produce no rows.
    """
    paths = archives.select("path").dropna().distinct()
    repartitioned = paths.repartition(get_shuffle_partitions(archives.sparkSession))
    return repartitioned.mapInArrow(
        partial(_read_files, keep_payloads), from_arrow_schema(ENTRY_SCHEMA)
    )


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the byte ranges `read_archives` skipped: `path`, `OFFSET_COLUMNS` and `damage`."""
    return entries.dropna(subset="damage").select("path", *OFFSET_COLUMNS, "damage")


def resolve_pages(entries: DataFrame) -> DataFrame:
    """Return the responses and revisits in `entries`, joining each revisit to its original payload.

    `refers_to` is the `page_id` of the original response. If that response is missing, the revisit
    keeps its digest and the joined columns are null. `entries` is read several times, so
    materialize it first.
    """
    page_id = F.col("fields")[PAGE_ID_FIELD.lower()].try_cast("bigint")
    records = entries.withColumn("page_id", page_id)
    metadata_columns = ["page_id", "url", "record_type", "payload_digest"]
    payload_columns = ["payload", "payload_bytes"]
    responses = records.where(F.col("record_type") == "response")
    originals = responses.dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        *payload_columns,
    )
    revisits = records.where("record_type = 'revisit'").select(
        *metadata_columns, "record_id", "refers_to_id"
    )
    resolved = spread_join(
        revisits, originals, "refers_to_id", "left", spread_by="record_id"
    )
    resolved = resolved.select(*metadata_columns, *payload_columns, "refers_to")
    return resolved.unionByName(
        responses.select(*metadata_columns, *payload_columns), allowMissingColumns=True
    )


def _find_revisits(records: DataFrame) -> DataFrame:
    sort_key = F.struct(F.isnull("page_id"), "page_id", "record_id")
    originals = records.groupBy("digest").agg(
        F.min(sort_key)["record_id"].alias("refers_to_id")
    )
    joined = spread_join(records, originals, "digest", spread_by="record_id")
    revisits = joined.where(F.col("record_id") != F.col("refers_to_id"))
    return revisits.select("record_id", "refers_to_id").distinct()


def _write_partition(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, output_dir = resolve_uri(folder)
    pages = (page for batch in batches for page in values(batch.to_struct_array()))
    members = (
        gzip.compress(_serialize_record(page, date), COMPRESSION_LEVEL, mtime=0)
        for page in pages
    )
    for file_index, first_member in enumerate(members):
        name = f"pages-{TaskContext.get().partitionId():05d}-{file_index:04d}.warc.gz"
        temp_path = f"{output_dir}/_{uuid.uuid4().hex}.open"
        filesystem.create_dir(output_dir)
        count = size = 0
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            for member in chain([first_member], members):
                count, size = count + 1, size + file.write(member)
                if size >= archive_bytes:
                    break
        filesystem.move(temp_path, f"{output_dir}/{name}")
        yield pa.record_batch(
            [[f"{folder}/{name}"], [count], [size]], schema=ARCHIVE_SCHEMA
        )


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original_id = page["refers_to_id"]
    block = (
        HTTP_HEADER_TEMPLATE % len(payload)
        + BLANK_LINE
        + (b"" if original_id else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Profile": original_id and REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def _read_files(
    keep_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def estimate_size(entry: dict) -> int:
        return len(entry.get("payload") or b"") + TYPICAL_HEADER_BYTES

    paths = (path for batch in batches for path in values(batch["path"]))
    entries = (entry for path in paths for entry in _entries(path, keep_payloads))
    for chunk in chunk_by_size(entries, OUTPUT_BATCH_BYTES, estimate_size):
        yield pa.RecordBatch.from_pylist(chunk, ENTRY_SCHEMA)


def _entries(path: str, keep_payloads: bool) -> Iterator[dict]:
    filesystem, file_path = resolve_uri(path)
    with filesystem.open_input_file(file_path) as file:
        for entry in salvage_records(file):
            location = {"path": path} | {
                column: getattr(entry, column) for column in OFFSET_COLUMNS
            }
            if isinstance(entry, Gap):
                yield location | {"damage": entry.reason}
            else:
                yield location | _record_to_dict(entry, keep_payloads)


def _record_to_dict(record: Record, keep_payload: bool) -> dict:
    fields = record.fields
    metadata = {
        "in_damaged_member": record.in_damaged_member,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_id": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "fields": fields,
    }
    if fields["warc-type"] == "revisit":
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        return metadata | {
            "payload_digest": digest.upper() if algorithm == "sha1" else None
        }
    payload = record.payload
    return metadata | {
        "payload": payload if keep_payload else None,
        "payload_bytes": len(payload),
        "payload_digest": sha1_base32(payload),
    }
