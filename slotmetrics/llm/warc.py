"""Build WARC 1.1 records (ISO 28500) from pages, and read and write WARC files.

A record is a row with two binary columns. ``header`` holds every byte before the payload, including the HTTP
header, and ``payload`` holds the rest of the block. The two CRLFs that terminate each record are not stored.
"""

import gzip
import re
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    lit,
    lpad,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from slotmetrics.llm.batches import set_default_batch_size
from slotmetrics.llm.file_streams import map_files
from slotmetrics.llm.frames import changed_setting, look_up
from slotmetrics.operators.joins import salted_join
from slotmetrics.sources.storage import materialize

RECORD_END = "\r\n\r\n"
RECORD_ID_PREFIX = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Gzip files are not splittable, so limit each file to a reasonable input size for one task.
MAX_FILE_BYTES = 128 * 1024 * 1024

# Spark skips the sort before a partitioned write as long as a task can keep all its output files open.
_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters", "64"
_CONTENT_LENGTH_RE = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE_RE = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")


def base32_sha1(content: Column) -> Column:
    """Return the SHA-1 of ``content`` in uppercase Base32, the conventional format for a payload digest."""
    # Every 10 hex digits convert to 8 Base32 digits.
    hex_chunks = regexp_extract_all(sha1(content), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build one record per row of ``page_id``, ``url`` and ``html``, dated in UTC. Other columns are ignored.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    record, and the others become revisit records without a payload. Null html becomes an empty payload, and a missing
    URL becomes ``about:blank``. Whitespace and control characters in a URL are written as ``%20``. A page with a null
    id is always a response, with a record id derived from its URL and payload. Rows that share an id, even exact
    duplicates, each get a unique record id: all but the first are suffixed with ``#`` and a serial number.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = _number_duplicate_ids(
        pages.select("page_id", "url", payload.alias("payload"))
    )
    payload_hash = unhex(sha2("payload", 256))
    payload_length = octet_length("payload")
    pages_by_hash = pages.filter(payload_length >= min_revisit_bytes).groupBy(
        payload_hash.alias("address")
    )
    first_page = F.min(when(col("page_id").isNotNull(), struct("page_id", "serial")))
    originals = pages_by_hash.agg(
        first_page.alias("first"), F.max("page_id").alias("last")
    ).filter("first.page_id < last")
    pages = look_up(pages, payload_hash, originals.drop("last"), "original")

    is_revisit = coalesce(col("original.page_id") < col("page_id"), lit(False))
    target_uri = regexp_replace(
        coalesce(nullif("url", lit("")), lit("about:blank")), r"[\x00-\x20\x7F]", "%20"
    )
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": payload_length,
        },
    )
    fallback_id = concat(
        lit("sha1:"),
        sha1(concat(concat(target_uri, lit(" ")).cast("binary"), "payload")),
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id(
            coalesce(col("page_id").cast("string"), fallback_id), col("serial")
        ),
        "WARC-Date": lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": concat(lit("sha1:"), base32_sha1(col("payload"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit,
            _build_record_id(col("original.page_id"), col("original.serial")),
        ),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(payload_length),
    }
    header = (
        concat(_build_header("WARC/1.1", fields), http_header)
        .cast("binary")
        .alias("header")
    )
    return pages.select(
        header, when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload")
    )


def write_warc_files(
    records: DataFrame,
    output_dir: str,
    file_bytes: int = MAX_FILE_BYTES,
    seekable: bool = False,
) -> None:
    """Atomically write records to a new directory of gzip-compressed WARC files.

    Each file holds at most ``file_bytes`` uncompressed, or a single oversized record. Each task writes its first file
    to partition ``volume=0``, its second to ``volume=1``, and so on, which requires no shuffle.

    Spark's text sink writes the bytes unchanged and names the files. By default each file is one gzip member, which
    compresses best. With ``seekable``, each record is its own member, as archive indexing and replay tools expect.
    """
    if file_bytes < 1:
        raise ValueError("a file must hold at least one byte")
    serialized = records.select(
        concat("header", coalesce("payload", lit(b""))).alias("content")
    )
    options = {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "lineSep": RECORD_END,
    }
    if seekable:
        options = {"compression": "none", "lineSep": "\0"}
    set_default_batch_size(records.sparkSession)
    with_volumes = serialized.mapInArrow(
        partial(_assign_records_to_files, file_bytes=file_bytes, seekable=seekable),
        "volume int, content binary",
    )
    lines = with_volumes.select("volume", col("content").cast("string"))
    with changed_setting(records.sparkSession, *_CONCURRENT_WRITERS_CONF):
        lines.write.options(**options).partitionBy("volume").text(output_dir)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzip-compressed WARC files. A corrupt file fails the job.

    Each file is streamed through one task, so memory use depends on its largest record rather than the file size.
    """
    return map_files(spark, path, split_records, "header binary, payload binary")


def split_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of an uncompressed stream, using only ``Content-Length`` to find record boundaries."""
    while header := stream.readline():
        while not header.endswith(RECORD_END.encode()) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH_RE.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError(
                f"a WARC record does not end where it says: {header[:200]!r}"
            )
        http_end = (
            block.find(RECORD_END.encode())
            if _HTTP_CONTENT_TYPE_RE.search(header)
            else -1
        )
        payload_start = 0 if http_end < 0 else http_end + len(RECORD_END)
        yield {
            "header": header + block[:payload_start],
            "payload": block[payload_start:],
        }


def describe_records(records: DataFrame) -> DataFrame:
    """Return each record's id, type, URL and ``refers_to`` id, with the size and digest of its payload.

    Size and digest are computed from the payload bytes. For a revisit they come from the original record, and are null
    if it is missing. ``digest_matches`` indicates whether the computed digest equals the one declared in the header.
    """
    fields = {
        "record_id": "Record-ID",
        "record_type": "Type",
        "url": "Target-URI",
        "refers_to": "Refers-To",
    }
    metadata = materialize(
        records.select(
            *(
                _extract_header_field(f"WARC-{field}").alias(name)
                for name, field in fields.items()
            ),
            _extract_header_field("WARC-Payload-Digest").alias("stated"),
            octet_length("payload").cast("bigint").alias("payload_bytes"),
            base32_sha1(col("payload")).alias("payload_digest"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_cols = ("payload_bytes", "payload_digest")
    originals = metadata.filter(~is_revisit).groupBy(
        col("record_id").alias("refers_to")
    )
    originals = originals.agg(F.max(struct(*payload_cols)).alias("content")).select(
        "refers_to", "content.*"
    )
    resolved_revisits = salted_join(
        metadata.filter(is_revisit).drop(*payload_cols),
        originals,
        ["refers_to"],
        "left",
    )
    digest_matches = col("stated") == concat(lit("sha1:"), "payload_digest")
    return (
        metadata.filter(~is_revisit)
        .unionByName(resolved_revisits)
        .select(*fields, *payload_cols, digest_matches.alias("digest_matches"))
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id created by ``build_page_records``, or null if there is none."""
    return regexp_extract(
        record_id, rf"^<{RECORD_ID_PREFIX}([^#]*)(?:#\d+)?>$", 1
    ).try_cast("bigint")


def _number_duplicate_ids(pages: DataFrame) -> DataFrame:
    """Add a ``serial`` column to disambiguate rows with the same id. It is null for the first or only row of an id.

    Rows are numbered within their existing partitions and materialized, so all downstream steps see the same numbers.
    """
    duplicate_ids = materialize(
        pages.groupBy("page_id").count().filter(col("count") > 1)
    )
    if duplicate_ids.isEmpty():
        return pages.withColumn("serial", lit(None).cast("bigint"))
    flagged_pages = look_up(pages, col("page_id"), duplicate_ids, "serial")
    duplicates = flagged_pages.filter(col("serial").isNotNull()).withColumn(
        "serial", monotonically_increasing_id()
    )
    duplicates = materialize(duplicates)
    duplicates = look_up(
        duplicates,
        col("page_id"),
        duplicates.groupBy("page_id").agg(F.min("serial")),
        "first",
    )
    return flagged_pages.filter(col("serial").isNull()).union(
        duplicates.select(*pages.columns, nullif("serial", "first"))
    )


def _assign_records_to_files(
    batches: Iterator[pa.RecordBatch], file_bytes: int, seekable: bool
) -> Iterator[pa.RecordBatch]:
    """Assign each of a task's records an output file number (``volume``) and encode it for the text sink."""
    volume = volume_bytes = 0
    for batch in batches:
        contents = batch["content"].fill_null(b"")
        volumes = []
        for size in pc.add(pc.binary_length(contents), len(RECORD_END)).to_pylist():
            if volume_bytes and volume_bytes + size > file_bytes:
                volume, volume_bytes = volume + 1, 0
            volume_bytes += size
            volumes.append(volume)
        if seekable:
            contents = pa.array(map(_gzip_member, contents.to_pylist()), contents.type)
        yield pa.record_batch(
            {"volume": pa.array(volumes, pa.int32()), "content": contents}
        )


def _gzip_member(content: bytes) -> bytes:
    """Compress a record and strip the trailing zero byte, which the sink adds back as its line separator."""
    member = gzip.compress(content + RECORD_END.encode(), compresslevel=6, mtime=0)
    # A member ends with the high byte of its uncompressed size. At 16 MiB or more, an empty member supplies the zero.
    padding = gzip.compress(b"", mtime=0) if member[-1] else b""
    return (member + padding)[:-1]


def _build_record_id(base_id: Column, serial: Column) -> Column:
    unique_id = concat_ws("#", base_id.cast("string"), serial.cast("string"))
    return concat(lit(f"<{RECORD_ID_PREFIX}"), unique_id, lit(">"))


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header, including its terminating blank line. Fields with null values are omitted."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(RECORD_END))


def _extract_header_field(name: str) -> Column:
    warc_header = substring_index(col("header").cast("string"), RECORD_END, 1)
    return get(
        regexp_extract_all(warc_header, lit(rf"(?i)\r\n{name}:[ \t]*([^\r]*)"), 1), 0
    )
