"""Stream whole files of any size into Python from any filesystem Spark can read.

Spark's binary file source loads each file into a single cell, which must fit in memory several times over. The text
source passes bytes through unchanged and in chunks, so files are read as text and reassembled within the task.
"""

import gzip
import io
from collections.abc import Callable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotmetrics.llm.batches import set_default_batch_size

CHUNK_BYTES = 1 << 20
_SEPARATOR = b"\r"
_GZIP_MAGIC = b"\x1f\x8b"


def map_files(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``parse`` to each file's content, decompressed if gzipped, and return the resulting rows of bytes.

    Memory use depends on the longest run of bytes without a carriage return and on the largest output row. Files
    ending in ``.gz`` are streamed map-side. Spark may split other files, so their chunks are first shuffled by file.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for _, file_batches in groupby(_split_batches_by_file(batches), itemgetter(0)):
            stream = io.BufferedReader(
                _ChunkReader(_reassemble_file(map(itemgetter(1), file_batches)))
            )
            for row in parse(
                gzip.open(stream) if stream.peek(2).startswith(_GZIP_MAGIC) else stream
            ):
                buffer.append(row)
                buffered_bytes += sum(map(len, row.values()))
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    lines = spark.read.text(path, lineSep=_SEPARATOR.decode())
    is_gzip = col("_metadata.file_name").endswith(".gz")
    chunk_cols = xxhash64("_metadata.file_path").alias("file"), col("value").cast(
        "binary"
    )
    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    gzip_lines = lines.where(is_gzip).select(*chunk_cols, lit(0).alias("file_size"))
    splittable_lines = lines.where(~is_gzip).select(
        *chunk_cols, "_metadata.file_size", sort_key
    )
    partitioned = (
        splittable_lines.repartition("file")
        .sortWithinPartitions("file", "place")
        .drop("place")
    )
    set_default_batch_size(spark)
    return gzip_lines.mapInArrow(parse_partition, schema).union(
        partitioned.mapInArrow(parse_partition, schema)
    )


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in filter(len, batches):
        file_ids = batch["file"].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(file_ids[1:] != file_ids[:-1]) + 1, len(file_ids)]
        ):
            yield file_ids[start], batch[start:end]


def _reassemble_file(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    """Yield a file's bytes from its batches. A trailing separator can only be restored if the file size is known."""
    first_batch, bytes_read = next(batches), 0
    for batch in chain([first_batch], batches):
        values = pa.ListArray.from_arrays(
            [0, len(batch)], batch["value"].cast(pa.binary())
        )
        chunk = (b"" if batch is first_batch else _SEPARATOR) + pc.binary_join(
            values, _SEPARATOR
        )[0].as_py()
        bytes_read += len(chunk)
        yield chunk
    if bytes_read < first_batch["file_size"][0].as_py():
        yield _SEPARATOR


class _ChunkReader(io.RawIOBase):
    """A non-seekable, file-like reader over an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = filter(None, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._chunks, b""))
        return self._current.readinto(buffer)
