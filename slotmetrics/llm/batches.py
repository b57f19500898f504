"""Helpers for running Python code over Arrow batches of text with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 18
ROWS_PER_BATCH = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``target_bytes`` each. Texts are never split, so a long one may exceed it."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = (
        np.flatnonzero(np.diff(np.cumsum(lengths + 1, dtype=np.int64) // target_bytes))
        + 1
    )
    return map(slice, [0, *starts.tolist()], [*starts.tolist(), len(texts)])


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a kernel that takes Arrow arrays (texts first) and returns an array of the same length."""

    def apply_kernel(*columns):
        return pa.concat_arrays(
            [
                kernel(*(column[part] for column in columns))
                for part in slice_by_bytes(columns[0])
            ]
        )

    set_default_batch_size(SparkSession.active())
    # Mark as nondeterministic so Spark does not re-evaluate the kernel for every filter on its result.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, with nulls converted to empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``transform`` as dicts, materialising only a small batch of rows at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), ROWS_PER_BATCH)
        )
        results = transform(row for chunk in chunks for row in chunk.to_pylist())
        while buffer := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    set_default_batch_size(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def set_default_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size unless already configured. Several copies of each batch are held, all off-heap."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
