"""A content-addressed archive of WARC records.

The archive consists of two Parquet tables under one location. ``payloads`` stores deduplicated payloads keyed by
SHA-256. ``headers`` stores each record's raw header bytes and payload address, partitioned by crawl. Records are
reconstructed by joining the two on ``address``.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    octet_length,
    raise_error,
    sha2,
    unhex,
    when,
)

from slotmetrics.llm.frames import eager_shuffle_cleanup
from slotmetrics.operators.joins import salted_join
from slotmetrics.sources.storage import list_directory

_TABLE_SCHEMAS = {
    "headers": "address binary, header binary, crawl string",
    "payloads": "address binary, payload binary",
}


@dataclass(frozen=True)
class ContentArchive:
    """A content-addressed archive at ``location``. Empty and null payloads have no address and are not stored."""

    spark: SparkSession
    location: str

    def store(self, records_df: DataFrame, crawl: str = "first") -> None:
        """Write ``header`` and ``payload`` rows as a new crawl, skipping payloads stored by earlier crawls.

        Within a crawl, payloads are deduplicated by their exact bytes, with map-side aggregation before the
        shuffle. Raises ``ValueError`` on a hash collision and ``FileExistsError`` if the crawl already exists.
        Concurrent writers are not supported.
        """
        if not re.fullmatch(r"[\w.-]+", crawl):
            raise ValueError(f"not a plain name for a crawl: {crawl!r}")
        if f"crawl={crawl}" in list_directory(self.spark, f"{self.location}/headers"):
            raise FileExistsError(
                f"the crawl {crawl!r} already exists in {self.location}"
            )
        payloads_df = (
            records_df.select("payload").filter(octet_length("payload") > 0).distinct()
        )
        payloads_df = payloads_df.select(_content_hash().alias("address"), "payload")
        if "payloads" in list_directory(self.spark, self.location):
            payloads_df = payloads_df.join(
                self.table("payloads").select("address"), "address", "left_anti"
            )
        with eager_shuffle_cleanup(self.spark):
            self._write("payloads", payloads_df, "append")
        if (
            not self.table("payloads")
            .groupBy("address")
            .count()
            .filter(col("count") > 1)
            .isEmpty()
        ):
            raise ValueError(f"different payloads share a digest in {self.location}")
        # Write the headers last, so that their presence marks the crawl as complete.
        self._write(
            f"headers/crawl={crawl}",
            records_df.select(_content_hash().alias("address"), "header"),
            "errorifexists",
        )

    def table(self, name: str) -> DataFrame:
        """Read the ``headers`` or ``payloads`` table."""
        return self.spark.read.schema(_TABLE_SCHEMAS[name]).parquet(
            f"{self.location}/{name}"
        )

    def records(self, crawl: str | None = None) -> DataFrame:
        """Reconstruct the records of one crawl, or of all crawls, byte for byte and including duplicates.

        A missing or corrupt payload fails the job.
        """
        headers_df = self.table("headers")
        has_payload = col("address").isNotNull()
        if crawl is not None:
            headers_df = headers_df.filter(col("crawl") == crawl)
        valid_payloads_df = self.table("payloads").filter(
            _content_hash() == col("address")
        )
        payload_error = raise_error(
            concat(lit("missing or damaged payload "), lower(F.hex("address")))
        )
        joined_df = salted_join(
            headers_df.filter(has_payload), valid_payloads_df, ["address"], "left"
        )
        restored_df = joined_df.select(
            "header", coalesce("payload", payload_error).alias("payload")
        )
        return restored_df.union(
            headers_df.filter(~has_payload).select("header", lit(b""))
        )

    def _write(self, subdir: str, df: DataFrame, mode: str) -> None:
        df.write.parquet(f"{self.location}/{subdir}", mode, compression="zstd")


def _content_hash() -> Column:
    return when(octet_length("payload") > 0, unhex(sha2("payload", 256)))
