"""Versioned Parquet tables with atomic commits, safe under job failures, retries and concurrent reads.

Overwriting a partition in place deletes it before the new files arrive, so a failure in between loses a
day of data. Instead, Spark writes every change to a new folder, ``data/write=<id>/day=<day>``, and a numbered
manifest in ``versions`` then lists the folders that make up the table. A change is invisible until its manifest
exists, and previously read DataFrames stay valid. A table supports one writer at a time: a commit based on
a stale version fails because its version number already exists, and can safely be retried.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    pmod,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)

from slotmetrics.sources import catalog, storage

# Spark's folder name for rows whose partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Tables that append a folder per batch are compacted once a partition exceeds this many folders.
COMPACTION_FOLDER_THRESHOLD = 16

# Target file count for shuffle-free writes of scanned rows: FILES_PER_PART per part, plus one per ROWS_PER_FILE rows.
FILES_PER_PART = 4
ROWS_PER_FILE = 10_000
# Each write task sorts its rows. Sorting this many facts takes about 300 MB; whatever exceeds memory spills to disk.
MAX_ROWS_PER_WRITER = 1_000_000
# Fall back to a shuffle if the per-writer limit would produce files averaging fewer rows than this.
MIN_ROWS_PER_FILE = 1_000

_BUCKET_COLUMN = "key_bucket"

Mark = int | str | list[str] | dict[str, "Mark"] | None
MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the folders of each part, and the metadata (``marks``) committed with them.

    A part is either a partition, identified by its value as a string, such as ``2025-03-30``, or one bucket of a
    partition, such as ``2025-03-30/key_bucket=3``.
    """

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, Mark] = field(default_factory=dict)

    @property
    def partitions(self) -> list[str]:
        """The non-empty partitions."""
        return sorted(set(map(partition_of, self.folders)))

    @property
    def buckets(self) -> int:
        """The number of buckets per partition."""
        return self.marks.get("buckets", 1)

    def folders_of(self, wanted: Iterable[str] | None = None) -> list[str]:
        """Return the folders of the given parts or partitions, or all folders by default."""
        excluded = {} if wanted is None else self.without(wanted)
        return [
            folder
            for part, folders in self.folders.items()
            if part not in excluded
            for folder in folders
        ]

    def without(self, excluded: Iterable[str]) -> dict[str, list[str]]:
        """Return the part-to-folders mapping without the given parts or partitions."""
        excluded = set(excluded)
        return {
            part: paths
            for part, paths in self.folders.items()
            if excluded.isdisjoint({part, partition_of(part)})
        }


def partition_of(part: str) -> str:
    """Return the partition value of a part, without any bucket suffix."""
    return part.partition("/")[0]


def changed_partitions(
    before: Mapping[str, list[str]], after: Mapping[str, list[str]]
) -> list[str]:
    """Return the partitions whose folders differ between two versions."""
    return sorted(
        {
            partition_of(part)
            for part in before.keys() | after.keys()
            if before.get(part) != after.get(part)
        }
    )


def read_version(
    spark: SparkSession, location: str, number: int | None = None
) -> TableVersion:
    """Read the given table version, or the latest by default. Version 0 is the empty table."""
    if number is None:
        file_names = storage.list_directory(spark, f"{location}/versions")
        number = max(
            (
                int(name.removesuffix(".json"))
                for name in file_names
                if name.endswith(".json")
            ),
            default=0,
        )
    if number == 0:
        return TableVersion()
    return TableVersion(
        number, **json.loads(storage.read_text(spark, _version_file(location, number)))
    )


def publish_version(spark: SparkSession, location: str, version: TableVersion) -> None:
    """Write a version's manifest. Raises ``FileExistsError`` if another writer already published that number."""
    manifest = json.dumps(
        {"folders": version.folders, "marks": version.marks}, indent=1, sort_keys=True
    )
    storage.create_text(spark, _version_file(location, version.number), manifest)


def _version_file(location: str, number: int) -> str:
    return f"{location}/versions/{number:010d}.json"


@dataclass(frozen=True)
class VersionedTable:
    """A table with a declared schema, optionally partitioned by a date or integer column.

    With ``bucket_by``, each partition is hash-bucketed on that column so that small changes rewrite less data; the
    ``buckets`` mark sets the count. Writes conform to the schema: extra columns are dropped and missing ones are null.
    """

    spark: SparkSession
    location: str
    schema: str
    partition_by: str | None = None
    bucket_by: str | None = None
    sort_by: tuple[str, ...] = ()
    has_small_partitions: bool = False

    def version(self) -> TableVersion:
        """Return the latest published version."""
        return read_version(self.spark, self.location)

    def exists(self) -> bool:
        """Return whether any version, even an empty one, has been published."""
        return self.version().number > 0

    def partitions(self) -> list[str]:
        """Return the non-empty partitions."""
        return self.version().partitions

    def partitions_of(self, rows: DataFrame, buckets: int = 1) -> list[str]:
        """Return the partitions that ``rows`` would be written to, or the bucket-level parts if ``buckets`` > 1."""
        return sorted(
            part for (part,) in rows.select(self._part(buckets)).distinct().collect()
        )

    def lies_in(self, parts: Iterable[str], buckets: int = 1) -> Column:
        """Build a predicate matching rows in ``parts``, as returned by :meth:`partitions_of`."""
        return self._part(buckets).isin(sorted(parts))

    def changed_since(self, number: int, until: int | None = None) -> list[str]:
        """Return the partitions written or dropped after version ``number``, up to ``until`` (default: latest)."""
        before, after = (
            read_version(self.spark, self.location, n).folders for n in (number, until)
        )
        return changed_partitions(before, after)

    def read(
        self, parts: Iterable[str] | None = None, version: TableVersion | None = None
    ) -> DataFrame:
        """Read the given parts (default: all) at a version (default: latest). Other parts are pruned before listing."""
        paths = [
            f"{self.location}/{folder}"
            for folder in (version or self.version()).folders_of(parts)
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.location}/data"
        )
        return reader.parquet(*paths).select(
            empty_dataframe(self.spark, self.schema).columns
        )

    def draft(
        self,
        base: TableVersion,
        parts: Iterable[str],
        rows: DataFrame | None,
        scanned: DataFrame | None = None,
        **marks: Mark,
    ) -> TableVersion:
        """Write ``rows`` and return an unpublished version: ``base`` with ``parts`` dropped and the new rows added.

        ``scanned`` holds additional rows that are cheap to read twice, e.g. from files or a checkpoint. They are
        written without a shuffle, unless one is needed to avoid many small files.
        """
        staged = TableVersion(base.number, base.without(parts), base.marks | marks)
        if rows is not None or scanned is not None:
            for part, folder in self._write(rows, scanned, staged.buckets).items():
                staged.folders[part] = [*staged.folders.get(part, []), folder]
        return staged

    def publish(self, draft: TableVersion) -> None:
        """Commit a draft as the next version after its base, and refresh the table's catalog views."""
        publish_version(
            self.spark, self.location, replace(draft, number=draft.number + 1)
        )
        self.update_sql_names()

    def overwrite(self, rows: DataFrame, **marks: Mark) -> None:
        """Overwrite the table with ``rows``, discarding its existing data and marks."""
        self.replace(TableVersion(self.version().number), [], rows, **marks)

    def replace(
        self,
        base: TableVersion,
        parts: Iterable[str],
        rows: DataFrame | None,
        **marks: Mark,
    ) -> None:
        """Atomically drop ``parts`` from version ``base`` and add ``rows``. Other parts are not rewritten."""
        self.publish(self.draft(base, parts, rows, **marks))

    def append_new(
        self,
        rows: DataFrame,
        key: Sequence[str],
        base: TableVersion | None = None,
        **marks: Mark,
    ) -> None:
        """Append only the rows whose key is not already in their partition, which makes the call idempotent."""
        base = base or self.version()
        if base.folders:
            rows = null_safe_anti_join(
                rows,
                self.read(
                    self.partitions_of(rows) if self.partition_by else None, base
                ),
                key,
            )
        self.replace(base, [], rows, **marks)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: MergeFn,
        base: TableVersion | None = None,
        **marks: Mark,
    ) -> None:
        """Replace the partitions affected by ``rows`` with ``merge_fn(existing rows, rows)``."""
        base = base or self.version()
        affected_partitions = self.partitions_of(rows) if base.folders else []
        self.replace(
            base,
            affected_partitions,
            merge_fn(self.read(affected_partitions, base), rows),
            **marks,
        )

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert ``rows``, replacing existing rows that have the same key."""
        self.merge(
            rows,
            lambda existing, updates: null_safe_anti_join(
                existing, updates, key
            ).unionByName(updates),
        )

    def compact(self, max_folders: int = 1) -> None:
        """Rewrite each partition that appends have fragmented into more than ``max_folders``. The data is unchanged."""
        base = self.version()
        if fragmented_parts := [
            part for part, folders in base.folders.items() if len(folders) > max_folders
        ]:
            self.replace(base, fragmented_parts, self.read(fragmented_parts, base))

    def unused_folders(self) -> list[str]:
        """List the folders not referenced by the latest version. A retention job may delete them between runs."""
        referenced = set(self.version().folders_of())
        write_dirs = storage.list_directory(self.spark, f"{self.location}/data")
        all_folders = (
            folder
            for write_dir in write_dirs
            for folder in self._folders_in(f"data/{write_dir}").values()
        )
        return [
            f"{self.location}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def add_sql_name(self, name: str) -> None:
        """Register the table as a catalog view. The name is stored with the table, so later writers refresh the view."""
        self._show(name, self.version())
        if name not in self.sql_names():
            storage.create_text(
                self.spark, f"{self.location}/sql_names/{name}.name", ""
            )

    def sql_names(self) -> list[str]:
        """Return the view names registered for the table."""
        file_names = storage.list_directory(self.spark, f"{self.location}/sql_names")
        return [
            file_name.removesuffix(".name")
            for file_name in file_names
            if file_name.endswith(".name")
        ]

    def update_sql_names(self) -> None:
        """Point each registered view at the latest version, creating it if it is missing from the catalog."""
        for name in self.sql_names():
            self._show(name, self.version())

    def _show(self, name: str, version: TableVersion) -> None:
        location = storage.qualify_path(self.spark, self.location)
        schema = empty_dataframe(self.spark, self.schema).schema
        catalog.register_version_view(
            self.spark, name, location, schema, version.number, version.folders_of()
        )

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(self.bucket_by), lit(buckets))

    def _part(self, buckets: int) -> Column:
        partition = coalesce(col(self.partition_by).cast("string"), lit(NULL_PARTITION))
        return (
            concat_ws(f"/{_BUCKET_COLUMN}=", partition, self._bucket(buckets))
            if buckets > 1
            else partition
        )

    def _write(
        self, rows: DataFrame | None, scanned: DataFrame | None, buckets: int
    ) -> dict[str, str]:
        write_dir = f"data/write=w{uuid.uuid4().hex}"
        dfs = [] if rows is None else [self._gathered(rows, buckets)]
        if scanned is not None:
            dfs.append(self._as_scanned(scanned, buckets))
        output_df = reduce(DataFrame.union, dfs)
        partition_cols = self._partitioning(buckets)
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(*partition_cols, *self.sort_by)
        # Values rarely repeat within a day, so dictionary encoding saves little and the codec determines file size.
        output_df.write.partitionBy(*partition_cols).parquet(
            f"{self.location}/{write_dir}", compression="zstd"
        )
        return self._folders_in(write_dir)

    def _partitioning(self, buckets: int) -> list[str]:
        columns = [self.partition_by] if self.partition_by else []
        return [*columns, _BUCKET_COLUMN] if buckets > 1 else columns

    def _fitted(self, rows: DataFrame, buckets: int) -> DataFrame:
        conformed_df = rows.to(empty_dataframe(self.spark, self.schema).schema)
        return (
            conformed_df.withColumn(_BUCKET_COLUMN, self._bucket(buckets))
            if buckets > 1
            else conformed_df
        )

    def _gathered(self, rows: DataFrame, buckets: int) -> DataFrame:
        conformed_df = self._fitted(rows, buckets)
        partition_cols = self._partitioning(buckets)
        if self.has_small_partitions:
            # Folder creation dominates here, and size-based rebalancing would put all of it in a single task.
            return conformed_df.repartition(
                self.spark.sparkContext.defaultParallelism, *partition_cols
            )
        # Rebalancing writes one file per small partition and splits a large partition across many tasks.
        return conformed_df.hint("rebalance", *partition_cols)

    def _as_scanned(self, rows: DataFrame, buckets: int) -> DataFrame:
        """Prepare rows for a shuffle-free write, coalescing splits if one file per task and part would be too many.

        Each task gets only as many splits as it can sort in memory, and oversized splits are sharded across tasks.
        """
        conformed_df = self._fitted(rows, buckets)
        num_files, num_parts, num_rows, max_split_rows = self._scatter(
            conformed_df, buckets
        )
        target_files = FILES_PER_PART * num_parts + num_rows // ROWS_PER_FILE
        if max_split_rows > MAX_ROWS_PER_WRITER:
            num_shards = math.ceil(max_split_rows / MAX_ROWS_PER_WRITER)
            output_df = self._in_shares(conformed_df, num_shards)
            num_files = num_files * num_shards
        elif num_files <= target_files:
            return conformed_df
        else:
            num_writers = target_files // num_parts
            if num_rows > MAX_ROWS_PER_WRITER:
                # Coalesce assigns splits by count rather than by size, so plan for the largest split.
                splits_per_writer = MAX_ROWS_PER_WRITER // max_split_rows
                num_writers = max(
                    num_writers,
                    math.ceil(conformed_df.rdd.getNumPartitions() / splits_per_writer),
                )
            output_df = conformed_df.coalesce(num_writers)
            num_files = min(num_files, num_writers * num_parts)
        return (
            output_df
            if num_files <= max(target_files, num_rows // MIN_ROWS_PER_FILE)
            else self._gathered(rows, buckets)
        )

    def _scatter(self, df: DataFrame, buckets: int) -> list[int]:
        """Return the file count, part count, row count and maximum rows per split of a shuffle-free write."""
        part = self._part(buckets) if self.partition_by else lit("all")
        counts_df = (
            df.select(part.alias("part"), spark_partition_id().alias("task"))
            .groupBy("part", "task")
            .count()
        )
        counts_df = counts_df.withColumn(
            "in_split", F.sum("count").over(Window.partitionBy("task"))
        )
        stats_df = counts_df.agg(
            count("*"), size(collect_set("part")), F.sum("count"), F.max("in_split")
        )
        return [value or 0 for value in stats_df.first()]

    def _in_shares(self, df: DataFrame, num_shards: int) -> DataFrame:
        """Shard each split by row hash: ``num_shards`` tasks read the split, and each keeps only its own shard."""
        shard = pmod(F.hash(*(self.sort_by or df.columns)), lit(num_shards))
        return reduce(
            DataFrame.union,
            (df.filter(shard == shard_id) for shard_id in range(num_shards)),
        )

    def _folders_in(self, write_dir: str) -> dict[str, str]:
        """Map each part of one write to its folder. Either all partitions of a write are bucketed, or none are."""
        if not self.partition_by:
            return {"all": write_dir}
        prefix = f"{self.partition_by}="

        def list_subfolders(folder: str, name_prefix: str) -> list[str]:
            names = storage.list_directory(self.spark, f"{self.location}/{folder}")
            return [name for name in names if name.startswith(name_prefix)]

        parts = [
            name.removeprefix(prefix) for name in list_subfolders(write_dir, prefix)
        ]
        if (
            self.bucket_by
            and parts
            and list_subfolders(f"{write_dir}/{prefix}{parts[0]}", _BUCKET_COLUMN)
        ):
            parts = [
                f"{part}/{bucket}"
                for part in parts
                for bucket in list_subfolders(
                    f"{write_dir}/{prefix}{part}", _BUCKET_COLUMN
                )
            ]
        return {part: f"{write_dir}/{prefix}{part}" for part in parts}


@dataclass(frozen=True, kw_only=True)
class PinnedTable(VersionedTable):
    """A table that commits atomically with its ``owner``, which stores this table's current version number in a mark."""

    owner: VersionedTable
    mark: str

    def version(self) -> TableVersion:
        """Return the version pinned by the owner's latest version."""
        return self.version_with(self.owner.version())

    def version_with(self, owner_version: TableVersion) -> TableVersion:
        """Return the version pinned by ``owner_version``."""
        return read_version(
            self.spark, self.location, owner_version.marks.get(self.mark, 0)
        )

    def prepare(self, draft: TableVersion) -> dict[str, Mark]:
        """Stage a draft, and return the mark that the owner's next version must include to commit it."""
        number = read_version(self.spark, self.location).number + 1
        publish_version(self.spark, self.location, replace(draft, number=number))
        return {self.mark: number}

    def publish(self, draft: TableVersion) -> None:
        """Commit a change to this table only, leaving the owner's data unchanged."""
        owner_version = self.owner.version()
        if draft.number != self.version_with(owner_version).number:
            raise FileExistsError(_version_file(self.location, draft.number + 1))
        self.owner.replace(owner_version, [], None, **self.prepare(draft))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def null_safe_anti_join(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key has no match in ``other_df``, treating nulls as equal."""
    other_keys_df = other_df.select(struct(*key).alias("_taken")).distinct()
    return rows.join(other_keys_df, struct(*key) == col("_taken"), "left_anti")
