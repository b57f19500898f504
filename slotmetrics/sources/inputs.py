"""Readers for the input tables in a data directory. Each table is a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from slotmetrics.labels import Labels
from slotmetrics.operators.publishers import PublisherRules
from slotmetrics.schemas import INPUT_TABLES


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table, leaving the metric columns as strings."""
    return read_table(spark, data_dir, "slot_facts")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed responses, repartitioning if needed to parse their bodies in parallel."""
    return repartition_small_scan(read_table(spark, data_dir, "responses"))


def read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the text backup, repartitioning if needed to parse them in parallel."""
    return repartition_small_scan(read_table(spark, data_dir, "dump_lines"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions. Large scans are returned unchanged.

    Text compresses so well that a file too small to be split can still be slow to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_rules(
    spark: SparkSession, data_dir: str, labels: Labels = None
) -> PublisherRules:
    """Read the keyword rules that map slots to publishers."""
    return PublisherRules(read_table(spark, data_dir, "publisher_rules"), labels)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(INPUT_TABLES[table_name])
    # By default Spark ignores files over a week older than the newest one, but late-arriving files must still be read.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob because a plain path must be a directory, whereas a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
