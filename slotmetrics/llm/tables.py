"""Schemas and readers for the corpus tables. Each is stored as ``<name>.parquet``, either a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
}
_SMALL_TABLE_BYTES = 128 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs so that text processing uses all cores."""
    documents = read_corpus_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < _SMALL_TABLE_BYTES
    )
    return (
        documents.repartition(num_cores)
        if is_small and 2 * len(documents.inputFiles()) < num_cores
        else documents
    )
