"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a session, the previous stage's output, and the data directory. Its result is checkpointed as
Parquet in the session's shared directory and read back, so losing an executor never recomputes an earlier stage.
Empty input yields empty output, columns outside the ``documents`` schema pass through, and texts are processed in
full regardless of length. No stage detects credentials; run the secret scan if the corpus may contain any.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from slotmetrics.llm import decontamination, language, mixing, pseudonyms, simhash
from slotmetrics.llm.frames import unique_column_name
from slotmetrics.llm.queries import SOURCE_WEIGHTS
from slotmetrics.llm.tables import read_corpus_table, read_documents
from slotmetrics.sources.storage import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts that match no known language.

    Null texts and texts with no letters are dropped. A missing label does not exclude a row, and duplicates are kept.
    """
    identifier = language.train_language_identifier(docs)
    return (
        language.identify_language(_wrap_rows(docs), identifier)
        .filter(~col("rejected"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest id, even if that row is duplicated.

    Texts with no words, including null texts, form a single cluster. Rows with a null id are kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the texts and drop documents that consist mostly of such passages.

    ``n_chars`` is recomputed for modified texts. All other rows are unchanged, including null texts and duplicates.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _unwrap_rows_with_text(
        decontamination.remove_contamination(_wrap_rows(docs), benchmark)
    )


def pseudonymise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and update ``n_chars``. All rows are kept, and null texts remain null.

    Passwords and access keys are not treated as PII and are left unchanged.
    """
    return _unwrap_rows_with_text(
        pseudonyms.pseudonymise(_wrap_rows(docs), pseudonyms.get_pseudonym_key())
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, with its ``size`` in words and its ``epoch``.

    Source weights cycle through 1, 2 and 3, with the null source last. A null text has size 0, and a very long text
    is included in full or skipped. If either column name is already in use, the new column gets an underscore.
    """
    text = col("text")
    weighting = mixing.cyclic_weights(SOURCE_WEIGHTS)
    rows = _wrap_rows(docs).select("*", "row.doc_id", "row.source")
    mixed = mixing.mix_sources(
        rows, weighting, mixing.word_count(text), mixing.prose_quality(text)
    )
    existing_names = {name.lower() for name in docs.columns}
    new_columns = (
        col(name).alias(
            unique_column_name(docs, name) if name in existing_names else name
        )
        for name in ("size", "epoch")
    )
    return mixing.explode_copies(mixed).select("row.*", *new_columns)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("pii_pseudonyms", pseudonymise_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct so that columns added by an operator cannot overwrite the originals."""
    return docs.select(struct("*").alias("row"), "text")


def _unwrap_rows_with_text(wrapped_df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct using the top-level ``text``, recomputing ``n_chars`` if the text changed."""
    text = col("text")
    n_chars = when(text != col("row.text"), length(text)).otherwise(col("row.n_chars"))
    return wrapped_df.select(
        inline(array(col("row").withField("text", text).withField("n_chars", n_chars)))
    )
