"""Jobs that run the operators on the full tables in a data directory."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    min_by,
    sha2,
    size,
    sort_array,
    struct,
)

from slotmetrics.llm import (
    chat,
    decontamination,
    hard_negatives,
    language,
    licenses,
    likelihood,
    merkle,
    mixing,
    pseudonyms,
    repetition,
    secrets,
    simhash,
    warc,
)
from slotmetrics.llm.archive import ContentArchive
from slotmetrics.llm.frames import look_up
from slotmetrics.llm.tables import read_corpus_table, read_documents
from slotmetrics.llm.tokens import load_tokenizer
from slotmetrics.sources.storage import materialize, new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
CAPTURED_AT = datetime(2025, 3, 31)
ANCHOR_INTERVAL = 100


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts by kind, a digest of known-pattern matches, and all full spans."""
    model = secrets.train_randomness_model(
        secrets.generate_labelled_samples(
            read_corpus_table(spark, data_dir, "documents")
        )
    )
    secret_spans = col("secrets")
    matches = secrets.full_match_spans(secret_spans)
    pattern_matches = F.filter(matches, lambda secret: secret["kind"] != "random")
    return secrets.find_secrets(read_documents(spark, data_dir), model).select(
        "doc_id",
        *(
            _count_spans_by_kind(secret_spans, kind)
            for kind in ("assign", "access", "hex")
        ),
        sha2(secrets.format_spans(pattern_matches), 256).alias("base_sha256"),
        secrets.format_spans(matches).alias("spans"),
        _count_spans_by_kind(secret_spans, "random"),
        array_max(secret_spans["score"]).alias("max_score"),
    )


def chat_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    budget: int = chat.ChatFormat.budget,
) -> DataFrame:
    """Format all conversations as training windows within a token budget, each with its text and loss mask."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return chat.format_conversations(
        turns, load_tokenizer(tokenizer), chat.ChatFormat(budget)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix whose source weights cycle through 1, 2 and 3."""
    text = col("text")
    metric_cols = mixing.word_count(text).alias("size"), mixing.prose_quality(
        text
    ).alias("quality")
    metrics_df = materialize(
        read_documents(spark, data_dir).select("doc_id", "source", *metric_cols)
    )
    mixed_df = mixing.mix_sources(
        metrics_df, mixing.cyclic_weights(SOURCE_WEIGHTS), col("size"), col("quality")
    )
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle root and tree. A stored tree can locate later edits without the original text."""
    return merkle.fingerprint_documents(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint", "tree"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and the minimum id in its connected component.

    Two documents are connected if their fingerprints are within a Hamming distance of four.
    """
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    captured_at: datetime = CAPTURED_AT,
    file_bytes: int = warc.MAX_FILE_BYTES,
    seekable: bool = False,
) -> DataFrame:
    """Store the pages in a content-addressed archive, export it to WARC files, and describe the records in them."""
    location = location or new_scratch_path(spark)
    archive = ContentArchive(spark, location)
    archive.store(
        warc.build_page_records(
            read_corpus_table(spark, data_dir, "pages"), captured_at
        )
    )
    warc.write_warc_files(archive.records(), f"{location}/warc", file_bytes, seekable)
    return warc.describe_records(
        warc.read_warc_files(spark, f"{location}/warc")
    ).select(
        warc.extract_page_id(col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id(col("refers_to")).alias("refers_to"),
        "digest_matches",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    identifier = language.train_language_identifier(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = language.identify_language(
        read_documents(spark, data_dir), identifier
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
        "cross_entropy",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and its best match, with Dice coefficient and span (null if there is no match).

    Rows with the same id, including a null id, each get the licences found across all of those rows.
    """
    matches = licenses.find_licenses(read_documents(spark, data_dir))
    best_match = min_by(
        struct("license", "dice", "start", "end"),
        struct(-col("dice"), "start", "license"),
    )
    summary = matches.groupBy("doc_id").agg(
        best_match.alias("best"), sort_array(collect_list("license")).alias("all")
    )
    doc_ids = read_corpus_table(spark, data_dir, "documents").select("doc_id")
    return look_up(
        doc_ids, col("doc_id"), summary.select("doc_id", struct("best", "all")), "found"
    ).select(
        "doc_id",
        "found.best.*",
        coalesce(array_size("found.all"), lit(0)).cast("bigint").alias("n_licenses"),
        concat_ws(",", "found.all").alias("licenses"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram shared with a benchmark item, and summarise the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and its PII counts by kind."""
    pseudonymised_df = pseudonyms.pseudonymise(
        read_documents(spark, data_dir), pseudonyms.get_pseudonym_key()
    )
    count_cols = (
        _count_spans_by_kind(col("pii"), kind) for kind in pseudonyms.PII_TYPES
    )
    return pseudonymised_df.select(
        "doc_id", "text", size("pii").cast("bigint").alias("n_pii"), *count_cols
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's runs of four or more repeats, and its text with each run collapsed to one occurrence."""
    return repetition.find_repeated_runs(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "runs", "collapsed"
    )


def build_training_triplets(
    spark: SparkSession, data_dir: str, *, anchor_every: int = ANCHOR_INTERVAL
) -> DataFrame:
    """Return the top five positives for each anchor embedding, and five hard negatives for each positive."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return hard_negatives.mine_hard_negatives(
        embeddings, col("vec_id") % anchor_every == 0
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model, with a tenth ``held_out`` from training."""
    return likelihood.score_texts(
        read_documents(spark, data_dir), crc32(col("doc_id").cast("string")) % 10 != 0
    )


def _count_spans_by_kind(spans: Column, kind: str) -> Column:
    return (
        size(F.filter(spans, lambda span: span["kind"] == kind))
        .cast("bigint")
        .alias(f"n_{kind}")
    )
