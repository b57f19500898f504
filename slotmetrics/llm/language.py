"""Language identification: predict the language whose character model has the lowest cross-entropy.

Spark counts the n-grams of a bounded sample, then scores each text in full without a shuffle. One fifth of the
sample is held out from training and used to calibrate a cross-entropy rejection threshold for each language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    median,
    percentile,
    reverse,
    shiftrightunsigned,
)

from slotmetrics.llm.batches import slice_by_bytes, make_text_udf, to_utf8_bytes
from slotmetrics.llm.frames import sample_per_label, with_struct_fields
from slotmetrics.llm.kneser_ney import (
    MAX_ORDER,
    SYMBOL_BITS,
    CharacterModels,
    NgramCounts,
    NgramStats,
    SymbolStream,
)
from slotmetrics.operators.ordering import top_n_per_group
from slotmetrics.sources.storage import materialize

UNDETERMINED = "und"
# Models are built on the driver and shipped to every task, so their size is checked before collecting.
MAX_MODEL_NGRAMS = 5_000_000
_CALIBRATION_INTERVAL = 5
# Slope of the score's logistic curve, per bit of cross-entropy.
_STEEPNESS = 3.0

_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, cross_entropy: double, rejected: boolean>"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained identifier: the sorted languages, their models, and the maximum cross-entropy accepted for each."""

    languages: tuple[str, ...]
    models: CharacterModels
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return one prediction per text, with the fields described in ``identify_language``."""
        stream = SymbolStream(to_utf8_bytes(texts))
        is_scorable = stream.has_letter & bool(self.languages)
        entropies = (
            self.models.cross_entropies(stream)
            if self.languages
            else np.zeros((len(texts), 1))
        )
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        excess = min_entropy - np.append(self.thresholds, np.inf)[best_idx]

        # Symbols are strongly correlated, so scale the evidence by the square root of the text length.
        odds = np.exp2(
            (min_entropy[:, None] - entropies) * np.sqrt(stream.lengths)[:, None]
        )
        score = 1 / odds.sum(axis=1) / (1 + np.exp(_STEEPNESS * excess))
        columns = {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(
                np.where(is_scorable, best_idx, len(self.languages))
            ),
            "score": pa.array(np.where(is_scorable, score.round(6), 0.0)),
            "cross_entropy": pa.array(min_entropy.round(6), mask=~is_scorable),
            "rejected": pa.array(~stream.has_letter | (excess > 0)),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def train_language_identifier(
    documents: DataFrame,
    text: str = "text",
    language_col: str = "lang",
    order: int = MAX_ORDER,
    max_documents: int = 1000,
    false_rejection_rate: float = 0.002,
    max_ngrams: int | None = None,
) -> LanguageIdentifier:
    """Train on at most ``max_documents`` distinct texts per language. Rows with a null text or language are skipped.

    A language's threshold is the midpoint between the median cross-entropies of its held-out texts and of the same
    texts reversed, which simulate an unknown language with the same alphabet. The threshold is increased if it would
    reject more than ``false_rejection_rate`` of the held-out texts. A language with fewer than five texts has no
    holdout set. Its model is nearly uniform and would be the best match for any unknown script, so it uses the median
    threshold of the other languages. Thresholds are disabled only if no language has at least five texts.

    By default all n-grams in the sample are kept, and exceeding ``MAX_MODEL_NGRAMS`` raises a ``ValueError``. To train
    on such a sample, set ``max_ngrams`` to prune the highest order: the budget is split evenly across languages, and
    each keeps its most frequent n-grams, with ties broken by the lowest value. The probability mass of pruned n-grams
    goes to the lower orders, which are never pruned.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 1 and {MAX_ORDER}")
    labelled = documents.select(
        col(language_col).cast("string").alias("label"), col(text).alias("text")
    )
    sample = sample_per_label(
        labelled.filter(col("text").rlike(r"\p{L}")), max_documents
    )
    sample = materialize(
        sample.repartition(documents.sparkSession.sparkContext.defaultParallelism)
    )
    is_holdout = col("place") % _CALIBRATION_INTERVAL == 0

    languages, models = _fit(sample.filter(~is_holdout), order, max_ngrams)
    thresholds = _calibrate(
        sample.filter(is_holdout), languages, models, false_rejection_rate
    )
    default_threshold = np.median(list(thresholds.values())) if thresholds else np.inf
    return LanguageIdentifier(
        languages,
        models,
        np.array([thresholds.get(name, default_threshold) for name in languages]),
    )


def identify_language(
    documents: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add the predicted language as ``lang_pred``, with its ``cross_entropy``, a ``rejected`` flag and a ``score``.

    The score ranges from 0 to 1, decreases as the margin over other languages narrows, and is at most 0.5 at or above
    the threshold. Ties are broken by language name. Texts that are null or have no letters are labelled ``und``,
    score 0 and are rejected. If the identifier has no languages, every text is labelled ``und``, but only null texts
    and texts with no letters are rejected.
    """
    return with_struct_fields(
        documents, make_text_udf(identifier.predict, _PREDICTION_SCHEMA)(col(text))
    )


def _fit(
    sample: DataFrame, order: int, max_ngrams: int
) -> tuple[tuple[str, ...], CharacterModels]:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], 1 << 20):
                labels = batch["label"][chunk].dictionary_encode()
                ngrams, text_ids = map(
                    np.concatenate,
                    zip(
                        *SymbolStream(to_utf8_bytes(batch["text"][chunk])).ngrams(order)
                    ),
                )
                occurrences = pa.table(
                    {"label": labels.take(text_ids), "ngram": ngrams.view(np.int64)}
                )
                counts = occurrences.group_by(
                    ["label", "ngram"], use_threads=False
                ).aggregate([([], "count_all")])
                yield from counts.set_column(
                    0, "label", counts["label"].cast(pa.string())
                ).to_batches()

    partial_counts = sample.select("label", "text").mapInArrow(
        count_ngrams, "label string, ngram bigint, count_all bigint"
    )
    counts = materialize(
        partial_counts.groupBy("label", "ngram").agg(F.sum("count_all").alias("count"))
    )
    languages = tuple(
        sorted(row.label for row in sample.select("label").distinct().collect())
    )

    model_ngrams = counts.withColumn(
        "context", shiftrightunsigned("ngram", SYMBOL_BITS)
    )
    model_ngrams = model_ngrams.withColumn(
        "total", F.sum("count").over(Window.partitionBy("label", "context"))
    )
    if max_ngrams is not None:
        max_per_language = math.ceil(max_ngrams / max(len(languages), 1))
        model_ngrams = top_n_per_group(
            model_ngrams, ["label"], [desc("count"), "ngram"], max_per_language
        ).drop("place")
    suffix = col("ngram").bitwiseAND((1 << SYMBOL_BITS * (order - 1)) - 1)
    continuations = counts.groupBy("label", suffix.alias("suffix")).count()
    if (n_ngrams := model_ngrams.count() + continuations.count()) > MAX_MODEL_NGRAMS:
        raise ValueError(
            f"{n_ngrams} n-grams are too many to send to every task; lower max_documents or max_ngrams"
        )
    count_of_counts = (
        counts.filter(col("count") <= 2)
        .groupBy("label", col("count").alias("times"))
        .count()
    )
    model_ngrams, count_of_counts, continuations = (
        df.toArrow() for df in (model_ngrams, count_of_counts, continuations)
    )

    def to_counts(
        table: pa.Table, key_col: str, value_col: str = "count"
    ) -> NgramCounts:
        language_ids = pc.index_in(
            table["label"], pa.array(languages, pa.string())
        ).to_numpy()
        return NgramCounts(
            language_ids,
            table[key_col].to_numpy().view(np.uint64),
            table[value_col].to_numpy(),
        )

    stats = NgramStats(
        to_counts(model_ngrams, "context", "total"),
        to_counts(count_of_counts, "times"),
        to_counts(continuations, "suffix"),
    )
    return languages, CharacterModels(
        order, len(languages), *to_counts(model_ngrams, "ngram"), stats
    )


def _calibrate(
    sample: DataFrame,
    languages: tuple[str, ...],
    models: CharacterModels,
    false_rejection_rate: float,
) -> dict[str, float]:
    def compute_label_entropy(texts: pa.Array, labels: pa.Array) -> pa.Array:
        language_ids = [languages.index(label) for label in labels.to_pylist()]
        return pa.array(
            models.cross_entropies(SymbolStream(to_utf8_bytes(texts)))[
                np.arange(len(texts)), language_ids
            ]
        )

    entropy_udf = make_text_udf(compute_label_entropy, "double")
    scored = sample.filter(col("label").isin(list(languages))).select(
        "label",
        entropy_udf("text", "label").alias("own"),
        entropy_udf(reverse("text"), "label").alias("foreign"),
    )
    threshold = greatest(
        (median("own") + median("foreign")) / 2,
        percentile("own", 1 - false_rejection_rate),
    )
    return dict(scored.groupBy("label").agg(F.round(threshold, 6) + 1e-6).collect())
