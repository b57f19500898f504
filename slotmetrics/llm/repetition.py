"""Detect and collapse periodic runs of words, such as text generation loops and spam padding.

Each text is streamed once through the tandem repeat detectors in ``square_catchers``, with no shuffle.
"""

from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    col,
    format_string,
    get,
    sha2,
    size,
    transform,
    when,
)

from slotmetrics.llm.batches import make_text_udf, to_utf8_bytes
from slotmetrics.llm.frames import with_struct_fields
from slotmetrics.llm.square_catchers import MIN_REPEATS, Run, detect_runs

_RUN_SCHEMA = "struct<start: bigint, length: bigint, period: bigint>"
_RESULT_SCHEMA = (
    f"struct<n_words: bigint, runs: array<{_RUN_SCHEMA}>, collapsed: binary>"
)


def find_repeated_runs(
    documents: DataFrame, min_repeats: int = 4, min_length: int = 6, text: str = "text"
) -> DataFrame:
    """Add each text's ``n_words``, its ``runs`` sorted by start and period, and its ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a ``start``, a ``length`` of
    at least ``min_length`` words and ``min_repeats`` periods, and a minimal ``period``. Runs are maximal (no adjacent
    word extends them) and may overlap or be nested. The collapsed text drops every word that falls after the first
    period of any run, and joins the remaining words with single spaces.

    Null or blank text has no words or runs, and collapses to an empty string. Rows are processed independently, so
    duplicates are preserved and memory use scales with the longest text. Invalid UTF-8 bytes are left unchanged.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"a run must have {MIN_REPEATS} periods or more")

    def scan_batch(texts: pa.Array) -> pa.Array:
        results = []
        for words in map(bytes.split, to_utf8_bytes(texts)):
            runs = sorted(
                detect_runs(words, min_repeats, min_length),
                key=lambda run: (run.start, run.period),
            )
            results.append((len(words), runs, _collapse_repeats(words, runs)))
        run_type = pa.struct(dict.fromkeys(Run._fields, pa.int64()))
        return pa.array(
            results,
            pa.struct(
                {
                    "n_words": pa.int64(),
                    "runs": pa.list_(run_type),
                    "collapsed": pa.binary(),
                }
            ),
        )

    runs_df = with_struct_fields(
        documents, make_text_udf(scan_batch, _RESULT_SCHEMA)(col(text))
    )
    return runs_df.withColumn("collapsed", col("collapsed").cast("string"))


def summarise_runs(runs_df: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Summarise each row of :func:`find_repeated_runs` with its run count, its most repeated run, and two digests.

    The most repeated run has the highest length-to-period ratio, with ties going to the first. Its four columns are
    null if there are no runs.
    """
    runs, top_run = col("runs"), col("top")
    run_lines = transform(
        runs,
        lambda run: format_string("%d,%d,%d\n", *(run[name] for name in Run._fields)),
    )
    return runs_df.select(
        doc_id, "n_words", runs, "collapsed", _most_repeated_run(runs).alias("top")
    ).select(
        doc_id,
        size(runs).cast("bigint").alias("n_runs"),
        "top.*",
        call_function("div", 1000 * top_run["length"], top_run["period"]).alias(
            "exponent_milli"
        ),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )


def _collapse_repeats(words: list[bytes], runs: list[Run]) -> bytes:
    keep_mask = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = bytes(length - period)
    return b" ".join(compress(words, keep_mask))


def _most_repeated_run(runs: Column) -> Column:
    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)
