"""The documents, benchmark item, email address and date in this module are synthetic test data."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from slotmetrics.llm.tables import read_corpus_table
from slotmetrics.sources.storage import materialize
from tests.llm.corpora import (
    collect_by_id,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

ITEM = generate_text("item", 25)
ADDRESS = "some.one@mail.example.org"


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    languages = ["north", "south"] * 30
    clean_rows = [
        (doc_id, generate_text(doc_id, 200, language), language, f"s{doc_id % 3}")
        for doc_id, language in enumerate(languages)
    ]
    dirty_rows = [
        (100, None, None, None),
        (101, "1 2 3", "north", "s0"),
        (102, generate_text(0, 200, "west"), None, "s0"),
        (103, clean_rows[4][1].upper(), "north", "s1"),
        (
            104,
            f"{generate_text('a', 100)}. {ITEM}. {generate_text('b', 100)}",
            "north",
            "s1",
        ),
        (105, f"{generate_text('c', 100)} {ADDRESS}, 30 September 1985", None, None),
        clean_rows[7],
    ]
    rows = [(*row, row[1] and len(row[1])) for row in clean_rows + dirty_rows]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), documents=rows, benchmark=[(1, ITEM)]
    )


def test_each_stage_affects_only_targeted_documents(spark, planted):
    docs_df = with_conflicting_columns(read_corpus_table(spark, planted, "documents"))
    stage_changes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, planted))
        assert result_df.dtypes == docs_df.dtypes and preserves_conflicting_columns(
            result_df
        )
        assert result_df.filter("n_chars != length(text)").isEmpty()
        before, after = collect_by_id(docs_df, "text"), collect_by_id(result_df, "text")
        stage_changes.append(
            (
                before.keys() - after.keys(),
                {doc_id for doc_id in after if after[doc_id] != before[doc_id]},
            )
        )
        docs_df = result_df
    assert stage_changes == [
        ({100, 101, 102}, set()),
        ({103}, set()),
        (set(), {104}),
        (set(), {105}),
    ]
    assert docs_df.count() == len(after) == 62
    assert ITEM not in after[104] and ADDRESS not in after[105]
    mixed_df = corpus_pipeline.mix_sources(
        spark, docs_df.withColumns({"size": lit("XL"), "Epoch": lit("E9")}), planted
    )
    assert preserves_conflicting_columns(mixed_df)
    assert mixed_df.select("size", "Epoch").distinct().collect() == [("XL", "E9")]
    assert mixed_df.columns[-2:] == ["_size", "_epoch"]


def test_very_long_text_is_fully_cleaned(spark, tmp_path):
    long_text = generate_text("long", 150_000)
    texts = [f"{long_text} {ITEM} and {ADDRESS}"] * 2 + [
        generate_text(seed) for seed in range(10)
    ]
    rows = [
        (doc_id, text, "north", "s0", len(text)) for doc_id, text in enumerate(texts)
    ]
    text_by_id = collect_by_id(
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, documents=rows, benchmark=[(1, ITEM)])
        ),
        "text",
    )
    assert text_by_id.keys() == {0, *range(2, 12)}
    assert text_by_id[0][: -len(ADDRESS)] == f"{long_text} […] and " and not text_by_id[
        0
    ].endswith(ADDRESS)


def test_mix_upsamples_and_downsamples_by_source_weight(spark, planted):
    mixed_df = corpus_pipeline.run(spark, planted)
    words_by_source = dict(mixed_df.groupBy("source").sum("size").collect())
    assert (
        words_by_source["s1"] / words_by_source["s0"],
        words_by_source["s2"] / words_by_source["s0"],
    ) == pytest.approx((2, 3), rel=0.1)
    assert sorted(row.epoch for row in mixed_df.filter("source is null").collect()) == [
        0,
        1,
        2,
    ]
    assert mixed_df.count() == mixed_df.select("doc_id", "epoch").distinct().count()


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
