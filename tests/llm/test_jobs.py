import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from slotmetrics.llm import queries
from slotmetrics.llm.__main__ import main
from tests.llm.corpora import generate_text, write_corpus

NATIVE_QUERIES = [
    queries.secret_scan,
    queries.source_mix,
    queries.license_scan,
    queries.pseudonymised_documents,
]
PYTHON_UDF_QUERIES = [
    queries.document_fingerprints,
    queries.near_duplicates,
    queries.archived_pages,
    queries.predicted_languages,
    queries.benchmark_contamination,
    queries.periodic_runs,
    queries.language_model_scores,
]


@pytest.mark.parametrize("job", NATIVE_QUERIES + PYTHON_UDF_QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", NATIVE_QUERIES + PYTHON_UDF_QUERIES)
def test_handles_null_fields_without_cross_joins_or_unexpected_udfs(
    spark, tmp_path, monkeypatch, job
):
    plans = []

    def capture_plan(action):
        def wrapper(df, *args):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args)

        return wrapper

    for action in ("checkpoint", "collect"):
        monkeypatch.setattr(DataFrame, action, capture_plan(getattr(DataFrame, action)))
    assert (
        len(
            job(
                spark,
                write_corpus(
                    tmp_path, documents=[(1,)], pages=[(1,)], benchmark=[(1,)]
                ),
            ).collect()
        )
        == 1
    )
    assert not re.search("Cartesian|NestedLoop", "".join(plans))
    assert job in PYTHON_UDF_QUERIES or not re.search(
        "Python|Pandas|InArrow", "".join(plans)
    )


def test_cli_runs_job_with_options(spark, tmp_path):
    # Synthetic conversation turns.
    turns = [(1, turn, "assistant", generate_text(turn, 10)) for turn in range(8)]
    output_path = str(tmp_path / "windows")
    main(
        [
            "chat_windows",
            write_corpus(tmp_path, conversations=turns),
            "--budget",
            "100",
            "--output",
            output_path,
        ]
    )
    windows = spark.read.parquet(output_path).collect()
    assert len(windows) > 1 and all(window.n_tokens <= 100 for window in windows)
    assert sum(len(window.loss_spans) for window in windows) == len(turns)
