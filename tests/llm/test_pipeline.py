"""End-to-end pipeline tests on a synthetic corpus. All toxic words and credentials are fake."""

import random
from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_equal_unordered,
    documents,
    generate_words,
    with_clashing_columns,
)
from tillworks.sources.scratch import materialize

QUESTION = "Which of the rivers in this list runs through four capital cities of Europe"


@pytest.fixture
def tables(tmp_path) -> Path:
    labels = {
        "doc_id": range(100),
        "toxic": [int(doc_id % 5 == 0) for doc_id in range(100)],
    }
    pd.DataFrame(labels).to_parquet(tmp_path / "labels.parquet")
    pd.DataFrame({"item_id": [1], "text": [QUESTION]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    return tmp_path


def test_each_stage_changes_only_its_target_rows(spark, tables):
    rng = random.Random(15)
    texts = {
        doc_id: " ".join(generate_words(rng, 60) + ["grobnik"] * 3 * (doc_id % 5 == 0))
        for doc_id in range(120)
    }
    texts[111] = texts[1] + " again"
    texts[112] += f" {QUESTION}"
    texts[113] += " password=hunter2hunter2"
    docs = with_clashing_columns(
        documents(spark, [*texts.items(), *EDGE_CASE_ROWS]).selectExpr(
            "*", "doc_id < 20 AS source"
        )
    )
    stages = dict(corpus_pipeline.STAGES)
    expected_dtypes = docs.dtypes

    def run_and_check_stage(stage_name, docs, expected_edge_case_rows):
        result_df = materialize(stages[stage_name](spark, docs, str(tables)))
        assert result_df.dtypes == expected_dtypes
        assert_equal_unordered(
            result_df.select("doc_id", "text").collect(),
            [*texts.items(), *expected_edge_case_rows],
        )
        return result_df

    texts = {doc_id: text for doc_id, text in texts.items() if doc_id % 5}
    docs = run_and_check_stage("toxicity", docs, EDGE_CASE_ROWS)
    del texts[111]
    docs = run_and_check_stage("jaccard_join", docs, set(EDGE_CASE_ROWS[:-1]))
    texts[112] = texts[112].replace(QUESTION, "…")
    docs = run_and_check_stage("decontamination", docs, set(EDGE_CASE_ROWS[:-1]))
    texts[113] = texts[113].replace("hunter2hunter2", "[SECRET]")
    docs = run_and_check_stage("secret_scan", docs, set(EDGE_CASE_ROWS[:-1]))

    tokens_by_source = dict(
        stages["source_mixing"](spark, docs, str(tables))
        .groupBy("source")
        .sum("n_tokens")
        .collect()
    )
    assert (
        tokens_by_source[False] / tokens_by_source[True] < 0.9 * 79 / 16
        and tokens_by_source[None] > 0
    )


def test_pipeline_handles_empty_corpus(spark, tables):
    documents(spark, []).selectExpr("*", "'web' AS source").write.parquet(
        f"{tables}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tables)).collect() == []
