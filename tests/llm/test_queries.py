"""Validate the jobs on the sample tables against reference SQL, plain Python implementations and held-out labels."""

import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_matches_sql
from tests.llm.corpora import assert_equal_unordered, find_reference_rule_matches
from tillworks.llm import queries, queries_sql
from tillworks.llm.__main__ import main

SQL_BY_QUERY = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}
LICENSES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@pytest.fixture(scope="module")
def texts(sample_data):
    return (
        pd.read_parquet(f"{sample_data}/documents.parquet")
        .set_index("doc_id")
        .text.fillna("")
        .to_dict()
    )


@pytest.mark.parametrize("job", SQL_BY_QUERY, ids=lambda job: job.__name__)
def test_exact_jobs_match_reference_sql(spark, sample_data, job):
    assert_matches_sql(job(spark, sample_data), sample_data, SQL_BY_QUERY[job])


def test_secret_scan_reports_all_rule_matches_and_flags_no_other_documents(
    spark, sample_data, texts
):
    actual = queries.secret_scan(spark, sample_data).collect()
    assert len(actual) == len(texts)
    for row in actual:
        matches = sorted(
            find_reference_rule_matches(texts[row.doc_id]), key=lambda match: match[1]
        )
        expected_spans = [":".join(map(str, match)) for match in matches]
        counts = [
            sum(match[0] == kind for match in matches)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:5] == (
            *counts,
            sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert set(expected_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(expected_spans)


def test_license_scan_finds_all_base_license_names(spark, sample_data, texts):
    expected = []
    for doc_id, text in texts.items():
        words = [
            word.decode()
            for word in re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
        ]
        windows = [
            (pos, " ".join(words[pos : pos + 4]) + " ") for pos in range(len(words))
        ]
        hits = {
            pos: label
            for name, label in LICENSES.items()
            for pos, window in windows
            if window.startswith(name + " ")
        }
        hit_stats = len(hits), min(hits, default=None), max(hits, default=None)
        expected.append(
            (doc_id, len(words), *hit_stats, ",".join(sorted(set(hits.values()))))
        )
    actual = queries.license_scan(spark, sample_data).collect()
    assert_equal_unordered([row[:6] for row in actual], expected)
    assert {row.labels for row in actual if row.base_labels == "cc-by"} == {
        "cc-by,cc-by-nc"
    }
    assert all(row.score == bool(row.labels) for row in actual)


def test_nearest_neighbours_meet_recall_target(spark, sample_data):
    embeddings_pdf = pd.read_parquet(f"{sample_data}/embeddings.parquet")
    ids = embeddings_pdf.vec_id.to_numpy()
    vectors = np.stack(embeddings_pdf.embedding).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_indices = np.flatnonzero(ids % 50 == 0)
    ground_truth = {
        (ids[i], vec_id)
        for i in query_indices
        for vec_id in ids[np.argsort(-unit_vectors @ unit_vectors[i])[1:6]]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, sample_data).collect()
    }
    assert len(actual) == len(ground_truth) and len(
        actual & ground_truth
    ) >= 0.95 * len(ground_truth)


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 4, 2),
    ],
)
def test_classifiers_predict_held_out_labels_without_leakage(
    spark, sample_data, tmp_path, job, label, folds, fold
):
    labels = pd.read_parquet(f"{sample_data}/labels.parquet")
    held_out = np.array(
        [crc32(str(doc_id).encode()) % folds == fold for doc_id in labels.doc_id]
    )
    labels.assign(**{label: labels[label] ^ held_out}).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_data}/documents.parquet")
    scored_pdf = labels.merge(job(spark, str(tmp_path)).toPandas())
    assert scored_pdf.held_out.tolist() == held_out.tolist()
    assert (scored_pdf.predicted == scored_pdf[label])[held_out].mean() >= 0.95


def test_cli_writes_score_for_every_document(spark, sample_data, texts, tmp_path):
    main(["language_model_scores", sample_data, f"{tmp_path}/scores"])
    assert sorted(pd.read_parquet(tmp_path / "scores").doc_id) == sorted(texts)
