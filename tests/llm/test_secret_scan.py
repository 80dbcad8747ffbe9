"""Tests for secret scanning. All credentials in this file are fake."""

import base64
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_equal_unordered,
    documents,
    find_reference_rule_matches,
    generate_words,
    with_clashing_columns,
)
from tillworks.errors import DataError
from tillworks.llm import character_network as network
from tillworks.llm.secret_labels import (
    generate_synthetic_findings,
    build_weakly_labelled_findings,
)
from tillworks.llm.secret_scan import (
    Candidates,
    find_secrets,
    mask_secrets,
    find_rule_matches,
    train_scanner,
)
from tillworks.llm.training import Weights
from tillworks.sources.local import create_local_dataframe

KEY = "q7Zk2LmX9vRt4BnW8sYc1JhD5fGp3AeU"
FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "toKen",
    "=",
    ":",
    " ",
    '"',
    "é",
    "abc",
    "AKIA",
    "01234567",
    "\n",
    "K",
]


@pytest.fixture(scope="module")
def scanner(spark):
    rng = random.Random(10)
    rows = [
        (
            doc_id,
            " ".join(
                generate_words(rng, 30)
                + ["".join(generate_words(rng, 5))]
                + generate_words(rng, 5)
            ),
        )
        for doc_id in range(300)
    ]
    return train_scanner(
        build_weakly_labelled_findings(
            with_clashing_columns(documents(spark, rows + EDGE_CASE_ROWS))
        )
    )


@given(
    st.lists(
        st.sampled_from(FRAGMENTS + ["token=", "0123456789abcdef"]), max_size=25
    ).map("".join)
)
def test_rules_match_reference_implementation(text):
    assert [
        finding[:3] for _, finding in find_rule_matches(pa.array([text]))
    ] == find_reference_rule_matches(text)


def test_find_secrets_combines_rule_and_model_findings(spark, scanner):
    long_text = " ".join(generate_words(random.Random(11), 100_000))
    rows = [
        (1, f"🙂 Token: '{'ab12' * 6}' é {KEY}."),
        (2, f"{long_text} {KEY}"),
        (3, "password = aaaaaa"),
        *EDGE_CASE_ROWS,
    ]
    results = (
        find_secrets(with_clashing_columns(documents(spark, rows)), scanner)
        .select("doc_id", "secrets")
        .collect()
    )
    expected = [
        (1, [("assign", 2, 34), ("hex", 10, 34), ("learned", 38, 70)]),
        (2, [("learned", len(long_text) + 1, len(long_text) + 33)]),
        (3, [("assign", 0, 17)]),
    ]
    spans = [
        (doc_id, [secret[:3] for secret in secrets]) for doc_id, secrets in results
    ]
    assert_equal_unordered(
        spans, expected + [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
    )


def test_masking_replaces_only_secret_values(spark, scanner):
    docs = with_clashing_columns(
        documents(
            spark, [(1, f"ö token = \"{'ab12' * 8}\", or {KEY}"), *EDGE_CASE_ROWS]
        )
    )
    masked_df = mask_secrets(docs, scanner)
    assert masked_df.dtypes == docs.dtypes
    assert_equal_unordered(
        masked_df.select("doc_id", "text").collect(),
        [(1, 'ö token = "[SECRET]", or [SECRET]'), *EDGE_CASE_ROWS],
    )
    assert mask_secrets(documents(spark, []), scanner).collect() == []


def test_recall_and_calibration_hold_on_new_findings(scanner):
    findings = generate_synthetic_findings(2_000, seed=99)
    candidates = Candidates.find(
        pa.array(["".join(finding[:3]) for finding in findings])
    )
    labels = np.array([finding[3] for finding in findings])[candidates.texts]
    probabilities = scanner.probabilities(candidates.frames)
    assert (probabilities[labels] >= scanner.threshold).mean() >= 0.98
    assert (probabilities[~labels] >= scanner.threshold).mean() <= 0.01
    assert ((probabilities - labels) ** 2).mean() < 0.01


def test_detects_unseen_formats_and_keys_in_long_candidates(scanner):
    rng = random.Random(12)
    keys = [
        f"export T=npm_{base64.urlsafe_b64encode(rng.randbytes(27)).decode()}"
        for _ in range(100)
    ]
    assert (
        np.mean([bool(findings) for findings in scanner.findings(pa.array(keys))])
        >= 0.95
    )
    path = "static/image/" * 2_000
    assert [
        len(findings)
        for findings in scanner.findings(pa.array([path, path + KEY + KEY[::-1] + KEY]))
    ] == [0, 1]


def test_overlapping_classes_lower_threshold_to_preserve_recall(spark):
    indexed_findings = enumerate(generate_synthetic_findings(2_000))
    noisy_rows = [
        (None, text, None, is_secret or index % 10 == 0)
        for index, (_, text, _, is_secret) in indexed_findings
    ]
    schema = "before string, candidate string, after string, is_secret boolean"
    findings_df = create_local_dataframe(
        spark, noisy_rows + [("", None, "", True), ("", KEY, "", None)], schema
    )
    assert train_scanner(findings_df, min_recall=0.98, steps=60).threshold < 0.35
    with pytest.raises(DataError, match="too few"):
        train_scanner(findings_df.filter("is_secret"))


def test_weak_labelling_covers_every_document(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "concat('see ', md5(string(id))) AS text"
    )
    assert (
        build_weakly_labelled_findings(docs, generated=0)
        .filter("is_secret")
        .distinct()
        .count()
        == 12_000
    )


def test_training_depends_on_individual_findings_but_not_partitioning(spark):
    schema = "before string, candidate string, after string, is_secret boolean"
    findings_df = create_local_dataframe(
        spark, generate_synthetic_findings(70_000), schema
    )
    training_candidates = (
        findings_df.filter("is_secret AND pmod(xxhash64(candidate), 5) < 3")
        .select("candidate")
        .take(2)
    )
    baseline_scanner = train_scanner(findings_df)
    test_recall_and_calibration_hold_on_new_findings(baseline_scanner)
    assert np.array_equal(
        train_scanner(findings_df.repartition(3)).weights.flat,
        baseline_scanner.weights.flat,
    )
    for (candidate,) in training_candidates:
        leave_one_out_scanner = train_scanner(
            findings_df.filter(findings_df.candidate != candidate)
        )
        assert not np.array_equal(
            leave_one_out_scanner.weights.flat, baseline_scanner.weights.flat
        )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    inputs = rng.integers(256, size=(8, 30))
    labels = np.arange(8) % 2
    weights = network.train(inputs, labels, steps=1, seed=0)
    gradients = network.compute_gradient(weights, inputs, labels)

    def compute_loss(name, step):
        perturbed_weights = Weights(weights.shapes, weights.flat)
        perturbed_weights[name] += (
            step * gradients[name] / np.linalg.norm(gradients[name])
        )
        logits = network.predict_logits(perturbed_weights, np.arange(9), inputs)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name in weights.shapes:
        assert (
            compute_loss(name, 1e-3) - compute_loss(name, -1e-3)
        ) / 2e-3 == pytest.approx(np.linalg.norm(gradients[name]), rel=0.03)
