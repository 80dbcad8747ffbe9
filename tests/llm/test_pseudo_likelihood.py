import math
import random

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_clashing_columns
from tillworks.llm import window_network as network
from tillworks.llm.pseudo_likelihood import (
    MaskedModel,
    _build_vocabulary,
    pseudo_likelihood,
    train_masked_model,
)
from tillworks.llm.training import Weights


def make_cyclic_words(start, length):
    """Return a sequence that cycles through 40 words, so each word is predictable from either neighbour."""
    return [f"w{(start + offset) % 40}" for offset in range(length)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, " ".join(make_cyclic_words(doc_id, 200))) for doc_id in range(600)]
    rows += [
        (1_000 + i, " ".join(f"rare{word_id}" for word_id in range(0, 3_000, i + 1)))
        for i in range(3)
    ]
    docs = with_clashing_columns(documents(spark, rows + EDGE_CASE_ROWS))
    return train_masked_model(docs, mask_rate=1.0, broadcast_words=0)


def scores(spark, model, texts):
    return (
        pseudo_likelihood(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )


def test_predicts_held_out_text_from_context(spark, model):
    words = make_cyclic_words(7, 100_000)
    ordered, shuffled = scores(
        spark, model, [" ".join(words), " ".join(random.Random(13).sample(words, 500))]
    )
    assert ordered.n_words == 100_000
    assert ordered.pseudo_perplexity < 4 and shuffled.pseudo_perplexity > 40
    assert ordered.pseudo_perplexity == pytest.approx(
        math.exp(-ordered.log_likelihood / 100_000)
    )


def test_joined_and_broadcast_word_counts_produce_same_scores(
    spark, model, as_if_large
):
    broadcast_model = MaskedModel(
        model.weights, _build_vocabulary(model.word_counts, 10**6), model.word_counts
    )
    assert len(model.vocabulary.common) < len(broadcast_model.vocabulary.common)
    texts = [" ".join(f"rare{word_id}" for word_id in range(3_000)), "w1 never seen w2"]
    joined_scores, broadcast_scores = (
        [row.log_likelihood for row in scores(spark, m, texts)]
        for m in (model, broadcast_model)
    )
    assert joined_scores == pytest.approx(broadcast_scores, rel=1e-6)


def test_scores_every_edge_case_row(spark, model):
    actual = pseudo_likelihood(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert sorted((row.doc_id for row in actual), key=str) == sorted(
        (doc_id for doc_id, _ in EDGE_CASE_ROWS), key=str
    )
    assert [row[2:] for row in actual if row.n_words == 0] == [(0.0, None)] * 4
    assert all(-math.inf < row.log_likelihood < 0 for row in actual if row.n_words)


def test_empty_corpus_produces_untrained_model(spark):
    model = train_masked_model(documents(spark, []), merges=1)
    assert scores(spark, model, []) == []
    assert scores(spark, model, ["any words"])[0].pseudo_perplexity == pytest.approx(
        network.NUM_SYMBOLS, rel=1e-4
    )


@pytest.fixture
def weights():
    weights = network.initial_weights(
        np.arange(1.0, network.NUM_SYMBOLS + 1), reach=2, width=4, hidden=6, seed=0
    )
    weights.flat += np.random.default_rng(1).normal(0, 0.3, len(weights.flat))
    return weights


def test_context_is_bidirectional_and_excludes_target_word_and_other_documents(weights):
    pad_id = network.NUM_SYMBOLS
    contexts = network.build_context_windows(
        weights, np.array([1, 2, 3, 4]), np.array([3, 0, 1]), slice(None)
    )
    assert contexts.tolist() == [
        [pad_id, pad_id, 2, 3],
        [pad_id, 1, 3, pad_id],
        [1, 2, pad_id, pad_id],
        [pad_id] * 4,
    ]


def test_probabilities_sum_to_one(weights):
    contexts = np.tile([5, 60, 700, 2], (network.NUM_SYMBOLS, 1))
    probabilities = np.exp(
        network.log_probabilities(weights, contexts, np.arange(network.NUM_SYMBOLS))
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences(weights):
    contexts, targets = np.split(
        np.random.default_rng(2).integers(network.NUM_SYMBOLS, size=(20, 5)),
        [4],
        axis=1,
    )
    grads = network.compute_gradient(weights, contexts, targets.ravel())

    def compute_loss(name, step):
        perturbed = Weights(weights.shapes, weights.flat)
        perturbed[name] += step * grads[name] / np.linalg.norm(grads[name])
        return -network.log_probabilities(perturbed, contexts, targets.ravel()).mean()

    for name in weights.shapes:
        assert (
            compute_loss(name, 0.01) - compute_loss(name, -0.01)
        ) / 0.02 == pytest.approx(np.linalg.norm(grads[name]), rel=0.01)
