import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_equal_unordered,
    documents,
    generate_words,
    with_clashing_columns,
)
from tillworks.llm.quality import score_quality, train_quality
from tillworks.llm.toxicity import drop_toxic_documents, score_toxicity, train_toxicity
from tillworks.llm.training import sample_labelled_examples
from tillworks.sources.local import create_local_dataframe

# Synthetic stand-ins for toxic words.
INSULTS = ["grobnik", "zyxtwerp", "ÄCHZBOLD"]


def abusive(draw, words):
    for _ in range(3):
        words.insert(draw.randint(0, len(words)), draw.choice(INSULTS))
    return words


def junk(draw, words):
    return [
        word + suffix for suffix in [draw.choice(["###", " |", "!!"])] for word in words
    ]


def make_labels_df(spark, rows, label_col):
    return create_local_dataframe(spark, rows, f"doc_id long, {label_col} int")


def make_corpus(corrupt_fn):
    """Generate 600 rows, applying ``corrupt_fn`` to every fifth one."""
    rng = random.Random(8)
    texts = [generate_words(rng, rng.randint(10, 200)) for _ in range(600)]
    return [
        (doc_id, " ".join(corrupt_fn(rng, words) if doc_id % 5 == 0 else words))
        for doc_id, words in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def toxicity(spark):
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)], "toxic"
    )
    return train_toxicity(
        with_clashing_columns(documents(spark, make_corpus(abusive) + EDGE_CASE_ROWS)),
        labels,
    )


@pytest.fixture(scope="module")
def quality(spark):
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(400)], "quality"
    )
    return train_quality(
        with_clashing_columns(documents(spark, make_corpus(junk) + EDGE_CASE_ROWS)),
        labels,
    )


def test_drops_held_out_toxic_documents_and_keeps_clean_ones(spark, toxicity):
    docs = with_clashing_columns(
        documents(spark, make_corpus(abusive)[400:] + EDGE_CASE_ROWS)
    )
    filtered_df = drop_toxic_documents(docs, toxicity)
    assert filtered_df.dtypes == docs.dtypes
    clean_rows = [row for row in make_corpus(abusive)[400:] if row[0] % 5]
    assert_equal_unordered(
        filtered_df.select("doc_id", "text").collect(), clean_rows + EDGE_CASE_ROWS
    )


def test_detects_unseen_spellings_at_end_of_long_text(toxicity):
    long_text = " ".join(generate_words(random.Random(9), 200_000))
    clean_score, toxic_score = toxicity.scores(
        pa.array([long_text, f"{long_text} Grobniks, ächzbolde!"])
    )["score"]
    assert clean_score < 0.5 < toxic_score


def test_features_are_scaled_by_log_count_ratio(spark):
    rows = [(doc_id, "xy" if doc_id < 12 else "") for doc_id in range(30)]
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id < 10)) for doc_id in range(30)], "toxic"
    )
    model = train_toxicity(documents(spark, rows), labels)
    assert model.ratios == pytest.approx(
        [np.log((10 / 10 + 1 / 30) / (2 / 20 + 1 / 30))] * len([" xy", "xy ", " xy "])
    )


def test_quality_model_is_sparse_and_classifies_held_out_documents(spark, quality):
    long_doc_words = generate_words(random.Random(9), 100_000)
    rows = make_corpus(junk)[400:] + [
        (1000, "!! ".join(long_doc_words)),
        (1001, " ".join(long_doc_words)),
    ]
    scored_rows = (
        score_quality(documents(spark, rows), quality)
        .select("doc_id", "score")
        .collect()
    )
    assert all((row.score >= 0.7) == (row.doc_id % 5 > 0) for row in scored_rows)
    assert np.count_nonzero(quality.weights) < 0.01 * len(quality.weights)


@pytest.mark.parametrize(
    "name, score", [("toxicity", score_toxicity), ("quality", score_quality)]
)
def test_edge_case_rows_are_scored_on_text_only(spark, request, name, score):
    model = request.getfixturevalue(name)
    scored_rows = score(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and {
        row.label for row in scored_rows
    } == {"mine"}
    assert all(
        0 <= row.score == model.scores(pa.array([row.text or ""]))["score"][0] <= 1
        for row in scored_rows
    )
    assert score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("train", [train_toxicity, train_quality])
def test_training_without_examples_or_with_one_class(spark, train):
    docs = documents(spark, EDGE_CASE_ROWS)
    texts = pa.array(["", "anything"])
    assert train(docs, make_labels_df(spark, [], "y"), "y").scores(texts)[
        "score"
    ].tolist() == [0.5, 0.5]
    assert (
        train(docs, make_labels_df(spark, [(9001, 0), (9002, 0)], "y"), "y").scores(
            texts
        )["score"]
        < 0.5
    ).all()


def test_sampling_excludes_null_and_conflicting_labels_and_respects_limit(spark):
    labels = [
        (9001, 1),
        (9002, None),
        (None, 1),
        (9004, 0),
        (9004, 1),
        (9005, 0),
        (9005, 0),
        (9007, 7),
    ]
    docs = documents(spark, EDGE_CASE_ROWS)
    labels = make_labels_df(spark, labels, "y")
    assert_equal_unordered(
        sample_labelled_examples(docs, labels, "y", 10).collect(),
        [(9001, "", 1), (*EDGE_CASE_ROWS[6], 0)],
    )
    assert sample_labelled_examples(docs, labels, "y", 1).count() == 1
