import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_equal_unordered,
    documents,
    apply_random_edits,
    covered_positions,
    generate_words,
    with_clashing_columns,
)
from tillworks.llm.lempel_ziv import ReferenceBlock
from tillworks.llm.substrings import remove_repeated_passages

AGED_PASSAGE = st.tuples(
    st.integers(0, 3), st.lists(st.integers(0, 2), min_size=1, max_size=12)
)


def find_repeated_positions(docs, size):
    """For each (id, words) pair, yield the positions covered by n-grams that also occur in a document with a lower ID."""
    first_ids = {}
    for doc_id, words in sorted(doc for doc in docs if doc[0] is not None):
        for start in range(len(words) - size + 1):
            first_ids.setdefault(tuple(words[start : start + size]), doc_id)
    for doc_id, words in docs:
        starts = range(len(words) - size + 1) if doc_id is not None else ()
        yield {
            start + offset
            for start in starts
            if first_ids[tuple(words[start : start + size])] < doc_id
            for offset in range(size)
        }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    word_pool = generate_words(rng, 300)
    long_doc = generate_words(rng, 40_000)
    texts = [
        long_doc,
        apply_random_edits(rng, long_doc, 900),
        ["la"] * 50,
        ["la"] * 13,
        ["la"] * 12,
        ["la", "li"] * 20,
        ["li", "la"] * 9,
    ]
    for _ in range(120):
        starts = rng.choices(range(280), k=rng.randint(0, 4))
        passages = (
            word_pool[start : start + rng.randint(5, 30)]
            + generate_words(rng, rng.randint(0, 3))
            for start in starts
        )
        texts.append([word for passage in passages for word in passage])
    rng.shuffle(texts)
    return [
        (doc_id, rng.choice([" ", "\n", " \t"]).join(words))
        for doc_id, words in enumerate(texts)
    ] + EDGE_CASE_ROWS


@pytest.mark.parametrize("size, crowded", [(13, 2_000), (13, 4), (4, 10), (1, 2_000)])
def test_passage_removal_matches_brute_force(spark, settings, rows, size, crowded):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    expected = []
    for (doc_id, words), removed_positions in zip(
        tokenized, find_repeated_positions(tokenized, size)
    ):
        kept_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
                kept_text.decode(),
            )
        )
    results = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows)), size, crowded
    ).collect()
    actual = [
        (*row[:3], covered_positions(row.spans), row.kept_text) for row in results
    ]
    assert_equal_unordered(actual, expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_detects_repeat_spanning_factor_boundary():
    block = ReferenceBlock(
        np.array([0, 1, 2, 1, 2, 3, 4, 0, 1, 2, 3, 4]),
        np.array([3, 4, 5]),
        np.array([0, 0, 1]),
    )
    assert [length for length in block.factors()[1] if length] == [3, 2]
    assert [column.tolist() for column in block.repeats(4)] == [[2], [1], [4]]


@given(st.lists(AGED_PASSAGE, min_size=1), st.integers(1, 5))
def test_block_repeats_match_brute_force(passages, size):
    ages, lengths = np.array([(age, len(words)) for age, words in passages]).T
    covered = [set() for _ in passages]
    block = ReferenceBlock(
        np.concatenate([words for _, words in passages]), lengths, ages
    )
    for passage_index, start, length in zip(*block.repeats(size)):
        covered[passage_index].update(range(start, start + length))
    assert covered == list(find_repeated_positions(passages, size))
