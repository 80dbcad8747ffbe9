import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_equal_unordered,
    documents,
    apply_random_edits,
    generate_words,
    with_clashing_columns,
)
from tillworks.llm.components import find_component_roots
from tillworks.llm.jaccard import TaskSizes, drop_near_duplicates, jaccard_join
from tillworks.llm.set_trie import SetTrie
from tillworks.sources.local import create_local_dataframe


def brute_force_jaccard_join(rows, size=5, threshold=Fraction(3, 4)):
    """Compare all pairs and yield ``(doc_id, n_shingles, component_id, n_members, n_links)`` for each row."""
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[pos : pos + size])
                for pos in range(max(1, len(words) - size + 1))
            }
            - {()}
        )
    valid_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap >= threshold * (len(a) + len(b) - overlap)

    adjacency = {
        a: [
            b
            for b in valid_indices
            if a != b and is_similar(shingle_sets[a], shingle_sets[b])
        ]
        for a in valid_indices
    }
    for i, (doc_id, _) in enumerate(rows):
        members, frontier = set(), {i}
        while frontier:
            members |= frontier
            frontier = {
                neighbour
                for member in frontier
                for neighbour in adjacency.get(member, ())
            } - members
        yield doc_id, len(shingle_sets[i]), min(
            rows[member][0] for member in members
        ), len(members), len(adjacency.get(i, ()))


@pytest.fixture(scope="module")
def rows():
    """Generate borderline near-duplicate groups, a transitive chain, exact duplicates, a shared passage and long text."""
    rng, texts = random.Random(1), []
    for n_words, n_copies, max_edits in [
        (60, 5, 3),
        (150, 70, 3),
        (90, 25, 4),
        (8, 6, 1),
        (3, 4, 1),
        (30_000, 2, 500),
    ]:
        base_words = generate_words(rng, n_words)
        texts += [
            apply_random_edits(rng, base_words, rng.randint(0, max_edits))
            for _ in range(n_copies)
        ]
    chain = generate_words(rng, 400)
    passage = generate_words(rng, 55)
    texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    texts += [passage + generate_words(rng, rng.randint(0, 40)) for _ in range(25)] + [
        texts[0]
    ] * 30
    rng.shuffle(texts)
    return [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ] + EDGE_CASE_ROWS


def test_links_and_components_match_brute_force(spark, rows):
    actual = jaccard_join(
        with_clashing_columns(documents(spark, rows)), sizes=TaskSizes(cell_sets=16)
    )
    assert_equal_unordered(actual.collect(), brute_force_jaccard_join(rows))


def test_skipping_connected_pairs_preserves_components(spark, rows, as_if_large):
    actual = jaccard_join(
        documents(spark, rows),
        count_links=False,
        sizes=TaskSizes(block_bytes=20_000, cell_sets=8),
    )
    assert_equal_unordered(
        actual.collect(), [row[:4] for row in brute_force_jaccard_join(rows)]
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d"), (2, "c b A e"), (3, "a b x y")]
    actual = jaccard_join(documents(spark, rows), shingle_words=1, similarity=0.6)
    assert_equal_unordered(
        actual.collect(), [(1, 4, 1, 2, 1), (2, 4, 1, 2, 1), (3, 4, 3, 1, 0)]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark, as_if_large):
    duplicate_rows = [(7, "same id, same words"), (7, "Same  id, same words")]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS + duplicate_rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    rows = deduplicated_df.select("doc_id", "text").collect()
    assert_equal_unordered(
        [row for row in rows if row not in duplicate_rows], set(EDGE_CASE_ROWS[:-1])
    )
    assert sum(row in duplicate_rows for row in rows) == 1


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=2, max_size=20),
    st.integers(1, 10),
)
def test_set_trie_finds_exactly_the_similar_sets(sets, threshold_tenths):
    arrays = [np.array(sorted(tokens)) for tokens in sets]
    sizes = np.array([len(tokens) for tokens in sets])
    is_similar = SetTrie(arrays[1:], sizes[1:], 8).similar(
        arrays, sizes, Fraction(threshold_tenths, 10)
    )
    assert is_similar.tolist() == [
        [10 * len(a & b) >= threshold_tenths * len(a | b) for b in sets]
        for a in sets[1:]
    ]


def test_long_shuffled_path_forms_one_connected_component(spark):
    path = random.Random(2).sample(range(40), 40)
    edges_df = create_local_dataframe(
        spark,
        [*zip(path, path[1:]), (101, 100), (100, 101), (102, 102)],
        "a long, b long",
    )
    assert_equal_unordered(
        find_component_roots(edges_df).collect(),
        [(node, 0) for node in range(1, 40)] + [(101, 100)],
    )
