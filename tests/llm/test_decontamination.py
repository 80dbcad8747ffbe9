import math
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_equal_unordered,
    documents,
    covered_positions,
    generate_words,
    with_clashing_columns,
)
from tillworks.llm.decontamination import decontaminate, find_contamination
from tillworks.llm.suffix_automaton import SuffixAutomaton
from tillworks.sources.local import create_local_dataframe

QUESTION = "Which of the rivers in this list runs through four capital cities of Europe"


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(rows, items, coverage):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        size = min(10, math.ceil(coverage * len(words)))
        for pos in range(len(words) - size + 1 if words else 0):
            ngram_index[tuple(words[pos : pos + size])].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, ngram_index)):
            for pos in range(len(words) - size + 1):
                if tuple(words[pos : pos + size]) in ngram_index:
                    hit_positions.update(range(pos, pos + size))
                    item_ids |= ngram_index[tuple(words[pos : pos + size])]
        yield doc_id, len(words), len(hit_positions), sorted(hit_positions), sorted(
            map(str, item_ids - {None})
        )


@pytest.mark.parametrize(
    "coverage, automaton_bytes", [(1.0, 10**6), (1.0, 1_500), (0.5, 10**6)]
)
def test_hits_and_items_match_reference_ngram_index(spark, coverage, automaton_bytes):
    rng = random.Random(4)
    word_pool = generate_words(rng, 150)

    def sample_passage(max_length):
        start = rng.randrange(140)
        return word_pool[start : start + rng.randint(1, max_length)]

    items = [(item_id, ", ".join(sample_passage(25))) for item_id in range(25)]
    items += [
        items[0],
        (30, items[1][1].upper()),
        (31, None),
        (32, "?!"),
        (None, "with two texts"),
        (33, "日本語"),
    ]
    rows = [
        (
            doc_id,
            " ".join(
                sample_passage(16)
                + generate_words(rng, doc_id % 2)
                + sample_passage(16)
            ).title(),
        )
        for doc_id in range(150)
    ]
    rows += [(500, " ".join(generate_words(rng, 100_000) + word_pool)), *EDGE_CASE_ROWS]

    docs = with_clashing_columns(documents(spark, rows))
    actual = find_contamination(
        docs,
        make_benchmark_df(spark, items),
        min_coverage=coverage,
        automaton_bytes=automaton_bytes,
    )
    actual = [
        (row.doc_id, row.n_words, row.n_hit, covered_positions(row.spans), row["items"])
        for row in actual.collect()
    ]
    assert_equal_unordered(actual, reference_contamination(rows, items, coverage))


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    padding = "Größe und " * 10
    rows = [
        (1, f"{padding}({QUESTION.upper()}?) ende"),
        (2, f"Quiz: {QUESTION}"),
        *EDGE_CASE_ROWS,
    ]
    docs = with_clashing_columns(
        documents(spark, rows).selectExpr("*", "-1L AS n_chars")
    )
    cleaned_df = decontaminate(docs, make_benchmark_df(spark, [(7, QUESTION)]))
    assert cleaned_df.dtypes == docs.dtypes
    expected = [(1, f"{padding}(…?) ende", 109)] + [
        (*row, -1) for row in EDGE_CASE_ROWS
    ]
    assert_equal_unordered(
        cleaned_df.select("doc_id", "text", "n_chars").collect(), expected
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(7, QUESTION)])
        ).collect()
        == []
    )
    actual = find_contamination(
        documents(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    )
    assert_equal_unordered(
        actual.select("doc_id", "clean_text", "n_hit").collect(),
        [(*row, 0) for row in EDGE_CASE_ROWS],
    )


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_suffix_automaton_tracks_longest_match(items, text):
    expected = [
        max(
            (
                size
                for size in range(end + 1)
                if any(text[end - size : end] in item for item in items)
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    automaton = SuffixAutomaton(item.encode() for item in items)
    assert [length for _, length in automaton.stream(text.encode())] == expected
    assert len(automaton.link) <= 2 * sum(map(len, items)) + 1
