import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tillworks.llm.arrays import merge_spans
from tillworks.llm.words import ALPHANUMERIC, NON_SPACE, Words

TEXTS = st.lists(
    st.text(st.sampled_from("aaaaAb0_-É日 \t\n\x00\x1c\x7f\x85"), max_size=60),
    max_size=6,
)
PATTERNS = {
    NON_SPACE: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_tokenization_matches_regex_without_hash_collisions(texts, char_class):
    expected = [
        re.findall(PATTERNS[char_class], text.replace("A", "a")) for text in texts
    ]
    words = Words.split(pa.array(["skipped", *texts])[1:], char_class, fold_case=True)
    expected_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.strings().to_pylist() == expected_words
    hashes = words.hashes().tolist()
    assert (
        len(set(expected_words))
        == len(set(hashes))
        == len(set(zip(expected_words, hashes)))
    )


def test_long_word_hash_depends_on_every_byte_and_position():
    variants = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(set(Words.split(pa.array(variants), NON_SPACE).hashes())) == 100


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_non_adjacent(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    starts, ends = merge_spans(starts, starts + lengths)
    covered = [
        position for start, end in zip(starts, ends) for position in range(start, end)
    ]
    assert covered == sorted(
        {start + offset for start, length in spans for offset in range(length)}
    )
    assert (starts[1:] > ends[:-1]).all()
