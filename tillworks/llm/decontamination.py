"""Detect and remove benchmark contamination in training documents using a suffix automaton of the benchmark."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import merge_spans, rolling_hashes
from tillworks.llm.documents import (
    apply_kernel,
    temp_column_name,
    flatten_struct,
    sanitized_text,
    with_edited_text,
)
from tillworks.llm.suffix_automaton import SuffixAutomaton
from tillworks.llm.words import ALPHANUMERIC, Words
from tillworks.sources.scratch import materialize

# In each task, an automaton uses about 150 times as much memory as the benchmark text it indexes.
AUTOMATON_BYTES = 2**20

# The marker is tokenized as a word, so the words on either side of a removed span cannot form a new match.
OMISSION_MARKER = "…"

_PAIR_SLOTS = np.uint64(2**22)
_RESULT_SCHEMA = "n_words long, n_hit long, spans array<struct<start long, end long>>, items array<string>, clean_text string"


def _pair_slots(hashes: np.ndarray) -> np.ndarray:
    return (rolling_hashes(hashes, 2)[:-1] & (_PAIR_SLOTS - np.uint64(1))).view(
        np.int64
    )


class _BenchmarkIndex:
    """A suffix automaton of benchmark items, with each *window* (a minimum-length match) indexed by its state."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float):
        words = Words.split(items["text"], ALPHANUMERIC, fold_case=True)
        hashes = words.hashes()
        sequences = [
            hashes[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        self._automaton = SuffixAutomaton(sequences)
        self._known_pairs = np.zeros(_PAIR_SLOTS, bool)
        self._known_pairs[_pair_slots(hashes)] = True

        windows = defaultdict(lambda: defaultdict(set))
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            window_size = min(min_words, math.ceil(min_coverage * len(sequence)))
            for state, match_length in self._automaton.stream(sequence):
                if match_length >= window_size:
                    windows[self._suffix_state(state, window_size)][window_size].add(
                        item_id
                    )
        self._windows = {state: dict(sizes) for state, sizes in windows.items()}
        self._shortest = min(
            (size for sizes in windows.values() for size in sizes), default=min_words
        )

        # Map each state to the nearest state with a window on its suffix link chain, including itself.
        self._marked = [0] * len(self._automaton.link)
        for state in np.argsort(self._automaton.longest)[1:].tolist():
            self._marked[state] = (
                state if state in windows else self._marked[self._automaton.link[state]]
            )

    def _suffix_state(self, state: int, length: int) -> int:
        while self._automaton.longest[self._automaton.link[state]] >= length:
            state = self._automaton.link[state]
        return state

    def matches(self, words: Words) -> Iterator[tuple[int, int, int, set[str]]]:
        """Yield the document index, start word, exclusive end word and item IDs of every window match.

        A match cannot contain a bigram that is absent from the benchmark, so the input is split at those bigrams
        and only segments long enough to contain a window are passed to the automaton.
        """
        hashes = words.hashes()
        is_boundary = np.ones(len(hashes) + 1, bool)
        is_boundary[1:-1] = ~self._known_pairs[_pair_slots(hashes)]
        is_boundary[words.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        candidates = np.flatnonzero(np.diff(offsets) >= self._shortest)
        for doc_idx, start, end in zip(
            words.text_of(offsets[candidates]).tolist(),
            offsets[candidates].tolist(),
            offsets[candidates + 1].tolist(),
        ):
            steps = self._automaton.stream(hashes[start:end].tolist())
            for match_end, (state, match_length) in enumerate(
                steps, start - int(words.bounds[doc_idx]) + 1
            ):
                while state := self._marked[state]:
                    for window_size, item_ids in self._windows[state].items():
                        if window_size <= match_length:
                            yield doc_idx, match_end - window_size, match_end, item_ids
                    state = self._automaton.link[state]


def _remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> str:
    return OMISSION_MARKER.join(
        text[start:end].decode() for start, end in zip([0, *ends], [*starts, len(text)])
    )


def _scan(
    benchmark: _BenchmarkIndex,
    texts: pa.Array,
    known_spans: pa.Array,
    known_items: pa.Array,
) -> dict:
    words = Words.split(texts, ALPHANUMERIC, fold_case=True)
    spans = [
        [(span["start"], span["end"]) for span in doc_spans]
        for doc_spans in known_spans.to_pylist()
    ]
    item_ids = [set(ids) for ids in known_items.to_pylist()]
    for doc_idx, start, end, matched_ids in benchmark.matches(words):
        spans[doc_idx].append((start, end))
        item_ids[doc_idx] |= matched_ids

    hit_counts = np.zeros(len(texts), np.int64)
    clean_texts = [None] * len(texts)
    for doc_idx in np.flatnonzero([bool(doc_spans) for doc_spans in spans]):
        starts, ends = merge_spans(*np.array(spans[doc_idx]).T)
        spans[doc_idx], hit_counts[doc_idx] = (
            list(zip(starts, ends)),
            (ends - starts).sum(),
        )
        word_offset = words.bounds[doc_idx]
        byte_offset = words.text_starts[doc_idx]
        content = texts[doc_idx].as_py().encode()
        clean_texts[doc_idx] = _remove_spans(
            content,
            words.starts[word_offset + starts] - byte_offset,
            words.ends[word_offset + ends - 1] - byte_offset,
        )
    sorted_ids = [sorted(ids - {None}) for ids in item_ids]
    return {
        "n_words": words.counts,
        "n_hit": hit_counts,
        "spans": spans,
        "items": sorted_ids,
        "clean_text": clean_texts,
    }


def _iter_benchmark_chunks(
    benchmark: DataFrame, automaton_bytes: int
) -> Iterator[pa.Table]:
    """Collect the benchmark one chunk of about ``automaton_bytes`` of text at a time, yielding at least one chunk."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    n_chunks = math.ceil(
        (items_df.select(F.sum(F.octet_length("text") + 16)).first()[0] or 1)
        / automaton_bytes
    )
    for chunk_idx in range(n_chunks):
        yield items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks)) == chunk_idx
        ).toArrow()


def _with_contamination_matches(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    min_words: int,
    min_coverage: float,
    automaton_bytes: int,
) -> DataFrame:
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be at least 1, and min_coverage above 0 and at most 1"
        )
    prior_matches = F.array().cast(
        "array<struct<start long, end long>>"
    ), F.array().cast("array<string>")
    for chunk_idx, items in enumerate(
        _iter_benchmark_chunks(benchmark, automaton_bytes)
    ):
        kernel = partial(_scan, _BenchmarkIndex(items, min_words, min_coverage))
        docs = (materialize(docs) if chunk_idx else docs).withColumn(
            output_col, apply_kernel(kernel, _RESULT_SCHEMA, *prior_matches)
        )
        prior_matches = F.col(output_col)["spans"], F.col(output_col)["items"]
    return docs


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with the passages that match ``benchmark``, a DataFrame of ``item_id`` and ``text``.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A to Z lowercased. A match must have at
    least ``min_words`` words or cover at least ``min_coverage`` of its benchmark item. Adds ``n_words``, ``n_hit``,
    the merged ``spans`` (zero-based word indices, end exclusive), ``items`` (sorted item IDs as strings), and
    ``clean_text``, in which each span is replaced by an ellipsis.

    The documents are never shuffled. A benchmark larger than ``automaton_bytes`` is split across several automata,
    each of which takes one pass over the documents; the result is the same.

    Null text has no words and stays null. Items without words match nothing, duplicate items count once, and items
    with a null ID still match but are omitted from ``items``. With an empty benchmark every document is clean.
    """
    matches_col = temp_column_name()
    annotated_df = flatten_struct(
        _with_contamination_matches(
            docs, matches_col, benchmark, min_words, min_coverage, automaton_bytes
        ),
        matches_col,
    )
    return annotated_df.withColumn("clean_text", F.coalesce("clean_text", "text"))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    max_hit_ratio: float = 0.5,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Replace the spans detected by ``find_contamination`` with an ellipsis in ``text``.

    Documents whose fraction of matched words exceeds ``max_hit_ratio`` are dropped. Clean documents are unchanged.
    """
    matches_col = temp_column_name()
    annotated_df = _with_contamination_matches(
        docs, matches_col, benchmark, min_words, min_coverage, automaton_bytes
    )
    filtered_df = annotated_df.filter(
        F.col(matches_col)["n_hit"] <= max_hit_ratio * F.col(matches_col)["n_words"]
    )
    return with_edited_text(filtered_df, F.col(matches_col)["clean_text"]).drop(
        matches_col
    )
