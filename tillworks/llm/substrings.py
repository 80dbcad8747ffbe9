"""Substring deduplication: remove passages that occur in an earlier document, using relative Lempel-Ziv parsing.

Parsing each document against every reference block would be quadratic, so blocks are partitioned by content. The
*anchor* (minimizer) of a window of words is the smallest hash among its shorter n-grams, so it is the same wherever
the window occurs. Consecutive windows with the same anchor form a *passage*, and the anchor is the partition key that
assigns it to a reference block. All occurrences of a window therefore land in one block, and no other block has to
be searched. A passage whose anchor is unique has no long factor and is dropped before the shuffle.

Hashes are only used for partitioning. Matches are found by comparing the words themselves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    concat_ranges,
    rolling_hashes,
    find_run_offsets,
    mix64,
    to_list_array,
)
from tillworks.llm.blocks import BLOCK_BYTES, DocumentBlocks, lookup_corpus_counts
from tillworks.llm.lempel_ziv import ReferenceBlock
from tillworks.llm.words import NON_SPACE, Words

_SPAN_SCHEMA = "block long, row int, start int, length int"


@dataclass(frozen=True)
class _Passages:
    """The passages in a block's texts, with the start position, window count and anchor of each."""

    words: Words
    hashes: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    @classmethod
    def cut(cls, texts: pa.ChunkedArray, min_words: int) -> "_Passages":
        words = Words.split(texts, NON_SPACE)
        hashes = words.hashes()
        ngrams_per_window = max(1, min_words // 2)
        ngram_hashes = rolling_hashes(hashes, min_words - ngrams_per_window + 1)
        anchors = ngram_hashes.copy()
        for shift in range(1, ngrams_per_window):
            np.minimum(anchors[:-shift], ngram_hashes[shift:], out=anchors[:-shift])
        window_starts = words.gram_places(min_words)[1]
        run_offsets = find_run_offsets(
            anchors[window_starts], window_starts - np.arange(len(window_starts))
        )
        # In repetitive text one anchor can span any number of windows, so split such runs to cap passage length.
        passages_per_run = -(-np.diff(run_offsets) // ngrams_per_window)
        first_windows = np.repeat(
            run_offsets[:-1], passages_per_run
        ) + ngrams_per_window * concat_ranges(0, passages_per_run)
        starts = window_starts[first_windows]
        return cls(
            words,
            hashes,
            starts,
            np.diff(first_windows, append=len(window_starts)),
            mix64(anchors[starts]),
        )


def _row_numbers(block: pa.Table) -> np.ndarray:
    """Return each row's dense rank by ``row_key``. Ranks are independent of row order, and duplicate rows share one."""
    return np.unique(block["row_key"].to_numpy(), return_inverse=True)[1]


def _select_eligible_rows(block: pa.Table) -> pa.Table:
    row_numbers, first_indices = np.unique(_row_numbers(block), return_index=True)
    return (
        block.take(first_indices)
        .append_column("row", pa.array(row_numbers, pa.int32()))
        .drop_null()
    )


def _flag_duplicate_passages(passages: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Flag passages with an exact duplicate in a document with a smaller id. Each such passage is a single factor."""
    passage_ids = passages.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(passage_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, passage_ids, doc_ids)
    return min_doc_ids[passage_ids] < doc_ids


def _merge_text_spans(
    text_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray, words: Words
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each text. Return their text indices, starts and lengths in order."""
    text_offsets = lengths_to_offsets(words.counts + 1)
    starts, ends = merge_spans(
        text_offsets[text_indices] + starts,
        text_offsets[text_indices] + starts + lengths,
    )
    text_indices = np.searchsorted(text_offsets, starts, side="right") - 1
    return text_indices, starts - text_offsets[text_indices], ends - starts


def _emit_candidate_passages(
    block: pa.Table, messages: pa.Table, min_words: int, crowded: int, references: int
) -> pa.Table:
    """Return passages that may be duplicates. Those resolved within the block are emitted as spans without text."""
    block = _select_eligible_rows(block)
    passages = _Passages.cut(block["text"], min_words)
    counts = lookup_corpus_counts(passages.anchors, messages)
    is_regular = (counts > 1) & (counts <= crowded)
    is_skewed = counts > max(1, crowded)
    skewed_starts = concat_ranges(
        passages.starts[is_skewed], passages.windows[is_skewed]
    )
    skewed_word_hashes = passages.hashes[
        concat_ranges(skewed_starts, np.full(len(skewed_starts), min_words))
    ]
    starts = np.concatenate([passages.starts[is_regular], skewed_starts])
    lengths = (
        np.concatenate([passages.windows[is_regular], np.ones_like(skewed_starts)])
        + min_words
        - 1
    )
    anchors = np.concatenate(
        [
            passages.anchors[is_regular],
            rolling_hashes(skewed_word_hashes, min_words)[::min_words],
        ]
    )

    text_indices = passages.words.text_of(starts)
    passage_texts = passages.words.phrases(
        lengths_to_offsets(lengths), concat_ranges(starts, lengths)
    )
    is_duplicate = _flag_duplicate_passages(
        passage_texts, block["doc_id"].to_numpy()[text_indices]
    )
    spans = np.array(
        [text_indices, starts - passages.words.bounds[text_indices], lengths]
    )
    duplicate_spans = _merge_text_spans(*spans[:, is_duplicate], passages.words)
    text_indices, starts, lengths = np.hstack(
        [spans[:, ~is_duplicate], duplicate_spans]
    ).astype(np.int32)
    rows = block.select(["block", "row", "doc_id"]).take(text_indices)
    return pa.table(
        {
            **dict(zip(rows.column_names, rows.columns)),
            "start": starts,
            "length": lengths,
            "reference": np.append(
                anchors[~is_duplicate].view(np.int64) % references,
                block["block"].to_numpy()[duplicate_spans[0]],
            ),
            "passage": pa.concat_arrays(
                [
                    passage_texts.filter(~is_duplicate),
                    pa.nulls(len(duplicate_spans[0]), pa.string()),
                ]
            ),
        }
    )


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in one reference block. Exact duplicates are emitted on arrival, not buffered."""
    columns = ["block", "row", "start", "length"]
    buffered = []
    for batch in batches:
        yield batch.filter(batch["passage"].is_null()).select(columns)
        passages = pa.concat_batches([*buffered, batch.drop_null()])
        is_duplicate = _flag_duplicate_passages(
            passages["passage"], passages["doc_id"].to_numpy()
        )
        yield passages.filter(is_duplicate).select(columns)
        buffered = [passages.filter(~is_duplicate)]

    for passages in filter(len, buffered):
        words = Words.split(passages["passage"], NON_SPACE)
        doc_ranks = np.unique(passages["doc_id"].to_numpy(), return_inverse=True)[1]
        reference = ReferenceBlock(
            words.strings().dictionary_encode().indices.to_numpy(),
            words.counts,
            doc_ranks,
        )
        passage_indices, offsets, lengths = reference.repeats(min_words)
        block, row, starts, _ = passages.select(columns).take(passage_indices).columns
        yield pa.record_batch(
            [block, row, np.int32(starts.to_numpy() + offsets), np.int32(lengths)],
            columns,
        )


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    _, first_indices, row_numbers = np.unique(
        _row_numbers(block), return_index=True, return_inverse=True
    )
    words = Words.split(block["text"].take(first_indices), NON_SPACE)
    text_indices, starts, lengths = _merge_text_spans(
        *(spans[name].to_numpy() for name in ("row", "start", "length")), words
    )
    removed_spans = pa.StructArray.from_arrays(
        [starts, starts + lengths], ["start", "end"]
    )
    kept_indices = np.delete(
        np.arange(len(words.starts)),
        concat_ranges(words.bounds[text_indices] + starts, lengths),
    )
    kept_offsets = np.searchsorted(kept_indices, words.bounds)
    results = {
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(kept_offsets),
        "spans": to_list_array(
            np.searchsorted(text_indices, np.arange(len(first_indices) + 1)),
            removed_spans,
        ),
        "kept_text": words.phrases(kept_offsets, kept_indices),
    }
    return pa.table(results).take(row_numbers).add_column(0, "doc_id", block["doc_id"])


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    crowded: int = 2_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by ``min_words`` consecutive words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, always against the original texts. Each output row has
    ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (zero-based word indices, end exclusive) and
    ``kept_text``, the remaining words joined by single spaces. Other input columns are ignored.

    An anchor that occurs more than ``crowded`` times would skew its reference block, so each of its windows is
    partitioned by its own hash instead. Like ``block_bytes``, this affects only partitioning, not the result.

    A null text has no words. Repeats within a document, or between rows that share an id, are kept. A row with a
    null id has no words removed and causes no removals from other rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    blocks = DocumentBlocks(docs, block_bytes)
    passages = blocks.receive(
        blocks.shared(
            lambda block: _Passages.cut(
                _select_eligible_rows(block)["text"], min_words
            ).anchors
        ),
        partial(
            _emit_candidate_passages,
            min_words=min_words,
            crowded=crowded,
            references=blocks.count,
        ),
        f"{_SPAN_SCHEMA}, reference long, doc_id long, passage string",
    )

    def parse_reference_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _find_repeated_spans(batches, min_words)

    spans = passages.groupBy("reference").applyInArrow(
        parse_reference_block, _SPAN_SCHEMA
    )
    result_schema = "doc_id long, n_words long, n_removed long, spans array<struct<start long, end long>>, kept_text string"
    return blocks.receive(spans, _remove_spans, result_schema)
