"""Vectorised word tokenisation and hashing for batches of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    mix64,
    to_list_array,
    unpack_binary,
)


def build_byte_lookup(character_class: bytes) -> bytes:
    """Build a lookup table that flags the bytes matching ``character_class`` as word characters."""
    return bytes(
        bool(re.fullmatch(character_class, bytes([byte]))) for byte in range(256)
    )


# Anything except ASCII whitespace.
NON_SPACE = build_byte_lookup(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, and all non-ASCII characters.
ALPHANUMERIC = build_byte_lookup(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte ranges of ``data``, where each text is followed by a space."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        byte_lookup: bytes,
        fold_case: bool = False,
    ) -> "Words":
        """Split ``texts`` into maximal runs of the bytes flagged in ``byte_lookup``.

        ``texts`` must not contain nulls. ``fold_case`` lowercases ASCII letters only.
        """
        delimited = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        text_starts, content = unpack_binary(delimited, np.uint8)
        # Pad so that an 8-byte read at any word stays in bounds.
        data = content.tobytes() + b" " * 8
        is_word_byte = np.frombuffer(data.translate(byte_lookup), bool)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data.lower() if fold_case else data,
            text_starts,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            mix64(blocks[self.starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)])
            + lengths.view(np.uint64)
        )
        long_words = np.flatnonzero(lengths > 8)
        num_tail_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_tail_blocks)
        offsets = 8 * concat_ranges(1, num_tail_blocks)
        tail = (
            blocks[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[(lengths[word_indices] - offsets).clip(max=8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail + mix64(offsets)), lengths_to_offsets(num_tail_blocks)[:-1]
        )
        return hashes

    def gram_places(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and starting word indices of the ``size``-word n-grams within each text."""
        counts = (self.counts - size + 1).clip(0)
        return lengths_to_offsets(counts), concat_ranges(self.bounds[:-1], counts)

    def grams(
        self, word_hashes: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and hashes of the n-grams, computed from ``word_hashes``."""
        offsets, start_indices = self.gram_places(size)
        return offsets, rolling_hashes(word_hashes, size)[start_indices]

    def strings(self, word_indices: np.ndarray | None = None) -> pa.StringArray:
        """Return the words at ``word_indices``, or all words by default."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        ).astype(np.int32)
        with_separators = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return with_separators.take(
            2 * (np.arange(len(self.starts)) if word_indices is None else word_indices)
        )

    def phrases(self, offsets: np.ndarray, word_indices: np.ndarray) -> pa.StringArray:
        """Group the words at ``word_indices`` by ``offsets`` and join each group with single spaces."""
        return pc.binary_join(to_list_array(offsets, self.strings(word_indices)), " ")
