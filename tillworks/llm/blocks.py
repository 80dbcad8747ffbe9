"""Partition documents into evenly sized blocks and count repeated fingerprints across the corpus.

Most fingerprints, such as word n-gram hashes, occur once and need no further processing. Each block packs its
distinct fingerprints, sends them to the reducer for their key range, and receives counts only for repeated ones.
This pre-aggregation sends a fingerprint to its reducer once per block, however many documents contain it.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    pack_binary,
    find_run_offsets,
    count_values,
    unpack_binary,
)
from tillworks.llm.documents import release_memory, row_key, sanitized_text

BLOCK_BYTES = 3 * 2**20
_BLOCKS_PER_COUNTER = 3
_PARTIAL_COUNTS_SCHEMA = (
    "counter long, block long, upper binary, lower binary, counts binary"
)

# Fingerprints are counted by their upper 48 bits. Collisions can cause overcounting, but never undercounting.
_DROPPED_BITS = np.uint64(16)
_FLAG_MASK = 2**22 - 1


class DocumentBlocks:
    """Documents (``doc_id``, ``row_key``, ``text``) partitioned into blocks of about ``block_bytes`` of text.

    All block operations in a query plan reuse a single shuffle of the text. Each task needs about fifty times
    ``block_bytes`` of memory. For corpora over a terabyte, larger blocks pack fingerprints more efficiently.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        total_bytes = docs.select(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(64).cast("long"))
        ).first()[0]
        self.count = max(
            math.ceil((total_bytes or 0) / block_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        keyed_df = docs.select(
            F.col("doc_id").cast("long"),
            row_key().alias("row_key"),
            sanitized_text().alias("text"),
        )
        # Salt with the partition ID to spread identical rows. Unlike rand(), it is stable across task retries.
        block_id = F.pmod(
            F.xxhash64("row_key", F.spark_partition_id()), F.lit(self.count)
        )
        self._grouped = keyed_df.withColumn("block", block_id).groupBy("block")

    def shared(self, fingerprint_fn: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Return per-block messages with the corpus-wide counts of fingerprints that occur more than once.

        ``fingerprint_fn(block)`` should return uniformly distributed hashes to avoid skew across reducers.
        """
        num_reducers = math.ceil(self.count / _BLOCKS_PER_COUNTER)

        def compute_partial_counts(block: pa.Table) -> pa.Table:
            release_memory()
            keys, counts = count_values(fingerprint_fn(block) >> _DROPPED_BITS)
            reducer_ids = (
                (keys >> np.uint64(16)) * np.uint64(num_reducers) >> np.uint64(32)
            ).astype(np.int64)
            offsets = find_run_offsets(reducer_ids)
            # The sorted upper bits and small counts compress very well when stored in separate columns.
            return pa.table(
                {
                    "counter": reducer_ids[offsets[:-1]],
                    "block": np.full(len(offsets) - 1, block["block"][0].as_py()),
                    "upper": pack_binary(
                        offsets, (keys >> np.uint64(32)).astype(np.uint16)
                    ),
                    "lower": pack_binary(offsets, keys.astype(np.uint32)),
                    "counts": pack_binary(offsets, counts.astype(np.uint32)),
                }
            )

        partial_counts_df = self._grouped.applyInArrow(
            compute_partial_counts, _PARTIAL_COUNTS_SCHEMA
        )
        return partial_counts_df.groupBy("counter").applyInArrow(
            _merge_partial_counts, "block long, keys binary, totals binary"
        )

    def receive(
        self,
        messages_df: DataFrame,
        block_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its messages and return the rows from ``block_fn(block, block_messages)``."""

        def process_block(block: pa.Table, block_messages: pa.Table) -> pa.Table:
            release_memory()
            return block_fn(block, block_messages)

        return self._grouped.cogroup(messages_df.groupBy("block")).applyInArrow(
            process_block, schema
        )


def _find_duplicate_candidates(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the indices of all repeated keys, plus a few false positives. Sorting avoids a large hash table."""
    sorted_keys = np.sort(keys)
    duplicate_flags = np.zeros(_FLAG_MASK + 1, bool)
    duplicate_flags[
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] & _FLAG_MASK
    ] = True
    return np.flatnonzero(
        duplicate_flags[np.bitwise_and(keys, _FLAG_MASK, out=sorted_keys)]
        | (counts > 1)
    )


def _merge_partial_counts(reports: pa.Table) -> pa.Table:
    (offsets, upper_bits), counts = (
        unpack_binary(reports["upper"], np.uint16),
        unpack_binary(reports["counts"], np.uint32)[1],
    )
    keys = (
        upper_bits.astype(np.int64) << 32
        | unpack_binary(reports["lower"], np.uint32)[1]
    )
    indices = _find_duplicate_candidates(keys, counts)
    group_ids = pd.factorize(keys[indices])[0]
    totals = np.bincount(group_ids, counts[indices]).astype(np.float32)[group_ids]
    indices = indices[totals > 1]
    totals = totals[totals > 1]
    block_ids = reports["block"].to_numpy()[
        np.searchsorted(offsets, indices, side="right") - 1
    ]
    offsets = find_run_offsets(block_ids)
    return pa.table(
        {
            "block": block_ids[offsets[:-1]],
            "keys": pack_binary(offsets, keys[indices]),
            "totals": pack_binary(offsets, totals),
        }
    )


def lookup_corpus_counts(fingerprints: np.ndarray, messages: pa.Table) -> np.ndarray:
    """Return each fingerprint's corpus-wide count, using the block's messages from ``DocumentBlocks.shared``."""
    indices = pd.Index(unpack_binary(messages["keys"], np.uint64)[1]).get_indexer(
        fingerprints >> _DROPPED_BITS
    )
    return np.append(unpack_binary(messages["totals"], np.float32)[1], np.float32(1))[
        indices
    ]
