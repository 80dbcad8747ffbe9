"""Document scoring by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

Each word is masked in turn and predicted from its left and right context, and the log-probabilities are summed.
The most frequent words each have a dedicated network symbol; the rest are hashed into shared symbols. A word's
probability is its symbol's probability times its share of that symbol's occurrences, using exact corpus counts.
The counts are kept in a DataFrame, so vocabulary size is unbounded and no corpus word is out of vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import window_network as network
from tillworks.llm.arrays import lengths_to_parent_indices, count_values, to_list_array
from tillworks.llm.documents import (
    iter_chunk_slices,
    sanitized_text,
    with_kernel_results,
)
from tillworks.llm.training import (
    SEGMENT_SCHEMA,
    Adam,
    Weights,
    sum_segments,
    to_segments,
)
from tillworks.llm.words import ALPHANUMERIC, Words
from tillworks.operators.joins import join_dimension
from tillworks.session import count_scan_tasks
from tillworks.sources.scratch import materialize

_SHARED_SYMBOLS = 256
_DEDICATED_SYMBOLS = network.NUM_SYMBOLS - _SHARED_SYMBOLS

# Smoothing count added to each symbol for out-of-vocabulary words.
_UNSEEN_PSEUDOCOUNT = 0.5
_BATCH_SIZE = 1_024
_MAX_BUFFERED_WORDS = 4_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Word statistics sent to tasks: the most frequent words in rank order, their counts, and per-symbol totals."""

    common: pd.Index
    counts: np.ndarray
    symbol_counts: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each text's word count, and each word's hash, rank (-1 if not in ``common``) and symbol."""
        words = Words.split(texts, ALPHANUMERIC, fold_case=True)
        hashes = words.hashes().view(np.int64)
        ranks = self.common.get_indexer(hashes)
        shared_symbols = _DEDICATED_SYMBOLS + (hashes & (_SHARED_SYMBOLS - 1))
        symbols = np.where(
            (ranks >= 0) & (ranks < _DEDICATED_SYMBOLS), ranks, shared_symbols
        )
        return words.counts, hashes, ranks, symbols


@dataclass(frozen=True)
class MaskedModel:
    """A trained network, its vocabulary, and the materialized ``count`` of every ``word`` hash in its corpus."""

    weights: Weights
    vocabulary: Vocabulary
    word_counts: DataFrame


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_hashes(hashes: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(count_values(np.concatenate(hashes).view(np.int64))), ["word", "count"]
        )

    buffer = []
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            buffer.append(
                Words.split(batch["text"][chunk], ALPHANUMERIC, fold_case=True).hashes()
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_WORDS:
                yield count_hashes(buffer)
                buffer = []
    if buffer:
        yield count_hashes(buffer)


def _build_vocabulary(word_counts: DataFrame, size: int) -> Vocabulary:
    top_words = (
        word_counts.orderBy(F.desc("count"), "word")
        .limit(max(size, _DEDICATED_SYMBOLS))
        .toArrow()
    )
    hashes = top_words["word"].to_numpy()
    counts = top_words["count"].to_numpy()
    shared_counts = np.zeros(_SHARED_SYMBOLS)
    for bucket, count in (
        word_counts.groupBy(F.pmod("word", F.lit(_SHARED_SYMBOLS)))
        .sum("count")
        .collect()
    ):
        shared_counts[bucket] = count
    dedicated_counts = counts[:_DEDICATED_SYMBOLS]
    shared_counts -= np.bincount(
        hashes[:_DEDICATED_SYMBOLS] % _SHARED_SYMBOLS, dedicated_counts, _SHARED_SYMBOLS
    )
    symbol_counts = (
        np.concatenate(
            [
                dedicated_counts,
                np.zeros(_DEDICATED_SYMBOLS - len(dedicated_counts)),
                shared_counts,
            ]
        )
        + _UNSEEN_PSEUDOCOUNT
    )
    return Vocabulary(pd.Index(hashes), counts, symbol_counts)


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    start: Weights,
    vocabulary: Vocabulary,
    mask_rate: float,
    rate: float,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Train on one partition. Yield the weights scaled by the masked word count, followed by that count."""
    partition_id = TaskContext.get().partitionId()
    weights = Weights(start.shapes, start.flat)
    rng = np.random.default_rng([seed, partition_id])
    num_masked = 0
    optimiser = Adam(weights)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            doc_lengths, _, _, symbols = vocabulary.encode(batch["text"][chunk])
            masked_indices = rng.permutation(
                np.flatnonzero(rng.random(len(symbols)) < mask_rate)
            )
            contexts = network.build_context_windows(
                weights, symbols, doc_lengths, masked_indices
            )
            for offset in range(0, len(masked_indices), _BATCH_SIZE):
                minibatch = slice(offset, offset + _BATCH_SIZE)
                batch_fraction = len(masked_indices[minibatch]) / _BATCH_SIZE
                optimiser.step(
                    network.compute_gradient(
                        weights, contexts[minibatch], symbols[masked_indices[minibatch]]
                    ),
                    rate * batch_fraction**0.5,
                )
            num_masked += len(masked_indices)
    if num_masked:
        yield from to_segments(
            np.append(weights.flat, 1) * num_masked, partition_id
        ).to_batches()


def train_masked_model(
    docs: DataFrame,
    context_radius: int = 2,
    mask_rate: float = 0.15,
    epochs: int = 1,
    merges: int = 3,
    rate: float = 0.01,
    broadcast_words: int = 200_000,
    seed: int = 0,
) -> MaskedModel:
    """Count the words in ``docs`` and train a network with ``context_radius`` words of context on each side.

    Each epoch masks and predicts a new random ``mask_rate`` fraction of the words in every text. Each partition
    trains a model replica, and the replicas are averaged ``merges`` times per epoch, so the weights depend slightly
    on the partitioning. Counts for the ``broadcast_words`` most frequent words are sent to the tasks and the rest
    are joined; this setting does not affect scores. A corpus with no words yields an untrained model.
    """
    texts = docs.select(sanitized_text().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word long, count long")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    vocabulary = _build_vocabulary(word_counts, broadcast_words)
    weights = network.initial_weights(
        vocabulary.symbol_counts, context_radius, width=16, hidden=32, seed=seed
    )

    for round_index in range(epochs * merges):
        round_docs = docs.where(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(merges)) == round_index % merges
        )
        train_kwargs = {
            "mask_rate": mask_rate,
            "rate": rate,
            "seed": seed + round_index,
        }
        train_fn = partial(
            _train_partition, start=weights, vocabulary=vocabulary, **train_kwargs
        )
        weighted_sum = sum_segments(
            round_docs.select(sanitized_text().alias("text")).mapInArrow(
                train_fn, SEGMENT_SCHEMA
            ),
            count_scan_tasks(round_docs),
        )
        if len(weighted_sum):
            weights = Weights(weights.shapes, weighted_sum[:-1] / weighted_sum[-1])
    return MaskedModel(weights, vocabulary, word_counts)


def _score_texts(weights: Weights, vocabulary: Vocabulary, texts: pa.Array) -> dict:
    """Sum each text's log-probabilities, omitting the log-counts of ``rare`` words, which are returned for a join."""
    doc_lengths, hashes, ranks, symbols = vocabulary.encode(texts)
    contexts = network.build_context_windows(weights, symbols, doc_lengths, slice(None))
    log_probs = -np.log(vocabulary.symbol_counts)[symbols]
    log_probs[ranks >= 0] += np.log(vocabulary.counts[ranks[ranks >= 0]])
    for offset in range(0, len(symbols), _BATCH_SIZE):
        minibatch = slice(offset, offset + _BATCH_SIZE)
        log_probs[minibatch] += network.log_probabilities(
            weights, contexts[minibatch], symbols[minibatch]
        )
    doc_indices = lengths_to_parent_indices(doc_lengths)
    rare_words = to_list_array(
        np.searchsorted(doc_indices[ranks < 0], np.arange(len(texts) + 1)),
        hashes[ranks < 0],
    )
    return {
        "n_words": doc_lengths,
        "known": np.bincount(doc_indices, log_probs, len(texts)),
        "rare": rare_words,
    }


def pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Compute each document's pseudo-log-likelihood by scoring every word from its left and right context.

    Words are runs of ASCII alphanumerics and non-ASCII characters, with only A to Z lowercased. Returns ``doc_id``,
    ``n_words``, ``log_likelihood`` (a sum of natural logs) and ``pseudo_perplexity``, which is length-normalised and
    lower for more typical text. Other columns are ignored, and texts are not shuffled.

    A text that is null or has no words gets a log-likelihood of 0 and a null perplexity. Out-of-vocabulary words
    get a pseudocount of 0.5. Duplicate rows and rows with a null id are scored as usual.
    """
    kernel = partial(_score_texts, model.weights, model.vocabulary)
    scored = with_kernel_results(
        docs.select("doc_id", "text"),
        kernel,
        "n_words long, known double, rare array<long>",
    )
    scored = materialize(
        scored.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    rare_words = join_dimension(
        scored.select("row", F.explode("rare").alias("word")),
        model.word_counts,
        "word",
        "left",
    )
    # Cast to decimal so the sum does not depend on row order.
    log_count = F.log(F.coalesce("count", F.lit(_UNSEEN_PSEUDOCOUNT))).cast(
        "decimal(8,6)"
    )
    rare_log_counts = rare_words.groupBy("row").agg(
        F.sum(log_count).cast("double").alias("rest")
    )
    log_likelihood = F.col("known") + F.coalesce("rest", F.lit(0.0))
    return scored.join(rare_log_counts, "row", "left").select(
        "doc_id",
        "n_words",
        log_likelihood.alias("log_likelihood"),
        F.exp(F.try_divide(-log_likelihood, "n_words")).alias("pseudo_perplexity"),
    )
