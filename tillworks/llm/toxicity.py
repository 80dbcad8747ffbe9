"""A toxicity classifier: a linear model on character n-grams that are scaled by naive Bayes log-count ratios.

The method follows Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss so that scores are
probabilities. Each feature measures how far an n-gram's count exceeds its expected count in clean text of the same
length. As a result, abuse at the end of a long text is not diluted, and chance occurrences do not accumulate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    lengths_to_offsets,
    iter_ngram_hashes,
    lengths_to_parent_indices,
    pack_binary,
    concat_ranges,
    find_run_offsets,
    mix64,
    count_values,
    unpack_binary,
)
from tillworks.llm.documents import (
    iter_chunk_slices,
    apply_kernel,
    temp_column_name,
    with_kernel_results,
)
from tillworks.llm.training import sample_labelled_examples, minimise, sigmoid
from tillworks.llm.words import ALPHANUMERIC, Words

NGRAM_SIZES = (3, 4, 5, 6, 7)
_FILTER_BITS = 19

# Minimum effect size. In a large sample even a slight difference is significant, but it has little predictive value.
_MIN_RATIO = 1.0

# Bytes of text a task counts n-grams for at a time, and roughly how many counts it buffers before flushing.
_COUNT_CHUNK_BYTES = 2**17
_MAX_BUFFERED_COUNTS = 700_000


def _extract_character_ngrams(
    words: pa.Array, vocabulary: pd.Index | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's word index and hash, sorted by word. A bitmap filters out most out-of-vocabulary n-grams."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(words), "", " ")
    code_points = np.frombuffer(
        unpack_binary(padded, np.uint8)[1].tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    char_to_word = lengths_to_parent_indices(pc.utf8_length(padded).to_numpy())
    bitmap = np.full(2**_FILTER_BITS, vocabulary is None)
    if vocabulary is not None:
        bitmap[vocabulary.to_numpy() >> np.uint64(64 - _FILTER_BITS)] = True

    word_indices, hashes = [], []
    for size, ngrams in enumerate(
        islice(iter_ngram_hashes(mix64(code_points)), max(NGRAM_SIZES)), 1
    ):
        if size in NGRAM_SIZES:
            positions = np.flatnonzero(
                bitmap.take(
                    (ngrams[: 1 - size] >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
                )
            )
            positions = positions[
                char_to_word[positions] == char_to_word[positions + size - 1]
            ]
            word_indices.append(char_to_word[positions])
            hashes.append(ngrams[positions])
    order = np.argsort(np.concatenate(word_indices), kind="stable")
    return np.concatenate(word_indices)[order], np.concatenate(hashes)[order]


class _NgramCounts(NamedTuple):
    """Sparse n-gram counts in COO format (``text``, ``gram``, ``times``), plus the number of ``words`` in each text."""

    text: np.ndarray
    gram: np.ndarray
    times: np.ndarray
    words: np.ndarray

    def excess(self, clean_rates: np.ndarray) -> np.ndarray:
        """Return each entry's smoothed log2(observed / expected) given per-word ``clean_rates``, clipped at zero."""
        return np.log2(
            (1 + self.times) / (1 + clean_rates[self.gram] * self.words[self.text])
        ).clip(0)


def _build_ngram_counts(
    texts: pa.Array, vocabulary: pd.Index | None = None
) -> tuple[_NgramCounts, np.ndarray]:
    """Return the n-gram counts of ``texts`` and the hash for each n-gram id, restricted to ``vocabulary`` if given.

    N-grams lie within one lower-cased, space-padded word, so they are extracted only once per distinct word.
    """
    words = Words.split(texts, ALPHANUMERIC, fold_case=True)
    encoded = words.strings().dictionary_encode()
    ngram_to_word, hashes = _extract_character_ngrams(encoded.dictionary, vocabulary)
    ngram_ids, ngrams = (
        pd.factorize(hashes)
        if vocabulary is None
        else (vocabulary.get_indexer(hashes), vocabulary.to_numpy())
    )
    ngrams_per_word = np.bincount(
        ngram_to_word[ngram_ids >= 0], minlength=len(encoded.dictionary)
    )

    word_ids = encoded.indices.to_numpy()
    occurrences = ngram_ids[ngram_ids >= 0][
        concat_ranges(
            lengths_to_offsets(ngrams_per_word)[word_ids], ngrams_per_word[word_ids]
        )
    ]
    pair_keys, counts = count_values(
        np.repeat(
            lengths_to_parent_indices(words.counts) << 32, ngrams_per_word[word_ids]
        )
        | occurrences
    )
    return (
        _NgramCounts(pair_keys >> 32, pair_keys & 0xFFFFFFFF, counts, words.counts),
        ngrams,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes of the selected n-grams, their rates in clean text, their log-count ratios, and the linear model."""

    grams: pd.Index
    clean_rates: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the probability that each text is toxic."""
        counts, _ = _build_ngram_counts(texts, self.grams)
        terms = (
            counts.excess(self.clean_rates) * (self.ratios * self.weights)[counts.gram]
        )
        return {
            "score": sigmoid(self.bias + np.bincount(counts.text, terms, len(texts)))
        }


def _merge_partial_counts(
    partials: list[tuple[np.ndarray, ...]],
) -> tuple[np.ndarray, ...]:
    """Merge partial aggregates by summing the counts for each n-gram hash."""
    ngrams, *counts = map(np.concatenate, zip(*partials))
    order = np.argsort(ngrams)
    run_starts = find_run_offsets(ngrams[order])[:-1]
    return ngrams[order[run_starts]], *(
        np.add.reduceat(column[order], run_starts, dtype=np.int32) for column in counts
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each ``gram`` over a partition's ``toxic`` and ``all`` examples."""
    buffered, columns = [], ["gram", "toxic", "all"]
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], _COUNT_CHUNK_BYTES):
            (text_indices, ngram_ids, _, _), ngrams = _build_ngram_counts(
                batch["text"][rows]
            )
            toxic_ngram_ids = ngram_ids[
                batch["label"][rows].to_numpy()[text_indices] == 1
            ]
            counts = (
                np.bincount(ids, minlength=len(ngrams)).astype(np.int32)
                for ids in (toxic_ngram_ids, ngram_ids)
            )
            buffered.append((ngrams.view(np.int64), *counts))
            if sum(len(part[0]) for part in buffered) > _MAX_BUFFERED_COUNTS:
                buffered = [_merge_partial_counts(buffered)]
                if len(buffered[0][0]) > _MAX_BUFFERED_COUNTS // 2:
                    yield pa.record_batch(list(buffered.pop()), columns)
    if buffered:
        yield pa.record_batch(list(_merge_partial_counts(buffered)), columns)


def _log_count_ratios(
    examples: DataFrame, max_features: int, min_evidence: float
) -> tuple[pd.Index, np.ndarray]:
    """Select the top n-grams by G-test against the label, and return them with their toxic-to-clean log ratios."""
    class_sizes = dict(examples.groupBy("label").count().collect())
    num_toxic = class_sizes.get(1, 0)
    num_clean = class_sizes.get(0, 0)
    if not num_toxic or not num_clean:
        return pd.Index([], np.uint64), np.zeros(0)
    counts_df = examples.mapInArrow(
        _count_document_frequencies, "gram long, toxic int, all int"
    ).groupBy("gram")
    counts_df = counts_df.agg(
        F.sum("toxic").alias("toxic"), (F.sum("all") - F.sum("toxic")).alias("clean")
    )

    pooled_rate = (F.col("toxic") + F.col("clean")) / (num_toxic + num_clean)
    cells = [
        (F.col(name), pooled_rate * size)
        for name, size in (("toxic", num_toxic), ("clean", num_clean))
    ]
    cells += [
        (size - F.col(name), (1 - pooled_rate) * size)
        for name, size in (("toxic", num_toxic), ("clean", num_clean))
    ]
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    # A pseudocount of one example, split in proportion to the class sizes, smooths both rates equally.
    prior = 1 / (num_toxic + num_clean)
    ratio = F.log(
        (F.col("toxic") / num_toxic + prior) / (F.col("clean") / num_clean + prior)
    )
    scored_df = counts_df.select(
        "gram", ratio.alias("ratio"), g_statistic.alias("evidence")
    )
    significant_df = scored_df.where(
        (F.col("evidence") >= min_evidence) & (F.abs("ratio") >= _MIN_RATIO)
    )
    selected = (
        significant_df.orderBy(F.desc("evidence"), "gram").limit(max_features).toArrow()
    )
    return (
        pd.Index(selected["gram"].to_numpy().view(np.uint64)),
        selected["ratio"].to_numpy(),
    )


def _sample_counts(
    examples: DataFrame, vocabulary: pd.Index
) -> tuple[_NgramCounts, np.ndarray]:
    """Collect each example's ``vocabulary`` n-gram counts and label to the driver, in a deterministic order."""

    def count_ngrams(texts: pa.Array) -> dict:
        counts, _ = _build_ngram_counts(texts, vocabulary)
        offsets = np.searchsorted(counts.text, np.arange(len(texts) + 1))
        ngram_ids, frequencies = (
            pack_binary(offsets, column.astype(np.int32))
            for column in (counts.gram, counts.times)
        )
        return {"gram": ngram_ids, "times": frequencies, "words": counts.words}

    sample = (
        with_kernel_results(
            examples, count_ngrams, "gram binary, times binary, words long"
        )
        .drop("doc_id", "text")
        .toArrow()
    )
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    (offsets, ngram_ids), (_, frequencies) = unpack_binary(
        sample["gram"], np.int32
    ), unpack_binary(sample["times"], np.int32)
    return (
        _NgramCounts(
            lengths_to_parent_indices(np.diff(offsets)),
            ngram_ids,
            frequencies,
            sample["words"].to_numpy(),
        ),
        sample["label"].to_numpy(),
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    max_examples: int = 20_000,
    max_features: int = 4_096,
    min_evidence: float = 12.0,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train on the full texts of at most ``max_examples`` documents labelled 0 or 1 in ``labels[column]``.

    Spark counts all their n-grams by class and selects up to ``max_features`` whose G statistic is at least
    ``min_evidence``. Only these features of the bounded sample are collected, and fitted with an L2 ``penalty``.

    Examples are selected by ``training.sample_labelled_examples``. If either class is missing, the model gives every
    text the same score, which is 0.5 if there are no examples at all.
    """
    examples = sample_labelled_examples(docs, labels, column, max_examples)
    vocabulary, ratios = _log_count_ratios(examples, max_features, min_evidence)
    counts, targets = _sample_counts(examples, vocabulary)
    clean_counts = np.bincount(
        counts.gram, counts.times * (targets == 0)[counts.text], len(vocabulary)
    )
    # Frequent n-grams need less smoothing, as their clean occurrences are less likely to have been missed by chance.
    pseudocounts = 1 / np.bincount(counts.gram, counts.times, len(vocabulary))
    clean_rates = (clean_counts + pseudocounts) / (counts.words[targets == 0].sum() + 1)
    features = counts.excess(clean_rates) * ratios[counts.gram]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        logits = bias + np.bincount(
            counts.text, features * weights[counts.gram], len(targets)
        )
        errors = sigmoid(logits) - targets
        loss = (np.logaddexp(0, logits) - targets * logits).sum() + (
            penalty * weights @ weights + 0.1 * bias**2
        ) / 2
        weight_gradient = (
            np.bincount(counts.gram, features * errors[counts.text], len(ratios))
            + penalty * weights
        )
        return loss, np.append(weight_gradient, errors.sum() + 0.1 * bias)

    fitted_params = minimise(loss_and_gradient, len(ratios) + 1)
    return ToxicityModel(
        vocabulary, clean_rates, ratios, fitted_params[:-1], float(fitted_params[-1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each full text in ``docs``, without a shuffle.

    Null and empty texts get the baseline score of a text with no active features. Identical texts get equal scores.
    """
    return with_kernel_results(docs, model.scores, "score double")


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop rows whose score exceeds ``threshold``. By default, a model trained on no examples keeps every row."""
    temp_column = temp_column_name()
    scored_df = docs.withColumn(temp_column, apply_kernel(model.scores, "score double"))
    return scored_df.where(F.col(temp_column)["score"] <= threshold).drop(temp_column)
