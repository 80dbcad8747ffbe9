"""Quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

The update is FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). Training runs
on shards in parallel from the same optimiser state, and the resulting states are averaged after every pass.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    count_values,
)
from tillworks.llm.documents import iter_chunk_slices, with_kernel_results
from tillworks.llm.training import (
    SEGMENT_SCHEMA,
    sample_labelled_examples,
    sigmoid,
    sum_segments,
    to_segments,
)
from tillworks.llm.words import ALPHANUMERIC, Words, build_byte_lookup

_PUNCTUATION = build_byte_lookup(rb"[^0-9A-Za-z\x80-\xFF\x20\x09\x0B-\x0D]")
_SHARD_BYTES = 8 * 2**20

# A token's shape encodes the character classes of its first and last bytes, or _REPEAT if it equals the previous token.
_CHARACTER_CLASSES = bytes(
    map(
        sum,
        zip(
            build_byte_lookup(rb"[A-Z]"), build_byte_lookup(rb"[0-9A-Z]"), ALPHANUMERIC
        ),
    )
)
_REPEAT = 64

# The first features one-hot encode the text length, bucketed by powers of two up to 32 tokens.
_SIZE_CLASSES = 6


def _tokenize(texts: pa.Array) -> Words:
    """Split into words and runs of punctuation or line breaks, in order. Case is kept; all three signal quality."""
    words, punctuation = (
        Words.split(texts, charset) for charset in (ALPHANUMERIC, _PUNCTUATION)
    )
    starts = np.concatenate([words.starts, punctuation.starts])
    ends = np.concatenate([words.ends, punctuation.ends])
    order = np.argsort(starts, kind="stable")
    return Words(
        words.data,
        words.text_starts,
        starts[order],
        ends[order],
        words.bounds + punctuation.bounds,
    )


def _features(
    texts: pa.Array, bits: int, max_gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (document index, feature index, value) arrays, sorted by document.

    Features are L2-normalised n-gram counts and a length bucket. Token shapes are also counted, so all-caps text and
    repeated tokens are detected even for unseen words.
    """
    tokens = _tokenize(texts)
    hashes = tokens.hashes()
    token_doc_indices = lengths_to_parent_indices(tokens.counts)
    shapes = np.frombuffer(tokens.data.translate(_CHARACTER_CLASSES), np.uint8)
    shapes = shapes[tokens.starts] * 8 + shapes[tokens.ends - 1]
    shapes[1:][
        (hashes[1:] == hashes[:-1]) & (token_doc_indices[1:] == token_doc_indices[:-1])
    ] = _REPEAT
    length_buckets = (
        np.log2(tokens.counts + 1).astype(np.int64).clip(max=_SIZE_CLASSES - 1)
    )

    keys = [
        np.arange(len(texts)) << bits | length_buckets,
        token_doc_indices << bits | shapes + _SIZE_CLASSES,
    ]
    for n in range(1, max_gram + 1):
        offsets, ngram_hashes = tokens.grams(hashes, n)
        feature_indices = (
            (ngram_hashes >> np.uint64(64 - bits)).view(np.int64).clip(_SIZE_CLASSES)
        )
        keys.append(
            lengths_to_parent_indices(np.diff(offsets)) << bits | feature_indices
        )
    keys, counts = count_values(np.concatenate(keys))
    doc_indices = keys >> bits
    feature_indices = keys & (2**bits - 1)
    values = (
        counts
        / np.sqrt(np.bincount(doc_indices, counts.astype(float) ** 2))[doc_indices]
    )
    return (
        doc_indices,
        feature_indices.astype(np.int32),
        np.where(feature_indices < _SIZE_CLASSES, 1, values).astype(np.float32),
    )


@dataclass(frozen=True)
class FtrlConfig:
    """Feature hashing settings and FTRL hyperparameters."""

    bits: int = 19
    max_gram: int = 2
    alpha: float = 4.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, grad_sums: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the adjusted gradient sums and the sums of squared gradients."""
        return (grad_sums.clip(-self.l1, self.l1) - grad_sums) / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )

    def learn(self, state: np.ndarray, shard: pa.Table, epochs: int) -> np.ndarray:
        """Train on every example in ``shard`` and return an updated copy of ``state``.

        The state's two rows hold the adjusted gradient sums and squared gradient sums. The last column is the bias.
        """
        shard = shard.sort_by("order")
        examples = []
        for chunk in iter_chunk_slices(shard["text"]):
            doc_indices, feature_indices, values = _features(
                shard["text"][chunk], self.bits, self.max_gram
            )
            split_points = lengths_to_offsets(
                np.bincount(doc_indices, minlength=chunk.stop - chunk.start)
            )[1:-1]
            for example_features, example_values in zip(
                np.split(feature_indices, split_points), np.split(values, split_points)
            ):
                examples.append(
                    (
                        np.append(example_features, np.int32(-1)),
                        np.append(example_values, np.float32(1)),
                    )
                )

        state = state.copy()
        all_grad_sums, all_grad_sq_sums = state
        for (feature_indices, values), label in (
            list(zip(examples, shard["label"].to_pylist())) * epochs
        ):
            grad_sums = all_grad_sums[feature_indices]
            grad_sq_sums = all_grad_sq_sums[feature_indices]
            weights = self.weights(grad_sums, grad_sq_sums)
            gradient = (sigmoid(weights @ values) - label) * values
            all_grad_sq_sums[feature_indices] = new_grad_sq_sums = (
                grad_sq_sums + gradient**2
            )
            all_grad_sums[feature_indices] = (
                grad_sums
                + gradient
                - (np.sqrt(new_grad_sq_sums) - np.sqrt(grad_sq_sums))
                / self.alpha
                * weights
            )
        return state


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per hashed feature (mostly zero), followed by the bias."""

    settings: FtrlConfig
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the probability that each text is high quality."""
        doc_indices, feature_indices, values = _features(
            texts, self.settings.bits, self.settings.max_gram
        )
        return {
            "score": sigmoid(
                self.weights[-1]
                + np.bincount(
                    doc_indices, self.weights[feature_indices] * values, len(texts)
                )
            )
        }


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    max_examples: int = 50_000,
    passes: int = 2,
    epochs: int = 2,
    settings: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Train on the full text of up to ``max_examples`` documents labelled 0 or 1 in ``labels[column]``.

    Each of the ``passes`` trains for ``epochs`` epochs on every shard (about 8 MB of text). Example order depends
    only on ids and texts. Examples are never collected to the driver.

    Examples are selected by ``training.sample_labelled_examples``. With no examples, every score is 0.5.
    """
    examples = sample_labelled_examples(docs, labels, column, max_examples).withColumn(
        "order", F.xxhash64("doc_id", "text")
    )
    num_shards = math.ceil(
        (examples.select(F.sum(F.octet_length("text") + 256)).first()[0] or 0)
        / _SHARD_BYTES
    )
    state = np.zeros((2, 2**settings.bits + 1), np.float32)
    for _ in range(passes if num_shards else 0):
        state = _mean_state(examples, num_shards, state, epochs, settings)
    return QualityModel(settings, settings.weights(*state))


def _mean_state(
    examples: DataFrame,
    num_shards: int,
    state: np.ndarray,
    epochs: int,
    settings: FtrlConfig,
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        return to_segments(
            np.append(settings.learn(state, shard, epochs), 1),
            shard["shard"][0].as_py(),
        )

    sharded = examples.withColumn("shard", F.pmod("order", F.lit(num_shards)))
    state_sum = sum_segments(
        sharded.groupBy("shard").applyInArrow(train_shard, SEGMENT_SCHEMA), num_shards
    )
    return state_sum[:-1].reshape(state.shape) / state_sum[-1]


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each document's full text, using one sparse dot product and no shuffle.

    Null and empty texts are scored by the bias alone. Identical texts get identical scores.
    """
    return with_kernel_results(docs, model.scores, "score double")
