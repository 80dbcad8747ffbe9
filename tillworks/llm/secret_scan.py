"""Secret detection and masking, using three regex rules and a character-level network for all other candidates.

A *candidate* is any run of 16 or more characters from the key alphabet, excluding trailing full stops.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.errors import DataError
from tillworks.llm import character_network as network
from tillworks.llm.arrays import merge_spans, unpack_binary
from tillworks.llm.documents import (
    apply_kernel,
    temp_column_name,
    with_edited_text,
    with_kernel_results,
)
from tillworks.llm.training import (
    SEGMENT_SCHEMA,
    Weights,
    minimise,
    sigmoid,
    sum_segments,
    to_segments,
)
from tillworks.llm.words import Words, build_byte_lookup
from tillworks.sources.scratch import materialize

# The base rules: a value assigned to a credential's name, a cloud access key id, and a long hexadecimal string.
RULES = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
LEARNED_KIND = "learned"
MIN_CANDIDATE_LENGTH = 16

_MIN_VALUE_LENGTH = 6
_MODEL_INPUT_COLUMNS = ("before", "candidate", "after")
_KEY_CHARACTERS = build_byte_lookup(rb"[A-Za-z0-9+/_.=-]")
_SECRETS_SCHEMA = "secrets array<struct<kind string, start long, end long, value_start long, probability double>>"

# Approximate number of findings per training shard, and number of weight-averaging rounds.
_FINDINGS_PER_SHARD = 8_000
_AVERAGING_ROUNDS = 4

# Logits are bounded, so a histogram at this resolution stays small regardless of the number of findings.
_BINS_PER_LOGIT = 1_024


class Finding(NamedTuple):
    """A span in code points, end exclusive. The secret value begins at ``value_start``, after any credential name."""

    kind: str
    start: int
    end: int
    value_start: int
    probability: float | None = None


def find_rule_matches(texts: pa.Array) -> Iterator[tuple[int, Finding]]:
    """Yield (text index, finding) for each rule's leftmost non-overlapping matches with a value of 6+ characters."""
    for kind, pattern in RULES.items():
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[text_idx].as_py(), re.ASCII):
                if len(match[1]) >= _MIN_VALUE_LENGTH:
                    yield text_idx, Finding(kind, *match.span(), match.start(1))


@dataclass(frozen=True)
class Candidates:
    """The candidates in a batch of texts: their text indices, spans in code points, and network input frames."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    frames: tuple[np.ndarray, np.ndarray]

    @classmethod
    def find(cls, texts: pa.Array) -> "Candidates":
        """Extract all candidates from ``texts``."""
        runs = Words.split(texts, _KEY_CHARACTERS)
        long_runs = np.flatnonzero(runs.ends - runs.starts >= MIN_CANDIDATE_LENGTH)
        lengths = pc.binary_length(
            pc.ascii_rtrim(runs.strings(long_runs), ".")
        ).to_numpy()
        long_runs = long_runs[lengths >= MIN_CANDIDATE_LENGTH]
        lengths = lengths[lengths >= MIN_CANDIDATE_LENGTH]
        data = np.frombuffer(runs.data, np.uint8)
        text_indices = runs.text_of(long_runs)
        starts = runs.starts[long_runs]
        text_starts = runs.text_starts[text_indices]
        frames = network.frames(
            data,
            starts,
            starts + lengths,
            text_starts,
            runs.text_starts[text_indices + 1] - 1,
        )
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        char_starts = (
            starts
            - text_starts
            - (
                np.searchsorted(continuations, starts)
                - np.searchsorted(continuations, text_starts)
            )
        )
        return cls(text_indices, char_starts, char_starts + lengths, frames)


def extract_context(text: str, start: int, end: int) -> tuple[str, str, str]:
    """Return the network's input for a span of ``text``: left context, the span itself, and right context."""
    return (
        text[max(0, start - network.CONTEXT_LENGTH) : start],
        text[start:end],
        text[end : end + network.CONTEXT_LENGTH],
    )


def _build_frames(findings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    before, candidate, after = (findings[name] for name in _MODEL_INPUT_COLUMNS)
    offsets, data = unpack_binary(
        pc.binary_join_element_wise(before, candidate, after, ""), np.uint8
    )
    starts = offsets[:-1] + pc.binary_length(before).to_numpy()
    return network.frames(
        data,
        starts,
        starts + pc.binary_length(candidate).to_numpy(),
        offsets[:-1],
        offsets[1:],
    )


@dataclass(frozen=True)
class SecretScanner:
    """Trained network weights, the slope and intercept for Platt scaling, and the decision threshold."""

    weights: Weights
    calibration: np.ndarray
    threshold: float

    def probabilities(self, frames: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Return the calibrated probability that each string in ``frames`` is a secret."""
        return sigmoid(
            np.polyval(self.calibration, network.predict_logits(self.weights, *frames))
        )

    def _scored_rule_findings(self, texts: pa.Array) -> Iterator[tuple[int, Finding]]:
        if matches := list(find_rule_matches(texts)):
            contents = {text_idx: texts[text_idx].as_py() for text_idx in dict(matches)}
            contexts = (
                extract_context(contents[text_idx], finding.value_start, finding.end)
                for text_idx, finding in matches
            )
            probabilities = self.probabilities(
                _build_frames(pa.table(list(zip(*contexts)), _MODEL_INPUT_COLUMNS))
            )
            for (text_idx, finding), probability in zip(
                matches, probabilities.tolist()
            ):
                yield text_idx, finding._replace(probability=probability)

    def findings(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the findings for each text, sorted by start offset and then by rule order."""
        findings_by_text = [[] for _ in range(len(texts))]
        rule_starts = {}
        for text_idx, finding in self._scored_rule_findings(texts):
            findings_by_text[text_idx].append(finding)
            rule_starts[text_idx, finding.end] = min(
                finding.start, rule_starts.get((text_idx, finding.end), finding.end)
            )

        candidates = Candidates.find(texts)
        probabilities = self.probabilities(candidates.frames)
        for i in np.flatnonzero(probabilities >= self.threshold):
            text_idx, start, end = (
                int(column[i])
                for column in (candidates.texts, candidates.starts, candidates.ends)
            )
            if rule_starts.get((text_idx, end), end) > start:
                findings_by_text[text_idx].append(
                    Finding(LEARNED_KIND, start, end, start, float(probabilities[i]))
                )
        return [
            sorted(text_findings, key=lambda finding: finding.start)
            for text_findings in findings_by_text
        ]


def _train_network(
    findings: DataFrame, num_findings: int, steps: int, seed: int
) -> Weights:
    """Train on all ``num_findings`` distinct ``findings``. The result does not depend on row order or partitioning.

    Shard groups are scheduled round-robin. In each round, one group's shards train in parallel from the same initial
    weights, and the resulting weights are averaged.
    """
    num_shards = math.ceil(num_findings / _FINDINGS_PER_SHARD)
    num_groups = min(num_shards, _AVERAGING_ROUNDS)
    num_tasks = math.ceil(num_shards / num_groups)
    sharded_df = findings.withColumn(
        "key", F.xxhash64(*_MODEL_INPUT_COLUMNS, "is_secret")
    ).withColumn("shard", F.pmod("key", num_shards))

    def train_round(start: Weights, round_idx: int) -> Weights:
        progress_range = (
            round_idx / _AVERAGING_ROUNDS,
            (round_idx + 1) / _AVERAGING_ROUNDS,
        )

        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("key")
            offsets, frames = _build_frames(shard)
            labels = np.repeat(shard["is_secret"].to_numpy(), np.diff(offsets))
            trained = network.train(
                frames,
                labels,
                math.ceil(steps / _AVERAGING_ROUNDS),
                seed + round_idx,
                start,
                progress_range,
            )
            return to_segments(np.append(trained.flat, 1), shard["task"][0].as_py())

        round_df = sharded_df.filter(
            F.col("shard") % num_groups == round_idx % num_groups
        ).withColumn("task", F.expr(f"int(shard div {num_groups})"))
        # Shards are small but compute-heavy, so give each its own task instead of letting Spark coalesce them.
        segments_df = (
            round_df.repartitionById(num_tasks, "task")
            .groupBy("task")
            .applyInArrow(train_shard, SEGMENT_SCHEMA)
        )
        total = sum_segments(segments_df, num_tasks)
        return Weights(start.shapes, total[:-1] / total[-1])

    return reduce(train_round, range(_AVERAGING_ROUNDS), network.initial_weights(seed))


def _build_logit_histogram(findings: DataFrame, weights: Weights) -> pa.Table:
    """Return the minimum ``logit`` and the ``count`` of findings per fold (``fifth``), class and logit bin."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            logits = network.predict_logits(weights, *_build_frames(pa.table(batch)))
            yield batch.select(["fifth", "is_secret"]).append_column(
                "logit", pa.array(logits)
            )

    scored_df = findings.mapInArrow(
        score_batches, "fifth long, is_secret boolean, logit double"
    )
    bins = scored_df.groupBy(
        "fifth", "is_secret", F.floor(F.col("logit") * _BINS_PER_LOGIT)
    )
    histogram = bins.agg(
        F.min("logit").alias("logit"), F.count("*").alias("count")
    ).toArrow()
    return histogram.sort_by([("logit", "ascending"), ("is_secret", "ascending")])


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling (Platt, 1999). Smoothed targets keep the slope finite when the classes are separable."""
    targets = np.where(
        labels, 1 - 1 / (counts[labels].sum() + 2), 1 / (counts[~labels].sum() + 2)
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        scaled = np.polyval(params, logits)
        errors = counts * (sigmoid(scaled) - targets)
        return counts @ (np.logaddexp(0, scaled) - targets * scaled), np.array(
            [errors @ logits, errors.sum()]
        )

    return minimise(loss_and_gradient, 2)


def _select_threshold(
    probabilities: np.ndarray, counts: np.ndarray, min_recall: float
) -> float:
    """Return 0.5, or a lower threshold if the ``probabilities`` of held-out secrets require it for ``min_recall``."""
    order = np.argsort(probabilities)
    # A new secret's rank among the held-out ones is uniform, so this many ranks may fall below the threshold.
    max_misses = min(math.floor((1 - min_recall) * (counts.sum() + 1)), counts.sum())
    cutoff_idx = np.searchsorted(np.append(0, counts[order].cumsum()), max_misses)
    return min(0.5, float(np.append(0, probabilities[order])[cutoff_idx]))


def train_scanner(
    findings: DataFrame, min_recall: float = 0.98, steps: int = 500, seed: int = 0
) -> SecretScanner:
    """Train a scanner in Spark tasks on all rows of ``before``, ``candidate``, ``after`` and boolean ``is_secret``.

    Distinct candidates are hashed into five folds. Three train the network, for ``steps`` sequential steps or as many
    as it takes to see every example, and one calibrates it. The threshold is 0.5, or lower if the last fold shows
    that recall on new secrets would otherwise fall below ``min_recall``.

    Null context is treated as empty, rows are deduplicated, and rows without a candidate or a label are dropped.
    Raises ``DataError`` unless each of the three splits contains both classes.
    """
    columns = [F.coalesce(name, F.lit("")).alias(name) for name in _MODEL_INPUT_COLUMNS]
    valid_df = (
        findings.select(*columns, F.col("is_secret").cast("boolean"))
        .filter("candidate != ''")
        .dropna()
    )
    folds_df = materialize(
        valid_df.distinct().withColumn(
            "fifth", F.pmod(F.xxhash64("candidate"), F.lit(5))
        )
    )
    split_sizes = (
        folds_df.groupBy(F.greatest("fifth", F.lit(2)), "is_secret").count().collect()
    )
    if len(split_sizes) < 6:
        raise DataError(
            "there are too few labelled findings of one class to train, calibrate and set a threshold"
        )

    weights = _train_network(
        folds_df.filter("fifth < 3"),
        sum(size for fold, _, size in split_sizes if fold < 3),
        steps,
        seed,
    )
    histogram = _build_logit_histogram(
        folds_df.filter("fifth = 3 OR (fifth = 4 AND is_secret)"), weights
    )
    logits, labels, counts = (
        histogram[name].to_numpy() for name in ("logit", "is_secret", "count")
    )
    is_holdout = histogram["fifth"].to_numpy() == 4
    calibration = _calibrate(
        logits[~is_holdout], labels[~is_holdout], counts[~is_holdout]
    )
    secret_probabilities = sigmoid(np.polyval(calibration, logits[is_holdout]))
    return SecretScanner(
        weights,
        calibration,
        _select_threshold(secret_probabilities, counts[is_holdout], min_recall),
    )


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Scan each full text and add a ``secrets`` column of ``Finding`` structs to ``docs``, without a shuffle.

    Every match of ``RULES`` is included, regardless of its ``probability``. A candidate that reaches the threshold
    is added with kind "learned", unless a rule match covers it and ends at the same offset.
    Findings with the same start offset follow rule order. A null or empty text gives an empty list.
    """
    return with_kernel_results(
        docs, lambda texts: {"secrets": scanner.findings(texts)}, _SECRETS_SCHEMA
    )


def _mask_text(text: str, findings: list[Finding], mask: str) -> str:
    starts, ends = merge_spans(
        *np.array([(finding.value_start, finding.end) for finding in findings]).T
    )
    return mask.join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )


def mask_secrets(
    docs: DataFrame, scanner: SecretScanner, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace every secret value in the ``text`` column with ``mask``. Texts without secrets are unchanged."""

    def mask_batch(texts: pa.Array) -> dict[str, list[str | None]]:
        texts_with_findings = zip(texts, scanner.findings(texts))
        return {
            "text": [
                _mask_text(text.as_py(), findings, mask) if findings else None
                for text, findings in texts_with_findings
            ]
        }

    temp_column = temp_column_name()
    masked_df = docs.withColumn(temp_column, apply_kernel(mask_batch, "text string"))
    return with_edited_text(masked_df, F.col(temp_column)["text"]).drop(temp_column)
