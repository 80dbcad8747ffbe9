"""Detection of license names and notices by diagonal voting.

Every word n-gram of every document is joined to its occurrences in the templates. Each match votes for a
*diagonal*: its position in the document minus its position in the template. An exact copy of a template votes for one
diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one, so nearby diagonals are
merged. Spans with enough votes are then verified by aligning their words with the template's.
"""

import math
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import collection_literal
from tillworks.llm.arrays import lengths_to_parent_indices, concat_ranges, to_list_array
from tillworks.llm.documents import (
    iter_chunk_slices,
    row_key,
    temp_column_name,
    sanitized_text,
    join_annotations,
    with_kernel_results,
)
from tillworks.llm.license_texts import TEMPLATES, LicenseTemplate
from tillworks.llm.words import ALPHANUMERIC, Words
from tillworks.operators.joins import join_dimension
from tillworks.sources.local import create_local_dataframe
from tillworks.sources.scratch import materialize

# Broadcast up to this many template n-grams (about 30 MB). Above that, use a shuffle join.
_MAX_BROADCAST_NGRAMS = 500_000
_RESULT_SCHEMA = "n_words long, licenses array<struct<template int, label string, start long, end long, score double>>"


def _tokenize(texts: pa.Array) -> Words:
    return Words.split(texts, ALPHANUMERIC, fold_case=True)


def _build_template_ngrams(
    spark: SparkSession, words: Words, ngram_sizes: np.ndarray
) -> DataFrame:
    """Return the ``gram`` hash at each ``offset`` of each ``template``, using that template's size in ``ngram_sizes``."""
    rows = []
    for size in set(ngram_sizes.tolist()):
        bounds, ngrams = words.grams(words.hashes(), size)
        template_ids = lengths_to_parent_indices(np.diff(bounds))
        offsets = concat_ranges(0, np.diff(bounds))
        rows += np.column_stack([ngrams.view(np.int64), template_ids, offsets])[
            ngram_sizes[template_ids] == size
        ].tolist()
    return create_local_dataframe(spark, rows, "gram long, template int, offset int")


def _build_document_ngrams(docs: DataFrame, ngram_sizes: set[int]) -> DataFrame:
    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                words = _tokenize(batch["text"][chunk_slice])
                hashes = words.hashes()
                for bounds, ngrams in (
                    words.grams(hashes, size) for size in ngram_sizes
                ):
                    ngram_lists = to_list_array(bounds, ngrams.view(np.int64))
                    yield pa.record_batch(
                        [batch["row_key"][chunk_slice], ngram_lists],
                        ["row_key", "grams"],
                    )

    texts = docs.select(row_key().alias("row_key"), sanitized_text().alias("text"))
    doc_ngrams = texts.mapInArrow(hash_ngrams, "row_key string, grams array<long>")
    return doc_ngrams.select("row_key", F.posexplode("grams").alias("place", "gram"))


def _find_candidate_spans(
    votes: DataFrame, rules: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Return the spans with enough votes, given each template's n-gram size, maximum drift and required vote count."""
    ngram_size, max_drift, required_votes = (
        collection_literal(values, "array<int>")[F.col("template")]
        for values in zip(*rules)
    )
    diagonals = votes.groupBy(
        "row_key", "template", (F.col("place") - F.col("offset")).alias("diagonal")
    ).agg(
        F.count_distinct("place").alias("votes"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
    )
    window = Window.partitionBy("row_key", "template").orderBy("diagonal")
    is_band_start = F.coalesce(
        F.col("diagonal") - F.lag("diagonal").over(window) > max_drift, F.lit(True)
    )
    bands = diagonals.withColumn(
        "band", F.count_if(is_band_start).over(window)
    ).groupBy("row_key", "template", "band")
    spans = bands.agg(
        F.sum("votes").alias("votes"),
        F.min("first").alias("start"),
        F.max("last").alias("last"),
    )
    spans = spans.filter(F.col("votes") >= required_votes)
    return spans.select(
        "row_key",
        F.struct("start", "template", (F.col("last") + ngram_size).alias("end")).alias(
            "span"
        ),
    )


def _alignment_score(span: list[str], template: list[str]) -> float:
    """Return the fraction of the template's words that appear in the span in the same order."""
    if span == template:
        return 1.0
    matches = SequenceMatcher(
        None, span, template, autojunk=False
    ).get_matching_blocks()
    return sum(match.size for match in matches) / len(template)


def _verify_candidates(
    templates: Sequence[tuple[str, list[str], float]],
    texts: pa.Array,
    candidates: pa.Array,
) -> dict:
    words = _tokenize(texts)
    licenses = [[] for _ in range(len(texts))]
    tokens = words.strings() if candidates.null_count < len(candidates) else None
    for matches, doc_offset, spans in zip(
        licenses, words.bounds.tolist(), candidates.to_pylist()
    ):
        for span in spans or ():
            label, template_tokens, min_score = templates[span["template"]]
            score = _alignment_score(
                tokens[
                    doc_offset + span["start"] : doc_offset + span["end"]
                ].to_pylist(),
                template_tokens,
            )
            if score >= min_score:
                matches.append(span | {"label": label, "score": score})
    return {"n_words": words.counts, "licenses": licenses}


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 5,
    min_vote_ratio: float = 0.3,
    min_score: float = 0.75,
) -> DataFrame:
    """Scan each document's full text and add ``n_words`` and a list of matched ``licenses``, sorted by start.

    Each match has its ``template`` index, ``label``, ``start`` and ``end`` (zero-based word offsets, end exclusive)
    and a ``score``, the fraction of the template's words found in order. Words are runs of ASCII letters, digits
    and non-ASCII characters, with only A-Z lowercased.

    An exact template matches wherever its words occur consecutively. For other templates, diagonals up to
    ``max_drift`` apart are merged, and a span must match ``min_vote_ratio`` of the template's n-grams and then
    reach ``min_score``.

    Null or empty texts get zero words and an empty list. Matches of different templates may overlap. Duplicate rows
    and rows with shared or null ids each get the result for their own text.
    """
    words = _tokenize(pa.array([template.text for template in templates], pa.string()))
    if not len(templates) or not words.counts.all():
        raise ValueError("there must be a template, and each must have a word")
    ngram_sizes = words.counts.clip(max=ngram_size)
    rules, template_specs = [], []
    for template, size, tokens in zip(
        templates,
        ngram_sizes.tolist(),
        to_list_array(words.bounds, words.strings()).to_pylist(),
    ):
        drift, vote_ratio, score = (
            (0, 1.0, 1.0) if template.exact else (max_drift, min_vote_ratio, min_score)
        )
        rules.append(
            (
                size,
                min(drift, len(tokens) // 2),
                math.ceil(vote_ratio * (len(tokens) - size + 1)),
            )
        )
        template_specs.append((template.label, tokens, score))

    doc_ngrams = _build_document_ngrams(docs, set(ngram_sizes.tolist()))
    template_ngrams = _build_template_ngrams(docs.sparkSession, words, ngram_sizes)
    can_broadcast = len(words.starts) <= _MAX_BROADCAST_NGRAMS
    spans = _find_candidate_spans(
        (
            doc_ngrams.join(F.broadcast(template_ngrams), "gram")
            if can_broadcast
            else join_dimension(doc_ngrams, template_ngrams, "gram")
        ),
        rules,
    )
    annotations = spans.groupBy("row_key").agg(
        F.array_sort(F.collect_list("span")).alias("note")
    )
    candidates_col = temp_column_name()
    annotated = join_annotations(docs, materialize(annotations), candidates_col)
    return with_kernel_results(
        annotated,
        partial(_verify_candidates, template_specs),
        _RESULT_SCHEMA,
        F.col(candidates_col),
    ).drop(candidates_col)
