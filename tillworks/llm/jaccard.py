"""An exact Jaccard similarity self-join of documents on their word shingles, using prefix trees.

1. Count shingles across the corpus and sort every set in one global order, rarest first. Documents with too many
   corpus-unique shingles cannot match and are pruned. Identical sets are deduplicated into one *node*.
2. Apply prefix filtering: similar sets must share one of their first few shingles. Each such shingle has a *head*,
   the smallest node with it in its prefix, and each node is assigned to the *family* of its most frequent head.
3. Partition families into *cells* of bounded size and join each pair of cells on the nodes whose heads they share.
   One side is stored in a prefix tree and the other probes it. A join emits a spanning forest and counts, not pairs.
4. Merge the forests into connected components.

Shingles are compared by 56-bit hashes, and only within a pair of documents, so the probability that a collision
changes an overlap does not grow with the corpus.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    rolling_hashes,
    find_run_offsets,
    unpack_binary,
)
from tillworks.llm.blocks import BLOCK_BYTES, DocumentBlocks, lookup_corpus_counts
from tillworks.llm.components import find_local_roots, find_component_roots
from tillworks.llm.documents import row_key, temp_column_name, join_annotations
from tillworks.llm.set_trie import SetTrie
from tillworks.llm.words import NON_SPACE, Words
from tillworks.operators.joins import join_dimension
from tillworks.sources.scratch import materialize

# A set uses one unit of cell capacity (the ``places`` column) per this many shingles, rounded up.
_SHINGLES_PER_PLACE = 512
_CELL_PAIR_KEYS = ["stored_family", "stored_cell", "probing_family", "probing_cell"]
_LINKED_NODES_SCHEMA = "node long, root long, links long"


@dataclass(frozen=True)
class TaskSizes:
    """Task sizing options: bytes of text per block and sets per cell. Neither affects the result."""

    block_bytes: int = BLOCK_BYTES
    cell_sets: int = 768


def _build_shingle_sets(block: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and hashes of each text's distinct shingles."""
    words = Words.split(block["text"], NON_SPACE, fold_case=True)
    hashes = words.hashes()
    counts = np.where(words.counts > 0, (words.counts - size + 1).clip(1), 0)
    offsets = lengths_to_offsets(counts)
    shingles = rolling_hashes(hashes, size)[concat_ranges(words.bounds[:-1], counts)]
    for length in range(1, size):
        short_rows = np.flatnonzero(words.counts == length)
        short_hashes = hashes[
            concat_ranges(words.bounds[short_rows], words.counts[short_rows])
        ]
        shingles[offsets[short_rows]] = rolling_hashes(short_hashes, length)[::length]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = find_run_offsets(shingles, lengths_to_parent_indices(counts))[
        :-1
    ]
    return np.searchsorted(distinct_indices, offsets), shingles[distinct_indices]


def _build_ordered_sets(
    block: pa.Table, messages: pa.Table, size: int, threshold: Fraction
) -> pa.Table:
    """Return each row's set size, plus a digest if it may have a match. Only the first row per digest holds the set."""
    offsets, shingles = _build_shingle_sets(block, size)
    counts = lookup_corpus_counts(shingles, messages)
    shared_indices = np.flatnonzero(counts > 1)
    # A token packs the leading byte of its float count above its hash, so that numeric order is the global order.
    frequency_buckets = (
        ((counts[shared_indices].view(np.uint32) >> 20) - (127 << 3))
        .clip(max=255)
        .astype(np.uint64)
    )
    tokens = frequency_buckets << np.uint64(56) | shingles[shared_indices] >> np.uint64(
        8
    )
    sizes = np.diff(offsets)
    offsets = np.searchsorted(shared_indices, offsets)
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.diff(offsets) - min_overlaps + 1

    digests, sets, prefixes = ([None] * len(block) for _ in range(3))
    seen = set()
    for row in np.flatnonzero(
        (prefix_lengths > 0) & (sizes > 0) & block["doc_id"].is_valid().to_numpy()
    ):
        sorted_tokens = np.sort(tokens[offsets[row] : offsets[row + 1]])
        # A set with corpus-unique shingles cannot equal any other, so salt its digest with the row key.
        salt = (
            b""
            if len(sorted_tokens) == sizes[row]
            else block["row_key"][row].as_py().encode()
        )
        digests[row] = blake2b(sorted_tokens.tobytes() + salt, digest_size=16).digest()
        if digests[row] not in seen:
            seen.add(digests[row])
            sets[row], prefixes[row] = sorted_tokens.tobytes(), sorted_tokens[
                : prefix_lengths[row]
            ].view(np.int64)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "row_key": block["row_key"],
            "n_shingles": sizes,
            "n_shared": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "tokens": pa.array(sets, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )


def _join_sets(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Join the stored (build-side) sets with the probing sets, or self-join them if the cell is paired with itself."""
    sets = sets.sort_by("node")
    nodes, sizes, copies, is_probe = (
        sets[name].to_numpy() for name in ("node", "n_shingles", "copies", "probes")
    )
    offsets, tokens = unpack_binary(sets["tokens"], np.uint64)
    vocabulary, tokens = np.unique(tokens, return_inverse=True)
    token_sets = np.split(tokens, offsets[1:-1])
    build_rows = np.flatnonzero(~is_probe)
    probe_rows = build_rows if sets["alone"][0].as_py() else np.flatnonzero(is_probe)

    is_similar = np.zeros((len(build_rows), len(probe_rows)), bool)
    if is_similar.size:
        trie = SetTrie(
            [token_sets[row] for row in build_rows], sizes[build_rows], len(vocabulary)
        )
        is_similar = trie.similar(
            [token_sets[row] for row in probe_rows], sizes[probe_rows], threshold
        )
    left, right = np.nonzero(
        np.triu(is_similar, 1) if probe_rows is build_rows else is_similar
    )
    left, right = build_rows[left], probe_rows[right]
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    result = pa.table(
        {
            "node": nodes,
            "root": nodes[find_local_roots(len(nodes), left, right)],
            "links": link_counts.astype(int),
        }
    )
    return result.filter(link_counts > 0)


def _assign_cells(nodes: DataFrame, cell_size: int) -> DataFrame:
    """Hash-partition each family into cells, adding the family's number of ``cells`` and each node's ``cell``."""
    cell_counts = nodes.groupBy("family").agg(
        F.ceil(F.sum("places") / cell_size).alias("cells")
    )
    return materialize(
        join_dimension(nodes, cell_counts, "family").withColumn(
            "cell", F.pmod(F.xxhash64("node"), "cells")
        )
    )


def _join_cell_pairs(
    cell_pairs: DataFrame, cells: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each cell pair, join the nodes that have one of its ``common`` heads, or all its nodes if that is null.

    Returns the ``root`` and number of ``links`` of each linked node, per cell pair.
    """
    build_cell, probe_cell = (
        F.struct(
            F.col(f"{side}_family").alias("family"), F.col(f"{side}_cell").alias("cell")
        )
        for side in ("stored", "probing")
    )
    sides = F.posexplode(F.array_distinct(F.array(build_cell, probe_cell))).alias(
        "side", "guest"
    )
    pair_members = cell_pairs.select(
        *_CELL_PAIR_KEYS, "common", (build_cell == probe_cell).alias("alone"), sides
    )
    pair_members = pair_members.select("*", "guest.*").join(cells, ["family", "cell"])
    candidates = pair_members.filter("common IS NULL OR arrays_overlap(common, heads)")
    candidates = candidates.select(
        *_CELL_PAIR_KEYS, "alone", (F.col("side") == 1).alias("probes"), "node"
    ).join(sets, "node")
    return materialize(
        candidates.groupBy(_CELL_PAIR_KEYS).applyInArrow(
            lambda group: _join_sets(group, threshold), _LINKED_NODES_SCHEMA
        )
    )


def _find_candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return the cell pairs with heads in ``common``, excluding pairs within a family known to be connected."""
    cell_heads = cells.select(
        F.explode("heads").alias("head"), "family", "cell", "connected"
    ).distinct()
    family_heads = cell_heads.drop("cell").distinct()
    pairs = family_heads.toDF("head", "stored_family", "connected")
    pairs = pairs.join(
        family_heads.drop("connected").toDF("head", "probing_family"), "head"
    )
    pairs = pairs.filter(
        "stored_family < probing_family OR stored_family = probing_family AND NOT connected"
    )
    for side in ("stored", "probing"):
        side_cells = cell_heads.drop("connected").toDF(
            "head", f"{side}_family", f"{side}_cell"
        )
        pairs = pairs.join(side_cells, ["head", f"{side}_family"])
    pairs = pairs.filter(
        "stored_family < probing_family OR stored_cell <= probing_cell"
    )
    return pairs.groupBy(_CELL_PAIR_KEYS).agg(F.collect_list("head").alias("common"))


def _find_candidate_nodes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``heads``, ``family`` and ``places`` of the nodes that may have a match.

    Applies a positional filter: the overlap of two sets is bounded by either one's suffix from their first common
    token. A token is skipped for a set if that suffix is too short even for the smallest set whose prefix has it.
    """
    size = F.col("n_shingles")
    numerator = threshold.numerator
    denominator = threshold.denominator
    postings = sets.select(
        "node", "n_shingles", "n_shared", F.posexplode("prefix").alias("place", "token")
    )
    token_stats = postings.groupBy("token").agg(
        F.min("node").alias("head"),
        F.count("*").alias("holders"),
        F.min(size).alias("smallest"),
    )
    can_meet_threshold = (F.col("n_shared") - F.col("place")) * (
        numerator + denominator
    ) >= (size + F.col("smallest")) * numerator
    filtered_postings = join_dimension(
        postings, token_stats.filter("holders > 1"), "token"
    ).filter(can_meet_threshold)
    candidates = filtered_postings.groupBy(
        "node", F.ceil(size / _SHINGLES_PER_PLACE).alias("places")
    ).agg(
        F.collect_set("head").alias("heads"),
        F.max(F.struct("holders", "head"))["head"].alias("family"),
    )
    return materialize(candidates.withColumn("connected", F.lit(False)))


def _compute_links(
    sets: DataFrame, threshold: Fraction, cell_size: int, count_links: bool
) -> DataFrame:
    """Join all required cell pairs and return the combined output of ``_join_cell_pairs``."""
    cells = _assign_cells(_find_candidate_nodes(sets, threshold), cell_size)
    sets = sets.drop("prefix", "n_shared")
    large_family_cells = cells.filter("cells > 1")
    if count_links or large_family_cells.isEmpty():
        return _join_cell_pairs(
            _find_candidate_cell_pairs(cells), cells, sets, threshold
        )

    # First join each cell of a large family with the next. The resulting components need no further internal joins.
    ring_pairs = (
        large_family_cells.selectExpr(
            "family", "cell", "family AS same", "(cell + 1) % cells"
        )
        .toDF(*_CELL_PAIR_KEYS)
        .distinct()
    )
    ring_links = _join_cell_pairs(
        ring_pairs.withColumn("common", F.lit(None).cast("array<long>")),
        large_family_cells,
        sets,
        threshold,
    )
    nodes_with_roots = cells.join(
        find_component_roots(ring_links.select("node", "root")), "node", "left"
    )
    nodes_with_roots = materialize(
        nodes_with_roots.withColumn("root", F.coalesce("root", "node"))
    )
    large_components = (
        nodes_with_roots.groupBy("root")
        .agg(F.sum("places").alias("size"))
        .filter(F.col("size") > cell_size)
    )
    regrouped = join_dimension(
        nodes_with_roots, large_components, "root", "left"
    ).selectExpr(
        "node",
        "places",
        "heads",
        "IF(size IS NULL, family, -1 - root) AS family",
        "size IS NOT NULL AS connected",
    )
    cells = _assign_cells(materialize(regrouped), cell_size)
    return ring_links.union(
        _join_cell_pairs(_find_candidate_cell_pairs(cells), cells, sets, threshold)
    )


def _compute_components(
    docs: DataFrame,
    shingle_words: int,
    similarity: float,
    sizes: TaskSizes,
    count_links: bool,
) -> DataFrame:
    """Compute the ``jaccard_join`` result, with each row's key and the id and key of its component's ``first`` row."""
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "similarity must be above 0 and at most 1, and a shingle needs at least one word"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    blocks = DocumentBlocks(docs, sizes.block_bytes)
    doc_sets = blocks.receive(
        blocks.shared(lambda block: _build_shingle_sets(block, shingle_words)[1]),
        partial(_build_ordered_sets, size=shingle_words, threshold=threshold),
        "doc_id long, row_key string, n_shingles long, n_shared long, digest binary, tokens binary, prefix array<long>",
    )
    doc_sets = materialize(
        doc_sets.withColumn("node", F.monotonically_increasing_id()),
        release_shuffles=True,
    )
    candidates = doc_sets.filter("digest IS NOT NULL")
    row_identity = F.struct("doc_id", "row_key")
    aggregations = (
        F.min("node").alias("node"),
        F.min(row_identity).alias("first_copy"),
        F.count("*").alias("copies"),
    )
    nodes = materialize(candidates.groupBy("digest").agg(*aggregations))
    sets = doc_sets.filter("prefix IS NOT NULL").select(
        "node", "n_shingles", "n_shared", "tokens", "prefix"
    )
    links = _compute_links(
        sets.join(nodes.select("node", "copies"), "node"),
        threshold,
        sizes.cell_sets,
        count_links,
    )

    nodes = nodes.join(
        find_component_roots(links.select("node", "root")), "node", "left"
    )
    nodes = nodes.withColumn("root", F.coalesce("root", "node"))
    if count_links:
        nodes = nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        nodes = nodes.withColumn(
            "n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        )
    nodes = materialize(nodes)
    components = nodes.groupBy("root").agg(
        F.min("first_copy").alias("first"), F.sum("copies").alias("n_members")
    )
    columns = ["doc_id", "row_key", "n_shingles"]
    candidate_components = join_dimension(
        candidates.select(*columns, "digest"),
        join_dimension(nodes, components, "root"),
        "digest",
    )
    singleton_defaults = {"first": row_identity, "n_members": F.lit(1)} | (
        {"n_links": F.lit(0)} if count_links else {}
    )
    return candidate_components.select(*columns, *singleton_defaults).union(
        doc_sets.filter("digest IS NULL").select(*columns, *singleton_defaults.values())
    )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.75,
    count_links: bool = True,
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Link documents whose word shingle sets meet the Jaccard ``similarity`` threshold and find connected components.

    Words are split on ASCII whitespace, with only A-Z lowercased. A text shorter than a shingle is one shingle.
    Each output row has ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component), the
    component's ``n_members`` and, with ``count_links``, ``n_links`` to other rows. Other input columns are ignored.

    Counting links requires comparing all distinct near-duplicates of a text pairwise, one cell pair at a time.
    Without ``count_links``, pairs known to be connected are skipped: the components are the same, and even a huge
    cluster of densely linked near-duplicates takes linear time.

    Null texts and texts without words have no shingles or links. A row with a null id has no links and a null
    component. Duplicate rows and rows that share an id are separate documents. The threshold is inclusive.
    """
    components = _compute_components(
        docs, shingle_words, similarity, sizes, count_links
    ).drop("row_key")
    return components.withColumn("first", F.col("first.doc_id")).withColumnRenamed(
        "first", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.75,
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """``docs`` with exactly one row, one with the smallest id, from each component of ``jaccard_join``."""
    duplicates = _compute_components(
        docs, shingle_words, similarity, sizes, count_links=False
    ).filter("n_members > 1")
    annotations = duplicates.select(
        "row_key", (F.col("row_key") == F.col("first.row_key")).alias("note")
    ).distinct()
    is_first_col = temp_column_name()
    key_col = temp_column_name()
    annotated = join_annotations(docs, materialize(annotations), is_first_col)
    representatives = (
        annotated.filter(F.col(is_first_col))
        .withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return (
        annotated.filter(F.col(is_first_col).isNull())
        .union(representatives)
        .drop(is_first_col)
    )
