"""Approximate nearest neighbour search by cosine similarity, merging results from one HNSW graph per shard.

Inputs need ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id or vector is null, or
the vector is empty, zero, or has a null or non-finite component. Vectors of different dimensions are never
neighbours. Rows are deduplicated, and an id with several vectors is scored by its closest one.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.arrays import lengths_to_offsets, from_list_array, concat_ranges
from tillworks.llm.hnsw import Graph
from tillworks.sources.scratch import materialize

_SHARD_SCHEMA = "length int, shard long, vectors binary, ids binary, copies binary, layer_sizes array<int>, links binary"
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERIES_PER_TASK = 4_096
_QUERY_BATCH_SIZE = 256

# Returns the candidate graph nodes to score for each L2-normalised query vector.
_CandidateFinder = Callable[[Graph, np.ndarray], Sequence[np.ndarray]]


@dataclass(frozen=True)
class VectorIndex:
    """A materialized index with one row per shard: its distinct vectors, their ids, and the flattened graph."""

    shards: DataFrame
    shard_count: int


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_vectors = typed_vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_vectors.withColumn("length", F.size("embedding"))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return from_list_array(table["embedding"])[1].reshape(len(table), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by powers of two to avoid overflow or underflow when squaring. Preserves cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_shard(table: pa.Table, degree: int, ef_construction: int) -> pa.Table:
    """Build one shard's graph. Duplicate vectors share a node so they cannot fill each other's neighbour lists."""
    vectors, nodes = np.unique(
        _rescale_vectors(_to_embedding_matrix(table)), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[permutation]
    nodes = np.argsort(permutation)[nodes]
    ids = table["vec_id"].to_numpy()
    graph = Graph.build(_l2_normalise(vectors), degree, ef_construction)
    arrays = {
        "vectors": vectors,
        "ids": ids[np.lexsort((ids, nodes))],
        "copies": np.bincount(nodes),
        "links": np.concatenate([layer.ravel() for layer in graph.layers]),
    }
    layer_sizes = pa.array(
        [[len(layer) for layer in graph.layers]], pa.list_(pa.int32())
    )
    metadata = {
        "length": table["length"][:1],
        "shard": table["shard"][:1],
        "layer_sizes": layer_sizes,
    }
    return pa.table(
        metadata | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def build_index(
    vectors: DataFrame,
    shard_size: int = 8_192,
    degree: int = 16,
    ef_construction: int = 64,
) -> VectorIndex:
    """Index all valid rows, hash-partitioned into shards of about ``shard_size`` vectors.

    Each inserted node is linked to ``degree`` of the ``ef_construction`` nearest candidates found for it.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_shards = max(1, math.ceil(valid_vectors.count() / shard_size))
    sharded = valid_vectors.distinct().withColumn(
        "shard", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_shards))
    )
    shards = sharded.groupBy("length", "shard").applyInArrow(
        lambda shard: _build_shard(shard, degree, ef_construction), _SHARD_SCHEMA
    )
    return VectorIndex(materialize(shards), num_shards)


def _search_shard(
    shards: pa.Table, queries: pa.Table, k: int, find_candidates: _CandidateFinder
) -> pa.Table:
    """Score the nodes from ``find_candidates`` in double precision and return the top ``k`` ids per query."""
    results = [_SEARCH_RESULT_SCHEMA.empty_table()]
    for shard in shards.to_pylist():
        vectors = np.frombuffer(shard["vectors"]).reshape(-1, shard["length"])
        ids = np.frombuffer(shard["ids"], np.int64)
        ids_per_node = np.frombuffer(shard["copies"], np.int64)
        graph = Graph.from_flat(
            _l2_normalise(vectors),
            shard["layer_sizes"],
            np.frombuffer(shard["links"], np.int32),
        )
        norms = np.linalg.norm(vectors, axis=1)
        id_offsets = lengths_to_offsets(ids_per_node)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            query_vectors, hits = _rescale_vectors(_to_embedding_matrix(batch)), []
            for query_id, query, nodes in zip(
                batch["vec_id"].to_pylist(),
                query_vectors,
                find_candidates(graph, _l2_normalise(query_vectors)),
            ):
                nodes = nodes[nodes >= 0]
                scores = (vectors[nodes] * query).sum(axis=1) / (
                    norms[nodes] * np.linalg.norm(query)
                )
                # Ties go to the smaller id, so only a node's first k + 1 ids matter (one may be the query's own).
                counts = ids_per_node[nodes].clip(max=k + 1)
                candidate_ids = ids[concat_ranges(id_offsets[nodes], counts)]
                scores = np.repeat(scores, counts)
                order = np.lexsort((candidate_ids, -scores))
                order = order[
                    np.sort(np.unique(candidate_ids[order], return_index=True)[1])
                ]
                top_k = order[candidate_ids[order] != query_id][:k]
                hits.append(
                    (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
                )
            results.append(
                pa.table(
                    [np.concatenate(column) for column in zip(*hits)],
                    schema=_SEARCH_RESULT_SCHEMA,
                )
            )
    return pa.concat_tables(results)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _search_all_shards(
    index: VectorIndex, queries: DataFrame, k: int, find_candidates: _CandidateFinder
) -> DataFrame:
    """Search each (query block, shard) pair independently, then merge the results into the top ``k`` per query."""
    queries = _filter_valid_vectors(queries)
    num_blocks = max(1, math.ceil(queries.count() / _QUERIES_PER_TASK))
    query_blocks = queries.distinct().withColumn(
        "block", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_blocks))
    )
    query_blocks = query_blocks.withColumn(
        "shard", _explode_range(index.shard_count)
    ).groupBy("length", "shard", "block")
    cogrouped = (
        index.shards.withColumn("block", _explode_range(num_blocks))
        .groupBy("length", "shard", "block")
        .cogroup(query_blocks)
    )
    results = cogrouped.applyInArrow(
        lambda shards, block: _search_shard(shards, block, k, find_candidates),
        "query_id long, vec_id long, score double",
    )
    results = (
        results.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int = 5, ef_search: int = 96
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours for each query, excluding its own id.

    Output columns are ``query_id``, one-based ``rank``, ``vec_id`` and ``score``, the double-precision cosine
    similarity of the original vectors. Ties go to the smaller id. Increasing ``ef_search`` improves recall.
    """
    return _search_all_shards(
        index,
        queries,
        k,
        lambda graph, query_vectors: graph.search(query_vectors, max(ef_search, k + 1)),
    )


def recall_at_k(
    index: VectorIndex, queries: DataFrame, k: int = 5, ef_search: int = 96
) -> float:
    """Return the fraction of the exact (brute-force) ``k`` nearest neighbours that ``search`` finds."""
    exact = _search_all_shards(
        index,
        queries,
        k,
        lambda graph, query_vectors: [np.arange(len(graph.vectors))]
        * len(query_vectors),
    )
    approximate = search(index, queries, k, ef_search).select(
        "query_id", "vec_id", F.lit(1.0).alias("found")
    )
    joined = exact.join(approximate, ["query_id", "vec_id"], "left")
    return joined.select(
        F.coalesce(F.avg(F.coalesce("found", F.lit(0.0))), F.lit(1.0))
    ).first()[0]
