"""A hierarchical navigable small-world (HNSW) graph over unit vectors (Malkov and Yashunin, 2018).

Node ids are assigned from the top layer down, so each layer contains a prefix of the nodes and node 0 is the entry
point. A layer is a single array of neighbour ids padded with -1. Searches are vectorized across batches of queries.
"""

from dataclasses import dataclass

import numpy as np

from tillworks.llm.arrays import (
    lengths_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)

_SEARCH_BATCH_SIZE = 256


def _select_top_k(
    nodes: np.ndarray, similarities: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-similarities, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(
        similarities, order, axis=1
    )


@dataclass(frozen=True)
class Graph:
    """An HNSW index of ``vectors``. ``layers`` holds the adjacency lists, bottom up. Layer 0 has twice the degree."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, ef_construction: int, seed: int = 0
    ) -> "Graph":
        """Build the graph by inserting ``vectors`` in batches. The vectors must be in random order."""
        levels = (
            np.random.default_rng(seed).exponential(size=len(vectors)) / np.log(degree)
        ).astype(int)
        layer_sizes = np.bincount(levels)[::-1].cumsum()[::-1]
        layers = [
            np.full((size, degree if level else 2 * degree), -1, np.int32)
            for level, size in enumerate(layer_sizes)
        ]
        graph = cls(vectors.astype(np.float32), layers)
        n_inserted = 1
        while n_inserted < len(vectors):
            batch = np.arange(
                n_inserted,
                min(len(vectors), n_inserted + min(n_inserted, _SEARCH_BATCH_SIZE)),
            )
            graph._insert(batch, ef_construction)
            n_inserted += len(batch)
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, layer_sizes: list[int], links: np.ndarray
    ) -> "Graph":
        """Rebuild a graph from the concatenated layers in ``links`` and the number of nodes in each layer."""
        degree = len(links) // (sum(layer_sizes) + layer_sizes[0])
        layers = np.split(
            links, (np.cumsum(layer_sizes)[:-1] + layer_sizes[0]) * degree
        )
        return cls(
            vectors.astype(np.float32),
            [layer.reshape(size, -1) for layer, size in zip(layers, layer_sizes)],
        )

    def search(self, queries: np.ndarray, ef: int) -> np.ndarray:
        """Return up to ``ef`` approximate nearest neighbours per query, nearest first, padded with -1."""
        results = []
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = queries[start : start + _SEARCH_BATCH_SIZE].astype(np.float32)
            nodes = np.zeros((len(batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                nodes = self._explore(layer, batch, nodes, layer.shape[1])[0]
            results.append(self._explore(self.layers[0], batch, nodes, ef)[0])
        return np.concatenate(results)

    def _nearness(
        self, queries: np.ndarray, nodes: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        dot_products = self.vectors.take(nodes * mask, axis=0) @ queries[:, :, None]
        return np.where(mask, dot_products[:, :, 0], -np.inf)

    def _explore(
        self, layer: np.ndarray, queries: np.ndarray, entry_points: np.ndarray, ef: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search one layer best-first and return the ``ef`` nearest nodes found, sorted, with their similarities."""
        query_indices = np.arange(len(queries))
        nodes = np.full((len(queries), ef), -1, np.int32)
        nodes[:, : entry_points.shape[1]] = entry_points[:, :ef]
        similarities = self._nearness(queries, nodes, nodes >= 0)
        unexpanded = nodes >= 0
        # The extra column is a sentinel that the -1 padding indexes into.
        unvisited = np.ones((len(queries), len(layer) + 1), bool)
        unvisited[query_indices[:, None], nodes] = unvisited[:, -1] = False

        active = query_indices
        while len(active := active[unexpanded[active].any(axis=1)]):
            nearest = np.where(
                unexpanded[active], similarities[active], -np.inf
            ).argmax(axis=1)
            unexpanded[active, nearest] = False
            neighbours = layer[nodes[active, nearest]]
            is_new = unvisited[active[:, None], neighbours]
            unvisited[active[:, None], neighbours] = False
            beam, new_similarities = (similarities, nodes, unexpanded), self._nearness(
                queries[active], neighbours, is_new
            )
            pools = [
                np.hstack([current[active], new])
                for current, new in zip(beam, (new_similarities, neighbours, is_new))
            ]
            top_indices = np.argpartition(-pools[0], ef - 1, axis=1)[:, :ef]
            top_indices += query_indices[: len(active), None] * pools[0].shape[1]
            for current, pool in zip(beam, pools):
                current[active] = pool.take(top_indices)
        return _select_top_k(nodes, similarities, ef)

    def _choose(
        self, candidates: np.ndarray, similarities: np.ndarray, k: int
    ) -> np.ndarray:
        """Select ``k`` neighbours per node, preferring those closer to it than to any neighbour already selected.

        This heuristic keeps link directions diverse, so dense clusters stay connected to the rest of the graph.
        """
        candidates, similarities = _select_top_k(candidates, similarities, 2 * k)
        vectors = self.vectors.take(candidates, axis=0)
        dominates = (
            vectors @ vectors.transpose(0, 2, 1).copy() > similarities[:, None, :]
        )
        preferred = candidates >= 0
        for rank in range(candidates.shape[1] - 1):
            preferred[:, rank + 1 :] &= ~(
                preferred[:, rank, None] & dominates[:, rank, rank + 1 :]
            )
        selected = np.take_along_axis(
            candidates, np.argsort(~preferred, axis=1, kind="stable")[:, :k], axis=1
        )
        return np.pad(
            selected, [(0, 0), (0, k - selected.shape[1])], constant_values=-1
        )

    def _insert(self, batch: np.ndarray, ef_construction: int) -> None:
        queries = self.vectors[batch]
        entry_points = np.zeros((len(batch), 1), np.int32)
        for level, layer in reversed(list(enumerate(self.layers))):
            new_nodes = batch[batch < len(layer)]
            entry_points, similarities = self._explore(
                layer,
                queries,
                entry_points,
                layer.shape[1] if level else ef_construction,
            )
            if len(new_nodes):
                # Nodes in this batch are not reachable in the graph yet, so compare each directly with the earlier ones.
                new_vectors = queries[: len(new_nodes)]
                is_earlier = np.tri(len(new_nodes), k=-1, dtype=bool)
                candidates = np.hstack(
                    [
                        entry_points[: len(new_nodes)],
                        np.where(is_earlier, new_nodes, -1),
                    ]
                )
                similarities = np.hstack(
                    [
                        similarities[: len(new_nodes)],
                        np.where(is_earlier, new_vectors @ new_vectors.T, -np.inf),
                    ]
                )
                neighbours = self._choose(
                    candidates, similarities, self.layers[0].shape[1] // 2
                )
                layer[new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(layer, new_nodes, neighbours)

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse links from ``neighbours`` to ``new_nodes``, pruning any adjacency list that overflows."""
        sources = new_nodes[np.nonzero(neighbours >= 0)[0]]
        targets = neighbours[neighbours >= 0]
        order = np.argsort(targets, kind="stable")
        offsets = find_run_offsets(targets[order])
        targets = targets[order][offsets[:-1]]
        counts = np.diff(offsets)
        degrees = (layer[targets] >= 0).sum(axis=1)
        max_degree = layer.shape[1]
        adjacency = np.pad(
            layer[targets], [(0, 0), (0, counts.max())], constant_values=-1
        )
        adjacency[lengths_to_parent_indices(counts), concat_ranges(degrees, counts)] = (
            sources[order]
        )
        layer[targets] = adjacency[:, :max_degree]
        for length in np.unique((degrees + counts)[degrees + counts > max_degree]):
            overflow_rows = np.flatnonzero(degrees + counts == length)
            candidates = adjacency[overflow_rows, :length]
            similarities = self._nearness(
                self.vectors[targets[overflow_rows]], candidates, candidates >= 0
            )
            layer[targets[overflow_rows]] = self._choose(
                candidates, similarities, max_degree
            )
