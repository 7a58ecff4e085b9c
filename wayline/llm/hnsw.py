"""A hierarchical navigable small-world graph (Malkov and Yashunin, 2018) over the unit vectors of one shard.

Inserts and searches are batched, so that each step is a few vectorized numpy operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from wayline.llm.arrays import lengths_to_offsets, ranges, run_starts

LINKS = 16
MAX_LINKS = 2 * LINKS

_BUILD_BEAM_WIDTH = 48
_SEARCH_BATCH_SIZE = 256
_RADIUS_EXPANSION_FACTOR = 1.5
_NO_NODE = -1


class HnswGraph:
    """An HNSW index that stores the unit vectors and each layer's adjacency lists, bottom layer first.

    The order of the vectors must be independent of their directions, because it replaces random level
    assignment: each layer holds the first sixteenth of the one below it, and node 0 is the entry point.
    """

    def __init__(self, unit_vectors: np.ndarray, layers: Sequence[np.ndarray]):
        self.units = unit_vectors.astype(np.float32)
        self.layers = [links.reshape(-1, MAX_LINKS) for links in layers]

    @classmethod
    def build(cls, unit_vectors: np.ndarray) -> HnswGraph:
        layer_sizes = [len(unit_vectors)]
        while layer_sizes[-1] >= 2 * LINKS:
            layer_sizes.append(layer_sizes[-1] // LINKS)
        graph = cls(
            unit_vectors,
            [np.full((size, MAX_LINKS), _NO_NODE, np.int32) for size in layer_sizes],
        )
        n_inserted = 1
        while n_inserted < len(unit_vectors):
            new_nodes = np.arange(
                n_inserted,
                min(
                    len(unit_vectors), n_inserted + min(n_inserted, _SEARCH_BATCH_SIZE)
                ),
            )
            graph._insert(new_nodes)
            n_inserted += len(new_nodes)
        return graph

    def within(
        self, queries: np.ndarray, min_cosine: float, beam: int
    ) -> list[np.ndarray]:
        """Return, for each unit query vector, the nodes found with cosine similarity of at least `min_cosine`.

        A beam search finds seed nodes near the query, then a breadth-first search
        expands through nearby nodes, so `beam` does not limit the number of results.
        Falls back to a brute-force search when `beam` is at least the node count.
        """
        queries = queries.astype(np.float32)
        if beam >= len(self.units):
            return [
                np.flatnonzero(similarities >= min_cosine)
                for similarities in queries @ self.units.T
            ]
        nodes = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            nodes, similarities = self._search(
                self.layers[level], queries, nodes, 1 if level else beam
            )
        is_seed = similarities >= _relax_cosine_threshold(min_cosine)
        return [
            self._flood(query, nodes[row, is_seed[row]], min_cosine)
            for row, query in enumerate(queries)
        ]

    def _insert(self, new_nodes: np.ndarray) -> None:
        queries = self.units[new_nodes]
        nodes = np.zeros((len(new_nodes), 1), np.int32)
        for links in reversed(self.layers):
            layer_nodes = new_nodes[new_nodes < len(links)]
            nodes, _ = self._search(
                links, queries, nodes, _BUILD_BEAM_WIDTH if len(layer_nodes) else 1
            )
            if len(layer_nodes):
                # Nodes in this batch are not reachable through the graph yet, so compare them pairwise.
                batch_similarities = (
                    queries[: len(layer_nodes)] @ queries[: len(layer_nodes)].T
                )
                batch_neighbours = layer_nodes[
                    np.argsort(-batch_similarities, axis=1, kind="stable")[
                        :, : LINKS + 1
                    ]
                ]
                selected = self._choose(
                    layer_nodes,
                    np.hstack([nodes[: len(layer_nodes)], batch_neighbours]),
                    LINKS,
                )
                links[layer_nodes, : selected.shape[1]] = selected
                self._link_back(
                    links, np.repeat(layer_nodes, selected.shape[1]), selected.ravel()
                )

    def _search(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search one layer and return each query's top `beam` nodes and similarities, most similar first."""
        rows = np.arange(len(queries))[:, None]
        nodes = np.full((len(queries), beam), _NO_NODE, np.int32)
        nodes[:, : entry_points.shape[1]] = entry_points
        similarities = self._similarities(queries, nodes)
        is_open = nodes != _NO_NODE
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[rows, nodes] = visited[:, _NO_NODE] = True
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            best = is_open[active].argmax(axis=1)
            is_open[active, best] = False
            neighbours = links[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = _NO_NODE
            visited[active[:, None], neighbours] = True
            merged_similarities = np.hstack(
                [similarities[active], self._similarities(queries[active], neighbours)]
            )
            top_indices = (
                rows[: len(active)],
                np.argsort(-merged_similarities, axis=1, kind="stable")[:, :beam],
            )
            similarities[active] = merged_similarities[top_indices]
            is_open[active] = np.hstack([is_open[active], neighbours != _NO_NODE])[
                top_indices
            ]
            nodes[active] = np.hstack([nodes[active], neighbours])[top_indices]
        return nodes, similarities

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes == _NO_NODE,
            -np.inf,
            (self.units[nodes] @ queries[:, :, None])[:, :, 0],
        )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, max_links: int
    ) -> np.ndarray:
        """Select diverse neighbours, nearest first, pruning candidates closer to a selected one than to the node."""
        rows = np.arange(len(nodes))[:, None]
        candidates = np.where(candidates == nodes[:, None], _NO_NODE, candidates)
        similarities = self._similarities(self.units[nodes], candidates)
        nearest_first = (
            rows,
            np.argsort(-similarities, axis=1, kind="stable")[
                :, : (candidates != _NO_NODE).sum(1).max()
            ],
        )
        candidates = candidates[nearest_first]
        similarities = similarities[nearest_first]
        vectors = self.units[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > similarities[:, None, :]
        is_selected = candidates != _NO_NODE
        for column in range(candidates.shape[1]):
            is_selected[:, column + 1 :] &= ~(
                is_selected[:, column, None] & dominates[:, column, column + 1 :]
            )
        return np.where(is_selected, candidates, _NO_NODE)[
            rows, np.argsort(~is_selected, axis=1, kind="stable")[:, :max_links]
        ]

    def _link_back(
        self, links: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse links. For nodes that would exceed `MAX_LINKS`, reselect from the existing and new links."""
        missing = np.flatnonzero(
            (targets != _NO_NODE) & (links[targets] != sources[:, None]).all(axis=1)
        )
        missing = missing[np.argsort(targets[missing], kind="stable")]
        sources = sources[missing]
        targets = targets[missing]
        starts = run_starts(targets)
        nodes = targets[starts]
        n_new_links = np.diff(starts, append=len(targets))
        degrees = (links[nodes] != _NO_NODE).sum(axis=1)
        merged_links = np.hstack(
            [
                links[nodes],
                np.full((len(nodes), n_new_links.max(initial=0)), _NO_NODE, np.int32),
            ]
        )
        merged_links[
            np.repeat(np.arange(len(nodes)), n_new_links), ranges(degrees, n_new_links)
        ] = sources
        links[nodes] = merged_links[:, :MAX_LINKS]
        overflow_rows = np.flatnonzero(degrees + n_new_links > MAX_LINKS)
        for start in range(0, len(overflow_rows), _SEARCH_BATCH_SIZE):
            batch = overflow_rows[start : start + _SEARCH_BATCH_SIZE]
            links[nodes[batch]] = self._choose(
                nodes[batch], merged_links[batch], MAX_LINKS
            )

    @cached_property
    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """The bottom layer's undirected adjacency in CSR form: neighbours and per-node offsets."""
        sources, slots = np.nonzero(self.layers[0] != _NO_NODE)
        targets = self.layers[0][sources, slots].astype(np.int64)
        n_nodes = len(self.units)
        edge_keys = np.unique(
            np.concatenate([sources * n_nodes + targets, targets * n_nodes + sources])
        )
        return edge_keys % n_nodes, lengths_to_offsets(
            np.bincount(edge_keys // n_nodes, minlength=n_nodes)
        )

    def _flood(
        self, query: np.ndarray, seeds: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        if not len(seeds):
            return seeds
        neighbours, offsets = self._both_ways
        candidates = seeds
        matches = []
        visited = np.zeros(len(self.units), np.int32)
        visited[candidates] = 1
        while len(candidates):
            similarities = self.units[candidates] @ query
            matches.append(candidates[similarities >= min_cosine])
            frontier = candidates[similarities >= _relax_cosine_threshold(min_cosine)]
            degrees = offsets[frontier + 1] - offsets[frontier]
            # In a very dense cluster the frontier has more links than the graph has nodes, so scan all nodes instead.
            is_dense = degrees.sum() > len(visited)
            candidates = (
                np.arange(len(visited))
                if is_dense
                else neighbours[ranges(offsets[frontier], degrees)]
            )
            candidates = candidates[visited[candidates] == 0]
            # Deduplicate candidates: for each node, keep only the occurrence whose position was written last.
            visited[candidates] = positions = np.arange(1, len(candidates) + 1)
            candidates = candidates[visited[candidates] == positions]
        return np.concatenate(matches)


def _relax_cosine_threshold(min_cosine: float) -> float:
    """Widen the search radius, as matches in a dense cluster may be connected only through nodes just outside it."""
    return 1 - _RADIUS_EXPANSION_FACTOR * (1 - min_cosine)
