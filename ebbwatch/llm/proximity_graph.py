"""A directed proximity graph over one shard of vectors, with robust pruning and beam search.

Construction follows Vamana (Subramanya et al., "DiskANN", 2019). Searches are batched so that each
step takes only a few vectorized array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ebbwatch.llm.words import concat_ranges

# The number of searches per batch, and the number of nodes each search expands per step.
_BATCH_SIZE = 64
_EXPANSIONS = 8
# Use many entry points, since a single one might lie in a dense cluster with few outgoing edges.
_ENTRY_POINTS = 32
# Lower bound on the norm used to transform a vector, relative to the scale of the largest vector.
_MIN_NORM = 1e-6


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    Attributes:
        degree: The out-degree of each node.
        build_beam: The beam width used to find a node's candidate neighbours.
        alpha: The pruning factor. An edge is pruned if its target is this many times closer to a
            selected neighbour than to the node itself. Values above 1 keep more long-range edges.
        seed: The random seed for the initial graph.
    """

    degree: int = 40
    build_beam: int = 64
    alpha: float = 1.2
    seed: int = 42


class ProximityGraph:
    """A graph index for maximum inner product search.

    Edges connect points that are close after each vector is divided by its squared norm (Zhou et al.,
    "Möbius transformation for fast inner product search on graph", 2019). This moves high-norm vectors,
    which tend to have the largest inner products, to the centre, where they get many incoming edges.

    The first edges of all nodes form a single random cycle, so every node is reachable and a search
    can escape a dense cluster. Unused edge slots hold self-loops.
    """

    def __init__(self, vectors: np.ndarray, edges: np.ndarray) -> None:
        self._vectors = vectors / np.abs(vectors).max()
        self.edges = edges

    @classmethod
    def build(cls, vectors: np.ndarray, settings: GraphSettings) -> ProximityGraph:
        """Initialize a random graph, then refine every node's edges in two passes."""
        n_nodes = len(vectors)
        rng = np.random.default_rng(settings.seed)
        graph = cls(vectors, rng.integers(n_nodes, size=(n_nodes, settings.degree)))
        cycle = rng.permutation(n_nodes)
        graph.edges[cycle, 0] = np.roll(cycle, 1)

        sq_norms = np.square(graph._vectors).sum(axis=1, keepdims=True)
        points = (graph._vectors / np.maximum(sq_norms, _MIN_NORM**2)).astype(
            np.float32
        )
        # Add a dimension so that maximizing the inner product minimizes the Euclidean distance.
        augmented_points = np.column_stack([points, -np.square(points).sum(axis=1) / 2])
        queries = np.pad(points, ((0, 0), (0, 1)), constant_values=1)
        for alpha in (1.0, settings.alpha):
            for nodes in _batch_indices(n_nodes):
                candidates = graph._beam(
                    augmented_points, queries[nodes], settings.build_beam
                )
                graph._prune(points, nodes, candidates, alpha)
            in_neighbours = graph._incoming(settings.build_beam)
            for nodes in _batch_indices(n_nodes):
                graph._prune(points, nodes, in_neighbours[nodes], alpha)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top `beam_width` nodes found per query, or all nodes if there are fewer."""
        points = self._vectors.astype(np.float32)
        scaled_queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        batches = _batch_indices(len(scaled_queries))
        return np.vstack(
            [self._beam(points, scaled_queries[batch], beam_width) for batch in batches]
        )

    def _beam(
        self, points: np.ndarray, queries: np.ndarray, beam_width: int
    ) -> np.ndarray:
        """Run a batched beam search by inner product until every node in each beam is expanded."""
        n_nodes = len(points)
        query_rows = np.arange(len(queries))[:, None]
        beam_width = min(beam_width, n_nodes)
        n_entries = min(max(beam_width, _ENTRY_POINTS), n_nodes)
        entry_nodes = np.arange(n_entries) * n_nodes // n_entries
        nodes, scores = (
            np.tile(entry_nodes, (len(queries), 1)),
            queries @ points[entry_nodes].T,
        )
        is_open = np.ones(nodes.shape, bool)
        # Track which edge in a step visited each node, so that it is added to the beam only once.
        visited_by = np.zeros((len(queries), n_nodes), np.uint16)
        visited_by[:, entry_nodes] = 1
        visited_by = visited_by.ravel()
        while True:
            top_idx = np.argsort(-scores, axis=1)[:, :beam_width]
            nodes, scores, is_open = (
                arr[query_rows, top_idx] for arr in (nodes, scores, is_open)
            )
            if not is_open.any():
                return nodes
            expand_idx = np.argsort(~is_open, axis=1, kind="stable")[:, :_EXPANSIONS]
            is_open[query_rows, expand_idx] = False
            neighbours = self.edges[nodes[query_rows, expand_idx]].reshape(
                len(queries), -1
            )
            query_idx, edge_idx = np.nonzero(
                visited_by[query_rows * n_nodes + neighbours] == 0
            )
            flat_idx = query_idx * n_nodes + neighbours[query_idx, edge_idx]
            visited_by[flat_idx] = edge_idx + 1
            dedup_mask = visited_by[flat_idx] == edge_idx + 1
            query_idx = query_idx[dedup_mask]
            edge_idx = edge_idx[dedup_mask]
            new_scores = np.full(neighbours.shape, -np.inf, np.float32)
            new_points = points.take(neighbours[query_idx, edge_idx], axis=0)
            new_scores[query_idx, edge_idx] = np.einsum(
                "ij,ij->i", queries.take(query_idx, axis=0), new_points
            )
            nodes, scores = np.hstack([nodes, neighbours]), np.hstack(
                [scores, new_scores]
            )
            is_open = np.hstack([is_open, new_scores > -np.inf])

    def _prune(
        self,
        points: np.ndarray,
        nodes: np.ndarray,
        new_candidates: np.ndarray,
        alpha: float,
    ) -> None:
        """Repeatedly select the nearest candidate and prune the candidates it makes redundant.

        Remaining edge slots are filled with the nearest pruned candidates. Otherwise a vector's
        near-duplicates would all link only to it, and it could link back to only a few of them.
        """
        rows = np.arange(len(nodes))
        candidates = np.hstack([new_candidates, self.edges[nodes, 1:]])
        offsets = points[candidates] - points[nodes, None]
        gram = offsets @ offsets.transpose(0, 2, 1)
        sq_dists = gram.diagonal(axis1=1, axis2=2).copy()
        ranks = sq_dists.argsort(axis=1).argsort(axis=1)
        is_used = candidates == nodes[:, None]
        is_redundant = np.zeros(candidates.shape, bool)
        for slot in range(1, self.edges.shape[1]):
            nearest = (ranks + ranks.shape[1] * (is_redundant + 2 * is_used)).argmin(
                axis=1
            )
            selected = np.where(
                is_used[rows, nearest], nodes, candidates[rows, nearest]
            )
            self.edges[nodes, slot] = selected
            sq_dists_to_selected = (
                sq_dists + sq_dists[rows, nearest, None] - 2 * gram[rows, nearest]
            )
            is_redundant |= alpha**2 * sq_dists_to_selected <= sq_dists
            is_used |= candidates == selected[:, None]

    def _incoming(self, limit: int) -> np.ndarray:
        """Return up to `limit` in-neighbours per node, ordered by its rank in their edge lists."""
        n_nodes = len(self.edges)
        dst = self.edges[:, 1:].T.ravel()
        src = np.arange(len(dst)) % n_nodes
        src, dst = src[src != dst], dst[src != dst]
        dst_order = np.argsort(dst, kind="stable")
        ranks = concat_ranges(
            np.zeros(n_nodes, np.int64), np.bincount(dst, minlength=n_nodes)
        )
        selected = dst_order[ranks < limit]
        in_neighbours = np.repeat(np.arange(n_nodes)[:, None], limit, axis=1)
        in_neighbours[dst[selected], ranks[ranks < limit]] = src[selected]
        return in_neighbours


def _batch_indices(count: int) -> list[np.ndarray]:
    return np.split(np.arange(count), range(_BATCH_SIZE, count, _BATCH_SIZE))
