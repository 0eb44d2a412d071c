"""Per-shard hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, TPAMI 2018).

Nodes are numbered in insertion order, highest level first, so every layer is a prefix of the nodes
and node 0 is the entry point. A node's flat neighbour array has ``2 * links + 1`` slots for the
base layer, followed by ``links`` slots for each upper layer it belongs to. Empty slots hold -1.

Insertions and queries are batched so that NumPy can vectorize them.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

EMPTY_SLOT = -1

# Maximum element counts for a working array, and for one that should fit in the CPU cache.
_CELLS, _CACHED_CELLS = 1 << 21, 1 << 15

# Number of beam nodes that each query expands per search step.
_EXPANSIONS_PER_STEP = 4

# A node counts as part of a dense cluster if its squared distance to its nearest neighbour is below
# this fraction of its squared distance to the query.
_CROWDING_THRESHOLD = 0.1


def sample_levels(num_nodes: int, links: int) -> np.ndarray:
    """Assign top layers to randomly ordered nodes; one in ``links`` reaches the next layer."""
    return (np.log(num_nodes / np.arange(1, num_nodes + 1)) / np.log(links)).astype(int)


def count_neighbour_slots(level: np.ndarray | int, links: int) -> np.ndarray | int:
    """Return the neighbour array length for a node whose top layer is ``level``."""
    return (level + 2) * links + 1


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between the rows of ``left`` and ``right``."""
    distances = (-2 * left) @ right.T
    distances += _squared_norms(left)[:, None]
    distances += _squared_norms(right)
    return distances


def blocks(num_items: int, cells_per_item: int, max_cells: int = _CELLS) -> list[slice]:
    """Split ``num_items`` items into slices whose working arrays stay within ``max_cells``."""
    block_size = max(1, max_cells // max(cells_per_item, 1))
    return [
        slice(start, min(start + block_size, num_items))
        for start in range(0, num_items, block_size)
    ]


def smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` smallest values, smallest first."""
    k = min(k, values.shape[1])
    indices = np.argpartition(values, k - 1, axis=1)[:, :k]
    return _take_per_row(indices, np.argsort(_take_per_row(values, indices), axis=1))


@dataclass(frozen=True)
class Graph:
    points: np.ndarray
    neighbours: np.ndarray
    links: int

    @classmethod
    def build(cls, points: np.ndarray, links: int, candidates: int) -> "Graph":
        """Build a graph from ``points``, which must be distinct and in random order."""
        levels = sample_levels(len(points), links)
        neighbours = np.full(
            (len(points), count_neighbour_slots(levels[0], links)), EMPTY_SLOT, np.int32
        )
        graph = cls(points, neighbours, links)
        scaled = points / np.abs(points).max()
        scaled -= np.median(scaled, axis=0)
        for level in range(levels[0] + 1):
            layer_size = np.count_nonzero(levels >= level)
            max_degree = links if level else 2 * links
            forward_links = _build_forward_links(scaled[:layer_size], links, candidates)
            graph.layer(level)[:layer_size, :max_degree] = _add_reverse_links(
                scaled, forward_links, max_degree, candidates
            )
        # Pruning can leave a node unreachable, so link all nodes in a ring to ensure connectivity.
        graph.layer(0)[:, -1] = np.roll(np.arange(len(points)), -1)
        return graph

    def layer(self, level: int) -> np.ndarray:
        """Return a view of every node's neighbour slots in the given layer."""
        start = count_neighbour_slots(level - 1, self.links) if level else 0
        return self.neighbours[:, start : count_neighbour_slots(level, self.links)]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return each query's ``beam`` approximate nearest nodes, or all nodes if there are fewer.

        A distant cluster of near-duplicates can fill the beam and end the search early. Affected
        queries are retried with dense clusters deprioritized, then resumed from both result sets.
        """
        entry_points = np.zeros((len(queries), 1), np.int32)
        top_level = (self.neighbours.shape[1] - 1) // self.links - 2
        for level in range(top_level, 0, -1):
            entry_points = self._walk(self.layer(level), queries, entry_points, 1)
        base_layer = self.layer(0)
        beam = min(beam, len(self.points))
        nodes = self._walk(base_layer, queries, entry_points, beam)

        squared_radii = _squared_norms(self.points[nodes[:, -1]] - queries)
        needs_retry = (
            np.mean(
                self._spacing[nodes] < _CROWDING_THRESHOLD * squared_radii[:, None],
                axis=1,
            )
            > 0.25
        )
        retry_nodes = self._walk(
            base_layer,
            queries[needs_retry],
            entry_points[needs_retry],
            beam,
            around_crowds=True,
        )
        merged_nodes = np.sort(np.hstack([nodes[needs_retry], retry_nodes]))
        nodes[needs_retry] = self._walk(
            base_layer, queries[needs_retry], merged_nodes, beam
        )
        return nodes

    @cached_property
    def _spacing(self) -> np.ndarray:
        """Squared distance from each node to its first (nearest) neighbour."""
        return _squared_norms(self.points[self.neighbours[:, 0]] - self.points)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
        around_crowds: bool = False,
    ) -> np.ndarray:
        """Run best-first search until each query's ``beam`` nearest visited nodes are expanded."""
        visited = np.zeros((len(queries), len(self.points) + 1), bool)
        visited[:, EMPTY_SLOT] = True
        nodes = np.full((len(queries), beam), EMPTY_SLOT, np.int32)
        distances = np.full(nodes.shape, np.inf)
        unexpanded = np.zeros(nodes.shape, bool)
        active = np.arange(len(queries))
        frontier = entry_points
        while len(active):
            is_new = ~visited[active[:, None], frontier]
            is_new[:, 1:] &= frontier[:, 1:] != frontier[:, :-1]
            query_indices = active[np.nonzero(is_new)[0]]
            new_nodes = frontier[is_new]
            visited[query_indices, new_nodes] = True
            new_distances = np.full(frontier.shape, np.inf)
            new_distances[is_new] = np.nan_to_num(
                _paired_squared_distances(
                    self.points, new_nodes, queries, query_indices
                )
            )
            if around_crowds:
                new_distances[
                    is_new
                    & (self._spacing[frontier] < _CROWDING_THRESHOLD * new_distances)
                ] = np.finfo(float).max

            best = np.argsort(np.hstack([distances[active], new_distances]), axis=1)[
                :, :beam
            ]
            for state, updates in (
                (nodes, frontier),
                (distances, new_distances),
                (unexpanded, is_new),
            ):
                state[active] = _take_per_row(np.hstack([state[active], updates]), best)

            active = active[unexpanded[active].any(axis=1)]
            to_expand = np.argsort(~unexpanded[active], axis=1, kind="stable")[
                :, :_EXPANSIONS_PER_STEP
            ]
            unexpanded[active[:, None], to_expand] = False
            neighbours = layer[nodes[active[:, None], to_expand]]
            frontier = np.sort(
                neighbours.reshape(len(active), neighbours.shape[1] * layer.shape[1]),
                axis=1,
            )
        return nodes


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)


def _paired_squared_distances(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return row-wise squared distances between ``left[left_rows]`` and ``right[right_rows]``."""
    distances = np.empty(len(left_rows))
    for block in blocks(len(left_rows), left.shape[1], _CACHED_CELLS):
        offsets = left.take(left_rows[block], axis=0)
        offsets -= right.take(right_rows[block], axis=0)
        distances[block] = _squared_norms(offsets)
    return distances


def _take_per_row(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.take_along_axis(values, indices, axis=1)


def _build_forward_links(points: np.ndarray, links: int, candidates: int) -> np.ndarray:
    """Select each node's links from the ``candidates`` nearest nodes inserted before it.

    A shard is small enough that exact search by matrix product is faster than graph search.
    """
    forward_links = np.empty((len(points), links), np.int32)
    # One product gives squared distances minus the new node's squared norm, preserving the ranking.
    targets = np.column_stack([-2 * points, _squared_norms(points)])
    for block in blocks(len(points), max(len(points), candidates**2)):
        new_nodes = np.arange(block.start, block.stop)[:, None]
        distances = (
            np.hstack([points[block], np.ones(new_nodes.shape)])
            @ targets[: block.stop].T
        )
        distances[:, block][new_nodes.T >= new_nodes] = np.inf
        nearest = smallest_k_indices(distances, candidates)
        nearest[nearest >= new_nodes] = EMPTY_SLOT
        forward_links[block] = _select_diverse_neighbours(
            points, points[block], nearest, links
        )
    return forward_links


def _add_reverse_links(
    points: np.ndarray, forward_links: np.ndarray, max_degree: int, candidates: int
) -> np.ndarray:
    """Make every link bidirectional, then reselect neighbours for nodes above ``max_degree``."""
    later = np.nonzero(forward_links != EMPTY_SLOT)[0]
    earlier = forward_links[forward_links != EMPTY_SLOT]
    distances = _paired_squared_distances(points, later, points, earlier)
    sources = np.concatenate([later, earlier])
    targets = np.concatenate([earlier, later])
    order = np.lexsort([np.tile(distances, 2), sources])
    sources, targets = sources[order], targets[order]
    slots = np.arange(len(sources)) - np.searchsorted(sources, sources)

    adjacency = np.full(
        (len(forward_links), max(candidates, max_degree + 1)), EMPTY_SLOT, np.int32
    )
    in_bounds = slots < adjacency.shape[1]
    adjacency[sources[in_bounds], slots[in_bounds]] = targets[in_bounds]
    to_prune = np.flatnonzero(adjacency[:, max_degree] != EMPTY_SLOT)
    for block in blocks(
        len(to_prune), adjacency.shape[1] * max(adjacency.shape[1], points.shape[1])
    ):
        nodes = to_prune[block]
        adjacency[nodes, :max_degree] = _select_diverse_neighbours(
            points, points[nodes], adjacency[nodes], max_degree
        )
    return adjacency[:, :max_degree]


def _occlusion_mask(
    points: np.ndarray, centres: np.ndarray, nearest: np.ndarray
) -> np.ndarray:
    """Flag each centre's candidate pairs (a, b) where b is closer to a than to the centre.

    With the centre as the origin, this holds if and only if ``2 * dot(a, b) > dot(a, a)``.
    """
    num_candidates = nearest.shape[1]
    occluded = np.empty((len(nearest), num_candidates, num_candidates), bool)
    for block in blocks(
        len(nearest),
        num_candidates * max(num_candidates, points.shape[1]),
        _CACHED_CELLS,
    ):
        offsets = points.take(nearest[block], axis=0)
        offsets -= centres[block, None, :]
        products = offsets @ offsets.swapaxes(1, 2)
        occluded[block] = products > products.diagonal(axis1=1, axis2=2)[:, :, None] / 2
    return occluded


def _select_diverse_neighbours(
    points: np.ndarray, centres: np.ndarray, nearest: np.ndarray, max_degree: int
) -> np.ndarray:
    """Select candidates nearest first, using occluded ones only to fill the remaining slots.

    A candidate is occluded if it is closer to a selected neighbour than to the centre. Without this
    fallback, the near-duplicates of a vector would each be linked to that vector alone.
    """
    occluded = _occlusion_mask(points, centres, nearest)
    rows = np.arange(len(nearest))
    remaining = nearest != EMPTY_SLOT
    selected = np.empty((len(nearest), max_degree), np.int32)
    unoccluded = remaining.copy()
    for slot in range(max_degree):
        best = np.where(
            unoccluded.any(axis=1), unoccluded.argmax(axis=1), remaining.argmax(axis=1)
        )
        selected[:, slot] = np.where(
            remaining[rows, best], nearest[rows, best], EMPTY_SLOT
        )
        remaining[rows, best] = False
        unoccluded &= remaining & ~occluded[rows, best]
    return selected
