"""Task-local cover tree over unit vectors, with dual-tree traversal for similarity search.

A node consists of a centre and the points it covers. Its children form an epsilon-net of those points at
no more than half the node's scale: the first child shares its centre, any two centres are further apart
than the scale, and every point is within the scale of its centre. The metric is chord distance, which
ranks pairs consistently with cosine similarity.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np

from fadeout.llm.batches import ranges

MAX_LEAF_POINTS = 16
NET_CANDIDATES = 128
TILE_NODES = 512
# A chord distance derived from a cosine may be off by the square root of the rounding error.
CHORD_ERROR = 1e-5


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """Cover tree in breadth-first layout. Leaves are single points; ``radius`` is the actual covering radius."""

    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> "CoverTree":
        """Build a tree from one or more unit vectors, using the first as the root's centre."""
        queue, nodes = [(np.arange(len(points)), 2.0)], []
        for members, scale in queue:
            radius, children = 0.0, []
            if len(members) > 1:
                radius, scale = (
                    chord_distance((points[members] @ points[members[0]]).min()),
                    scale / 2,
                )
                while scale >= max(radius, CHORD_ERROR):
                    scale /= 2
                is_last_level = len(members) <= MAX_LEAF_POINTS or scale < CHORD_ERROR
                children = (
                    members[:, None]
                    if is_last_level
                    else list(_greedy_cover(points, members, scale))
                )
            nodes.append((members[0], radius, len(queue), len(children)))
            queue.extend((child, scale) for child in children)
        return cls(points, *map(np.array, zip(*nodes)))

    def to_bytes(self) -> bytes:
        """Serialise the nodes for a binary column. Points are omitted, as their source data is usually smaller."""
        np.savez(
            stream := io.BytesIO(),
            **{name: array for name, array in vars(self).items() if name != "points"},
        )
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes, points: np.ndarray) -> "CoverTree":
        """Deserialise the output of :meth:`to_bytes`, given the points the tree was built from."""
        return cls(points, **np.load(io.BytesIO(data)))

    def points_in_order(self) -> np.ndarray:
        """Return the points in depth-first order, so that each subtree's points are contiguous."""
        nodes = np.zeros(1, int)
        while (counts := self.n_children[nodes]).any():
            nodes = ranges(
                np.where(counts > 0, self.first_child[nodes], nodes),
                np.maximum(counts, 1),
            )
        return self.points[self.centre[nodes]]

    def tiles_below(self, nodes: np.ndarray) -> list[np.ndarray]:
        """Split the children of ``nodes`` into bounded tiles, separating leaves from internal nodes.

        If ``nodes`` are already leaves, they are returned as a single tile.
        """
        if not self.n_children[nodes[0]]:
            return [nodes]
        children = ranges(self.first_child[nodes], self.n_children[nodes])
        is_leaf = self.n_children[children] == 0
        groups = children[is_leaf], children[~is_leaf]
        return [
            group[start : start + TILE_NODES]
            for group in groups
            for start in range(0, len(group), TILE_NODES)
        ]


def dual_traversal(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (left index, right index, cosine), emitting each pair at or above the threshold once.

    Both trees are traversed together, one pair of tiles at a time. Two nodes cannot match if the distance
    between their centres exceeds the sum of their radii and the threshold's chord distance. If a node cannot
    match any node in the other tile, its whole subtree is pruned.
    """
    max_distance = chord_distance(threshold) + CHORD_ERROR
    stack = [(np.zeros(1, int), np.zeros(1, int))]
    while stack:
        left_tile, right_tile = stack.pop()
        cosines = (
            left.points[left.centre[left_tile]]
            @ right.points[right.centre[right_tile]].T
        )
        if left.n_children[left_tile[0]] or right.n_children[right_tile[0]]:
            in_range = (
                chord_distance(cosines)
                <= (left.radius[left_tile] + max_distance)[:, None]
                + right.radius[right_tile]
            )
            if in_range.any():
                left_tile = left_tile[in_range.any(axis=1)]
                right_tile = right_tile[in_range.any(axis=0)]
                stack.extend(
                    product(left.tiles_below(left_tile), right.tiles_below(right_tile))
                )
        elif cosines.max() >= threshold:
            rows, columns = np.nonzero(cosines >= threshold)
            yield left.centre[left_tile[rows]], right.centre[
                right_tile[columns]
            ], cosines[rows, columns]


def _greedy_cover(
    points: np.ndarray, members: np.ndarray, scale: float
) -> Iterator[np.ndarray]:
    """Greedily cover ``members`` with balls of radius ``scale``. Each group starts with its centre."""
    while len(members):
        remaining_points = points[members]
        unassigned = np.ones(len(members), bool)
        for candidate, in_ball in enumerate(
            remaining_points[:NET_CANDIDATES] @ remaining_points.T >= 1 - scale**2 / 2
        ):
            if unassigned[candidate]:
                yield members[in_ball & unassigned]
                unassigned &= ~in_ball
        members = members[unassigned]
