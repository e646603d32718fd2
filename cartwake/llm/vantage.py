"""Vantage-point trees over 64-bit fingerprints (Yianilos), for an exact self-join.

A node splits its points by their Hamming distance from a vantage point. By the triangle
inequality, the distances of two points within `reach` of each other differ by at most `reach`. If
the inner branch overlaps the outer one by that much, every close pair is fully contained in one
branch, so no cross-branch comparisons are needed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 256
_VANTAGE_CANDIDATES = 8
_PROBE_SAMPLE_SIZE = 512
_PAIRS_PER_STEP = 2**20

# A split is only worthwhile if it leaves less than this fraction of the pairs to compare.
_SPLIT_COST_THRESHOLD = 0.95


class Node(NamedTuple):
    """An internal tree node. Each child is another node or a shard id."""

    vantage: np.uint64
    radius: int
    inner: "Node | int"
    outer: "Node | int"


class HammingSubspace(NamedTuple):
    """Hamming space over the bits of `mask`, with `reach` as the close-pair distance threshold."""

    mask: np.uint64
    reach: int

    def grow(
        self, sample: np.ndarray, shard_size: int, shard_ids: Iterator[int]
    ) -> Node | int:
        """Build the top levels of a tree, down to shards of about `shard_size` sample points."""
        split = self._division(sample) if len(sample) > shard_size else None
        if split is None:
            return next(shard_ids)
        sides = self._sides(sample, *split)
        return Node(
            *split, *(self.grow(sample[side], shard_size, shard_ids) for side in sides)
        )

    def route(
        self, tree: Node | int, points: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (shard id, points), replicating points near a boundary to both branches."""
        if isinstance(tree, int):
            yield tree, points
            return
        sides = self._sides(points, tree.vantage, tree.radius)
        for branch, side in zip((tree.inner, tree.outer), sides):
            if side.any():
                yield from self.route(branch, points[side])

    def close_pairs(
        self, points: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs within `max_distance` on all 64 bits.

        Finds at least those that are also close in this subspace. Points that no vantage point can
        split differ by only a few bits, so their number is bounded regardless of corpus size. They
        are compared in batches of bounded size.
        """
        stack = [np.arange(len(points))]
        while stack:
            indices = stack.pop()
            subset = points[indices]
            if len(subset) > _LEAF_SIZE and (split := self._division(subset)):
                stack += [indices[side] for side in self._sides(subset, *split)]
                continue
            step = max(1, _PAIRS_PER_STEP // max(len(subset), 1))
            for start in range(0, len(subset), step):
                distances = np.bitwise_count(
                    subset[start : start + step, None] ^ subset[start:]
                )
                left, right = np.nonzero(distances <= max_distance)
                is_ordered = left < right
                yield indices[start + left[is_ordered]], indices[
                    start + right[is_ordered]
                ]

    def _sides(
        self, points: np.ndarray, vantage: np.uint64, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count((points ^ vantage) & self.mask)
        return distances <= radius + self.reach, distances > radius

    def _division(self, points: np.ndarray) -> tuple[np.uint64, int] | None:
        """Return the sampled (vantage, radius) that minimises comparisons, if worth splitting."""
        sample = np.random.default_rng(len(points)).choice(points, _PROBE_SAMPLE_SIZE)
        candidates = sample[:_VANTAGE_CANDIDATES]
        distances = np.bitwise_count((candidates[:, None] ^ sample) & self.mask)
        counts = [np.bincount(row, minlength=65 + self.reach) for row in distances]
        cdf = np.cumsum(counts, axis=1) / _PROBE_SAMPLE_SIZE
        costs = cdf[:, self.reach :] ** 2 + (1 - cdf[:, :65]) ** 2
        best, radius = np.unravel_index(costs.argmin(), costs.shape)
        return (
            (candidates[best], int(radius))
            if costs[best, radius] < _SPLIT_COST_THRESHOLD
            else None
        )


def build_subspaces(num_trees: int, max_distance: int) -> list[HammingSubspace]:
    """Partition the 64 bits so any pair within `max_distance` is close in at least one subspace.

    Distances between unrelated fingerprints concentrate around their mean, so many points fall near
    split boundaries. At distance 3, a single tree replicates a quarter of the points at each level;
    with two trees that drops to a seventh.
    """
    masks = (
        sum(1 << bit for bit in range(start, 64, num_trees))
        for start in range(num_trees)
    )
    return [
        HammingSubspace(np.uint64(mask), max_distance // num_trees) for mask in masks
    ]


def find_component_roots(
    size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Map each of `size` points to the lowest index in its connected component (union-find)."""
    parent = np.arange(size)

    def find_roots(points: np.ndarray) -> np.ndarray:
        roots = parent[points]
        while np.any((ancestors := parent[roots]) != roots):
            parent[points] = roots = ancestors
        return roots

    for left, right in pairs:
        while len(left):
            left, right = find_roots(left), find_roots(right)
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
    return find_roots(np.arange(size))
