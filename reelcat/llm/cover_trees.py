"""Cover trees over points with whole-number coordinates, in NumPy.

A tree's root covers all its points; the children of a node are points more than half its
radius apart that together cover its points within half its radius.  A node's points lie side
by side, so a running total over all points gives the sum of any subtree at once.

``nearest_runs`` finds each point's nearest centre.  Where the two centres closest to a node lie
further apart than the node is wide, the triangle inequality decides for its whole subtree;
other nodes hand over to their children, and small ones to exact comparisons of their points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF_POINTS = 8
NODE = np.dtype([("first", "<i4"), ("last", "<i4"), ("radius", "<f8"), ("child", "<i4"), ("children", "<i4")])


@dataclass
class CoverForest:
    """One tree for each of several equally large groups of points."""

    points: np.ndarray  # in tree order, the first group first
    places: np.ndarray  # where in its group each point came from
    nodes: np.ndarray  # NODE rows, parents first; a node covers points first .. last - 1 around the first of them
    groups: int

    @classmethod
    def grow(cls, groups: np.ndarray) -> CoverForest:
        """Trees over ``groups``: an array of group x point x coordinate."""
        n_groups, size, width = groups.shape
        points, places = groups.reshape(-1, width).astype(np.int64), np.tile(np.arange(size), n_groups)
        first = np.arange(n_groups) * size
        levels, known = [_nodes(points, first, first + size)], n_groups
        while True:
            level = levels[-1]
            grown = np.flatnonzero((level["last"] - level["first"] > LEAF_POINTS) & (level["radius"] > 0))
            if not len(grown):
                return cls(points, places, np.concatenate(levels), n_groups)
            sizes = level["last"][grown] - level["first"][grown]
            members = _runs(level["first"][grown], sizes)
            parent = np.repeat(np.arange(len(grown)), sizes)
            child = _half_covers(points[members], parent, (level["radius"][grown] / 2) ** 2)
            key = parent * (int(child.max()) + 1) + child
            order = np.argsort(key, kind="stable")
            points[members], places[members], key = points[members[order]], places[members[order]], key[order]
            opens = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            ends = np.append(opens[1:], len(key)) - 1
            owner = parent[opens]  # members keep their parent's order
            level["children"][grown] = np.bincount(owner, minlength=len(grown))
            level["child"][grown] = known + np.searchsorted(owner, np.arange(len(grown)))
            levels.append(_nodes(points, members[opens], members[ends] + 1))
            known += len(opens)

    def nearest_runs(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of points (first, last) with the index of their nearest centre; ties go to the lower index.

        ``centres`` holds each group's own: group x centre x coordinate.
        """
        runs, singles = [], []
        nodes = self.nodes[:self.groups]
        while len(nodes):
            best, least, second = self._closest(nodes["first"], centres)
            sure = (nodes["radius"] == 0) | (np.sqrt(second) - np.sqrt(least) > 2 * nodes["radius"] + 1e-6)
            runs.append((nodes["first"][sure], nodes["last"][sure], best[sure]))
            leaf = ~sure & (nodes["children"] == 0)
            singles.append(_runs(nodes["first"][leaf], (nodes["last"] - nodes["first"])[leaf]))
            inner = nodes[~sure & ~leaf]
            nodes = self.nodes[_runs(inner["child"], inner["children"])]
        alone = np.sort(np.concatenate(singles))
        runs.append((alone, alone + 1, self._closest(alone, centres)[0]))
        first, last, centre = (np.concatenate(r) for r in zip(*runs, strict=True))
        return first, last, centre

    def group_of(self, at: np.ndarray) -> np.ndarray:
        return at // max(len(self.points) // self.groups, 1)

    def _closest(self, at: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the points ``at``, in ascending order by group: the nearest centre, its squared distance and the next one's."""
        best, least, second = np.zeros(len(at), np.int64), np.zeros(len(at)), np.full(len(at), np.inf)
        cuts = np.searchsorted(self.group_of(at), np.arange(self.groups + 1))
        for group, (lo, hi) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
            if lo == hi:
                continue
            mine = self.points[at[lo:hi]]
            away = np.zeros((hi - lo, centres.shape[1]), np.int64)
            for k in range(mine.shape[1]):
                step = mine[:, k, None] - centres[group, :, k]
                away += step * step
            best[lo:hi] = away.argmin(axis=1)
            rows = np.arange(hi - lo)
            least[lo:hi] = away[rows, best[lo:hi]]
            if centres.shape[1] > 1:
                away[rows, best[lo:hi]] = np.iinfo(np.int64).max
                second[lo:hi] = away.min(axis=1)
        return best, least, second


def _runs(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (sizes[0] of them), first[1], ..."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _nodes(points: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(first), NODE)
    nodes["first"], nodes["last"] = first, last
    sizes = last - first
    if sizes.sum():
        step = points[_runs(first, sizes)] - np.repeat(points[first], sizes, axis=0)
        nodes["radius"] = np.sqrt(np.maximum.reduceat((step * step).sum(axis=1), np.cumsum(sizes) - sizes))
    return nodes


def _half_covers(points: np.ndarray, parent: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Deal each parent's points to covers: the first point left over takes all others within its parent's ``reach``."""
    cover = np.zeros(len(points), np.int64)
    left, turn = np.arange(len(points)), 0
    while len(left):
        of = parent[left]
        opens = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
        pivots = np.repeat(left[opens], np.diff(np.append(opens, len(left))))
        step = points[left] - points[pivots]
        near = (step * step).sum(axis=1) <= reach[of]
        cover[left[near]] = turn
        left, turn = left[~near], turn + 1
    return cover
