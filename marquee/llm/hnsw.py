"""A hierarchical navigable small-world graph held in flat neighbour arrays.

Nodes are numbered in random order. Layer l holds the first n / step**l nodes,
which gives layers the same sizes as drawing each node's level at random; row i
of a layer's array lists the neighbours of node i in it, padded with -1. Many
queries, or many new nodes, walk through a layer at the same time.
"""

from __future__ import annotations

import numpy as np


def _distances(data: np.ndarray, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distance from points[i] to the nodes ids[i, :]; -1 is infinitely far."""
    out = ((data[ids] - points[:, None, :]) ** 2).sum(axis=2)
    out[ids < 0] = np.inf
    return out


def _nearest(distance: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n smallest entries of each row, in order."""
    order = np.argsort(distance, axis=1, kind="stable")[:, :n]
    return np.take_along_axis(distance, order, 1), np.take_along_axis(ids, order, 1)


class Graph:
    def __init__(self, data: np.ndarray, links: int = 16, beam: int = 40, step: int = 16):
        """Index the rows of `data`, whose order must not depend on their values."""
        self.data, self.links, self.beam = data, links, beam
        sizes = [len(data)]
        while sizes[-1] > 2 * links:
            sizes.append(-(-sizes[-1] // step))
        self.layers: list[np.ndarray] = []  # the top one first
        for size in reversed(sizes):
            self._add_layer(size)

    def _add_layer(self, size: int) -> None:
        layer = np.full((size, self.links), -1, dtype=np.int64)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + min(512, max(self.links, done // 4))))
            points = self.data[new]
            near = np.full((len(new), 0), -1, dtype=np.int64)
            if done:
                start = self._descend(points) if self.layers else np.zeros((len(new), 1), dtype=np.int64)
                near = self._walk(layer, points, np.where(start < done, start, 0), self.beam)[1]
            peers = np.broadcast_to(new, (len(new), len(new))).copy()
            np.fill_diagonal(peers, -1)
            between = _distances(self.data, points, peers) if len(new) <= self.links else self._peer_distances(points)
            near = np.concatenate([near, _nearest(between, peers, self.links)[1]], axis=1)
            layer[new] = self._choose(points, near)
            self._link_back(layer, new)
            done = int(new[-1]) + 1
        self.layers.append(layer)

    @staticmethod
    def _peer_distances(points: np.ndarray) -> np.ndarray:
        square = (points**2).sum(axis=1)
        out = square[:, None] + square[None, :] - 2 * points @ points.T
        np.fill_diagonal(out, np.inf)
        return out

    def _choose(self, points: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Neighbours for points out of candidates: those nearer to the point
        than to any neighbour chosen before, then the nearest of the rest."""
        distance, near = _nearest(_distances(self.data, points, near), near, 2 * self.links)
        vectors = self.data[near]
        chosen = np.zeros(near.shape, dtype=bool)
        closest = np.full(near.shape, np.inf)  # to a chosen neighbour
        for j in range(near.shape[1]):
            chosen[:, j] = (distance[:, j] < closest[:, j]) & (near[:, j] >= 0)
            rows = np.flatnonzero(chosen[:, j])
            if len(rows) and j + 1 < near.shape[1]:
                to_new = ((vectors[rows, j + 1 :] - vectors[rows, j, None]) ** 2).sum(axis=2)
                closest[rows, j + 1 :] = np.minimum(closest[rows, j + 1 :], to_new)
        rank = np.where(near < 0, 3.0, np.where(chosen, 0.0, 1.0))
        out = _nearest(rank, near, self.links)[1]
        return np.pad(out, ((0, 0), (0, self.links - out.shape[1])), constant_values=-1)

    def _link_back(self, layer: np.ndarray, new: np.ndarray) -> None:
        """Let the neighbours of new nodes link to them as well."""
        source, target = np.repeat(new, self.links), layer[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        far = ((self.data[source] - self.data[target]) ** 2).sum(axis=1)
        order = np.lexsort((far, target))
        source, target = source[order], target[order]
        node, first, count = np.unique(target, return_index=True, return_counts=True)
        at = np.arange(len(target)) - np.repeat(first, count)
        keep = at < 2 * self.links
        incoming = np.full((len(node), int(min(count.max(initial=0), 2 * self.links))), -1, dtype=np.int64)
        incoming[np.repeat(np.arange(len(node)), count)[keep], at[keep]] = source[keep]
        both = np.concatenate([layer[node], incoming], axis=1)
        both.sort(axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
        for i in range(0, len(node), 512):
            some = slice(i, i + 512)
            layer[node[some]] = self._choose(self.data[node[some]], both[some])

    def _walk(self, layer: np.ndarray, points: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of all points at once: distances and ids of the
        `beam` nearest nodes met, nearest first."""
        n, rows = len(points), np.arange(len(points))[:, None]
        seen = np.zeros((n, len(layer) + 1), dtype=bool)  # the last column stands for -1
        seen[:, -1] = True
        start = np.sort(start, axis=1)
        start[:, 1:][start[:, 1:] == start[:, :-1]] = -1
        seen[rows, start] = True
        distance, ids = _nearest(_distances(self.data, points, start), start, beam)
        expanded = ids < 0
        active = np.arange(n)
        while len(active):
            # The four nearest nodes that were not expanded yet.
            order = np.argsort(np.where(expanded[active], np.inf, distance[active]), axis=1, kind="stable")[:, :4]
            node = np.where(np.take_along_axis(expanded[active], order, 1), -1, np.take_along_axis(ids[active], order, 1))
            expanded[active[:, None], order] = True
            around = np.where(node[:, :, None] >= 0, layer[node], -1).reshape(len(active), -1)
            around.sort(axis=1)
            around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
            around[seen[active[:, None], around]] = -1
            seen[active[:, None], around] = True
            new = _distances(self.data, points[active], around)
            width = max(ids.shape[1], min(beam, ids.shape[1] + around.shape[1]))
            if width > ids.shape[1]:
                pad = ((0, 0), (0, width - ids.shape[1]))
                distance, ids = np.pad(distance, pad, constant_values=np.inf), np.pad(ids, pad, constant_values=-1)
                expanded = np.pad(expanded, pad, constant_values=True)
            all_distance = np.concatenate([distance[active], new], axis=1)
            order = np.argsort(all_distance, axis=1, kind="stable")[:, :width]
            distance[active] = np.take_along_axis(all_distance, order, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], around], axis=1), order, 1)
            expanded[active] = np.take_along_axis(np.concatenate([expanded[active], around < 0], axis=1), order, 1)
            active = active[~expanded[active].all(axis=1)]
        return distance, ids

    def _descend(self, points: np.ndarray) -> np.ndarray:
        """Starting nodes for the layer below those built so far."""
        start = np.zeros((len(points), 1), dtype=np.int64)
        for layer in self.layers:
            start = self._walk(layer, points, start, 8)[1]
        return start

    def search(self, points: np.ndarray, n: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the n nearest nodes found for each point (-1: none)."""
        start = np.zeros((len(points), 1), dtype=np.int64)
        for layer in self.layers[:-1]:
            start = self._walk(layer, points, start, 8)[1]
        distance, ids = self._walk(self.layers[-1], points, start, max(beam, n))
        return np.sqrt(distance[:, :n]), ids[:, :n]
