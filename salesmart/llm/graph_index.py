"""A hierarchical navigable small-world graph over the vectors of one shard, for blocks of queries.

Every vector is a node of the bottom layer and, with falling probability, of
the layers above. A search walks down from a sparse upper layer and keeps a
beam of the nearest nodes found; it ends when the best unvisited one is
farther than the whole beam. All queries of a block take their steps together,
as array operations. Vectors have unit length; nearness is their product.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
BATCH = 256
#: Most nodes of the layer in which a search begins.
ENTRIES = 1024


def _spread(vectors: np.ndarray, of: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
    """Of the candidates ``near`` (nearest first, -1: none), those that no chosen one is nearer to; then the nearest rest."""
    points = vectors[near]
    between = np.einsum("bid,bjd->bij", points, points)
    own = np.einsum("bid,bd->bi", points, vectors[of])
    chosen = np.zeros(near.shape, bool)
    for i in range(near.shape[1]):
        closest = np.where(chosen, between[:, i], -2).max(1)
        chosen[:, i] = (near[:, i] >= 0) & (own[:, i] > closest) & (chosen.sum(1) < count)
    order = np.argsort(np.where(chosen, 0, 1) + np.where(near < 0, 2, 0), axis=1, kind="stable")
    return np.take_along_axis(near, order, 1)[:, :count]


class GraphIndex:
    """Layers of links; ``links[l][node]`` holds node numbers, -1 where there are fewer."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray], levels: np.ndarray):
        self.vectors, self.links, self.levels = vectors, links, levels

    @classmethod
    def build(cls, vectors: np.ndarray, beam: int = 48) -> GraphIndex:
        n = len(vectors)
        random = np.random.default_rng(n)
        levels = np.minimum(-np.log(1 - random.random(n)) / np.log(LINKS), 4).astype(np.int64)
        index = cls(vectors, [np.full((n, 2 * LINKS), -1) for _ in range(int(levels.max(initial=0)) + 1)], levels)
        for layer in range(len(index.links) - 1, -1, -1):
            members = random.permutation(np.flatnonzero(levels >= layer))
            for start in range(0, len(members), BATCH):
                index._insert(layer, members[:start], members[start : start + BATCH], beam)
        return index

    def _insert(self, layer: int, there: np.ndarray, new: np.ndarray, beam: int) -> None:
        among = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(among, -3)
        close = np.argsort(-among, axis=1)[:, : 2 * LINKS]
        ids, near = new[close], np.take_along_axis(among, close, 1)
        ids = np.where(near > -3, ids, -1)
        if len(there):
            found, nearness = self._walk(layer, self.vectors[new], there[:1].repeat(len(new))[:, None] if layer + 1 >= len(self.links) else self._entries(layer, new), beam)
            ids, near = np.concatenate([ids, found], 1), np.concatenate([near, nearness], 1)
        order = np.argsort(-np.where(ids < 0, -3, near), axis=1, kind="stable")[:, : 3 * LINKS]
        chosen = _spread(self.vectors, new, np.take_along_axis(ids, order, 1), LINKS)
        self.links[layer][new, : chosen.shape[1]] = chosen
        self._link_back(layer, np.repeat(new, chosen.shape[1]), chosen.ravel())

    def _link_back(self, layer: int, source: np.ndarray, target: np.ndarray) -> None:
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("ij,ij->i", self.vectors[source], self.vectors[target]), target))
        source, target = source[order], target[order]
        nodes, first = np.unique(target, return_index=True)
        turn = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        fresh = np.full((len(nodes), 2 * LINKS), -1)
        row, kept = np.searchsorted(nodes, target), turn < 2 * LINKS
        fresh[row[kept], turn[kept]] = source[kept]
        every = np.concatenate([self.links[layer][nodes], fresh], 1)
        every.sort(axis=1)
        every[:, 1:][every[:, 1:] == every[:, :-1]] = -1
        near = np.where(every < 0, -3, np.einsum("bid,bd->bi", self.vectors[every], self.vectors[nodes]))
        every = np.take_along_axis(every, np.argsort(-near, axis=1, kind="stable"), 1)
        full = (every >= 0).sum(1) > 2 * LINKS
        self.links[layer][nodes[~full]] = every[~full, : 2 * LINKS]
        if full.any():
            self.links[layer][nodes[full]] = _spread(self.vectors, nodes[full], every[full], 2 * LINKS)

    def _entries(self, layer: int, new: np.ndarray) -> np.ndarray:
        return self._descend(self.vectors[new], layer)

    def _descend(self, queries: np.ndarray, layer: int) -> np.ndarray:
        """Nodes to start from in ``layer``: the nearest of the layers above.

        The widest of those with at most ``ENTRIES`` nodes is compared as a whole. So a
        large group of near copies, whose links hardly lead out or in, has a way in.
        """
        sizes = [np.count_nonzero(self.levels >= above) for above in range(len(self.links))]
        first = next((above for above in range(layer + 1, len(self.links)) if sizes[above] <= ENTRIES), len(self.links) - 1)
        nodes = np.flatnonzero(self.levels >= first)[:ENTRIES]
        at = nodes[np.argsort(-(queries @ self.vectors[nodes].T), axis=1, kind="stable")[:, :4]]
        for above in range(first - 1, layer, -1):
            at = self._walk(above, queries, at, 4)[0][:, :4]
            at = np.where(at < 0, at[:, :1], at)
        return at

    def _walk(self, layer: int, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        start = np.sort(start, axis=1)
        start[:, 1:][start[:, 1:] == start[:, :-1]] = -1
        ids = np.full((len(queries), beam), -1)
        ids[:, : start.shape[1]] = start[:, :beam]
        seen[rows[:, None], ids] = True
        near = np.where(ids < 0, -3, np.einsum("bid,bd->bi", self.vectors[ids], queries)).astype(np.float32)
        todo = ids >= 0
        while len(rows):
            best = np.where(todo[rows], near[rows], -4)
            at = best.argmax(1)
            alive = best[np.arange(len(rows)), at] > -4
            rows, at = rows[alive], at[alive]
            if not len(rows):
                break
            todo[rows, at] = False
            more = self.links[layer][ids[rows, at]]
            more = np.where(seen[rows[:, None], more], -1, more)
            seen[rows[:, None], more] = True
            nearness = np.where(more < 0, -3, np.einsum("bid,bd->bi", self.vectors[more], queries[rows])).astype(np.float32)
            every, closeness = np.concatenate([ids[rows], more], 1), np.concatenate([near[rows], nearness], 1)
            open_ = np.concatenate([todo[rows], more >= 0], 1)
            order = np.argpartition(-closeness, beam - 1, axis=1)[:, :beam]
            ids[rows], near[rows], todo[rows] = (np.take_along_axis(x, order, 1) for x in (every, closeness, open_))
        return ids, near

    def near(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(query number, node) of the nodes found at ``least`` nearness or above.

        A query whose whole beam lies within may have more of them and goes
        on with a beam four times as wide, in the end over all vectors.
        """
        found, nodes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        open_ = np.arange(len(queries))
        while len(open_):
            rest = []
            for start in range(0, len(open_), BATCH):
                rows = open_[start : start + BATCH]
                if 8 * beam >= len(self.vectors):  # comparing all is faster by then
                    query, node = np.nonzero(queries[rows] @ self.vectors.T >= least)
                else:
                    ids, near = self._walk(0, queries[rows], self._descend(queries[rows], 0), beam)
                    inside = (ids >= 0) & (near >= least)
                    full = inside.all(1)
                    rest.append(rows[full])
                    query, place = np.nonzero(inside & ~full[:, None])
                    node = ids[query, place]
                found.append(rows[query])
                nodes.append(node)
            open_ = np.concatenate(rest) if rest else np.empty(0, np.int64)
            beam *= 4
        return np.concatenate(found), np.concatenate(nodes)
