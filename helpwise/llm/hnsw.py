"""A hierarchical navigable small-world graph in numpy that searches many queries at once."""

from __future__ import annotations

import numpy as np

NUMBERS = 2 ** 23  # components of visited vectors held at once


class SmallWorld:
    """Graph over unit vectors; neighbours on layer 0 are twice as many as above.

    Nodes enter in batches.  A batch searches the graph built so far, also
    considers its own members, and keeps neighbours that lie in different
    directions first, which keeps clusters of near copies reachable.
    """

    def __init__(self, vectors: np.ndarray, links: int = 12, beam: int = 48, seed: int = 2):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        n = len(vectors)
        rng = np.random.default_rng(seed)
        levels = np.minimum((-np.log(rng.uniform(1e-12, 1, n)) / np.log(links)).astype(int), 4)
        levels[0] = levels.max()
        self.top = int(levels[0])
        self.neighbours = [np.full((n, links * (2 if layer == 0 else 1)), -1, np.int32) for layer in range(self.top + 1)]
        done, size = 1, 1
        while done < n:
            batch = np.arange(done, min(n, done + min(size, 512)))
            self.insert(batch, levels[batch], beam)
            done += len(batch)
            size = done
        self.connect()

    def connect(self) -> None:
        """Give nodes that no path reaches a way in: a chain from their nearest reachable neighbour."""
        table = self.neighbours[0]
        reached = np.zeros(len(table), bool)
        edge = np.array([0])
        while len(edge):
            reached[edge] = True
            near = np.unique(table[edge])
            edge = near[(near >= 0) & ~reached[near]]
        chain = np.full(len(table), -1, np.int32)
        lost, inside = np.flatnonzero(~reached), np.flatnonzero(reached)
        for at in range(0, len(lost), 512):
            part = lost[at:at + 512]
            for node, host in zip(part, inside[(self.vectors[part] @ self.vectors[inside].T).argmax(1)], strict=True):
                chain[node], chain[host] = chain[host], node
        self.neighbours[0] = np.concatenate([table, chain[:, None]], 1)

    def insert(self, batch: np.ndarray, levels: np.ndarray, beam: int) -> None:
        entry = np.zeros((len(batch), 1), np.int64)
        for layer in range(self.top, -1, -1):
            rows = levels >= layer
            found, sims = self.beam_search(self.vectors[batch], entry, layer, beam if rows.any() else 1)
            entry = found[:, :1]
            if not rows.any():
                continue
            own = batch[rows]
            near = self.vectors[own] @ self.vectors[own].T
            np.fill_diagonal(near, -2)
            k = min(beam, len(own))
            place = np.argpartition(-near, k - 1, axis=1)[:, :k]
            ids = np.concatenate([found[rows], own[place]], 1)
            sims = np.concatenate([sims[rows], np.take_along_axis(near, place, 1)], 1)
            ids[sims <= -2] = -1
            self.neighbours[layer][own] = self.select(ids, sims, layer)
            self.link_back(own, layer)

    def select(self, ids: np.ndarray, sims: np.ndarray, layer: int) -> np.ndarray:
        """Up to the layer's number of neighbours for each row of candidates."""
        width = self.neighbours[layer].shape[1]
        order = np.argsort(-sims, 1)[:, :3 * width]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        vectors = self.vectors[ids]
        between = vectors @ vectors.transpose(0, 2, 1)
        kept = np.zeros(ids.shape, bool)
        for j in range(ids.shape[1]):
            hidden = (kept & (between[:, j] > sims[:, j, None])).any(1)
            kept[:, j] = ~hidden & (ids[:, j] >= 0)
        # Half the places go to different directions, the rest to the nearest.
        first = kept & (kept.cumsum(1) <= width // 2)
        rank = np.argsort(np.where(ids < 0, 2, np.where(first, 0, 1)), axis=1, kind="stable")[:, :width]
        out = np.take_along_axis(ids, rank, 1)
        return np.pad(out, ((0, 0), (0, width - out.shape[1])), constant_values=-1)

    def link_back(self, own: np.ndarray, layer: int) -> None:
        """Add the reverse links, choosing anew where a node has too many."""
        table = self.neighbours[layer]
        width = table.shape[1]
        source, target = np.repeat(own, width), table[own].ravel()
        source, target = source[target >= 0], target[target >= 0]
        if not len(target):
            return
        sims = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-sims, target))
        source, target, sims = source[order], target[order], sims[order]
        nodes, starts = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(starts, np.diff(np.append(starts, len(target))))
        keep = place < width
        incoming = np.full((len(nodes), width), -1, np.int64)
        incoming[np.searchsorted(nodes, target[keep]), place[keep]] = source[keep]
        for at in range(0, len(nodes), step := max(1, NUMBERS // (2 * width * self.vectors.shape[1]))):
            part, more = nodes[at:at + step], incoming[at:at + step]
            ids = np.concatenate([table[part], more], 1)
            ids[:, width:][(more[:, :, None] == table[part][:, None, :]).any(2)] = -1
            sims = np.einsum("ijk,ik->ij", self.vectors[ids], self.vectors[part])
            sims[ids < 0] = -2
            table[part] = self.select(ids, sims, layer)

    def beam_search(self, queries: np.ndarray, entry: np.ndarray, layer: int, beam: int):
        """The `beam` closest nodes met from `entry`: (ids, cosines), best first, -1 where fewer were met."""
        count, table = len(queries), self.neighbours[layer]
        lanes = np.arange(count)[:, None]
        seen = np.zeros((count, len(self.vectors) + 1), bool)  # the last column stands for "none"
        ids = np.full((count, beam), -1, np.int64)
        sims = np.full((count, beam), -2, np.float32)
        entry = entry[:, :beam]
        ids[:, :entry.shape[1]] = entry
        sims[:, :entry.shape[1]] = np.where(entry < 0, -2, np.einsum("ijk,ik->ij", self.vectors[entry], queries))
        seen[lanes, entry] = True
        opened = ids < 0
        rows = np.arange(count)
        while len(rows):
            # Open the best nodes of each beam that are still closed, a few at a time.
            rank = np.where(opened[rows], -3, sims[rows])
            width = min(max(4, beam // 8), beam)
            place = np.argpartition(-rank, width - 1, axis=1)[:, :width]
            able = np.take_along_axis(rank, place, 1) > -2
            busy = able.any(1)
            rows, place, able = rows[busy], place[busy], able[busy]
            if not len(rows):
                break
            nodes = np.where(able, ids[rows[:, None], place], -1)
            opened[rows[:, None], place] = True
            new = np.where(nodes[:, :, None] >= 0, table[nodes], -1).reshape(len(rows), -1)
            new.sort(1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new = np.where(seen[rows[:, None], new], -1, new)
            seen[rows[:, None], new] = True
            fresh = np.einsum("ijk,ik->ij", self.vectors[new], queries[rows])
            fresh[new < 0] = -2
            all_sims = np.concatenate([sims[rows], fresh], 1)
            best = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
            sims[rows] = np.take_along_axis(all_sims, best, 1)
            ids[rows] = np.take_along_axis(np.concatenate([ids[rows], new], 1), best, 1)
            opened[rows] = np.take_along_axis(np.concatenate([opened[rows], new < 0], 1), best, 1)
        order = np.argsort(-sims, 1)
        return np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)

    def search(self, queries: np.ndarray, beam: int):
        """The closest nodes on layer 0, entered through the layers above.

        Wide beams visit many vectors at a time, so fewer queries run together then.
        """
        queries, beam = np.ascontiguousarray(queries, np.float32), min(beam, len(self.vectors))
        visited = max(4, beam // 8) * self.neighbours[0].shape[1] * self.vectors.shape[1]
        found = []
        for at in range(0, max(1, len(queries)), step := max(1, NUMBERS // visited)):
            part = queries[at:at + step]
            entry = np.zeros((len(part), 1), np.int64)
            for layer in range(self.top, 0, -1):
                entry = self.beam_search(part, entry, layer, 1)[0]
            found.append(self.beam_search(part, entry, 0, beam))
        return tuple(map(np.concatenate, zip(*found, strict=True)))
