"""Set similarity join of two small blocks by walking a prefix tree of one of them."""

from __future__ import annotations

import numpy as np


def overlap_in_trie(base: list[np.ndarray], base_sizes: np.ndarray, probes: list[np.ndarray],
                    probe_sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which base sets (rows) and probe sets (columns) have a Jaccard similarity of ``percent`` or more.

    Sets are arrays of tokens in one global order; sizes count all members, also those that no other set shares
    and that are left out of the arrays. Base sets with equal first tokens share a path of the tree, and the
    overlap of that path with every probe is counted once. A subtree is left when, even if all its remaining
    tokens matched, no probe could reach the similarity.
    """
    lengths = np.array([len(s) for s in base])
    tokens, ids = np.unique(np.concatenate(base), return_inverse=True)
    member = np.zeros((len(tokens) + 1, len(probes)), dtype=bool)
    for column, probe in enumerate(probes):
        at = np.minimum(np.searchsorted(tokens, probe), len(tokens) - 1)
        member[at[tokens[at] == probe], column] = True
    padded = np.full((len(base), int(lengths.max())), len(tokens), dtype=np.int32)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = ids
    rows = np.lexsort(padded.T[::-1])
    unequal = padded[rows[1:]] != padded[rows[:-1]]
    shared = np.where(unequal.any(axis=1), unequal.argmax(axis=1), padded.shape[1])
    shared = np.concatenate(([0], shared))
    need = percent * (base_sizes[:, None] + probe_sizes[None, :])
    similar = np.zeros((len(base), len(probes)), dtype=bool)
    node, count = np.zeros(len(rows), dtype=np.int64), np.zeros((1, len(probes)), dtype=np.int64)
    depth = 0
    for step in np.unique(np.concatenate((shared, lengths))):
        if step > depth:
            starts = np.flatnonzero(np.concatenate(([True], shared[1:] <= depth)))
            path = padded[rows[starts], depth:step]
            count = count[node[starts]] + member[path].sum(axis=1)
            node = np.cumsum(np.isin(np.arange(len(rows)), starts)) - 1
            depth = step
        reached = count[node]
        left = (lengths[rows] - depth)[:, None]
        done = left[:, 0] <= 0
        similar[rows[done]] = reached[done] * (100 + percent) >= need[rows[done]]
        alive = ~done & ((reached + left) * (100 + percent) >= need[rows]).any(axis=1)
        if not alive.any():
            break
        kept = np.flatnonzero(alive)
        # A kept row shares with the kept row before it what all rows between them share.
        shared = np.minimum.reduceat(shared, np.concatenate(([0], kept[:-1] + 1)))[:len(kept)]
        rows, node = rows[kept], node[kept]
        shared[0] = 0
    return similar


def spanning_links(similar: np.ndarray) -> list[tuple[int, int]]:
    """Links (row, column) that connect whatever ``similar`` connects: a tree for each connected group."""
    links, rows_left = [], similar.any(axis=1)
    columns_left = similar.any(axis=0)
    while rows_left.any():
        row = int(np.argmax(rows_left))
        queue = [row]
        rows_left[row] = False
        while queue:
            row = queue.pop()
            for column in np.flatnonzero(similar[row] & columns_left):
                columns_left[column] = False
                links.append((row, int(column)))
                fresh = np.flatnonzero(similar[:, column] & rows_left)
                rows_left[fresh] = False
                links.extend((int(r), int(column)) for r in fresh)
                queue.extend(fresh.tolist())
    return links
