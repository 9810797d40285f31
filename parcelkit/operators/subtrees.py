"""Regression trees grown to the end on the rows that one task holds, and their predictions.

Features are binned, a byte each. The rows of a node always lie side by side, and sums per node
and bin decide its split, so a level costs a few array operations whatever its number of nodes.
Features of two values, such as indicators, share one list of the rows that have the upper value.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# ``left`` is -1 for a leaf; the right child follows the left one. Rows go left up to bin ``cut``.
NODE = np.dtype([("left", "<i4"), ("feature", "<i2"), ("cut", "u1"), ("value", "<f8"), ("count", "<f8")])
# Sums are looked up in a table of all nodes and bins while it has at most so many places per row.
TABLE_SHARE = 4


def heads_of(group: np.ndarray) -> np.ndarray:
    """Places where a new group begins."""
    return np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.empty(0, np.int64)


def first_best(gain: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, place of its first largest gain) for each node in the sorted ``node``."""
    head = heads_of(node)
    largest = np.maximum.reduceat(gain, head)
    hit = np.flatnonzero(gain == np.repeat(largest, np.diff(np.r_[head, len(node)])))
    first = hit[heads_of(node[hit])]
    return node[first], first


def totals(node: np.ndarray, code: np.ndarray | int, n_codes: int, values: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
    """(node, code, sum of each of ``values``) per node and code that occur, sorted; the first values are above 0."""
    key = node * n_codes + code
    size = (int(node.max()) + 1) * n_codes if len(node) else 0
    if size <= TABLE_SHARE * len(key):
        sums = [np.bincount(key, v, size) for v in values]
        cell = np.flatnonzero(sums[0])
        return cell // n_codes, cell % n_codes, *[s[cell] for s in sums]
    # Most places of a table would be empty: sort instead, with each entry's own place in the low bits.
    bits = len(key).bit_length()
    packed = np.sort(key << bits | np.arange(len(key)))
    order, key = packed & ((1 << bits) - 1), packed >> bits
    head = heads_of(key)
    cell = key[head]
    return cell // n_codes, cell % n_codes, *[np.add.reduceat(v[order], head) if len(head) else v[:0] for v in values]


def grow(bins: np.ndarray, y: np.ndarray, weight: np.ndarray, n_bins: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, fall in squared error per feature) of one tree on ``bins`` (feature, row) with ``n_bins`` bins per feature."""
    mean = float(weight @ y / weight.sum())
    weighted = weight * (y - mean)
    least = 1e-14 * float(weighted @ (y - mean))
    wide, two = np.flatnonzero(n_bins > 2), np.flatnonzero(n_bins == 2)
    upper = [np.flatnonzero(bins[f]) for f in two]
    # Each entry is a row and one of its two-valued features, by its place in ``two``.
    entry_feature = np.repeat(np.arange(len(two)), [len(r) for r in upper])
    entry_row = np.concatenate(upper) if upper else np.empty(0, np.int64)
    node = np.zeros(len(y), np.int64)
    levels, gains, made = [], np.zeros(len(n_bins)), 1
    for level in range(depth + 1):
        head = heads_of(node)
        total_w, total_s = np.add.reduceat(weight, head), np.add.reduceat(weighted, head)
        mixed = np.minimum.reduceat(y, head) < np.maximum.reduceat(y, head)
        base = total_s**2 / total_w
        best, feature, cut = np.full(len(head), -np.inf), np.zeros(len(head), np.int64), np.zeros(len(head), np.int64)

        def offer(at: np.ndarray, part_w: np.ndarray, part_s: np.ndarray, by: np.ndarray | int, end: np.ndarray) -> None:
            if not len(at):
                return
            gain = part_s**2 / part_w + (total_s[at] - part_s) ** 2 / (total_w[at] - part_w)
            found, place = first_best(gain, at)
            better = gain[place] > best[found]
            found, place = found[better], place[better]
            best[found], cut[found] = gain[place], end[place]
            feature[found] = by if np.isscalar(by) else by[place]

        if level < depth:
            for f in wide:
                at, code, sum_w, sum_s = totals(node, bins[f], int(n_bins[f]), (weight, weighted))
                first = heads_of(at)
                sum_w, sum_s = np.cumsum(sum_w), np.cumsum(sum_s)
                edge = np.flatnonzero(at[1:] == at[:-1])
                own = at[edge]
                offer(own, sum_w[edge] - np.r_[0.0, sum_w][first][own], sum_s[edge] - np.r_[0.0, sum_s][first][own], int(f), code[edge])
            if len(entry_row):
                at, code, right_w, right_s = totals(node[entry_row], entry_feature, len(two), (weight[entry_row], weighted[entry_row]))
                part = right_w < total_w[at]
                at, by = at[part], two[code[part]]
                offer(at, right_w[part], right_s[part], by, np.zeros(len(at), np.int64))
        split = mixed & (best - base > least)
        gains += np.bincount(feature[split], (best - base)[split], len(n_bins))
        nodes = np.zeros(len(head), NODE)
        rank = np.cumsum(split) - 1
        nodes["left"] = np.where(split, made + 2 * rank, -1)
        nodes["feature"], nodes["cut"] = feature, cut
        nodes["value"], nodes["count"] = mean + total_s / total_w, total_w
        levels.append(nodes)
        if not split.any():
            break
        made += 2 * int(split.sum())
        # The rows that go on move next to those of their new node.
        rows = np.flatnonzero(split[node])
        node = node[rows]
        right = bins[feature[node], rows] > cut[node]
        child = 2 * rank[node] + right
        order = np.argsort(child, kind="stable")
        node, rows = child[order], rows[order]
        place = np.full(len(y), -1)
        place[rows] = np.arange(len(rows))
        bins, y, weight, weighted = np.take(bins, rows, axis=1), y[rows], weight[rows], weighted[rows]
        entry_row = place[entry_row]
        stays = entry_row >= 0
        entry_row, entry_feature = entry_row[stays], entry_feature[stays]
    return np.concatenate(levels), gains


def leaves(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The leaf that each row of ``bins`` (row, feature) reaches."""
    left, feature, cut = (np.ascontiguousarray(nodes[c]) for c in ("left", "feature", "cut"))
    at, rows = np.zeros(len(bins), np.int32), np.arange(len(bins))
    node = at
    while True:
        on = left[node] >= 0
        if not on.all():
            at[rows] = node
            rows, node = rows[on], node[on]
        if not len(rows):
            return at
        node = left[node] + (bins[rows, feature[node]] > cut[node])
