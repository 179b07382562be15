"""Tree ensembles fitted inside Spark tasks, many at a time.

Tuning fits dozens of small models on the same bounded set of labelled rows. Each fit is
one task, so they run side by side on the cluster. Trees are grown level by level on
binned features; scoring is distributed over the rows to score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

BINS = 32
ROWS_AT_ONCE = 1 << 14      # rows that are scored together
TREES_SCHEMA = ("tree int, base double, boosted boolean, feature array<int>, cut array<double>, "
                "child array<int>, value array<double>, gain array<double>")


def bin_features(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin numbers per feature and the upper edge of each bin (quantiles of the values)."""
    edges = np.full((x.shape[1], BINS), np.inf)
    binned = np.zeros(x.shape, np.int64)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        if len(values) > BINS:
            values = np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:]))
        edges[f, :len(values) - 1] = values[:-1]
        binned[:, f] = np.searchsorted(edges[f, :len(values) - 1], x[:, f])
    return binned, edges


def grow_tree(binned: np.ndarray, edges: np.ndarray, target: np.ndarray, weight: np.ndarray, tries: int,
              depth: int | None, least_rows: int, random: np.random.Generator) -> tuple[dict, np.ndarray]:
    """One regression tree by squared error, and the leaf that each row reaches.

    For a target of 0 and 1 squared error ranks splits as Gini impurity does. ``tries``
    features are drawn for each node.
    """
    n, width = binned.shape
    tree = {"feature": [-1], "cut": [0.0], "child": [-1], "value": [0.0], "gain": [0.0]}
    leaf, rows, level = np.zeros(n, np.int64), np.arange(n), [0]
    while len(rows) and (depth is None or depth > 0):
        place = np.searchsorted(level, leaf[rows])
        drawn = (np.tile(np.arange(width), (len(level), 1)) if tries >= width
                 else np.argpartition(random.random((len(level), width)), tries, axis=1)[:, :tries])
        # Nodes with too few rows for two leaves, or with one target value, stay leaves.
        held, total, squares = (np.bincount(place, weight[rows] * part, len(level)) for part in (
            1.0, target[rows], target[rows] ** 2))
        divisible = (held >= 2 * least_rows) & (held * squares > total ** 2)
        kept = divisible[place]
        rows, place = rows[kept], (np.cumsum(divisible) - 1)[place[kept]]
        level, drawn = np.array(level)[divisible].tolist(), drawn[divisible]
        if not level:
            break
        bins = binned[rows] if tries >= width else binned[rows[:, None], drawn[place]]
        key = ((place * drawn.shape[1])[:, None] * BINS + np.arange(drawn.shape[1]) * BINS + bins).ravel()
        shape = (len(level), drawn.shape[1], BINS)
        count_by = lambda w: np.bincount(key, np.repeat(w, drawn.shape[1]), np.prod(shape)).reshape(shape)
        w_left, s_left = (np.cumsum(count_by(w), axis=2) for w in (weight[rows], weight[rows] * target[rows]))
        w_all, s_all = w_left[:, :, -1:], s_left[:, :, -1:]
        w_right, s_right = w_all - w_left, s_all - s_left
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = s_left ** 2 / w_left + s_right ** 2 / w_right - s_all ** 2 / w_all
        gain = np.where((w_left >= least_rows) & (w_right >= least_rows), gain, 0).reshape(len(level), -1)
        best = gain.argmax(axis=1)
        split = np.flatnonzero(gain[np.arange(len(level)), best] > 1e-9)
        if not len(split):
            break
        feature, cut = drawn[split, best[split] // BINS], best[split] % BINS
        first, parent = len(tree["feature"]), np.array(level)[split]
        for at, f, c, child, g in zip(parent.tolist(), feature.tolist(), cut.tolist(),
                                      range(first, first + 2 * len(split), 2), gain[split, best[split]].tolist()):
            tree["feature"][at], tree["cut"][at], tree["child"][at], tree["gain"][at] = f, float(edges[f, c]), child, g
        for name, empty in (("feature", -1), ("cut", 0.0), ("child", -1), ("value", 0.0), ("gain", 0.0)):
            tree[name] += [empty] * (2 * len(split))
        number = np.full(len(level), -1)
        number[split] = np.arange(len(split))
        own = number[place]
        rows, own = rows[own >= 0], own[own >= 0]
        leaf[rows] = first + 2 * own + (binned[rows, feature[own]] > cut[own])
        level = list(range(first, first + 2 * len(split)))
        depth = None if depth is None else depth - 1
    return tree, leaf


def fit_forest(x: np.ndarray, y: np.ndarray, tries: int, numbers: range, seed: int) -> list[dict]:
    """Trees grown without a depth limit on bootstrap samples; leaves hold five rows or more."""
    binned, edges = bin_features(x)
    trees = []
    for number in numbers:
        random = np.random.default_rng([seed, number])
        weight = np.bincount(random.integers(0, len(y), len(y)), minlength=len(y)).astype(float)
        used = np.flatnonzero(weight)
        tree, leaf = grow_tree(binned[used], edges, y[used], weight[used], tries, None, 5, random)
        size = len(tree["value"])
        total = np.bincount(leaf, weight[used], size)
        tree["value"] = (np.bincount(leaf, weight[used] * y[used], size) / np.maximum(total, 1)).tolist()
        trees.append(tree | {"tree": number, "base": 0.0, "boosted": False})
    return trees


def fit_boosted(x: np.ndarray, y: np.ndarray, count: int, depth: int, seed: int) -> list[dict]:
    """Gradient-boosted trees for the log loss: rate 0.1, half of the rows a tree, leaves of ten or more."""
    binned, edges = bin_features(x)
    rate = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    base = float(np.log(rate / (1 - rate)))
    margin, trees = np.full(len(y), base), []
    for number in range(count):
        random = np.random.default_rng([seed, number])
        used = np.sort(random.permutation(len(y))[:max(1, len(y) // 2)])
        chance = 1 / (1 + np.exp(-margin))
        tree, leaf = grow_tree(binned[used], edges, (y - chance)[used], np.ones(len(used)), x.shape[1], depth, 10, random)
        size = len(tree["value"])
        curve = np.bincount(leaf, (chance * (1 - chance))[used], size)
        tree["value"] = (0.1 * np.bincount(leaf, (y - chance)[used], size) / np.maximum(curve, 1e-9)).tolist()
        margin += tree_values(tree, x)
        trees.append(tree | {"tree": number, "base": base, "boosted": True})
    return trees


def tree_values(tree: dict, x: np.ndarray) -> np.ndarray:
    feature, cut, child, value = (np.asarray(tree[name]) for name in ("feature", "cut", "child", "value"))
    node, open_rows = np.zeros(len(x), np.int64), np.arange(len(x))
    while len(open_rows := open_rows[child[node[open_rows]] >= 0]):
        at = node[open_rows]
        node[open_rows] = child[at] + (x[open_rows, feature[at]] > cut[at])
    return value[node]


class TreeSums:
    """The trees of a model, prepared to score many rows at a time.

    Each node holds its rows as one bit a row: those of its parent for which the parent's
    condition holds, or the others. A condition is looked at once for all nodes that share it.
    """

    def __init__(self, trees: list[dict]):
        inner = lambda tree: [at for at, child in enumerate(tree["child"]) if child >= 0]
        found = {(tree["feature"][at], tree["cut"][at]) for tree in trees for at in inner(tree)}
        number = {condition: n for n, condition in enumerate(sorted(found))}
        self.cuts: dict[int, list[float]] = {}
        for feature, cut in number:
            self.cuts.setdefault(feature, []).append(cut)
        self.trees = [self.levels(tree, number) for tree in trees]
        self.boosted = bool(trees) and trees[0]["boosted"]
        self.base = trees[0]["base"] if trees else 0.0

    @staticmethod
    def levels(tree: dict, number: dict[tuple, int]) -> tuple[list[tuple], np.ndarray]:
        """Per level the places of its leaves and of its other nodes, with their conditions; then the leaves' values."""
        child, value, levels, values, level = np.asarray(tree["child"]), np.asarray(tree["value"], float), [], [], np.zeros(1, np.int64)
        while len(level):
            is_leaf = child[level] < 0
            split = level[~is_leaf]
            conditions = np.array([number[tree["feature"][at], tree["cut"][at]] for at in split.tolist()], np.int64)
            levels.append((np.flatnonzero(is_leaf), np.flatnonzero(~is_leaf), conditions))
            values.append(value[level[is_leaf]])
            level = np.concatenate([child[split], child[split] + 1])
        return levels, np.concatenate(values)

    def conditions(self, x: np.ndarray) -> np.ndarray:
        """For each condition the rows that exceed its cut, as bits of 64-bit words."""
        held = np.zeros((sum(map(len, self.cuts.values())), -(-len(x) // 64) * 8), np.uint8)
        first = 0
        for feature, cuts in self.cuts.items():
            held[first:first + len(cuts), :-(-len(x) // 8)] = np.packbits(x[:, feature].copy() > np.array(cuts)[:, None], axis=1)
            first += len(cuts)
        return held.view(np.uint64)

    @staticmethod
    def values(tree: tuple[list[tuple], np.ndarray], held: np.ndarray) -> np.ndarray:
        """The value of the leaf that each row reaches."""
        levels, values = tree
        digits = (len(values) - 1).bit_length()
        leaves, done = np.empty((1 << digits, held.shape[1]), np.uint64), 0
        rows = np.full((1, held.shape[1]), ~np.uint64(0))
        for ends, splits, conditions in levels:
            if len(ends):
                rows.take(ends, axis=0, out=leaves[done:done + len(ends)], mode="clip")
                done += len(ends)
            if len(splits):
                parents, rows = rows.take(splits, axis=0), np.empty((2 * len(splits), held.shape[1]), np.uint64)
                over = held.take(conditions, axis=0, out=rows[len(splits):], mode="clip")
                np.bitwise_and(over, parents, out=over)
                np.bitwise_xor(over, parents, out=rows[:len(splits)])
        leaves[done:] = 0
        # The binary digits of each row's leaf: is it in the upper half, in the upper half of its half, and so on.
        leaf = np.zeros(held.shape[1] * 64, np.uint32)
        while digits:
            digits -= 1
            lower, upper = leaves[:1 << digits], leaves[1 << digits:]
            leaf |= np.unpackbits(np.bitwise_or.reduce(upper, axis=0).view(np.uint8)).astype(np.uint32) << np.uint32(digits)
            leaves = np.bitwise_or(lower, upper, out=lower)
        return values.take(leaf)

    def probabilities(self, x: np.ndarray, counts: list[int] | None = None) -> list[np.ndarray]:
        """Probability of label 1 by the first so many trees, for each of ``counts`` (all trees by default).

        It is the mean leaf share of a forest, or the logistic of a boosted sum.
        """
        counts = [len(self.trees)] if counts is None else [min(count, len(self.trees)) for count in counts]
        found = [np.zeros(len(x)) for _ in counts]
        for first in range(0, len(x), ROWS_AT_ONCE):
            part = np.asarray(x[first:first + ROWS_AT_ONCE], float)
            held, total = self.conditions(part), np.zeros(len(part))
            for done, tree in enumerate(self.trees[:max(counts, default=0)], 1):
                total += self.values(tree, held)[:len(part)]
                for place, count in enumerate(counts):
                    if count == done:
                        found[place][first:first + len(part)] = total
        if self.boosted:
            return [1 / (1 + np.exp(-(sums + self.base))) for sums in found]
        return [sums / max(1, count) for sums, count in zip(found, counts)]


def feature_rows(column: pa.Array) -> np.ndarray:
    """The rows of an array column whose arrays have one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(len(column), -1)


def importances(trees: list[dict], width: int) -> np.ndarray:
    """Each feature's share of all split gains."""
    total = np.zeros(width)
    for tree in trees:
        feature = np.asarray(tree["feature"])
        np.add.at(total, feature[feature >= 0], np.asarray(tree["gain"])[feature >= 0])
    return total / max(total.sum(), 1e-300)


def collect_trees(table: DataFrame) -> list[dict]:
    """The trees of a saved model in order; their number is a tuning setting, not a row count."""
    return [row.asDict() for row in table.orderBy("tree").collect()]


def with_probability(rows: DataFrame, trees: list[dict], scored: dict[str, str] | None = None) -> DataFrame:
    """Add the probability of label 1 for each array column of ``scored`` (column: output).

    By default ``features`` gives ``probability_yes``.
    """
    scored = scored or {"features": "probability_yes"}
    shared = rows.sparkSession.sparkContext.broadcast(TreeSums(trees))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(shared.value.probabilities(feature_rows(batch[column]))[0] if len(batch) else [], pa.float64())
                     for column in scored]
            yield pa.record_batch([*batch.columns, *found], names=[*batch.schema.names, *scored.values()])

    return rows.mapInArrow(score, StructType([*rows.schema, *(StructField(output, DoubleType())
                                                              for output in scored.values())]))
