"""Churn classifiers on the design matrix: logistic regression, forest, boosted trees.

Logistic models are fitted on all training rows, those of all folds in the same passes. Tree models are tuned
on a bounded set of labelled rows: each combination of fold and setting is fitted in one
Spark task, so all of them run side by side, and scores its whole fold. A boosted model of 150 trees also gives the
results of its first 50 and 100 trees.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import ensembles
from churnwise.operators.sampling import COPY
from churnwise.schema import CATEGORICAL, ID, NUMERIC
from churnwise.session import share_package

SEED = 42
FAMILIES = ("logistic", "forest", "boosted")
# Labelled rows that tree models are fitted on, at most, and those that tune a forest.
LABELLED_ROWS = 30_000
FOREST_TUNING_ROWS = 3_000
NUMBERED_AT_ONCE = 10_000
SCORED_AT_ONCE = 500_000
CV_SCHEMA = ("model string, params string, fold int, auc double, sensitivity double, "
             "specificity double")

# Design columns that are linear combinations of others: every add-on's
# "No internet service" level equals internet_service = "No", "No phone
# service" equals phone_service = "No", the peer mean and its deviation are
# functions of contract and charge, and the index change is a function of the
# sign-up index.
REDUNDANT_LEVELS = {
    "online_security": "No internet service", "online_backup": "No internet service",
    "device_protection": "No internet service", "tech_support": "No internet service",
    "streaming_tv": "No internet service", "streaming_movies": "No internet service",
    "multiple_lines": "No phone service",
}
REDUNDANT_NUMERIC = ("avg_contract_monthly", "charge_diff_from_avg", "inflation_point_increase")


@dataclass(frozen=True)
class Setting:
    """One model family with one tuning setting."""
    model: str
    params: str
    options: dict = field(default_factory=dict, compare=False, hash=False)


def logistic_settings() -> list[Setting]:
    return [Setting("logistic", "none")]


def forest_settings(features_per_split=(2, 18, 34), trees: int = 500) -> list[Setting]:
    return [Setting("forest", f"features_per_split={m}", {"m": m, "trees": trees})
            for m in features_per_split]


def boosted_settings(trees=(50, 100, 150), depths=(1, 2, 3)) -> list[Setting]:
    return [Setting("boosted", f"trees={t},depth={d}", {"trees": t, "depth": d})
            for t in trees for d in depths]


def independent_columns(levels: dict[str, list[str]]) -> list[int]:
    """Positions of the design columns that the logistic model is fitted on.

    The others are exact functions of these and would make its optimum non-unique.
    """
    keep = [i for i, c in enumerate(NUMERIC) if c not in REDUNDANT_NUMERIC]
    pos = len(NUMERIC)
    for c in CATEGORICAL:
        for lv in levels.get(c, [])[1:]:
            if REDUNDANT_LEVELS.get(c) != lv:
                keep.append(pos)
            pos += 1
    return keep


# ----------------------------------------------------------------- fitting

class LogisticFit:
    """A fitted logistic regression on the design columns at the positions ``keep``."""

    def __init__(self, keep: list[int], intercept: float, weights: np.ndarray):
        self.keep, self.intercept, self.weights = list(keep), float(intercept), np.asarray(weights, float)

    def probabilities(self, x: np.ndarray, counts: list | None = None) -> list[np.ndarray]:
        """Probability of label 1, given in a list as tree models do."""
        with np.errstate(over="ignore"):
            return [1 / (1 + np.exp(-(x[:, self.keep] @ self.weights + self.intercept)))]


def newton_sums(design: DataFrame, shared: Broadcast) -> dict[int, np.ndarray]:
    """Curvature and, in the last column, slope of the likelihood of each model at its weights, over its rows."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep, mean, scale, left_out, weights = shared.value
        total = np.zeros((len(left_out), len(keep) + 1, len(keep) + 2))
        for batch in (b for b in batches if len(b)):
            x = np.column_stack([np.ones(len(batch)), (ensembles.feature_rows(batch["features"])[:, keep] - mean) / scale])
            label, fold = (batch[name].to_numpy(zero_copy_only=False) for name in ("label", "fold"))
            with np.errstate(over="ignore"):
                chances = 1 / (1 + np.exp(-(weights @ x.T)))
            for sides, own, chance in zip(total, left_out, chances):
                used = np.ones(len(x)) if own is None else (fold != own).astype(float)
                sides[:, :-1] += x.T @ (x * (used * chance * (1 - chance))[:, None])
                sides[:, -1] += x.T @ (used * (label - chance))
        yield pa.record_batch([pa.array(range(len(total)), pa.int64()), pa.array([t.tobytes() for t in total])], names=["model", "sums"])

    def add(table: pa.Table) -> pa.Table:
        # In a fixed order, so that equal rows give equal sums.
        total = sum(np.frombuffer(part) for part in sorted(table["sums"].to_pylist()))
        return pa.table({"model": table["model"][:1], "sums": [total.tobytes()]})

    kind = "model long, sums binary"
    rows = design.select("features", "label", "fold").mapInArrow(sums, kind).groupBy("model").applyInArrow(add, kind).collect()
    width = len(shared.value[0]) + 1
    return {r["model"]: np.frombuffer(r["sums"]).reshape(width, width + 1) for r in rows}


def fit_logistic(design: DataFrame, keep: list[int], left_out: Sequence[int | None] = (None,), max_iter: int = 100,
                 tol: float = 1e-10) -> dict[int | None, LogisticFit]:
    """Unpenalised logistic regressions by Newton's method, each on all rows but those of one fold (None: all rows).

    All models take a step in the same pass over the rows. Tasks return sums, so no row is
    shuffled or stored again.
    """
    share_package(design.sparkSession)
    value = lambda i: F.col("features")[i]
    found = design.agg(*(f(value(i)) for f in (F.avg, F.stddev_pop) for i in keep)).first()
    if None in found:
        raise ValueError("there are no rows to fit a logistic regression on")
    mean, scale = np.array(found, float).reshape(2, len(keep))
    scale = np.where(scale > 0, scale, 1.0)
    weights, moving = np.zeros((len(left_out), len(keep) + 1)), list(range(len(left_out)))
    for _ in range(max_iter):
        shared = design.sparkSession.sparkContext.broadcast((keep, mean, scale, [left_out[m] for m in moving], weights[moving]))
        sums = newton_sums(design, shared)
        shared.unpersist()
        if not all(np.isfinite(s).all() for s in sums.values()):
            raise ValueError("a label or feature is null or not finite")
        steps = {m: np.linalg.lstsq(sums[at][:, :-1], sums[at][:, -1], rcond=1e-12)[0] for at, m in enumerate(moving)}
        for m, step in steps.items():
            weights[m] += step
        moving = [m for m, step in steps.items() if np.abs(step).max() > tol * max(1.0, np.abs(weights[m]).max())]
        if not moving:
            break
    return {own: LogisticFit(keep, w[0] - (w[1:] / scale) @ mean, w[1:] / scale) for own, w in zip(left_out, weights)}


def logistic_probability(fit: LogisticFit, rows: DataFrame) -> DataFrame:
    """Add ``probability_yes`` to design rows."""
    terms = (F.col("features")[i] * F.lit(float(weight)) for i, weight in zip(fit.keep, fit.weights))
    return rows.withColumn("probability_yes", 1 / (1 + F.exp(-sum(terms, F.lit(fit.intercept)))))


def labelled_arrays(design: DataFrame, rows: int = LABELLED_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, labels and folds of at most ``rows`` training rows, chosen by hash.

    Equal rows are numbered, so that each is chosen by a hash of its own and copies enter in
    proportion. Rows that bring their number in ``copy`` stay where they are; only the others are grouped.
    """
    row, order = [ID, "features", "label", "fold"], F.xxhash64(ID, "features", "label", "fold", "number")
    if COPY in design.columns:
        given = design.where(F.col(COPY).isNotNull()).select(*row, F.col(COPY).cast("long").alias("number"))
        numbered = given.unionByName(numbered_copies(design.where(F.col(COPY).isNull()), row))
    else:
        numbered = numbered_copies(design, row)
    # Hashes spread evenly, so the wanted rows lie below a known limit; ten deviations are added to it.
    count = design.count()
    share = (rows + 10 * rows ** 0.5 + 100) / max(1, count)
    first = lambda found: found.orderBy(order, *row, "number").limit(rows).select(*row[1:]).toPandas()
    found = first(numbered.where(order < int((share - 0.5) * 2 ** 64)) if share < 1 else numbered)
    if len(found) < min(rows, count):
        found = first(numbered)
    return np.array(found["features"].tolist(), float), found["label"].to_numpy(float), found["fold"].to_numpy()


def numbered_copies(design: DataFrame, row: list[str]) -> DataFrame:
    """Design rows with the ``number`` of each copy, from 0. Very many copies are numbered in several runs, in different tasks."""
    groups = design.groupBy(*row).agg(F.count("*").alias("copies"))
    first = F.col("run") * NUMBERED_AT_ONCE
    each = lambda runs: runs.select(*row, F.explode(F.sequence(first, F.least(first + NUMBERED_AT_ONCE, "copies") - 1)).alias("number"))
    runs = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("copies") - 1) / NUMBERED_AT_ONCE)))
    # Only the runs of very large groups move to other tasks.
    return each(groups.where(F.col("copies") <= NUMBERED_AT_ONCE).withColumn("run", F.lit(0).cast("long"))).unionByName(
        each(groups.where(F.col("copies") > NUMBERED_AT_ONCE).withColumn("run", runs).repartition(F.xxhash64(*row, "run"))))


def fit_trees(spark: SparkSession, labelled: tuple[np.ndarray, np.ndarray, np.ndarray], setting: Setting) -> DataFrame:
    """The final tree model of a setting on :func:`labelled_arrays`, one row per tree; a forest's trees grow in parallel."""
    share_package(spark)
    data, options = spark.sparkContext.broadcast(labelled[:2]), setting.options
    tasks = 1 if setting.model == "boosted" else min(options["trees"], 50)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for task in batch["id"]:
                if setting.model == "boosted":
                    trees = ensembles.fit_boosted(*data.value, options["trees"], options["depth"], SEED)
                else:
                    trees = ensembles.fit_forest(*data.value, options["m"], range(task, options["trees"], tasks), SEED)
                yield pd.DataFrame(trees)

    return spark.range(0, tasks, 1, tasks).mapInPandas(fit, ensembles.TREES_SCHEMA)


# ---------------------------------------------------------- cross-validation

def joined_batches(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[list[pa.RecordBatch]]:
    """Successive batches in lists of at least so many rows; the last list may hold fewer."""
    held, size = [], 0
    for batch in (b for b in batches if len(b)):
        held.append(batch)
        size += len(batch)
        if size >= rows:
            yield held
            held, size = [], 0
    if held:
        yield held


def score_folds(design: DataFrame, group: list[Setting], fitted: dict[int, ensembles.TreeSums | LogisticFit],
                slices: int) -> list[tuple]:
    """Metrics of settings that share the model ``fitted`` for each fold, over every row of these folds."""
    return score_groups(design, [(group, fitted)], slices)


def score_groups(design: DataFrame, groups: list[tuple[list[Setting], dict[int, ensembles.TreeSums | LogisticFit]]],
                 slices: int) -> list[tuple]:
    """Metrics of groups of settings; those of a group share one model for each fold.

    One pass scores each row by its own fold's models. Scores are then compared within
    ``slices`` ranges of equal width, side by side; between ranges, numbers of rows are enough.
    """
    share_package(design.sparkSession)
    counts = [[s.options.get("trees") for s in group] for group, _ in groups]
    shared = design.sparkSession.sparkContext.broadcast({fold: [fitted[fold] for _, fitted in groups] for fold in groups[0][1]})

    def packed(held: dict[tuple, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        rows = []
        for (fold, setting, churned), parts in held.items():
            scores = np.sort(np.concatenate(parts))
            edges = np.searchsorted(scores, np.arange(slices + 1) / slices)
            edges[-1] = len(scores)
            rows += [(fold, setting, at, churned, scores[first:last].tobytes())
                     for at, (first, last) in enumerate(zip(edges[:-1], edges[1:])) if last > first]
        for at in range(0, len(rows), 1000):
            yield pa.record_batch([pa.array(c) for c in zip(*rows[at:at + 1000])], names=["fold", "setting", "slice", "churned", "scores"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for rows in joined_batches(batches, len(shared.value) * ensembles.ROWS_AT_ONCE):
            x, label, folds = (np.concatenate([part(b) for b in rows]) for part in (
                lambda b: ensembles.feature_rows(b["features"]), lambda b: b["label"].to_numpy(), lambda b: b["fold"].to_numpy()))
            for fold in np.intersect1d(folds, list(shared.value)).tolist():
                own = np.flatnonzero(folds == fold)
                rows_of_fold = x[own]
                scores = chain.from_iterable(model.probabilities(rows_of_fold, of) for model, of in zip(shared.value[fold], counts))
                for setting, found in enumerate(scores):
                    for churned in (False, True):
                        held[fold, setting, churned].append(found[label[own] == churned])
            size += len(x)
            if size >= SCORED_AT_ONCE:
                yield from packed(held)
                held, size = defaultdict(list), 0
        yield from packed(held)

    def compare(table: pa.Table) -> pa.Table:
        stayed, churned = (np.sort(np.frombuffer(b"".join(table.filter(pc.equal(table["churned"], side))["scores"].to_pylist())))
                           for side in (False, True))
        below, up_to = (np.searchsorted(stayed, churned, side).sum() for side in ("left", "right"))
        return pa.table({"fold": table["fold"][:1], "setting": table["setting"][:1], "slice": table["slice"][:1],
                         "churned": [len(churned)], "stayed": [len(stayed)], "wins": [float(below + up_to) / 2],
                         "caught": [int((churned > 0.5).sum())], "passed": [int((stayed <= 0.5).sum())]})

    scored = design.select("features", F.col("label").cast("double"), F.col("fold").cast("long")).where("label is not null")
    scored = scored.mapInArrow(score, "fold long, setting long, slice long, churned boolean, scores binary")
    rows = scored.groupBy("fold", "setting", "slice").applyInArrow(
        compare, "fold long, setting long, slice long, churned long, stayed long, wins double, caught long, passed long").collect()
    shared.unpersist()
    out = []
    for number, setting in enumerate(s for group, _ in groups for s in group):
        for fold in groups[0][1]:
            own = sorted((r for r in rows if (r["fold"], r["setting"]) == (fold, number)), key=lambda r: r["slice"])
            out.append((setting.model, setting.params, fold, *fold_metrics(own)))
    return out


def fold_metrics(slices: list) -> tuple[float, float | None, float | None]:
    """AUC, sensitivity and specificity at 0.5 from the counts of each range of scores, lowest first."""
    churned, stayed = sum(r["churned"] for r in slices), sum(r["stayed"] for r in slices)
    wins, lower = 0.0, 0
    for r in slices:
        wins, lower = wins + r["wins"] + float(r["churned"]) * lower, lower + r["stayed"]
    # Without one of the classes, the curve runs along an edge.
    auc = wins / churned / stayed if churned and stayed else 0.5 + 0.5 * bool(churned) - 0.5 * bool(stayed)
    return (auc, sum(r["caught"] for r in slices) / churned if churned else None,
            sum(r["passed"] for r in slices) / stayed if stayed else None)


def _cv_trees(design: DataFrame, settings: list[Setting], folds: int, labelled: tuple) -> list[tuple]:
    """Every fold of every tree setting, fitted in one task each; boosted settings of one depth share a fit."""
    spark = design.sparkSession
    share_package(spark)
    data = spark.sparkContext.broadcast(labelled)
    groups = [[s] for s in settings if s.model == "forest"]
    boosted = [s for s in settings if s.model == "boosted"]
    groups += [[s for s in boosted if s.options["depth"] == d] for d in sorted({s.options["depth"] for s in boosted})]
    # The longest fits come first.
    tasks = [(group, fold) for group in reversed(groups) for fold in range(folds)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        x, y, fold_of = data.value
        for number in (n for batch in batches for n in batch["id"]):
            group, fold = tasks[number]
            train = np.flatnonzero(fold_of != fold)
            if group[0].model == "forest":
                options = group[0].options
                train = train[:FOREST_TUNING_ROWS]
                trees = ensembles.fit_forest(x[train], y[train], options["m"], range(options["trees"]), SEED)
            else:
                most = max(s.options["trees"] for s in group)
                trees = ensembles.fit_boosted(x[train], y[train], most, group[0].options["depth"], SEED)
            yield pd.DataFrame({"task": [number], "trees": [pickle.dumps(ensembles.TreeSums(trees))]})

    fits = spark.range(0, len(tasks), 1, max(1, len(tasks))).mapInPandas(run, "task long, trees binary").persist()
    slices, found = 1 + design.count() // SCORED_AT_ONCE, []
    # Boosted trees are small, so all of them score a row in the same pass; forests are held here one at a time.
    for together in [[group] for group in groups if group[0].model == "forest"] + [[group for group in groups if group[0].model == "boosted"]]:
        fitted = []
        for group in together:
            own = {number: fold for number, (of, fold) in enumerate(tasks) if of is group}
            fitted.append((group, {own[r["task"]]: pickle.loads(r["trees"]) for r in fits.where(F.col("task").isin(*own)).collect()}))
        found += score_groups(design, fitted, slices) if fitted else []
    fits.unpersist()
    return found


def cross_validate(design: DataFrame, levels: dict[str, list[str]], settings: list[Setting],
                   folds: int = 10, labelled_rows: int = LABELLED_ROWS,
                   labelled: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> list[tuple]:
    """(model, params, fold, auc, sensitivity, specificity) for every setting and fold.

    ``design`` holds the training rows with ``features`` (array), ``label``
    and ``fold``; every step reads it again, so it should be a stored table. Tree models are
    fitted on at most ``labelled_rows`` of them, or on ``labelled`` if the caller has these
    arrays already; every row of a fold is scored.
    """
    rows, trees = [], [s for s in settings if s.model != "logistic"]
    logistic = [s for s in settings if s.model == "logistic"]
    if logistic:
        fitted = fit_logistic(design, independent_columns(levels), range(folds))
        rows = score_folds(design, logistic, fitted, 1 + design.count() // SCORED_AT_ONCE)
    if trees:
        rows += _cv_trees(design, trees, folds, labelled or labelled_arrays(design, labelled_rows))
    order = {(s.model, s.params): i for i, s in enumerate(settings)}
    return sorted(rows, key=lambda r: (order[(r[0], r[1])], r[2]))


def choose(rows: list[tuple], settings: list[Setting]) -> dict[str, str]:
    """Per family, the setting with the highest mean fold AUC (first listed on ties)."""
    best: dict[str, tuple[float, str]] = {}
    for s in settings:
        aucs = [r[3] for r in rows if r[0] == s.model and r[1] == s.params]
        if not aucs:
            continue
        mean = sum(aucs) / len(aucs)
        if s.model not in best or mean > best[s.model][0]:
            best[s.model] = (mean, s.params)
    return {k: v[1] for k, v in best.items()}
