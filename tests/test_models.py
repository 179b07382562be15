"""Model machinery on the small tables, with a small tuning grid to keep fits quick.

The quality of the full grid is checked separately on the larger tables; here
the laws are checked: prefix boosting equals a shorter fit, cross-validation
covers every setting and fold, and the nightly path reproduces the holdout scores.
"""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnwise.operators import ensembles, models, sampling
from churnwise.plans import modelling
from churnwise.plans.modelling import ModelStore
from churnwise.schema import FEATURE_NAMES

SMALL_GRID = (models.logistic_settings()
              + models.forest_settings(features_per_split=(2, 34), trees=20)
              + models.boosted_settings(trees=(5, 10), depths=(1, 2)))


@pytest.fixture(scope="module")
def store(spark, tiny_dir):
    return ModelStore(spark, tiny_dir, settings=SMALL_GRID)


def _probs(df, col):
    return sorted((r["customer_id"], round(r[col], 12)) for r in df.collect())


def test_prefix_of_boosting_equals_shorter_fit(store):
    x, y, _ = models.labelled_arrays(store.train_design(), 2000)
    assert ensembles.fit_boosted(x, y, 10, 2, 1)[:5] == ensembles.fit_boosted(x, y, 5, 2, 1)


def test_copies_enter_the_labelled_rows_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(models, "NUMBERED_AT_ONCE", 70)
    # Made-up rows, a third of them exact copies.
    rows = [(str(n), [float(n)], 0.0, n % 10) for n in range(2000)] + [("copy", [-1.0], 1.0, 3)] * 1000
    design = spark.createDataFrame(rows, "customer_id string, features array<double>, label double, fold int")
    assert 0.25 < models.labelled_arrays(design, 600)[1].mean() < 0.42
    assert sorted(models.labelled_arrays(design, 5000)[0][:, 0]) == sorted(r[1][0] for r in rows)


def test_tree_splits_where_the_labels_change():
    x = np.array([[n, n % 2] for n in range(400)], float)
    tree = ensembles.fit_boosted(x, (x[:, 0] >= 170).astype(float), 1, 1, 3)[0]
    assert tree["feature"][0] == 0 and 140 <= tree["cut"][0] <= 200


def test_rows_reach_their_leaves_and_share_conditions():
    # Made-up rows, some with a missing value, in a number that fills no whole word of bits.
    random = np.random.default_rng(8)
    x = np.column_stack([random.normal(size=1003), random.integers(0, 2, (1003, 3))])
    trees = ensembles.fit_forest(x, (x.sum(axis=1) + random.normal(size=1003) > 1).astype(float), 2, range(30), 4)
    x[::50, 0] = np.nan
    sums = ensembles.TreeSums(trees)
    for found, count in zip(sums.probabilities(x, [30, 0, 7]), (30, 0, 7)):
        assert found.tolist() == (sum((ensembles.tree_values(tree, x) for tree in trees[:count]), np.zeros(1003)) / max(1, count)).tolist()
    splits = sum(child >= 0 for tree in trees for child in tree["child"])
    assert len(sums.conditions(x)) <= 3 + ensembles.BINS < splits
    assert len(ensembles.TreeSums([]).probabilities(x)[0]) == 1003


def test_small_batches_are_scored_together():
    batches = [pa.record_batch([pa.array(range(n))], names=["n"]) for n in (4, 0, 5, 3, 9, 1)]
    assert [sum(map(len, rows)) for rows in models.joined_batches(iter(batches), 8)] == [9, 12, 1]


def test_cross_validation_covers_every_setting_and_fold(store):
    for family in models.FAMILIES:
        cv = store.cv(family)
        n_settings = sum(1 for s in SMALL_GRID if s.model == family)
        assert cv.count() == 10 * n_settings
        assert cv.select("fold").distinct().count() == 10
        bad = cv.filter((F.col("auc") < 0) | (F.col("auc") > 1)
                        | F.col("sensitivity").isNull()).count()
        assert bad == 0


def test_every_row_of_a_fold_is_scored(store):
    design = store.train_design().persist()
    settings = models.forest_settings((2,), trees=3) + models.boosted_settings((2, 4), (1,))
    found = models.cross_validate(design, store.levels(), settings, folds=2, labelled_rows=200)
    sizes = {(r["fold"], r["label"]): r["count"] for r in design.groupBy("fold", "label").count().collect()}
    assert len(found) == 6
    for _, _, fold, _, sensitivity, specificity in found:
        for share, label in ((sensitivity, 1.0), (specificity, 0.0)):
            hits = share * sizes[fold, label]
            assert abs(hits - round(hits)) < 1e-6
    design.unpersist()


def test_fold_metrics_equal_counting_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(models, "SCORED_AT_ONCE", 150)
    # Made-up rows; whole numbers give many equal scores.
    random = np.random.default_rng(5)
    x = random.integers(0, 6, (600, 3)).astype(float)
    y = (x.sum(axis=1) + random.normal(0, 3, 600) > 8).astype(float)
    fold = np.arange(600) % 2
    design = spark.createDataFrame([(a.tolist(), float(b), int(c)) for a, b, c in zip(x, y, fold)],
                                   "features array<double>, label double, fold int")
    trees = {f: ensembles.fit_boosted(x[fold != f], y[fold != f], 6, 2, 1) for f in (0, 1)}
    settings = models.boosted_settings((2, 6), (2,))
    found = models.score_folds(design, settings, {f: ensembles.TreeSums(t) for f, t in trees.items()}, slices=4)
    assert len(found) == 4
    for (_, params, f, *metrics), count in zip(found, (2, 2, 6, 6)):
        own = trees[f][:count]
        sums = own[0]["base"] + sum(ensembles.tree_values(tree, x[fold == f]) for tree in own)
        score, label = 1 / (1 + np.exp(-sums)), y[fold == f] == 1
        above = score[label][:, None] - score[~label][None, :]
        expected = ((above > 0) + 0.5 * (above == 0)).mean(), (score[label] > 0.5).mean(), (score[~label] <= 0.5).mean()
        assert params == f"trees={count},depth=2" and metrics == pytest.approx(expected)


def test_probabilities_in_unit_interval(store):
    for family in models.FAMILIES:
        p = store.holdout_probabilities(family)
        assert p.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
        assert p.count() == store.holdout().count()


def test_scored_roster_holds_every_holdout_customer(spark, store, tiny_dir, monkeypatch):
    monkeypatch.setattr(modelling, "store", lambda *_: store)
    found = modelling.scored_roster(spark, tiny_dir)
    assert found.select(*FEATURE_NAMES).exceptAll(store.holdout().select(*FEATURE_NAMES)).count() == 0
    assert _probs(found, "churn_risk_score") == _probs(store.holdout_probabilities("boosted"), "probability")


def test_logistic_fits_balance_chances_and_labels(spark):
    # Made-up rows; the last column never varies, and each fold is left out once.
    random = np.random.default_rng(3)
    x = np.column_stack([random.normal(50, 20, 900), random.integers(0, 2, 900), np.full(900, 7.0)])
    y = (x[:, 0] / 20 + x[:, 1] + random.logistic(0, 1, 900) > 3).astype(float)
    fold = np.arange(900) % 3
    design = spark.createDataFrame([(a.tolist(), float(b), int(c)) for a, b, c in zip(x, y, fold)],
                                   "features array<double>, label double, fold int").repartition(5)
    fits = models.fit_logistic(design, [0, 1, 2], [None, 0, 1, 2])
    for own, fit in fits.items():
        used = fold != (-1 if own is None else own)
        slope = x[used].T @ (y[used] - fit.probabilities(x[used])[0])
        assert np.abs(slope).max() < 1e-6 and fit.weights[2] == pytest.approx(0, abs=1e-12)
    direct = models.logistic_probability(fits[None], design).toPandas()
    assert direct["probability_yes"].to_numpy() == pytest.approx(fits[None].probabilities(np.array(direct["features"].tolist()))[0])


def test_logistic_fits_share_passes_and_shuffle_no_rows(spark, monkeypatch):
    passes, step = [], models.newton_sums
    monkeypatch.setattr(models, "newton_sums", lambda *given: passes.append(1) or step(*given))
    design = spark.createDataFrame([([float(n % 7)], float(n % 3 == 0), n % 10) for n in range(300)],
                                   "features array<double>, label double, fold int")
    assert len(models.fit_logistic(design, [0], range(10))) == 10 and len(passes) < 10


def test_numbered_rows_are_chosen_without_grouping_them(spark, monkeypatch):
    # Made-up rows with many exact copies; those of customer 7 bring no number.
    rows = spark.range(4000).selectExpr("cast(if(id < 2000, id % 50, id) as string) customer_id", "'No' churn")
    design = sampling.stratified_folds(rows, numbered=True).selectExpr(
        "customer_id", "array(cast(customer_id as double)) features", "1.0D label", "fold", "if(customer_id = '7', null, copy) copy")
    plain, grouped, number = models.labelled_arrays(design.drop("copy"), 300), [], models.numbered_copies
    monkeypatch.setattr(models, "numbered_copies", lambda *given: grouped.append(given[0].count()) or number(*given))
    found = models.labelled_arrays(design, 300)
    assert grouped == [40] and len(found[0]) == 300
    assert all((a == b).all() for a, b in zip(found, plain))


def test_boosted_settings_score_the_folds_in_one_pass(store, monkeypatch):
    passes, score = [], models.score_groups
    monkeypatch.setattr(models, "score_groups", lambda *given: passes.append(len(given[1])) or score(*given))
    found = models.cross_validate(store.train_design(), store.levels(), models.boosted_settings((2, 4), (1, 2, 3)), folds=2, labelled_rows=200)
    assert passes == [3] and len(found) == 12
