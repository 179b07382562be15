"""Checks of jobs that have no exact SQL statement: bounds, brute force and laws."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.plans import modelling, statistics


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_approx_quantiles_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    feats = modelling.tables.features(spark, d).filter(F.col("monthly_charges").isNotNull())
    values = {}
    for r in feats.select("churn", "monthly_charges").collect():
        values.setdefault(r["churn"], []).append(r["monthly_charges"])
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p90": 0.9, "p99": 0.99}
    for r in statistics.approx_charge_quantiles(spark, d).collect():
        v = sorted(values[r["churn"]])
        n = len(v)
        assert r["n"] == n
        for name, p in probs.items():
            target = math.ceil(p * n)
            # ranks (1..n) the reported value occupies among the ascending values
            lo = sum(1 for x in v if x < r[name]) + 1
            hi = sum(1 for x in v if x <= r[name])
            assert hi >= lo, "reported value must be a value of the group"
            assert lo - 0.001 * n <= target <= hi + 0.001 * n or \
                abs(target - lo) <= 0.001 * n or abs(target - hi) <= 0.001 * n


def test_logistic_coefficients_match_newton(spark, tiny_dir):
    store = modelling.store(spark, tiny_dir)
    keep = modelling.models.independent_columns(store.levels())
    rows = store.train_design().select("features", "label").collect()
    x = np.array([[r["features"][i] for i in keep] for r in rows])
    x = np.hstack([np.ones((len(rows), 1)), x])
    y = np.array([r["label"] for r in rows])
    beta = np.zeros(x.shape[1])
    for _ in range(100):                      # Newton-Raphson on the log-likelihood
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    got = modelling.logistic_coefficients(spark, tiny_dir).collect()
    assert got[0]["term"] == "(Intercept)" and len(got) == len(beta) == 25
    for r, b in zip(got, beta):
        assert math.isclose(r["estimate"], b, rel_tol=1e-4, abs_tol=1e-6), (r["term"], b)


def test_segment_shares_sum_to_one(spark, odd_dir):
    shares = statistics.segment_shares(spark, odd_dir)
    sums = shares.groupBy("segment_column", "segment").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-12 for r in sums)


def test_deviations_sum_to_zero_per_contract(spark, odd_dir):
    feats = modelling.tables.features(spark, odd_dir)
    per = feats.groupBy("contract").agg(F.sum("charge_diff_from_avg").alias("s"),
                                        F.count("monthly_charges").alias("n")).collect()
    assert all(abs(r["s"]) < 1e-6 * max(1, r["n"]) for r in per)


def test_split_is_disjoint_complete_and_exact(spark, odd_dir):
    split = modelling.stratified_split(spark, odd_dir)
    frame = modelling.tables.features(spark, odd_dir).dropna()
    assert split.drop("split").exceptAll(frame).count() == 0
    assert frame.exceptAll(split.drop("split")).count() == 0
    for r in split.groupBy("churn").agg(F.count(F.lit(1)).alias("n"),
                                         F.count_if(F.col("split") == "train").alias("t")).collect():
        assert r["t"] == math.ceil(0.7 * r["n"] - 1e-9) or r["t"] == -(-7 * r["n"] // 10)


def test_roc_curve_is_monotone_and_ends_at_one(spark, tiny_dir):
    from churnwise.operators.evaluation import roc_curve
    df = modelling.tables.features(spark, tiny_dir).filter(F.col("churn").isin("No", "Yes"))
    df = df.withColumn("score", F.col("tenure").cast("double") * -1)
    pts = sorted((r["threshold"] if r["threshold"] is not None else float("inf"),
                  r["fpr"], r["tpr"]) for r in roc_curve(df).collect())
    pts = sorted(pts, key=lambda t: -t[0])
    assert all(a[1] <= b[1] and a[2] <= b[2] for a, b in zip(pts, pts[1:]))
    assert pts[-1][1:] == (1.0, 1.0)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_feature_snapshot_csv_round_trip_is_exact(spark, request, which):
    from churnwise.plans.customer_view import export_feature_snapshot
    d = request.getfixturevalue(which)
    as_csv = export_feature_snapshot(spark, d, fmt="csv")
    as_parquet = export_feature_snapshot(spark, d, fmt="parquet")
    assert as_csv.dtypes == as_parquet.dtypes
    assert as_csv.exceptAll(as_parquet).count() == 0
    assert as_parquet.exceptAll(as_csv).count() == 0
