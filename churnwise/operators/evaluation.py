"""Evaluation of churn scores against actual churn: classes, confusion, ROC, density.

Every operator takes any DataFrame with a label column (Yes/No) and a score
column, so the same code judges a rule-based score, a model's holdout
probabilities or a nightly batch. Rows are first reduced to one row per
distinct score (or per confusion cell); the ROC's running totals use the
range-partitioned helper in :mod:`ordering`, never a single-task window.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import is_labelled, rate
from churnwise.operators.describe import long_values
from churnwise.operators.ordering import exact_quantiles, running_sums
from churnwise.schema import LABEL, NEGATIVE, POSITIVE
from churnwise.session import collect_bounded, small_frame


def classify(df: DataFrame, score: str = "score", threshold: float = 0.5,
             name: str = "predicted") -> DataFrame:
    """Yes when the score is above the threshold; exactly the threshold is No."""
    s = F.col(score)
    pred = F.when(s.isNull(), F.lit(None).cast("string")).when(
        s > F.lit(threshold), F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE))
    return df.withColumn(name, pred)


def _cells(df: DataFrame, label: str, predicted: str) -> DataFrame:
    a, p = F.col(label), F.col(predicted)
    rows = df.filter(is_labelled(a))
    return rows.agg(
        F.count_if((p == POSITIVE) & (a == POSITIVE)).alias("tp"),
        F.count_if((p == POSITIVE) & (a == NEGATIVE)).alias("fp"),
        F.count_if((p == NEGATIVE) & (a == POSITIVE)).alias("fn"),
        F.count_if((p == NEGATIVE) & (a == NEGATIVE)).alias("tn"))


def confusion_matrix(df: DataFrame, label: str = LABEL, predicted: str = "predicted") -> DataFrame:
    """Always four rows (prediction, reference, freq), zero for an empty cell."""
    cells = F.array(*[
        F.struct(F.lit(p).alias("prediction"), F.lit(r).alias("reference"),
                 F.col(c).cast("bigint").alias("freq"))
        for p, r, c in [(NEGATIVE, NEGATIVE, "tn"), (NEGATIVE, POSITIVE, "fn"),
                        (POSITIVE, NEGATIVE, "fp"), (POSITIVE, POSITIVE, "tp")]])
    return _cells(df, label, predicted).select(F.inline(cells))


def classification_metrics(df: DataFrame, label: str = LABEL,
                           predicted: str = "predicted") -> DataFrame:
    """Counts, accuracy, recall, specificity, precision, F1 and Cohen's kappa."""
    c = _cells(df, label, predicted)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    prec = F.try_divide(tp, tp + fp)
    rec = F.try_divide(tp, tp + fn)
    po = F.try_divide(tp + tn, n)
    pe = F.try_divide((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), n * n)
    return c.select(
        *[F.col(x).cast("bigint") for x in ("tp", "fp", "fn", "tn")],
        (F.try_divide(tp + tn, n) * 100).alias("accuracy_pct"),
        (rec * 100).alias("recall_pct"),
        (F.try_divide(tn, tn + fp) * 100).alias("specificity_pct"),
        (prec * 100).alias("precision_pct"),
        F.try_divide(2 * prec * rec, prec + rec).alias("f1"),
        F.when(pe != 1, (po - pe) / (1 - pe)).alias("kappa"))


def score_counts(df: DataFrame, label: str = LABEL, score: str = "score") -> DataFrame:
    """Positive and negative rows per distinct score (labelled, scored rows)."""
    rows = df.filter(is_labelled(F.col(label)) & F.col(score).isNotNull())
    return rows.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == POSITIVE).alias("pos"),
        F.count_if(F.col(label) == NEGATIVE).alias("neg"))


def _running(df: DataFrame, label: str, score: str):
    counts = score_counts(df, label, score)
    run, grand = running_sums(counts, [F.col("threshold").desc()],
                              {"tp": "pos", "fp": "neg"})
    tot = grand.get((), {"tp": 0, "fp": 0})
    return run, int(tot["tp"]), int(tot["fp"])


def roc_curve(df: DataFrame, label: str = LABEL, score: str = "score") -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, plus the origin (null threshold)."""
    run, p, n = _running(df, label, score)
    pts = run.select(
        "threshold",
        (F.col("fp") / F.lit(n)).alias("fpr") if n else F.lit(None).cast("double").alias("fpr"),
        (F.col("tp") / F.lit(p)).alias("tpr") if p else F.lit(None).cast("double").alias("tpr"))
    origin = small_frame(df.sparkSession, [(None, 0.0, 0.0)],
                         "threshold double, fpr double, tpr double")
    return pts.unionByName(origin)


def roc_auc(df: DataFrame, label: str = LABEL, score: str = "score") -> DataFrame:
    """Pairwise area: share of (positive, negative) pairs ranked right, ties one half."""
    run, p, n = _running(df, label, score)
    # A negative at score s sits below the positives scored above s and ties
    # with the positives at s: running tp minus half the positives at s.
    wins = F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0))
    auc = (wins / F.lit(float(p) * float(n))) if p and n else F.lit(None).cast("double")
    return run.agg(auc.alias("auc")).select(
        F.lit(p).cast("bigint").alias("n_pos"), F.lit(n).cast("bigint").alias("n_neg"), "auc")


def approx_roc_auc(df: DataFrame, label: str = LABEL, score: str = "score",
                   buckets: int = 4096, relative_error: float = 1e-4) -> DataFrame:
    """Area under the ROC from equal-mass score buckets (no sort of the rows).

    Bucket edges are approximate quantiles of the scores (a bounded sketch);
    pairs that share a bucket count one half. Each bucket holds about
    1/``buckets`` of the rows besides any single repeated value, which bounds
    the error near 1 / (buckets x positive share x negative share).
    """
    rows = df.filter(is_labelled(F.col(label)) & F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("_s"), F.col(label).alias("_y"))
    model = QuantileDiscretizer(numBuckets=buckets, relativeError=relative_error,
                                inputCol="_s", outputCol="_b", handleInvalid="keep").fit(rows)
    per = model.transform(rows).groupBy("_b").agg(
        F.count_if(F.col("_y") == POSITIVE).alias("pos"),
        F.count_if(F.col("_y") == NEGATIVE).alias("neg"))
    # At most ``buckets`` + 1 rows: ordering them in one task is cheap.
    w = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding,
                                                       Window.currentRow)
    run = per.withColumn("tp", F.sum("pos").over(w))
    tot = run.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"),
                  F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0))
                  .alias("wins"))
    return tot.select(
        F.coalesce(F.col("p"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.when((F.col("p") > 0) & (F.col("n") > 0),
               F.col("wins") / (F.col("p").cast("double") * F.col("n").cast("double")))
         .alias("auc"))


def bandwidth(n: int, sd: float, iqr: float, lowest: float) -> float:
    """Silverman's rule: 0.9 min(sd, iqr / 1.34) n^-0.2.

    Where that minimum is 0, sd takes its place; where all scores are equal, their
    absolute value, or 1.
    """
    spread = min(sd, iqr / 1.34) or sd or abs(lowest) or 1.0
    return 0.9 * spread * n ** -0.2


def score_density(df: DataFrame, label: str = LABEL, score: str = "score",
                  points: int = 512) -> DataFrame:
    """Gaussian kernel density of the score per actual class on an even grid.

    Scores are reduced to distinct (class, score) counts; each count meets the
    broadcast grid of its class (``points`` rows per class) in the map stage,
    and the shuffle carries one partial sum per (class, point) per task.
    """
    spark = df.sparkSession
    rows = df.filter(is_labelled(F.col(label)) & F.col(score).isNotNull()).select(
        F.col(label).alias("churn"), F.col(score).cast("double").alias("_s"))
    per_class = rows.groupBy("churn").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("_s").alias("sd"),
        F.min("_s").alias("lo"), F.max("_s").alias("hi"))
    stats = {r["churn"]: r for r in collect_bounded(per_class, 2, "label classes")}
    quart = exact_quantiles(rows, "_s", "churn", [0.25, 0.75])
    grid = []
    for c, st in stats.items():
        n = st["n"]
        if n < 2:
            continue
        q1, q3 = quart[c]
        bw = bandwidth(n, st["sd"], q3 - q1, st["lo"])
        lo, hi = st["lo"] - 3 * bw, st["hi"] + 3 * bw
        for i in range(points):
            grid.append((c, i, lo + i * (hi - lo) / (points - 1), bw, n))
    grid_df = F.broadcast(small_frame(
        spark, grid, "churn string, point_index int, x double, bandwidth double, _n bigint"))
    counts = rows.groupBy("churn", "_s").agg(F.count(F.lit(1)).alias("_w"))
    z = (F.col("x") - F.col("_s")) / F.col("bandwidth")
    kern = F.col("_w") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    dens = counts.join(grid_df, "churn").groupBy("churn", "point_index", "x", "bandwidth", "_n") \
        .agg(F.sum(kern).alias("_k"))
    return dens.select("churn", "point_index", "x", "bandwidth",
                       (F.col("_k") / (F.col("_n") * F.col("bandwidth"))).alias("density"))


LEAST_SHARE = 1e-4


def score_drift(expected: DataFrame, actual: DataFrame, score: str = "score",
                bins: int = 10) -> DataFrame:
    """Population stability of a score: share of each bin in both sets and the PSI.

    Bin edges are the exact deciles (or ``bins``-quantiles) of the expected
    scores; each set is reduced to counts per bin with one aggregation, and
    only the ``bins`` rows are combined. psi sums (a - e) ln(a / e) over bins,
    where an empty bin counts as a share of ``LEAST_SHARE``.
    """
    spark = expected.sparkSession
    e_rows = expected.select(F.col(score).cast("double").alias("_s")).filter("_s IS NOT NULL")
    a_rows = actual.select(F.col(score).cast("double").alias("_s")).filter("_s IS NOT NULL")
    probs = [i / bins for i in range(1, bins)]
    edges = exact_quantiles(e_rows, "_s", None, probs)[None] if probs else []

    def binned(rows):
        b = F.lit(0)
        for edge in edges:
            b = b + F.when(F.col("_s") > F.lit(edge), F.lit(1)).otherwise(F.lit(0))
        return {r["_b"]: r["n"] for r in rows.groupBy(b.alias("_b"))
                .agg(F.count(F.lit(1)).alias("n")).collect()}

    e, a = binned(e_rows), binned(a_rows)
    ne, na = sum(e.values()), sum(a.values())
    out, psi = [], 0.0
    for i in range(bins):
        es = e.get(i, 0) / ne if ne else None
        as_ = a.get(i, 0) / na if na else None
        lo = edges[i - 1] if i > 0 else None
        hi = edges[i] if i < len(edges) else None
        if ne and na:
            held_e, held_a = max(es, LEAST_SHARE), max(as_, LEAST_SHARE)
            psi += (held_a - held_e) * math.log(held_a / held_e)
        out.append((i + 1, lo, hi, e.get(i, 0), a.get(i, 0), es, as_))
    return spark.createDataFrame(
        [(*r, psi) for r in out],
        "bin int, lower double, upper double, n_expected bigint, n_actual bigint, "
        "expected_share double, actual_share double, psi double")


def group_error_rates(scored: DataFrame, columns: list[str], label: str = LABEL, score: str = "churn_risk_score",
                      predicted: str = "predicted_churn") -> DataFrame:
    """How often each group is flagged: of all its rows, of its churners and of those who stayed."""
    groups = long_values(scored, columns, keep=[label, score, predicted]).groupBy("column_name", "value")
    churned, stayed, flagged = F.col(label) == POSITIVE, F.col(label) == NEGATIVE, F.col(predicted) == POSITIVE
    return groups.agg(
        F.count("*").alias("n_rows"), F.count_if(churned).alias("n_churned"),
        rate(F.count_if(churned), F.count("*"), 100.0).alias("churn_rate_pct"),
        rate(F.count_if(flagged), F.count("*"), 100.0).alias("flagged_pct"),
        rate(F.count_if(flagged & churned), F.count_if(churned), 100.0).alias("recall_pct"),
        rate(F.count_if(flagged & stayed), F.count_if(stayed), 100.0).alias("false_alarm_pct"),
        F.avg(score).alias("mean_score"))
