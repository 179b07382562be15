"""Model training jobs: split, folds, encodings, cross-validation, final models.

Training state is written once per state of the input files to a model store on
the shared work folder: the split and fold tables, the fitted level lists, the
peer means and index series the features used, the cross-validation results
of each family and the final fitted models. Every job looks up the store of the
files as they are now and only computes what is missing. A new snapshot or a new
index response therefore leads to a new store, and the expensive steps still run
once per input and survive lost executors (the tables are written, not cached).
Nightly scoring doesn't read the store; it uses the published model.
"""

from __future__ import annotations

import hashlib
import threading

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import label_value
from churnwise.operators import campaign, encoding, ensembles, evaluation, features as feat, models, sampling
from churnwise.plans import tables
from churnwise.plans.customer_view import MODEL_FRAME_SQL
from churnwise.schema import DEMOGRAPHIC, FEATURE_NAMES, FEATURE_SCHEMA, ID, LABEL
from churnwise.session import work_path
from churnwise.sources.sinks import data_files, latest_version, read_csv_declared, write_csv_replace, write_version

_LOCK = threading.RLock()


def input_identity(spark: SparkSession, data_dir: str) -> str:
    """Identity of the snapshot and index files: names, sizes and times, without reading them."""
    found = []
    for table in (tables.CUSTOMERS, tables.RESPONSES):
        files = data_files(spark, tables.table_path(data_dir, table))
        found += files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return repr(found)


def default_settings() -> list[models.Setting]:
    """The tuning grid: logistic, forest of 500 trees over 2/18/34 features per
    split, boosted trees over 50/100/150 trees x depth 1/2/3."""
    return models.logistic_settings() + models.forest_settings() + models.boosted_settings()


class ModelStore:
    """Training artifacts of one labelled snapshot, kept on shared storage."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 settings: list[models.Setting] | None = None):
        self.spark, self.data_dir = spark, data_dir
        self.settings = settings or default_settings()
        params = repr([(s.model, s.params, sorted(s.options.items())) for s in self.settings])
        key = hashlib.md5(f"{input_identity(spark, data_dir)}|{params}".encode()).hexdigest()[:16]
        self.root = work_path(spark, "models", key)
        self._levels: dict[str, list[str]] | None = None
        self._labelled: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    # -- small helpers -------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _table(self, name: str, build) -> DataFrame:
        """The stored table ``name``, written from ``build()`` the first time."""
        with _LOCK:
            current = latest_version(self.spark, self.path(name))
            if current is None:
                current = write_version(build(), self.path(name))
            return self.spark.read.parquet(current)

    # -- data ----------------------------------------------------------
    def series(self) -> DataFrame:
        """The index series the features were built with (saved for scoring)."""
        return self._table("series", lambda: tables.index_series(self.spark, self.data_dir))

    def peer_means(self) -> DataFrame:
        """Contract peer means of the training snapshot (saved for scoring)."""
        clean = feat.clean_snapshot(tables.customers(self.spark, self.data_dir))
        return self._table("peer_means", lambda: feat.contract_peer_means(clean))

    def features(self) -> DataFrame:
        """The feature view built from the saved series and peer means, as scoring is."""
        clean = feat.clean_snapshot(tables.customers(self.spark, self.data_dir))
        return feat.customer_features(clean, feat.collect_series(self.spark, self.series()),
                                      feat.bounded_peer_means(self.spark, self.peer_means()))

    def split(self) -> DataFrame:
        """Model frame rows with split 'train' or 'holdout' (written once)."""
        return self._table("split", lambda: sampling.stratified_split(
            feat.complete_rows(self.features())))

    def folds(self) -> DataFrame:
        """Training rows with their cross-validation fold."""
        return self.numbered_folds().drop(sampling.COPY)

    def numbered_folds(self) -> DataFrame:
        """Training rows with their fold and the number of each copy in it (written once)."""
        return self._table("numbered_folds", lambda: sampling.stratified_folds(
            self.split().filter(F.col("split") == "train").drop("split"), levels=self.levels(), numbered=True))

    def levels_table(self) -> DataFrame:
        return self._table("levels", lambda: encoding.category_levels(
            self.split().drop("split")))

    def levels(self) -> dict[str, list[str]]:
        """Level lists per text column (collected once, size checked)."""
        with _LOCK:
            if self._levels is None:
                self._levels = encoding.level_lists(self.levels_table())
            return self._levels

    def train_design(self) -> DataFrame:
        """Design rows of the training folds, with their fold and the number of each copy in it.

        They are encoded whenever they are read: this takes less time and disk than storing them.
        """
        return self.numbered_folds().select(ID, F.array(*encoding.design_columns(self.levels())).alias("features"),
                                            label_value(F.col(LABEL)).alias("label"), "fold", sampling.COPY)

    def labelled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bounded set of training rows that tree models are fitted on, chosen once."""
        with _LOCK:
            if self._labelled is None:
                self._labelled = models.labelled_arrays(self.train_design())
            return self._labelled

    def keep(self) -> list[int]:
        """Design positions that the logistic model uses (the independent columns)."""
        return models.independent_columns(self.levels())

    def holdout(self) -> DataFrame:
        return self.split().filter(F.col("split") == "holdout").drop("split")

    def holdout_design(self) -> DataFrame:
        h = self.holdout()
        lv = self.levels()
        return h.select(ID, LABEL, F.array(*encoding.design_columns(lv)).alias("features"),
                        label_value(F.col(LABEL)).alias("label"))

    # -- cross-validation and final models -----------------------------
    def cv(self, family: str) -> DataFrame:
        settings = [s for s in self.settings if s.model == family]

        def build():
            labelled = None if family == "logistic" else self.labelled()
            rows = models.cross_validate(self.train_design(), self.levels(), settings, labelled=labelled)
            return self.spark.createDataFrame(rows, models.CV_SCHEMA)
        return self._table(f"cv_{family}", build)

    def chosen(self, family: str) -> models.Setting:
        settings = [s for s in self.settings if s.model == family]
        rows = [tuple(r) for r in self.cv(family).collect()]
        params = models.choose(rows, settings)[family]
        return next(s for s in settings if s.params == params)

    def tree_table(self, family: str) -> DataFrame:
        """The final forest or boosted model, one row per tree, fitted once."""
        return self._table(f"model_{family}", lambda: models.fit_trees(self.spark, self.labelled(), self.chosen(family)))

    def trees(self, family: str) -> list[dict]:
        return ensembles.collect_trees(self.tree_table(family))

    def logistic(self) -> models.LogisticFit:
        """The final logistic model; its intercept is stored at position -1."""
        def build():
            fit = models.fit_logistic(self.train_design(), self.keep())[None]
            rows = [(-1, fit.intercept), *zip(fit.keep, fit.weights.tolist())]
            return self.spark.createDataFrame(rows, "position int, weight double").coalesce(1)
        (_, intercept), *rest = sorted(map(tuple, self._table("model_logistic", build).collect()))
        return models.LogisticFit([i for i, _ in rest], intercept, [weight for _, weight in rest])

    def holdout_probabilities(self, family: str) -> DataFrame:
        """customer_id, churn and the probability of Yes for every holdout row."""
        if family == "logistic":
            out = models.logistic_probability(self.logistic(), self.holdout_design())
        else:
            out = ensembles.with_probability(self.holdout_design(), self.trees(family))
        return out.select(ID, LABEL, F.col("probability_yes").alias("probability"))


_STORES: dict[tuple, ModelStore] = {}


def store(spark: SparkSession, data_dir: str) -> ModelStore:
    """The store of the input files as they are now."""
    current = ModelStore(spark, data_dir)
    with _LOCK:
        return _STORES.setdefault((id(spark), current.root), current)


# ------------------------------------------------------------------ jobs

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, data_dir).split()


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, data_dir).folds()


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, data_dir).holdout()


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, data_dir).levels_table()


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    s = store(spark, data_dir)
    frame = s.split().drop("split")
    return encoding.design_matrix(frame, s.levels())


def one_hot_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    s = store(spark, data_dir)
    return encoding.one_hot_all_levels(s.split().drop("split"), s.levels())


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, data_dir).holdout_probabilities("logistic")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    s = store(spark, data_dir)
    m = s.logistic()
    names = encoding.design_names(s.levels(), drop_first=True)
    rows = [("(Intercept)", m.intercept)] + [(names[i], float(c)) for i, c in zip(m.keep, m.weights)]
    return spark.createDataFrame(rows, "term string, estimate double")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, data_dir).holdout_probabilities("forest")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, data_dir).holdout_probabilities("boosted")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    s = store(spark, data_dir)
    parts = [s.cv(f) for f in models.FAMILIES]
    cv = parts[0].unionByName(parts[1]).unionByName(parts[2])
    chosen = [(f, s.chosen(f).params) for f in models.FAMILIES]
    picks = spark.createDataFrame(chosen, "model string, params string").withColumn(
        "chosen", F.lit(True))
    return (cv.join(F.broadcast(picks), ["model", "params"], "left")
              .withColumn("chosen", F.coalesce(F.col("chosen"), F.lit(False))))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the chosen settings' fold AUCs per family; best by median."""
    cv = cross_validate(spark, data_dir).filter("chosen")
    q = F.percentile("auc", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    per = cv.groupBy("model").agg(
        F.min("auc").alias("min_auc"), q.alias("_q"), F.avg("auc").alias("mean_auc"),
        F.max("auc").alias("max_auc"))
    rank = F.array_position(F.array(*[F.lit(f) for f in models.FAMILIES]), F.col("model"))
    per = per.select("model", "min_auc", F.col("_q")[0].alias("q1_auc"),
                     F.col("_q")[1].alias("median_auc"), "mean_auc",
                     F.col("_q")[2].alias("q3_auc"), "max_auc", rank.alias("_r"))
    best = per.orderBy(F.col("median_auc").desc(), F.col("_r").asc()).select("model").limit(1)
    best = best.withColumn("best", F.lit(True))
    return (per.join(F.broadcast(best), "model", "left")
               .select("model", "min_auc", "q1_auc", "median_auc", "mean_auc", "q3_auc",
                       "max_auc", F.coalesce(F.col("best"), F.lit(False)).alias("best")))


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    p = store(spark, data_dir).holdout_probabilities("boosted")
    return evaluation.classify(p, "probability")


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = score_holdout(spark, data_dir)
    auc = evaluation.roc_auc(scored, score="probability")
    m = evaluation.classification_metrics(scored)
    return _evaluation_row(auc, m)


def _evaluation_row(auc: DataFrame, m: DataFrame) -> DataFrame:
    # Both inputs are one-row aggregates; only those two rows are combined.
    a, r = auc.first(), m.first()
    row = [((a["n_pos"] or 0) + (a["n_neg"] or 0), a["auc"], r["accuracy_pct"],
            r["recall_pct"], r["specificity_pct"])]
    return auc.sparkSession.createDataFrame(
        row, "n_rows bigint, auc double, accuracy_pct double, recall_pct double, "
             "specificity_pct double")


def feature_importance(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    s = store(spark, data_dir)
    names = encoding.design_names(s.levels(), drop_first=True)
    imp = ensembles.importances(s.trees("boosted"), len(names))
    rows = sorted(((names[i], float(v)) for i, v in enumerate(imp) if v > 0),
                  key=lambda t: (-t[1], t[0]))[:k]
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


def holdout_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(score_holdout(spark, data_dir))


def holdout_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gains table of the final model on the holdout rows."""
    return campaign.gains(store(spark, data_dir).holdout_probabilities("boosted"))


def holdout_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(score_holdout(spark, data_dir), score="probability")


def scored_holdout(s: ModelStore) -> DataFrame:
    """Holdout customers with features, score and class."""
    rows = s.holdout().select(*FEATURE_NAMES)
    design = F.array(*encoding.design_columns(s.levels()))
    scored = ensembles.with_probability(rows.withColumn("features", design), s.trees("boosted")).drop("features")
    return evaluation.classify(scored.withColumnRenamed("probability_yes", "churn_risk_score"),
                               "churn_risk_score", name="predicted_churn")


def group_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the final model flags or misses some groups of people more than others."""
    return evaluation.group_error_rates(scored_holdout(store(spark, data_dir)), DEMOGRAPHIC)


def scored_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored holdout customers, written as headed CSV."""
    out = scored_holdout(store(spark, data_dir))
    path = work_path(spark, "exports", "scored_roster")
    write_csv_replace(out, path)
    schema = T.StructType(FEATURE_SCHEMA.fields + [
        T.StructField("churn_risk_score", T.DoubleType(), True),
        T.StructField("predicted_churn", T.StringType(), True)])
    return read_csv_declared(spark, path, schema)


# Reference SQL (DuckDB) for the sampling and encoding jobs.

_FEATURE_LIST = ", ".join(FEATURE_NAMES)
_OTHER_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in FEATURE_NAMES
                         if c not in (ID, LABEL))

STRATIFIED_SPLIT_SQL = f"""
WITH o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY churn ORDER BY md5('42:' || customer_id),
                               customer_id, {_OTHER_ORDER}) AS pos,
         COUNT(*) OVER (PARTITION BY churn) AS n
  FROM ({MODEL_FRAME_SQL}) m)
SELECT {_FEATURE_LIST}, CASE WHEN pos <= ceil(0.7 * n) THEN 'train' ELSE 'holdout' END AS split
FROM o
"""

STRATIFIED_FOLDS_SQL = f"""
WITH t AS (SELECT * FROM ({STRATIFIED_SPLIT_SQL}) s WHERE split = 'train'),
o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY churn ORDER BY md5('fold:42:' || customer_id),
                               customer_id, {_OTHER_ORDER}) AS pos
  FROM t)
SELECT {_FEATURE_LIST}, CAST((pos - 1) % 10 AS INTEGER) AS fold FROM o
"""

HOLDOUT_ROWS_SQL = f"""
SELECT {_FEATURE_LIST} FROM ({STRATIFIED_SPLIT_SQL}) s WHERE split = 'holdout'
"""

_TEXT = encoding.TEXT_COLUMNS

CATEGORY_LEVELS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, v AS level,
       CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS level_index
FROM (SELECT DISTINCT {c} AS v FROM ({MODEL_FRAME_SQL}) m WHERE {c} IS NOT NULL) d"""
    for c in _TEXT)

# Documented value domains of the text predictors, each in code-point order;
# the SQL statements of the encodings spell their indicator columns out.
DOMAINS = {
    "gender": ["Female", "Male"],
    "partner": ["No", "Yes"],
    "dependents": ["No", "Yes"],
    "phone_service": ["No", "Yes"],
    "multiple_lines": ["No", "No phone service", "Yes"],
    "internet_service": ["DSL", "Fiber optic", "No"],
    "online_security": ["No", "No internet service", "Yes"],
    "online_backup": ["No", "No internet service", "Yes"],
    "device_protection": ["No", "No internet service", "Yes"],
    "tech_support": ["No", "No internet service", "Yes"],
    "streaming_tv": ["No", "No internet service", "Yes"],
    "streaming_movies": ["No", "No internet service", "Yes"],
    "contract": ["Month-to-month", "One year", "Two year"],
    "paperless_billing": ["No", "Yes"],
    "payment_method": ["Bank transfer (automatic)", "Credit card (automatic)",
                       "Electronic check", "Mailed check"],
}

_NUM_SQL = [f"CAST({c} AS DOUBLE)" for c in encoding.NUMERIC]


def _indicators(drop_first: bool, sql_type: str) -> list[tuple[str, str]]:
    out = []
    for c, values in DOMAINS.items():
        for v in values[1 if drop_first else 0:]:
            out.append((encoding.safe_name(c, v),
                        f"CAST(CASE WHEN {c} = '{v}' THEN 1 ELSE 0 END AS {sql_type})"))
    return out


DESIGN_MATRIX_SQL = f"""
SELECT customer_id,
       [{", ".join(_NUM_SQL + [e for _, e in _indicators(True, "DOUBLE")])}] AS features,
       CASE WHEN churn = 'Yes' THEN 1.0 ELSE 0.0 END AS label
FROM ({MODEL_FRAME_SQL}) m
"""

ONE_HOT_ALL_LEVELS_SQL = f"""
SELECT customer_id,
       {", ".join(f"{e} AS {c}" for e, c in zip(_NUM_SQL, encoding.NUMERIC))},
       {", ".join(f"{e} AS {n}" for n, e in _indicators(False, "INTEGER"))},
       CASE WHEN churn = 'Yes' THEN 1.0 ELSE 0.0 END AS label
FROM ({MODEL_FRAME_SQL}) m
"""
