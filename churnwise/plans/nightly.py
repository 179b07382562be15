"""The whole night in one job: index, active extract, unseen values, scores and hit list.

Each step writes its table. Scores and hit list lie in one folder whose marker is written
last, so both come into use together. After a failed step the rest is skipped, and the
scores and hit list of the last good night stay in use. Every night adds its steps to the
run log.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import campaign
from churnwise.plans import ingest, scoring, tables
from churnwise.plans.publishing import published_model
from churnwise.schema import DATABASE, INDEX_SERIES
from churnwise.session import work_path
from churnwise.sources.index_series import with_parsed_body
from churnwise.sources.sinks import latest_version, mark_complete, new_version_path
from churnwise.sources.snapshot import ensure_database, point_table, stage_table

STEPS = ["index series", "active extract", "unseen levels", "scores", "hit list"]
LOG_TABLE = "night_log"
LOG = "night timestamp, data_dir string, position int, step string, status string, n_rows bigint, error string"


class NightFailed(RuntimeError):
    """A step found something that must not reach the scores."""


def results_path(spark: SparkSession, data_dir: str) -> str:
    folder = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return work_path(spark, "nights", folder)


def results_in_use(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Scores and hit list of the last night that ended well."""
    current = latest_version(spark, results_path(spark, data_dir))
    if current is None:
        raise FileNotFoundError(f"no night has ended well for {data_dir}")
    return spark.read.parquet(f"{current}/scores"), spark.read.parquet(f"{current}/hit_list")


def night_steps(spark: SparkSession, data_dir: str) -> list[Callable[[], DataFrame]]:
    """The functions behind STEPS; each writes its table and returns it."""
    version = new_version_path(results_path(spark, data_dir))

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{version}/{name}")
        return spark.read.parquet(f"{version}/{name}")

    def index_series() -> DataFrame:
        usable = with_parsed_body(tables.responses(spark, data_dir)).where(
            F.col("parsed") & (F.col("series_id") == INDEX_SERIES))
        if usable.isEmpty():
            raise NightFailed(f"no usable response for series {INDEX_SERIES}")
        return ingest.load_index_series(spark, data_dir)

    def active_extract() -> DataFrame:
        return stage_table(spark, tables.active(spark, data_dir), "active_extract")

    def unseen_levels() -> DataFrame:
        levels = published_model(spark, data_dir).levels()
        return stage_table(spark, scoring.values_outside(tables.active(spark, data_dir), levels), "unseen_levels")

    def scores() -> DataFrame:
        return written(scoring.scored_active(spark, data_dir, ("total_charges", "monthly_charges")), "scores")

    def hit_list() -> DataFrame:
        scored = spark.read.parquet(f"{version}/scores")
        found = written(campaign.retention_targets(scored, score="churn_risk_score", label=None), "hit_list")
        mark_complete(spark, version)
        return found

    return [index_series, active_extract, unseen_levels, scores, hit_list]


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all steps of the night; one row per step with its status and number of rows.

    A step fails if it ends in an error, or if the extract holds values that the published
    model never saw. The run log also keeps the error.
    """
    night, log, failed = dt.datetime.now(), [], False
    for position, (step, run) in enumerate(zip(STEPS, night_steps(spark, data_dir)), 1):
        status, n_rows, error = "skipped", None, None
        if not failed:
            try:
                n_rows = run().count()
                failed = step == "unseen levels" and n_rows > 0
            except Exception as problem:
                failed, error = True, f"{type(problem).__name__}: {problem}"[:2000]
            status = "failed" if failed else "done"
        log.append((night, data_dir, position, step, status, n_rows, error))
    rows = spark.createDataFrame(log, LOG).coalesce(1)
    path = f"{ensure_database(spark)}/{LOG_TABLE}"
    rows.write.mode("append").parquet(path)
    point_table(spark, f"{DATABASE}.{LOG_TABLE}", path, rows.schema)
    return rows.select("position", "step", "status", "n_rows")
