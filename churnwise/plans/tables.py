"""Where the jobs find their input tables, and the shared feature-view plan.

A data folder holds one Parquet table per name: ``telco_customers`` (the
labelled snapshot), ``telco_active`` (the extract to score) and
``index_responses`` (landed price-index responses).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators.features import build_features
from churnwise.sources.index_series import latest_series, read_responses
from churnwise.sources.snapshot import read_active, read_snapshot

CUSTOMERS = "telco_customers"
ACTIVE = "telco_active"
RESPONSES = "index_responses"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_snapshot(spark, table_path(data_dir, CUSTOMERS))


def active(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_active(spark, table_path(data_dir, ACTIVE))


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_responses(spark, table_path(data_dir, RESPONSES))


def index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest complete vintage of the feature series, one row per month."""
    return latest_series(responses(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25-column customer feature view of the snapshot in ``data_dir``."""
    return build_features(spark, customers(spark, data_dir), index_series(spark, data_dir))
