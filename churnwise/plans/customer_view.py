"""Jobs around the customer feature view: build, freeze, peer means, gaps, model frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import features as feat
from churnwise.plans import tables
from churnwise.plans.ingest import LOAD_INDEX_SERIES_SQL
from churnwise.schema import CURRENT_INDEX, FEATURE_SCHEMA, RAW_NAMES, RENAMES, SNAPSHOT_DATE
from churnwise.session import work_path
from churnwise.sources.sinks import (read_csv_declared, read_parquet_current,
                                     write_csv_replace, write_parquet_replace)


def build_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25-column customer view; also replaces the named temporary view."""
    return tables.features(spark, data_dir)


def export_feature_snapshot(spark: SparkSession, data_dir: str,
                            fmt: str = "parquet") -> DataFrame:
    """Freeze the feature rows to a folder (Parquet or headed CSV) and read them back."""
    rows = tables.features(spark, data_dir)
    path = work_path(spark, "exports", f"feature_snapshot_{fmt}")
    if fmt == "csv":
        write_csv_replace(rows, path)
        return read_csv_declared(spark, path, FEATURE_SCHEMA)
    write_parquet_replace(rows, path)
    return read_parquet_current(spark, path, FEATURE_SCHEMA)


def contract_peer_means(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = feat.rename_raw(tables.customers(spark, data_dir))
    return feat.contract_peer_means(clean)


def index_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = feat.rename_raw(tables.customers(spark, data_dir))
    series = feat.collect_series(spark, tables.index_series(spark, data_dir))
    return feat.coverage_gaps(clean, series)


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.complete_rows(tables.features(spark, data_dir))


# Reference SQL (DuckDB)
CONTRACT_PEER_MEANS_SQL = """
SELECT "Contract" AS contract, COUNT(*) AS n_rows, COUNT("MonthlyCharges") AS n_charged,
       CAST(AVG(CAST("MonthlyCharges" AS DECIMAL(16, 4))) AS DOUBLE) AS avg_contract_monthly
FROM telco_customers GROUP BY "Contract"
"""

_COPIED = ", ".join(f'c."{raw}" AS {RENAMES[raw]}' for raw in RAW_NAMES
                    if raw not in ("TotalCharges", "Churn"))

# Months are counted from year 0, so that a tenure is simply subtracted.
FEATURES_SQL = f"""
SELECT {_COPIED},
       CAST(CASE WHEN c."TotalCharges" IS NULL OR trim(c."TotalCharges", ' ') = '' THEN '0'
                 ELSE trim(c."TotalCharges", ' ') END AS DECIMAL(12, 2)) AS total_charges,
       means.avg_contract_monthly,
       c."MonthlyCharges" - means.avg_contract_monthly AS charge_diff_from_avg,
       months.cpi_value AS cpi_at_signup,
       CAST({CURRENT_INDEX} - months.cpi_value AS DECIMAL(10, 3)) AS inflation_point_increase,
       c."Churn" AS churn
FROM telco_customers c
JOIN ({CONTRACT_PEER_MEANS_SQL}) means ON means.contract IS NOT DISTINCT FROM c."Contract"
LEFT JOIN ({LOAD_INDEX_SERIES_SQL}) months
  ON 12 * year(months.observation_date) + month(months.observation_date) - 1
     = {12 * SNAPSHOT_DATE.year + SNAPSHOT_DATE.month - 1} - c.tenure
"""

BUILD_CUSTOMER_FEATURES_SQL = FEATURES_SQL

EXPORT_FEATURE_SNAPSHOT_SQL = FEATURES_SQL

MODEL_FRAME_SQL = f"""
SELECT * FROM ({FEATURES_SQL}) f
WHERE COLUMNS(*) IS NOT NULL
"""

INDEX_COVERAGE_GAPS_SQL = f"""
WITH series AS ({LOAD_INDEX_SERIES_SQL}),
c AS (
  SELECT CAST(date_trunc('month', DATE '2024-01-01' - to_months(tenure)) AS DATE) AS m
  FROM telco_customers),
j AS (
  SELECT c.m AS signup_month,
         CASE WHEN c.m IS NULL THEN 'no month'
              WHEN s.observation_date IS NULL THEN 'absent'
              WHEN s.cpi_value IS NULL THEN 'missing value' END AS reason
  FROM c LEFT JOIN series s ON c.m = s.observation_date)
SELECT signup_month, reason, COUNT(*) AS n_rows FROM j
WHERE reason IS NOT NULL GROUP BY signup_month, reason
"""
