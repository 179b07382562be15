"""Ingest and audit jobs: stage the raw tables, validate the index feed, profile.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame. Jobs that stage or export data write to the shared work
folder (see :mod:`churnwise.session`) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import profile
from churnwise.schema import RAW_NAMES, RAW_SCHEMA, SERIES_SCHEMA
from churnwise.session import work_path
from churnwise.sources import index_series as idx
from churnwise.sources.snapshot import column_catalog as catalog_of
from churnwise.sources.snapshot import csv_round_trip, stage_table
from churnwise.plans import tables

SNAPSHOT_TABLE = "raw_telco_churn"
SERIES_TABLE = "raw_index_series"
QUARANTINE_TABLE = "snapshot_quarantine"


def load_index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the newest complete vintage of the feature series, replacing the table."""
    series = tables.index_series(spark, data_dir).select(
        *[f.name for f in SERIES_SCHEMA.fields])
    return stage_table(spark, series, SERIES_TABLE)


def index_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validation row per landed index response."""
    return idx.fetch_audit(tables.responses(spark, data_dir))


def index_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable response flattened to one row per response and month."""
    return idx.vintages(tables.responses(spark, data_dir))


def index_series_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and month: vintages seen, revisions and the largest step between them."""
    return idx.revisions(tables.responses(spark, data_dir))


def stage_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the snapshot unchanged as a table of the retention database."""
    return stage_table(spark, tables.customers(spark, data_dir), SNAPSHOT_TABLE)


def snapshot_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot as headed CSV and read it back with the declared schema."""
    path = work_path(spark, "exports", "snapshot_csv")
    return csv_round_trip(spark, tables.customers(spark, data_dir), path, RAW_SCHEMA)


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the staged snapshot in order, with simple type names."""
    stage_customer_snapshot(spark, data_dir)
    return catalog_of(spark, f"retention.{SNAPSHOT_TABLE}")


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.snapshot_profile(tables.customers(spark, data_dir))


def snapshot_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return profile.preview(tables.customers(spark, data_dir), n)


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.quality_audit(tables.customers(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_balance(tables.customers(spark, data_dir))


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_ids(tables.customers(spark, data_dir))


def snapshot_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put defective snapshot rows into the quarantine table, replacing the earlier ones."""
    return stage_table(spark, profile.snapshot_defects(tables.customers(spark, data_dir)), QUARANTINE_TABLE)


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what each job returns; the tests compare the jobs with it.

RESPONSES_PARSED_SQL = """
SELECT fetch_id, series_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, http_status,
       CASE WHEN parsed THEN body END AS body, parsed
FROM (
  SELECT *, COALESCE(http_status = 200 AND CASE WHEN json_valid(body) THEN
              json_type(body) = 'OBJECT' AND json_type(body, '$.observations') = 'ARRAY'
            END, FALSE) AS parsed
  FROM index_responses)
"""

INDEX_VINTAGES_SQL = f"""
WITH r AS ({RESPONSES_PARSED_SQL})
SELECT fetch_id, series_id, fetched_at,
       CAST(o ->> 'date' AS DATE) AS observation_date,
       TRY_CAST(TRY_CAST(o ->> 'value' AS DECIMAL(38, 10)) AS DECIMAL(9, 3)) AS cpi_value
FROM r, unnest(CAST(json_extract(body, '$.observations') AS JSON[])) AS t(o)
WHERE parsed
"""

LOAD_INDEX_SERIES_SQL = f"""
WITH r AS ({RESPONSES_PARSED_SQL}),
pick AS (
  SELECT fetch_id FROM r WHERE parsed AND series_id = 'CPI_ALL_SA'
  ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1)
SELECT observation_date, cpi_value
FROM ({INDEX_VINTAGES_SQL}) v
WHERE fetch_id = (SELECT fetch_id FROM pick) AND observation_date >= DATE '2010-01-01'
"""

INDEX_FETCH_AUDIT_SQL = f"""
WITH r AS ({RESPONSES_PARSED_SQL}),
o AS (
  SELECT fetch_id,
         COUNT(*) AS n_observations,
         COUNT(*) FILTER (WHERE TRY_CAST(TRY_CAST(o ->> 'value' AS DECIMAL(38, 10))
                                         AS DECIMAL(9, 3)) IS NULL) AS n_missing,
         MIN(CAST(o ->> 'date' AS DATE)) AS first_date,
         MAX(CAST(o ->> 'date' AS DATE)) AS last_date
  FROM r, unnest(CAST(json_extract(body, '$.observations') AS JSON[])) AS t(o)
  WHERE parsed GROUP BY fetch_id)
SELECT r.fetch_id, r.series_id, r.fetched_at, r.http_status, r.parsed,
       CASE WHEN r.parsed THEN COALESCE(o.n_observations, 0) END AS n_observations,
       CASE WHEN r.parsed THEN COALESCE(o.n_missing, 0) END AS n_missing,
       o.first_date, o.last_date
FROM r LEFT JOIN o USING (fetch_id)
"""

_RAW_LIST = ", ".join(f'"{c}"' for c in RAW_NAMES)

STAGE_CUSTOMER_SNAPSHOT_SQL = f"SELECT {_RAW_LIST} FROM telco_customers"

SNAPSHOT_CSV_ROUND_TRIP_SQL = STAGE_CUSTOMER_SNAPSHOT_SQL

COLUMN_CATALOG_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                      WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = 'telco_customers'
"""

QUALITY_AUDIT_SQL = """
SELECT COUNT(*) AS total_rows, COUNT("customerID") AS valid_ids,
       SUM(CASE WHEN "TotalCharges" IS NULL OR trim("TotalCharges", ' ') = '' THEN 1 ELSE 0 END)
         AS empty_total_charges
FROM telco_customers
"""

CLASS_BALANCE_SQL = """
SELECT "Churn" AS churn, COUNT(*) AS count,
       CAST(ROUND(CAST(COUNT(*) AS DECIMAL(38, 0)) * 100 / SUM(COUNT(*)) OVER (), 2) AS DOUBLE)
         AS percentage
FROM telco_customers GROUP BY "Churn"
"""

_TYPES = {"string": "string", "int": "int", "double": "double"}

SNAPSHOT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT {i + 1} AS position, '{f.name}' AS column_name,
       '{f.dataType.simpleString()}' AS data_type, COUNT(*) AS n_rows, 21 AS n_columns,
       COUNT("{f.name}") AS non_null, COUNT(*) - COUNT("{f.name}") AS n_null,
       COUNT(DISTINCT "{f.name}") AS n_distinct FROM telco_customers"""
    for i, f in enumerate(RAW_SCHEMA.fields))

SNAPSHOT_PREVIEW_SQL = (
    f"SELECT {_RAW_LIST} FROM telco_customers ORDER BY "
    + ", ".join(f'"{c}" ASC NULLS FIRST' for c in RAW_NAMES) + " LIMIT 100")

DUPLICATE_CUSTOMER_IDS_SQL = f"""
WITH d AS (SELECT DISTINCT {_RAW_LIST} FROM telco_customers)
SELECT c."customerID" AS customer_id, c.n_rows, d.n_distinct_rows,
       d.n_distinct_rows > 1 AS conflicting
FROM (SELECT "customerID", COUNT(*) AS n_rows FROM telco_customers GROUP BY 1) c
JOIN (SELECT "customerID", COUNT(*) AS n_distinct_rows FROM d GROUP BY 1) d
  ON c."customerID" IS NOT DISTINCT FROM d."customerID"
WHERE c.n_rows >= 2
"""

INDEX_SERIES_REVISIONS_SQL = f"""
WITH v AS ({INDEX_VINTAGES_SQL}),
o AS (
  SELECT *, LAG(cpi_value) OVER w AS prev, ROW_NUMBER() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY series_id, observation_date ORDER BY fetched_at, fetch_id))
SELECT series_id, observation_date, COUNT(cpi_value) AS n_vintages,
       COUNT(*) FILTER (WHERE rn > 1 AND cpi_value IS DISTINCT FROM prev) AS n_revisions,
       arg_min_null(cpi_value, (fetched_at, fetch_id)) AS first_value,
       arg_max_null(cpi_value, (fetched_at, fetch_id)) AS latest_value,
       MAX(abs(cpi_value - prev)) AS max_step
FROM o GROUP BY series_id, observation_date
"""

_ADD_ON_CONFLICTS = " OR ".join(
    f"""(("InternetService" = 'No') <> ("{c}" = 'No internet service'))""" for c in profile.INTERNET_ADD_ONS)

SNAPSHOT_DEFECTS_SQL = f"""
SELECT * FROM (
  SELECT "customerID" AS customer_id, tenure, "TotalCharges" AS total_charges,
         concat_ws(', ',
           CASE WHEN trim("TotalCharges", ' ') <> ''
                 AND NOT regexp_full_match(trim("TotalCharges", ' '), '[0-9]+([.][0-9]+)?') THEN 'unreadable total' END,
           CASE WHEN tenure > 0 AND coalesce(trim("TotalCharges", ' '), '') = '' THEN 'missing total' END,
           CASE WHEN tenure < 0 OR "MonthlyCharges" < 0 THEN 'negative value' END,
           CASE WHEN ("PhoneService" = 'No') <> ("MultipleLines" = 'No phone service') THEN 'phone conflict' END,
           CASE WHEN {_ADD_ON_CONFLICTS} THEN 'internet conflict' END) AS reasons
  FROM telco_customers)
WHERE reasons <> ''
"""
