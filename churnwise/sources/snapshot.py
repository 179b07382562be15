"""Reading, staging and exporting the raw subscriber snapshot.

The export is always read against the declared schema (no inference), so a
changed file fails fast instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnwise.schema import ACTIVE_SCHEMA, DATABASE, RAW_SCHEMA
from churnwise.session import work_path
from churnwise.sources.sinks import read_csv_declared, write_csv_replace, write_version


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The labelled subscriber snapshot (Parquet) under its raw names."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_active(spark: SparkSession, path: str) -> DataFrame:
    """The active-subscriber extract (Parquet), same columns without Churn."""
    return spark.read.schema(ACTIVE_SCHEMA).parquet(path)


def ensure_database(spark: SparkSession, name: str = DATABASE) -> str:
    """Create the retention database on shared storage if it is absent."""
    location = work_path(spark, f"{name}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return location


def stage_table(spark: SparkSession, df: DataFrame, table: str,
                database: str = DATABASE) -> DataFrame:
    """Replace ``database.table`` with the rows of ``df`` and return the table.

    The rows go to a new Parquet version folder under the database folder;
    the external table is then pointed at it, so readers switch from the old
    complete copy to the new one and no file is deleted.
    """
    location = ensure_database(spark, database)
    name = f"{database}.{table}"
    path = write_version(df, f"{location}/{table}")
    point_table(spark, name, path, spark.read.parquet(path).schema)
    return spark.table(name)


def point_table(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Let the external Parquet table ``name`` show the files under ``path``."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path, "parquet", schema)
    elif spark.table(name).dtypes != [(field.name, field.dataType.simpleString()) for field in schema]:
        raise ValueError(f"{name} has other columns than the data at {path}")
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def column_catalog(spark: SparkSession, table: str) -> DataFrame:
    """Columns of a catalog table in stored order: position, name and simple type."""
    cols = spark.catalog.listColumns(table)
    rows = [(i + 1, c.name, c.dataType) for i, c in enumerate(cols)]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string")


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str,
                   schema=RAW_SCHEMA) -> DataFrame:
    """Write ``df`` as headed CSV (replacing ``path``) and read it back declared."""
    write_csv_replace(df, path)
    return read_csv_declared(spark, path, schema)
