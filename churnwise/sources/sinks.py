"""Versioned folder sinks: every write is a new complete copy, nothing is deleted.

Each write goes to a fresh ``v=<microseconds>`` folder under the output path.
Once it is complete, a marker beside it states how many data files it holds.
Readers take the newest version whose marker is there and whose files are all
present, so a run that stopped midway, or a copy that lost files, is never read:
the previous copy stays current. Earlier versions are kept (retention is an
operations choice, not this library's).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Written CSV keeps every text exactly: a null is an unquoted empty field, an
# empty string is written as "" and surrounding spaces are never trimmed.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escapeQuotes": "true",
    # Texts may hold line breaks, so one task reads a whole file; this bounds it.
    "maxRecordsPerFile": "1000000",
}

# Reading it back: the null marker is a character that never occurs in the
# data, so only unquoted empty fields become null and "" stays an empty string.
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    # Quoted texts may hold line breaks.
    "multiLine": "true",
    "mode": "FAILFAST",
}

_VERSION = r"/v=(\d+)/"
_MARKER = r"/complete=(\d+)-(\d+)/"


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, length and modification time of the files at or under ``path``, contents unread."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path", "length", "modificationTime"))


def new_version_path(base: str) -> str:
    return f"{base.rstrip('/')}/v={time.time_ns() // 1000:017d}"


def mark_complete(spark: SparkSession, version: str) -> str:
    """State that ``version``, a folder of :func:`new_version_path`, is whole; returns it.

    The marker is one small file, so it is there or it isn't.
    """
    base, number = version.rsplit("/v=", 1)
    marker = f"{base}/complete={number}-{data_files(spark, version).count()}"
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.text(marker)
    return version


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest complete version folder under ``base``, or None."""
    try:
        files = data_files(spark, base)
    except AnalysisException:
        return None
    held = F.regexp_extract("path", _VERSION, 1)
    stated = F.when(F.col("path").rlike(_MARKER), F.regexp_extract("path", _MARKER, 2).cast("long"))
    found = (files.groupBy(F.when(held != "", held).otherwise(F.regexp_extract("path", _MARKER, 1)).alias("version"))
             .agg(F.count_if(held != "").alias("files"), F.max(stated).alias("stated"))
             .where("version <> '' and files = stated").agg(F.max("version")).first()[0])
    return f"{base.rstrip('/')}/v={found}" if found else None


def write_version(df: DataFrame, base: str, fmt: str = "parquet",
                  options: dict | None = None) -> str:
    """Write ``df`` as a new complete version under ``base``; returns the version folder."""
    path = new_version_path(base)
    df.write.format(fmt).options(**(options or {})).mode("errorifexists").save(path)
    return mark_complete(df.sparkSession, path)


def write_parquet_replace(df: DataFrame, path: str) -> str:
    """A new current Parquet copy at ``path``."""
    return write_version(df, path, "parquet")


def write_csv_replace(df: DataFrame, path: str) -> str:
    """A new current headed-CSV copy at ``path`` (no row numbers)."""
    return write_version(df, path, "csv", CSV_WRITE_OPTIONS)


def read_parquet_current(spark: SparkSession, path: str, schema=None) -> DataFrame:
    current = latest_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"no complete copy under {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(current)


def read_csv_declared(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read the current headed-CSV copy against a declared schema (columns by header)."""
    current = latest_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"no complete copy under {path}")
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(current)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read headed CSV files: against ``schema`` when given, else with inferred types.

    Inference scans the data once more and guesses types per file set; jobs
    use declared schemas, inference is for a first look at a new export.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true").option("enforceSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
