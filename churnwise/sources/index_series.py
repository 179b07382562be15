"""Landed responses of the monthly price-index service.

Each landed row is one HTTP request: a status and a JSON body holding the whole
series as known on the fetch day. Bodies are parsed against a declared schema
and flattened with ``inline``; every check is a per-row array expression, so
no step shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.schema import INDEX_SERIES, INDEX_START

# Only the observation array matters; header fields are ignored.
BODY_SCHEMA = "struct<observations: array<struct<date: string, value: string>>>"


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("fetch_id").cast("bigint"), "series_id", "requested_start",
        "fetched_at", F.col("http_status").cast("int"), "body")


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add ``parsed`` and ``observations``.

    A body counts as parsed when the request succeeded, the text is valid
    JSON (``try_parse_json``; the struct parser alone accepts cut-off text
    and fills what it read) and the object holds an ``observations`` array.
    """
    doc = F.from_json("body", BODY_SCHEMA)
    valid = F.expr("try_parse_json(body)").isNotNull()
    parsed = (F.col("http_status") == 200) & valid & doc["observations"].isNotNull()
    parsed = F.coalesce(parsed, F.lit(False))
    return (responses
            .withColumn("parsed", parsed)
            .withColumn("observations",
                        F.when(F.col("parsed"), doc["observations"])))


def index_number(value: Column) -> Column:
    """Observation text to index points: 3 decimals, null for '.' or non-numbers."""
    return value.try_cast("decimal(38,10)").try_cast("decimal(9,3)")


def _to_date(text: Column) -> Column:
    return F.to_date(text, "yyyy-MM-dd")


def _with_unique_dates(df: DataFrame) -> DataFrame:
    """Fail the job when one body repeats an observation date."""
    dates = F.transform("observations", lambda o: o["date"])
    repeated = F.size(dates) != F.size(F.array_distinct(dates))
    return df.withColumn(
        "observations",
        F.when(repeated, F.raise_error(F.concat(
            F.lit("repeated observation date in response "),
            F.col("fetch_id").cast("string"))))
         .otherwise(F.col("observations")))


def fetch_audit(responses: DataFrame) -> DataFrame:
    """One validation row per landed response."""
    p = with_parsed_body(responses)
    obs = F.col("observations")
    missing = F.filter(obs, lambda o: index_number(o["value"]).isNull())
    dates = F.transform(obs, lambda o: _to_date(o["date"]))
    parsed = F.col("parsed")
    return p.select(
        "fetch_id", "series_id", "fetched_at", "http_status", "parsed",
        F.when(parsed, F.size(obs)).cast("bigint").alias("n_observations"),
        F.when(parsed, F.size(missing)).cast("bigint").alias("n_missing"),
        F.array_min(dates).alias("first_date"),
        F.array_max(dates).alias("last_date"))


def _flatten(df: DataFrame, keep: list[str]) -> DataFrame:
    return (df.select(*keep, F.inline("observations"))
              .select(*keep,
                      _to_date(F.col("date")).alias("observation_date"),
                      index_number(F.col("value")).alias("cpi_value")))


def vintages(responses: DataFrame) -> DataFrame:
    """Every usable response of any series, one row per response and month."""
    usable = _with_unique_dates(with_parsed_body(responses).filter("parsed"))
    return _flatten(usable, ["fetch_id", "series_id", "fetched_at"])


def latest_series(responses: DataFrame, series: str = INDEX_SERIES,
                  start: dt.date = INDEX_START) -> DataFrame:
    """The newest usable vintage of ``series``, one row per month from ``start``.

    Newest is the latest ``fetched_at``, ties broken by the larger fetch id.
    The pick is one global ``max_by`` over the few usable responses.
    """
    usable = (with_parsed_body(responses)
              .filter(F.col("parsed") & (F.col("series_id") == series)))
    newest = usable.agg(
        F.max_by(F.struct("fetch_id", "observations"),
                 F.struct("fetched_at", "fetch_id")).alias("pick")
    ).select("pick.fetch_id", "pick.observations").filter(
        F.col("fetch_id").isNotNull())
    flat = _flatten(_with_unique_dates(newest), [])
    return flat.filter(F.col("observation_date") >= F.lit(start))


def revisions(responses: DataFrame) -> DataFrame:
    """How each month's value moved across successive usable vintages of a series.

    Vintages of a (series, month) pair are ordered by arrival (fetched_at,
    then fetch id); a revision is a change of value from the previous
    vintage, including a value appearing or disappearing. The window's key is
    (series, month), so each task orders only the few vintages of its months.
    """
    v = vintages(responses)
    w = Window.partitionBy("series_id", "observation_date").orderBy("fetched_at", "fetch_id")
    prev = F.lag("cpi_value").over(w)
    first = F.row_number().over(w) == 1
    changed = ~first & ~F.col("cpi_value").eqNullSafe(prev)
    step = F.abs(F.col("cpi_value") - prev)
    flagged = v.select("series_id", "observation_date", "fetched_at", "fetch_id", "cpi_value",
                       changed.alias("_changed"), step.alias("_step"))
    last = F.max_by("cpi_value", F.struct("fetched_at", "fetch_id"))
    first_value = F.min_by("cpi_value", F.struct("fetched_at", "fetch_id"))
    return flagged.groupBy("series_id", "observation_date").agg(
        F.count("cpi_value").alias("n_vintages"),
        F.count_if("_changed").alias("n_revisions"),
        first_value.alias("first_value"),
        last.alias("latest_value"),
        F.max("_step").alias("max_step"))
