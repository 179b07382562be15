"""The customer feature view: cleaned snapshot, sign-up index and peer features.

Plan shape at any scale: one scan of the snapshot, two broadcast hash joins
against tables whose size is checked before they are broadcast (one row per
series month, one row per contract type), and projections. The only other
job is the partial-then-final aggregate that computes the peer means, which
shuffles one row per contract type per task.

A window ``AVG(...) OVER (PARTITION BY contract)`` would send every customer
row of a contract type to one task; the aggregate plus broadcast join gives
the same values without moving customer rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import clean_amount, signup_month
from churnwise.schema import (CURRENT_INDEX, FEATURE_NAMES, FEATURE_VIEW, RAW_NAMES,
                              RENAMES, SERIES_SCHEMA, SNAPSHOT_DATE)
from churnwise.session import collect_bounded, small_frame

# A monthly series covers at most a few centuries; a contract column holds a
# handful of plan types. Larger inputs mean a wrong join key, not more data.
MAX_SERIES_ROWS = 12 * 300
MAX_PEER_GROUPS = 10_000

PEER_SCHEMA = T.StructType([
    T.StructField("contract", T.StringType(), True),
    T.StructField("n_rows", T.LongType(), False),
    T.StructField("n_charged", T.LongType(), False),
    T.StructField("avg_contract_monthly", T.DoubleType(), True),
])


def rename_raw(raw: DataFrame) -> DataFrame:
    """Raw export names to snake case, values unchanged."""
    return raw.select(*[F.col(n).alias(RENAMES[n]) for n in RAW_NAMES if n in raw.columns])


def contract_peer_means(clean: DataFrame) -> DataFrame:
    """Mean monthly charge per contract type (null contract is its own group).

    Summed as an exact decimal so the mean does not depend on row order or
    partitioning; charges carry at most cents.
    """
    charge = F.col("monthly_charges").cast("decimal(16,4)")
    return clean.groupBy("contract").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("monthly_charges").alias("n_charged"),
        F.sum(charge).alias("_sum"),
    ).select(
        "contract", "n_rows", "n_charged",
        F.try_divide(F.col("_sum").cast("double"), F.col("n_charged").cast("double"))
         .alias("avg_contract_monthly"))


def collect_peer_means(spark: SparkSession, clean: DataFrame) -> DataFrame:
    """Peer means as a small local table, size checked before any broadcast."""
    return bounded_peer_means(spark, contract_peer_means(clean))


def bounded_peer_means(spark: SparkSession, peers: DataFrame) -> DataFrame:
    """A computed or saved peer-mean table as a small local table (size checked)."""
    rows = collect_bounded(peers.select(*[f.name for f in PEER_SCHEMA.fields]),
                           MAX_PEER_GROUPS, "contract groups")
    return small_frame(spark, rows, PEER_SCHEMA)


def collect_series(spark: SparkSession, series: DataFrame) -> DataFrame:
    """The staged series as a small local table, with one row per month enforced."""
    rows = collect_bounded(series.select("observation_date", "cpi_value"),
                           MAX_SERIES_ROWS, "index series months")
    months = [r["observation_date"] for r in rows]
    if len(months) != len(set(months)):
        dup = sorted({m for m in months if months.count(m) > 1})[0]
        raise ValueError(f"index series repeats month {dup}")
    return small_frame(spark, rows, SERIES_SCHEMA)


def clean_snapshot(raw: DataFrame) -> DataFrame:
    """Renamed columns with total charges cleaned to dollars."""
    clean = rename_raw(raw)
    return clean.withColumn("total_charges", clean_amount(F.col("total_charges")))


def customer_features(clean: DataFrame, series_small: DataFrame, peers_small: DataFrame,
                      anchor: dt.date = SNAPSHOT_DATE,
                      current_index: Decimal = CURRENT_INDEX) -> DataFrame:
    """The 25-column feature view, one row per input row (repeats included).

    ``series_small`` and ``peers_small`` must be the bounded local tables of
    :func:`collect_series` and :func:`collect_peer_means` (or tables saved
    with a model), which are broadcast.
    """
    series = F.broadcast(series_small.select(
        F.col("observation_date").alias("_month"),
        F.col("cpi_value").alias("cpi_at_signup")))
    peers = F.broadcast(peers_small.select(
        F.col("contract").alias("_contract"), "avg_contract_monthly"))
    dated = clean.withColumn("_month", signup_month(F.col("tenure"), anchor))
    joined = (dated
              .join(series, on="_month", how="left")
              .join(peers, dated["contract"].eqNullSafe(peers["_contract"]), "left"))
    return joined.select(
        *[c for c in FEATURE_NAMES[:20]],
        "avg_contract_monthly",
        (F.col("monthly_charges") - F.col("avg_contract_monthly")).alias("charge_diff_from_avg"),
        F.col("cpi_at_signup").cast("decimal(9,3)").alias("cpi_at_signup"),
        (F.lit(current_index).cast("decimal(6,3)") - F.col("cpi_at_signup"))
          .cast("decimal(10,3)").alias("inflation_point_increase"),
        "churn",
    )


def build_features(spark: SparkSession, raw: DataFrame, series: DataFrame,
                   anchor: dt.date = SNAPSHOT_DATE,
                   current_index: Decimal = CURRENT_INDEX,
                   view_name: str | None = FEATURE_VIEW) -> DataFrame:
    """Feature view of a raw snapshot and a staged series; replaces the named view."""
    clean = clean_snapshot(raw)
    features = customer_features(clean, collect_series(spark, series),
                                 collect_peer_means(spark, clean), anchor, current_index)
    if view_name:
        features.createOrReplaceTempView(view_name)
    return features


def complete_rows(features: DataFrame) -> DataFrame:
    """Rows with no null in any column: the frame every model uses."""
    return features.dropna(how="any")


def coverage_gaps(clean: DataFrame, series_small: DataFrame,
                  anchor: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Rows per sign-up month that find no usable index value, with the reason."""
    series = F.broadcast(series_small.select(
        F.col("observation_date").alias("_month"), "cpi_value",
        F.lit(True).alias("_found")))
    dated = clean.select(signup_month(F.col("tenure"), anchor).alias("_month"))
    joined = dated.join(series, "_month", "left")
    reason = (F.when(F.col("_month").isNull(), F.lit("no month"))
               .when(F.col("_found").isNull(), F.lit("absent"))
               .when(F.col("cpi_value").isNull(), F.lit("missing value")))
    return (joined.select(F.col("_month").alias("signup_month"), reason.alias("reason"))
                  .filter(F.col("reason").isNotNull())
                  .groupBy("signup_month", "reason")
                  .agg(F.count(F.lit(1)).alias("n_rows")))
