"""A history of customer attributes, built by merging dated deliveries.

Each version of a customer holds from ``valid_from`` until ``valid_to``, which is null
while the version is in force. Deliveries are merged in the order of their dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import row_digest
from churnwise.schema import ID, SHARED_ID

VALIDITY = ["valid_from", "valid_to"]


def one_row_each(delivery: DataFrame, tracked: list[str]) -> tuple[DataFrame, DataFrame]:
    """The customers of a delivery, one row each, and the numbers whose rows contradict each other.

    The number that lines without a customer share is in neither.
    """
    own = delivery.where(F.col(ID) != SHARED_ID)

    def range_of(values: Column) -> DataFrame:
        return own.select(ID, values.alias("values")).groupBy(ID).agg(F.min("values").alias("least"), F.max("values").alias("most"))

    # The rows of a customer agree if the least and the greatest are the same.
    agree = F.col("least").eqNullSafe(F.col("most"))
    return (range_of(F.struct(*tracked)).where(agree).select(ID, "least.*"),
            range_of(row_digest(own, tracked)).where(~agree).select(ID))


def merge_delivery(history: DataFrame, delivery: DataFrame, day: dt.date, tracked: list[str]) -> DataFrame:
    """``history`` after a delivery of ``day`` with one row per customer.

    A changed customer gets a new version, one that is missing from the delivery ends, and
    a new one begins. A null on one side takes the value of the other. What an earlier
    merge of the same day did is undone first, so merging it again changes nothing.
    """
    at = F.lit(day)
    latest = history.agg(F.max(F.greatest(*VALIDITY))).first()[0]
    if latest is not None and latest > day:
        raise ValueError(f"the history already holds a delivery of {latest}, after {day}")
    before = history.where(F.col("valid_from") < at).withColumn(
        "valid_to", F.when(F.col("valid_to") < at, F.col("valid_to")))
    ended, in_force = before.where("valid_to is not null"), before.where("valid_to is null")

    old, new = F.struct(*(F.coalesce(f"old.{c}", f"new.{c}").alias(c) for c in tracked)), F.struct(
        *(F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in tracked))
    version = lambda values, start, end: F.struct(
        start.cast("date").alias("valid_from"), end.cast("date").alias("valid_to"), values.alias("values"))
    never = F.lit(None)
    is_old, is_new = F.col("old.valid_from").isNotNull(), F.col(f"new.{ID}").isNotNull()
    start = F.col("old.valid_from")
    versions = (F.when(~is_old, F.array(version(new, at, never)))
                .when(~is_new, F.array(version(old, start, at)))
                .when(old.eqNullSafe(new), F.array(version(old, start, never)))
                .otherwise(F.array(version(old, start, at), version(new, at, never))))
    merged = (in_force.alias("old").join(delivery.alias("new"), F.col(f"old.{ID}") == F.col(f"new.{ID}"), "full")
              .select(F.coalesce(f"old.{ID}", f"new.{ID}").alias(ID), F.inline(versions)))
    return ended.select(ID, *VALIDITY, *tracked).unionByName(merged.select(ID, *VALIDITY, "values.*"))
