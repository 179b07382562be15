"""The stored history of customer attributes, from the snapshot and the active extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.features import rename_raw
from churnwise.operators.history import merge_delivery, one_row_each
from churnwise.plans import tables
from churnwise.schema import EXTRACT_DATE, FEATURE_SCHEMA, ID, LABEL, POSITIVE, SNAPSHOT_DATE
from churnwise.sources.snapshot import stage_table

HISTORY_TABLE = "customer_history"
LEFT_OUT_TABLE = "customers_left_out"
# Tenure and total charges change every month by themselves.
TRACKED = [name for name in FEATURE_SCHEMA.names[:19] if name not in (ID, "tenure")]


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customers who stayed and the extract a month later into the history table.

    Numbers whose rows within one delivery contradict each other have no history; they go
    to a table of their own.
    """
    stayed = rename_raw(tables.customers(spark, data_dir)).where(~F.col(LABEL).eqNullSafe(F.lit(POSITIVE)))
    deliveries = [(SNAPSHOT_DATE, *one_row_each(stayed, TRACKED)),
                  (EXTRACT_DATE, *one_row_each(rename_raw(tables.active(spark, data_dir)), TRACKED))]
    left_out = stage_table(spark, deliveries[0][2].union(deliveries[1][2]).distinct(), LEFT_OUT_TABLE)
    types = ", ".join(f"{name} {FEATURE_SCHEMA[name].dataType.simpleString()}" for name in TRACKED)
    history = spark.createDataFrame([], f"{ID} string, valid_from date, valid_to date, {types}")
    for day, rows, _ in deliveries:
        merged = merge_delivery(history, rows.join(left_out, ID, "left_anti"), day, TRACKED)
        history = stage_table(spark, merged, HISTORY_TABLE)
    return history
