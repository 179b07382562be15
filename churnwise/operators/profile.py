"""Audits and profiles of the raw snapshot, as delivered.

All of them are single aggregations (or a bounded top-n) over the raw table.
Exact distinct counts and duplicate detection first aggregate by the full
row, which spreads even a customer number shared by a large share of rows
across tasks, and only then aggregate by customer number, after map-side
partial aggregation has reduced each task's rows for that key to one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import is_blank_amount, row_digest


def quality_audit(raw: DataFrame, id_col: str = "customerID",
                  amount_col: str = "TotalCharges") -> DataFrame:
    """Total rows, rows with a customer number, rows with blank or null totals."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(id_col).alias("valid_ids"),
        F.count_if(is_blank_amount(F.col(amount_col))).cast("bigint").alias("empty_total_charges"))


def class_balance(raw: DataFrame, label: str = "Churn") -> DataFrame:
    """Rows per label value and its percentage of all rows, 2 places, halves up.

    The percentage is computed in decimal arithmetic so ties round away from
    zero exactly; the window runs over the few aggregated rows.
    """
    counts = raw.groupBy(F.col(label).alias("churn")).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    pct = F.round(F.col("count").cast("decimal(20,0)") * F.lit(100)
                  / total.cast("decimal(20,0)"), 2).cast("double")
    return counts.withColumn("percentage", pct)


def simple_type(dtype: T.DataType) -> str:
    return dtype.simpleString()


def _as_text(c: str, dtype: T.DataType):
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # -0.0 equals 0.0 as a number; give both the same text.
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col.cast("string")


def snapshot_profile(raw: DataFrame) -> DataFrame:
    """Per column: type, null and non-null counts and exact distinct non-null values.

    Every row is unpivoted into (position, value as text) pairs in the map
    stage and aggregated per pair before the shuffle, so the shuffle carries
    one row per distinct value per column, never 21 copies of every row.
    """
    fields = raw.schema.fields
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("position"), _as_text(f.name, f.dataType)
                               .alias("v")) for i, f in enumerate(fields)])
    per_value = (raw.select(F.inline(pairs))
                    .groupBy("position", "v").agg(F.count(F.lit(1)).alias("c")))
    per_col = per_value.groupBy("position").agg(
        F.sum("c").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("c"))), F.lit(0))
         .alias("non_null"),
        F.count("v").alias("n_distinct"))
    meta = raw.sparkSession.createDataFrame(
        [(i + 1, f.name, simple_type(f.dataType)) for i, f in enumerate(fields)],
        "position int, column_name string, data_type string")
    # per_col holds one row per column of the table, so it is the side to broadcast.
    return (meta.join(F.broadcast(per_col), "position", "left")
            .select("position", "column_name", "data_type",
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                    F.lit(len(fields)).alias("n_columns"),
                    F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint").alias("non_null"),
                    (F.coalesce(F.col("n_rows"), F.lit(0))
                     - F.coalesce(F.col("non_null"), F.lit(0))).cast("bigint").alias("n_null"),
                    F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct")))


def preview(raw: DataFrame, n: int = 100, first: str = "customerID") -> DataFrame:
    """First ``n`` rows ordered by ``first``, then every other column, nulls first.

    Planned as a bounded top-n (each task keeps its best ``n``).
    """
    order = [F.col(first).asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in raw.columns if c != first]
    return raw.orderBy(*order).limit(n)


def duplicate_ids(raw: DataFrame, id_col: str = "customerID") -> DataFrame:
    """Customer numbers on two or more rows, exact repeats told from conflicts."""
    rest = row_digest(raw, [c for c in raw.columns if c != id_col])
    per_row = raw.select(id_col, rest.alias("_rest")).groupBy(id_col, "_rest").agg(F.count(F.lit(1)).alias("_copies"))
    per_id = per_row.groupBy(F.col(id_col).alias("customer_id")).agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"))
    return (per_id.filter(F.col("n_rows") >= 2)
                  .withColumn("conflicting", F.col("n_distinct_rows") > 1))


INTERNET_ADD_ONS = ("OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies")
PLAIN_NUMBER = r"\A[0-9]+(\.[0-9]+)?\z"


def snapshot_defects(raw: DataFrame) -> DataFrame:
    """Defective rows of a raw snapshot, each with all its reasons; sound rows are left out.

    A null never contradicts anything; only a missing total is a defect by itself.
    """
    total, tenure = F.btrim("TotalCharges", F.lit(" ")), F.col("tenure")

    def disagree(service: str, line: str, none: str) -> Column:
        return (F.col(service) == "No") != (F.col(line) == none)

    rules = {
        "unreadable total": (total != "") & ~total.rlike(PLAIN_NUMBER),
        "missing total": (tenure > 0) & is_blank_amount(F.col("TotalCharges")),
        "negative value": (tenure < 0) | (F.col("MonthlyCharges") < 0),
        "phone conflict": disagree("PhoneService", "MultipleLines", "No phone service"),
        "internet conflict": reduce(lambda a, b: a | b, (
            disagree("InternetService", line, "No internet service") for line in INTERNET_ADD_ONS)),
    }
    reasons = F.concat_ws(", ", *(F.when(broken, reason) for reason, broken in rules.items()))
    return (raw.select(F.col("customerID").alias("customer_id"), "tenure", F.col("TotalCharges").alias("total_charges"),
                       reasons.alias("reasons")).where("reasons <> ''"))
