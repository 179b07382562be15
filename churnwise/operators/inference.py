"""Hypothesis tests of churn drivers.

Each test is one aggregation that reduces the customer rows to a handful of
sufficient statistics (counts, means, variances, contingency cells) and the
statistic and degrees of freedom. Those few rows (one per test) are collected
and the p-value is computed from the t or chi-square tail on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import format_p_value, is_labelled
from churnwise.functions.distributions import chi2_upper, t_two_sided
from churnwise.operators.describe import long_values
from churnwise.schema import LABEL, NEGATIVE, POSITIVE, SCREENED


def welch_t_test(df: DataFrame, value: str = "monthly_charges", alpha: float = 0.05) -> DataFrame:
    """Two-sided unequal-variance t-test of ``value`` between No and Yes rows.

    The sign is No minus Yes. Fewer than two rows in a group fails the job.
    """
    rows = df.filter(F.col(value).isNotNull() & is_labelled(F.col(LABEL)))
    x = F.col(value)
    no, yes = F.col(LABEL) == NEGATIVE, F.col(LABEL) == POSITIVE
    s = rows.agg(
        F.count_if(no).alias("n_no"), F.count_if(yes).alias("n_yes"),
        F.avg(F.when(no, x)).alias("mean_no"), F.avg(F.when(yes, x)).alias("mean_yes"),
        F.var_samp(F.when(no, x)).alias("_v_no"), F.var_samp(F.when(yes, x)).alias("_v_yes"))
    a = F.col("_v_no") / F.col("n_no")
    b = F.col("_v_yes") / F.col("n_yes")
    t = (F.col("mean_no") - F.col("mean_yes")) / F.sqrt(a + b)
    dof = (a + b) * (a + b) / (a * a / (F.col("n_no") - 1) + b * b / (F.col("n_yes") - 1))
    checked = F.when((F.col("n_no") < 2) | (F.col("n_yes") < 2),
                     F.raise_error(F.lit("welch_t_test needs two rows in each group")))
    out = s.select(
        F.coalesce(checked, F.col("n_no")).cast("bigint").alias("n_no"),
        F.col("n_yes").cast("bigint"), "mean_no", "mean_yes",
        t.alias("t_statistic"), dof.alias("df"))
    row = out.first()
    p = None
    if row["t_statistic"] is not None and row["df"] is not None:
        p = t_two_sided(row["t_statistic"], row["df"])
    result = [(*row, p, None if p is None else p < alpha)]
    return df.sparkSession.createDataFrame(
        result, "n_no bigint, n_yes bigint, mean_no double, mean_yes double, "
                "t_statistic double, df double, p_value double, significant boolean")


def significance_verdict(test: DataFrame, alpha: float = 0.05, eps: float = 0.001) -> DataFrame:
    """Add the report's verdict text and a floored p-value label to a test row."""
    verdict = F.when(F.col("p_value") < F.lit(alpha), F.lit("significant")).otherwise(
        F.lit("not significant"))
    return test.withColumn("verdict", verdict).withColumn(
        "p_label", format_p_value(F.col("p_value"), eps))


def contingency(df: DataFrame, columns: list[str] = SCREENED) -> DataFrame:
    """Labelled rows per (column, non-null value): n, No and Yes counts."""
    rows = df.filter(is_labelled(F.col(LABEL)))
    long = long_values(rows, columns).filter(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(LABEL) == POSITIVE).alias("o_yes"))


def chi_square_test(df: DataFrame, columns: list[str] = SCREENED) -> DataFrame:
    """Pearson chi-square independence test of each column against the label.

    Cells are level x {No, Yes}, empty cells included; no continuity
    correction. With one level or one label present the statistic is null.
    """
    cells = contingency(df, columns)
    w = Window.partitionBy("column_name")
    n = F.sum("n").over(w)
    n_yes = F.sum("o_yes").over(w)
    cells = cells.select(
        "column_name", "n", "o_yes",
        (F.col("n") - F.col("o_yes")).alias("o_no"),
        n.alias("tot"), n_yes.alias("tot_yes"), (n - n_yes).alias("tot_no"))
    e_yes = F.col("n") * F.col("tot_yes") / F.col("tot")
    e_no = F.col("n") * F.col("tot_no") / F.col("tot")
    term = (F.try_divide((F.col("o_yes") - e_yes) ** 2, e_yes)
            + F.try_divide((F.col("o_no") - e_no) ** 2, e_no))
    per_col = cells.groupBy("column_name").agg(
        F.first("tot").cast("bigint").alias("n"),
        F.count(F.lit(1)).cast("int").alias("levels"),
        F.sum(term).alias("_stat"),
        F.first("tot_yes").alias("_ny"), F.first("tot_no").alias("_nn"))
    valid = (F.col("levels") > 1) & (F.col("_ny") > 0) & (F.col("_nn") > 0)
    out = per_col.select(
        "column_name", "n", "levels",
        F.when(valid, F.col("_stat")).alias("statistic"),
        (F.col("levels") - 1).cast("int").alias("df"))
    # One row per screened column.
    rows = [(*r, None if r["statistic"] is None else chi2_upper(r["statistic"], r["df"]))
            for r in out.collect()]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, n bigint, levels int, statistic double, df int, "
              "p_value double")
