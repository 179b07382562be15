"""Descriptive statistics of the feature view: churn rates, shares, bins, spread.

Every operator is an aggregation whose shuffle carries partial aggregates (one
row per group per task), never customer rows. Multi-column screens unpivot
each row into (column, value) pairs inside the map stage and aggregate before
the shuffle. Windows appear only over aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import is_labelled, is_positive, rate, row_digest, signup_month
from churnwise.schema import LABEL, SCREENED, SHARED_ID, SNAPSHOT_DATE
from churnwise.session import collect_bounded, small_frame

MAX_BOX_GROUPS = 10_000


def _counts() -> list[Column]:
    label = F.col(LABEL)
    return [F.count(label).alias("n_rows"),
            F.count_if(is_positive(label)).alias("n_churned")]


def churn_rate_by(df: DataFrame, *segments: str) -> DataFrame:
    """Churn percentage per segment value (nulls a value of their own).

    ``n_rows`` counts labelled rows, so a segment whose labels are all null
    still appears, with a null rate.
    """
    return (df.groupBy(*segments).agg(*_counts())
              .withColumn("churn_rate_pct", rate(F.col("n_churned"), F.col("n_rows"), 100.0)))


def long_values(df: DataFrame, columns: list[str], name_col: str = "column_name",
                value_col: str = "value", keep: list[str] = (LABEL,)) -> DataFrame:
    """Unpivot ``columns`` into (column name, value as text) rows next to ``keep``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("n"), F.col(c).cast("string").alias("v"))
                      for c in columns])
    return (df.select(*keep, F.inline(pairs))
              .withColumnRenamed("n", name_col).withColumnRenamed("v", value_col))


def churn_rate_by_category(df: DataFrame, columns: list[str] = SCREENED) -> DataFrame:
    """Churn percentage for every value of every screened column, as one long table."""
    labelled = df.filter(F.col(LABEL).isNotNull())
    return churn_rate_by(long_values(labelled, columns), "column_name", "value")


def segment_shares(df: DataFrame, segments: list[str] = ("contract", "internet_service")) -> DataFrame:
    """Share of each churn value within each segment value, per segment column."""
    counts = (long_values(df, list(segments), "segment_column", "segment")
              .groupBy("segment_column", "segment", LABEL)
              .agg(F.count(F.lit(1)).alias("n_rows")))
    total = F.sum("n_rows").over(Window.partitionBy("segment_column", "segment"))
    return counts.withColumn("share", rate(F.col("n_rows"), total))


def tenure_histogram(df: DataFrame, width: int = 5) -> DataFrame:
    """Counts per churn value in bins centred on multiples of ``width``, closed right."""
    t = F.col("tenure").cast("double")
    center = (F.ceil((t - F.lit(width / 2.0)) / F.lit(float(width))) * F.lit(width)).cast("int")
    return (df.filter(F.col("tenure").isNotNull())
              .groupBy(center.alias("bin_center"), F.col(LABEL))
              .agg(F.count(F.lit(1)).alias("n_rows")))


def charge_box_stats(df: DataFrame, value: str = "monthly_charges",
                     group: str = LABEL) -> DataFrame:
    """Interpolated quartiles, Tukey whiskers and outlier counts per group.

    The exact ``percentile`` aggregate keeps one (value, count) entry per
    distinct value; charges carry cents within a bounded range, so that state
    stays small however many rows there are. The whisker pass joins the few
    per-group quartiles back by broadcast.
    """
    x = df.filter(F.col(value).isNotNull()).select(group, F.col(value).alias("_x"))
    quart = x.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("_x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    quart = quart.select(
        group, "n",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    # One row per group, collected with a bound so every broadcast below is small.
    quart = small_frame(df.sparkSession, collect_bounded(quart, MAX_BOX_GROUPS, "box groups"),
                        quart.schema)
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(
        F.col(group).alias("_g"),
        (F.col("q1") - F.lit(1.5) * iqr).alias("_lo"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("_hi"))
    joined = x.join(F.broadcast(fences), x[group].eqNullSafe(fences["_g"]))
    # No data value lies between a fence and its whisker, so the values outside
    # the whiskers are exactly the values outside the fences.
    outside = (F.col("_x") < F.col("_lo")) | (F.col("_x") > F.col("_hi"))
    whisk = joined.groupBy("_g").agg(
        F.min(F.when(F.col("_x") >= F.col("_lo"), F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= F.col("_hi"), F.col("_x"))).alias("upper_whisker"),
        F.count_if(outside).cast("bigint").alias("n_outliers"))
    out = quart.join(F.broadcast(whisk), quart[group].eqNullSafe(whisk["_g"]))
    return out.select(group, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      "n_outliers")


def risk_grid(df: DataFrame, tenure_width: int = 6, charge_width: float = 10.0) -> DataFrame:
    """Churn rate on a grid of tenure against monthly charge (cells by lower edge)."""
    rows = df.filter(F.col("tenure").isNotNull() & F.col("monthly_charges").isNotNull()
                     & F.col(LABEL).isNotNull())
    tb = (F.floor(F.col("tenure") / F.lit(tenure_width)) * F.lit(tenure_width)).cast("int")
    cb = (F.floor(F.col("monthly_charges") / F.lit(charge_width)) * F.lit(charge_width)).cast("double")
    return (rows.groupBy(tb.alias("tenure_bin"), cb.alias("charge_bin")).agg(*_counts())
                .withColumn("churn_rate", rate(F.col("n_churned"), F.col("n_rows"))))


def tenure_band_rates(df: DataFrame, cuts: tuple[int, int] = (6, 24)) -> DataFrame:
    """Churn percentage per contract and tenure band (to 6 months, to 24, beyond)."""
    a, b = cuts
    band = (F.when(F.col("tenure") <= a, F.lit(f"0-{a}"))
             .when(F.col("tenure") <= b, F.lit(f"{a + 1}-{b}"))
             .otherwise(F.lit(f"{b + 1}+")))
    rows = df.filter(F.col("tenure").isNotNull() & F.col(LABEL).isNotNull())
    return churn_rate_by(rows.withColumn("tenure_band", band), "contract", "tenure_band")


def signup_index_band_rates(df: DataFrame, cut: float = 300.0) -> DataFrame:
    """Churn percentage of customers acquired above against at or below an index level."""
    c = F.col("cpi_at_signup")
    label = f"{cut:g}"
    band = (F.when(c.isNull(), F.lit("unknown"))
             .when(c > F.lit(cut), F.lit(f"above {label}"))
             .otherwise(F.lit(f"{label} or below")))
    rows = df.filter(F.col(LABEL).isNotNull()).withColumn("index_band", band)
    return churn_rate_by(rows, "index_band")


def churn_rate_by_signup_year(df: DataFrame, anchor=None) -> DataFrame:
    """Churn percentage per sign-up year (snapshot date minus tenure), null tenure its own row."""
    year = F.year(signup_month(F.col("tenure"), anchor or SNAPSHOT_DATE)).alias("signup_year")
    return churn_rate_by(df.filter(F.col(LABEL).isNotNull()).select(year, LABEL), "signup_year")


def segment_risk_ratio(df: DataFrame, segment: str = "internet_service",
                       baseline: str = "DSL") -> DataFrame:
    """Each segment's churn rate relative to a baseline segment's rate."""
    rows = df.filter(F.col(LABEL).isNotNull())
    agg = (rows.groupBy(F.col(segment).alias("segment")).agg(*_counts())
               .withColumn("churn_rate", rate(F.col("n_churned"), F.col("n_rows"))))
    # One row per segment value: the window runs over the aggregate only.
    base = F.max(F.when(F.col("segment") == F.lit(baseline), F.col("churn_rate"))).over(
        Window.partitionBy())
    out = agg.withColumn("baseline_rate", base)
    ratio = F.when(F.col("baseline_rate") != 0, F.col("churn_rate") / F.col("baseline_rate"))
    return (out.filter(F.col("segment").isNotNull())
               .select("segment", "n_rows", "churn_rate", "baseline_rate",
                       ratio.alias("risk_ratio")))


def revenue_summary(df: DataFrame) -> DataFrame:
    """Monthly recurring revenue: potential, retained and lost, exact to the cent."""
    rows = df.filter(F.col("monthly_charges").isNotNull() & is_labelled(F.col(LABEL)))
    cents = F.col("monthly_charges").cast("decimal(12,2)")
    tot = rows.agg(
        F.sum(cents).cast("decimal(18,2)").alias("total"),
        F.sum(F.when(F.col(LABEL) == "No", cents)).cast("decimal(18,2)").alias("retained"),
        F.sum(F.when(is_positive(F.col(LABEL)), cents)).cast("decimal(18,2)").alias("lost"))
    tot = tot.select(*[F.coalesce(F.col(c), F.lit(0).cast("decimal(18,2)")).alias(c)
                       for c in ("total", "retained", "lost")])
    items = F.array(
        F.struct(F.lit("Total Potential MRR").alias("category"), F.col("total").alias("amount"),
                 F.lit("Total").alias("status")),
        F.struct(F.lit("Retained MRR").alias("category"), F.col("retained").alias("amount"),
                 F.lit("Retained").alias("status")),
        F.struct(F.lit("Lost MRR (Churn)").alias("category"), F.col("lost").alias("amount"),
                 F.lit("Lost").alias("status")))
    return tot.select(
        F.inline(items),
        (F.col("lost") * F.lit(12)).cast("decimal(18,2)").alias("annual_lost"),
        rate(F.col("lost"), F.col("total")).alias("lost_share"),
    )


def approx_quantiles(df: DataFrame, value: str = "monthly_charges", group: str = LABEL,
                     probs: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9, 0.99),
                     names: tuple[str, ...] = ("q1", "median", "q3", "p90", "p99"),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group from a bounded-size sketch.

    ``percentile_approx`` returns data values whose rank is within
    ``n / accuracy`` of the exact one, with state of size ``O(accuracy)``.
    """
    x = df.filter(F.col(value).isNotNull())
    q = F.percentile_approx(value, list(probs), accuracy).alias("_q")
    out = x.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q)
    return out.select(group, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, key: str, group: str, lg_config_k: int = 18) -> DataFrame:
    """Exact rows and approximate distinct keys per group, from mergeable HLL sketches.

    Each task builds one sketch of 2^``lg_config_k`` registers per group and the
    shuffle carries only sketches; the relative standard error is about
    1.04 / sqrt(2^lg_config_k), 0.2% at the default, and small counts are exact.
    """
    sketch = F.hll_sketch_agg(key, lg_config_k)
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(sketch).alias("approx_customers"))


def order_categories(df: DataFrame, column: str, levels: list[str] | None = None,
                     by: str | None = None, descending: bool = False) -> DataFrame:
    """Rows ordered by a given level list (unknown values last) or by a measure.

    Meant for small result tables (chart data), where the order is the point.
    """
    if levels is not None:
        pos = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(column))
        key = F.when(pos > 0, pos).otherwise(F.lit(len(levels) + 1))
        return df.orderBy(key, F.col(column))
    measure = F.col(by).desc() if descending else F.col(by).asc()
    return df.orderBy(measure, F.col(column))


def retention_curve(rows: DataFrame, segment: str = "contract") -> DataFrame:
    """Product-limit estimate of the share still there after each tenure, per segment.

    A row with the positive label left at its tenure; the others are still there. One
    aggregation leaves a row per segment and tenure, and the windows run over those.
    """
    known = rows.where(F.col(segment).isNotNull() & F.col("tenure").isNotNull() & F.col(LABEL).isNotNull())
    steps = known.groupBy(segment, "tenure").agg(*_counts())
    in_order = Window.partitionBy(segment).orderBy("tenure")
    at_risk = F.sum("n_rows").over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    steps = steps.withColumn("n_at_risk", at_risk)
    staying = F.product(1 - F.col("n_churned") / F.col("n_at_risk"))
    return steps.select(segment, "tenure", "n_at_risk", "n_churned", staying.over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("survival"))


MOVEMENTS = ("opening", "new", "lost", "expansion", "contraction", "unchanged", "uncompared", "closing")


def revenue_bridge(opening: DataFrame, closing: DataFrame, shared_id: str = SHARED_ID) -> DataFrame:
    """How monthly charges moved between two bases of raw rows, per kind of movement.

    Exact repeats of a row count once in their base. Both bases meet in one aggregation by
    customer number, which sums within each task first, so the number that many lines
    share fills no task. Lines under that number, and customers with an unknown charge,
    can't be compared.
    """
    cents = F.coalesce(F.col("MonthlyCharges").cast("decimal(12,2)"), F.lit(0))
    once = lambda base: base.select("customerID", "MonthlyCharges", row_digest(base, [
        c for c in base.columns if c not in ("customerID", "MonthlyCharges")]).alias("rest")).distinct()
    lines = [once(base).select(F.col("customerID").alias("id"), F.col("MonthlyCharges").isNull().alias("unknown"),
                                    *(F.when(F.lit(own == name), cents).alias(name) for name in ("before", "after")))
             for own, base in (("before", opening), ("after", closing))]
    customers = lines[0].unionByName(lines[1]).groupBy("id").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"), F.max("unknown").alias("unknown"))
    before, after = F.col("before"), F.col("after")
    movement = (F.when((F.col("id") == shared_id) | F.col("unknown"), "uncompared")
                .when(before.isNull(), "new").when(after.isNull(), "lost")
                .when(after > before, "expansion").when(after < before, "contraction").otherwise("unchanged"))
    change = F.coalesce(after, F.lit(0)) - F.coalesce(before, F.lit(0))
    entries = F.array(*(F.struct(name.alias("movement"), amount.cast("decimal(18,2)").alias("amount"))
                        for name, amount in ((F.lit("opening"), before), (F.lit("closing"), after), (movement, change))))
    found = (customers.select(F.inline(entries)).where("amount is not null")
             .groupBy("movement").agg(F.count("*").alias("n_customers"), F.sum("amount").alias("amount")))
    every = F.broadcast(small_frame(opening.sparkSession, [(name,) for name in MOVEMENTS], "movement string"))
    return found.join(every, "movement", "right").select(
        "movement", F.coalesce("n_customers", F.lit(0)).alias("n_customers"),
        F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"))


def expected_months(curve: DataFrame, stays: DataFrame, months: int = 12) -> DataFrame:
    """How many of the next ``months`` a customer is expected to stay, per contract and tenure in ``stays``.

    ``curve`` is a :func:`retention_curve`. Both inputs have at most one row per contract and
    month of tenure. The result is null where the curve knows nothing or nobody stayed.
    """
    steps = curve.groupBy("contract").agg(F.array_sort(F.collect_list(F.struct("tenure", "survival"))).alias("steps"))

    def survival(tenure: Column) -> Column:
        reached = F.filter("steps", lambda step: step.tenure <= tenure)
        return F.coalesce(F.try_element_at(reached, F.lit(-1)).survival, F.lit(1.0))

    ahead = F.aggregate(F.sequence(F.lit(1), F.lit(months)), F.lit(0.0),
                        lambda total, month: total + survival(F.col("tenure") + month))
    return stays.join(steps, "contract").select("contract", "tenure", F.when(
        F.col("tenure").isNotNull(), F.try_divide(ahead, survival(F.col("tenure")))).alias("expected_months"))
