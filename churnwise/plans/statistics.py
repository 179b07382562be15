"""Statistics jobs over the customer feature view: rates, shares, spread, tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import format_figure, format_p_value
from churnwise.operators import describe, hotspots, inference
from churnwise.plans import tables
from churnwise.plans.customer_view import FEATURES_SQL
from churnwise.schema import POSITIVE, SCREENED
from churnwise.session import collect_bounded, small_frame

MAX_STAYS = 100_000


def churn_rate_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.churn_rate_by(tables.features(spark, data_dir), "contract")


def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.churn_rate_by_category(tables.features(spark, data_dir))


def churn_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and triples of customer attributes that churn more than each part of them."""
    return hotspots.churn_hotspots(tables.features(spark, data_dir))


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.segment_shares(tables.features(spark, data_dir))


def tenure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.tenure_histogram(tables.features(spark, data_dir))


def charge_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.charge_box_stats(tables.features(spark, data_dir))


def risk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.risk_grid(tables.features(spark, data_dir))


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.welch_t_test(tables.features(spark, data_dir))


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.chi_square_test(tables.features(spark, data_dir))


def tenure_band_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.tenure_band_rates(tables.features(spark, data_dir))


def signup_index_band_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.signup_index_band_rates(tables.features(spark, data_dir))


def churn_rate_by_signup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort churn: percentage churned per year the customer signed up."""
    return describe.churn_rate_by_signup_year(tables.features(spark, data_dir))


def segment_risk_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.segment_risk_ratio(tables.features(spark, data_dir))


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.revenue_summary(tables.features(spark, data_dir))


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.approx_quantiles(tables.features(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.customers(spark, data_dir)
    return describe.approx_distinct(raw.withColumnRenamed("Contract", "contract"),
                                    "customerID", "contract")


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still there after each month of tenure, per contract type."""
    raw = tables.customers(spark, data_dir)
    return describe.retention_curve(raw.select(F.col("Contract").alias("contract"), "tenure", F.col("Churn").alias("churn")))


def mrr_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement of monthly recurring revenue from the snapshot's remaining customers to the active extract."""
    stayed = tables.customers(spark, data_dir).where(~F.col("Churn").eqNullSafe(POSITIVE))
    return describe.revenue_bridge(stayed, tables.active(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue that each active customer is expected to bring over the next twelve months."""
    rows = tables.active(spark, data_dir).select(
        F.col("customerID").alias("customer_id"), F.col("Contract").alias("contract"), "tenure",
        F.col("MonthlyCharges").alias("monthly_charges"))
    months = describe.expected_months(retention_curve(spark, data_dir), rows.select("contract", "tenure").distinct())
    # One row per contract and month of tenure, collected with a bound so that the broadcast is small.
    months = small_frame(spark, collect_bounded(months, MAX_STAYS, "contracts x tenures"), months.schema)
    return rows.join(F.broadcast(months), ["contract", "tenure"], "left").select(
        *rows.columns, "expected_months", (F.col("monthly_charges") * F.col("expected_months")).alias("expected_revenue"))


# Report figures in their order, and how each is written.
FINDINGS = {
    "month_to_month_churn": lambda value: format_figure(value, 1, after="%"),
    "two_year_churn": lambda value: format_figure(value, 1, after="%"),
    "mean_charge_retained": lambda value: format_figure(value, 2, "$"),
    "mean_charge_churned": lambda value: format_figure(value, 2, "$"),
    "charge_p_value": format_p_value,
    "potential_mrr": lambda value: format_figure(value, 0, "$"),
    "retained_mrr": lambda value: format_figure(value, 0, "$"),
    "lost_mrr": lambda value: format_figure(value, 0, "$"),
    "annual_lost": lambda value: format_figure(value, 0, "$"),
    "fiber_risk_ratio": lambda value: format_figure(value, 1, after="x"),
}


def report_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's headline figures, each as a number and as display text.

    The parts are aggregates of a few rows; a figure without any rows stays null.
    """
    view = tables.features(spark, data_dir)
    by_contract = {r["contract"]: r["churn_rate_pct"] for r in describe.churn_rate_by(view, "contract").collect()}
    test = inference.welch_t_test(view).first()
    revenue = {r["status"]: r for r in describe.revenue_summary(view).collect()}
    ratios = {r["segment"]: r["risk_ratio"] for r in describe.segment_risk_ratio(view).collect()}
    values = [by_contract.get("Month-to-month"), by_contract.get("Two year"), test["mean_no"], test["mean_yes"],
              test["p_value"], *(revenue[status]["amount"] for status in ("Total", "Retained", "Lost")),
              revenue["Lost"]["annual_lost"], ratios.get("Fiber optic")]
    rows = [(name, None if value is None else float(value)) for name, value in zip(FINDINGS, values)]
    found = small_frame(spark, rows, "finding string, value double")
    value, is_p = F.col("value"), F.col("finding") == "charge_p_value"
    text = F.coalesce(*(F.when(F.col("finding") == name, write(value)) for name, write in FINDINGS.items()))
    position = F.array_position(F.lit(list(FINDINGS)), F.col("finding")).cast("int").alias("position")
    return describe.order_categories(found, "finding", list(FINDINGS)).select(
        position, "finding", F.when(is_p, F.round(value, 6)).otherwise(value).alias("value"), text.alias("text"))


# Reference SQL (DuckDB) for the jobs above; ``f`` is the feature view.
_F = f"({FEATURES_SQL}) f"

CHURN_RATE_BY_CONTRACT_SQL = f"""
SELECT contract, COUNT(churn) AS n_rows, COUNT(*) FILTER (WHERE churn = 'Yes') AS n_churned,
       CASE WHEN COUNT(churn) > 0
            THEN 100.0 * COUNT(*) FILTER (WHERE churn = 'Yes') / COUNT(churn) END AS churn_rate_pct
FROM {_F} GROUP BY contract
"""

_LONG = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, churn FROM {_F}"
    for c in SCREENED)

CHURN_RATE_BY_CATEGORY_SQL = f"""
SELECT column_name, value, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE churn = 'Yes') AS n_churned,
       100.0 * COUNT(*) FILTER (WHERE churn = 'Yes') / COUNT(*) AS churn_rate_pct
FROM ({_LONG}) l WHERE churn IS NOT NULL GROUP BY column_name, value
"""

SEGMENT_SHARES_SQL = f"""
WITH l AS (
  SELECT 'contract' AS segment_column, contract AS segment, churn FROM {_F}
  UNION ALL
  SELECT 'internet_service', internet_service, churn FROM {_F}),
c AS (SELECT segment_column, segment, churn, COUNT(*) AS n_rows FROM l GROUP BY ALL)
SELECT *, n_rows / SUM(n_rows) OVER (PARTITION BY segment_column, segment) AS share FROM c
"""

TENURE_HISTOGRAM_SQL = f"""
SELECT CAST(5 * CEIL((tenure - 2.5) / 5.0) AS INTEGER) AS bin_center, churn, COUNT(*) AS n_rows
FROM {_F} WHERE tenure IS NOT NULL GROUP BY ALL
"""

CHARGE_BOX_STATS_SQL = f"""
WITH x AS (SELECT churn, monthly_charges AS v FROM {_F} WHERE monthly_charges IS NOT NULL),
q AS (
  SELECT churn, COUNT(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM x GROUP BY churn),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.churn, b.n, b.q1, b.median, b.q3,
       MIN(x.v) FILTER (WHERE x.v >= b.lo) AS lower_whisker,
       MAX(x.v) FILTER (WHERE x.v <= b.hi) AS upper_whisker,
       COUNT(*) FILTER (WHERE x.v < b.lo OR x.v > b.hi) AS n_outliers
FROM b JOIN x ON b.churn IS NOT DISTINCT FROM x.churn
GROUP BY b.churn, b.n, b.q1, b.median, b.q3
"""

RISK_GRID_SQL = f"""
SELECT CAST(FLOOR(tenure / 6) * 6 AS INTEGER) AS tenure_bin,
       CAST(FLOOR(monthly_charges / 10) * 10 AS DOUBLE) AS charge_bin,
       COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE churn = 'Yes') AS n_churned,
       COUNT(*) FILTER (WHERE churn = 'Yes') / COUNT(*) AS churn_rate
FROM {_F}
WHERE tenure IS NOT NULL AND monthly_charges IS NOT NULL AND churn IS NOT NULL
GROUP BY ALL
"""

WELCH_T_TEST_SQL = f"""
WITH s AS (
  SELECT COUNT(*) FILTER (WHERE churn = 'No') AS n_no, COUNT(*) FILTER (WHERE churn = 'Yes') AS n_yes,
         AVG(monthly_charges) FILTER (WHERE churn = 'No') AS mean_no,
         AVG(monthly_charges) FILTER (WHERE churn = 'Yes') AS mean_yes,
         VAR_SAMP(monthly_charges) FILTER (WHERE churn = 'No') / n_no AS a,
         VAR_SAMP(monthly_charges) FILTER (WHERE churn = 'Yes') / n_yes AS b
  FROM {_F} WHERE monthly_charges IS NOT NULL AND churn IN ('No', 'Yes'))
SELECT n_no, n_yes, mean_no, mean_yes, (mean_no - mean_yes) / sqrt(a + b) AS t_statistic,
       (a + b) * (a + b) / (a * a / (n_no - 1) + b * b / (n_yes - 1)) AS df
FROM s
"""

CHI_SQUARE_TEST_SQL = f"""
WITH l AS ({_LONG}),
c AS (
  SELECT column_name, value, COUNT(*) AS n, COUNT(*) FILTER (WHERE churn = 'Yes') AS o_yes
  FROM l WHERE churn IN ('No', 'Yes') AND value IS NOT NULL GROUP BY ALL),
t AS (
  SELECT *, n - o_yes AS o_no, SUM(n) OVER w AS nn, SUM(o_yes) OVER w AS ny
  FROM c WINDOW w AS (PARTITION BY column_name))
SELECT column_name, CAST(ANY_VALUE(nn) AS BIGINT) AS n, CAST(COUNT(*) AS INTEGER) AS levels,
       CASE WHEN COUNT(*) > 1 AND ANY_VALUE(ny) > 0 AND ANY_VALUE(nn) > ANY_VALUE(ny)
            THEN SUM((o_yes - n * ny / nn) ^ 2 / (n * ny / nn)
                     + (o_no - n * (nn - ny) / nn) ^ 2 / (n * (nn - ny) / nn)) END AS statistic,
       CAST(COUNT(*) - 1 AS INTEGER) AS df
FROM t GROUP BY column_name
"""

TENURE_BAND_RATES_SQL = f"""
SELECT contract,
       CASE WHEN tenure <= 6 THEN '0-6' WHEN tenure <= 24 THEN '7-24' ELSE '25+' END AS tenure_band,
       COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE churn = 'Yes') AS n_churned,
       100.0 * COUNT(*) FILTER (WHERE churn = 'Yes') / COUNT(*) AS churn_rate_pct
FROM {_F} WHERE tenure IS NOT NULL AND churn IS NOT NULL GROUP BY ALL
"""

SIGNUP_INDEX_BAND_RATES_SQL = f"""
SELECT CASE WHEN cpi_at_signup IS NULL THEN 'unknown'
            WHEN cpi_at_signup > 300 THEN 'above 300' ELSE '300 or below' END AS index_band,
       COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE churn = 'Yes') AS n_churned,
       100.0 * COUNT(*) FILTER (WHERE churn = 'Yes') / COUNT(*) AS churn_rate_pct
FROM {_F} WHERE churn IS NOT NULL GROUP BY ALL
"""

SEGMENT_RISK_RATIO_SQL = f"""
WITH a AS (
  SELECT internet_service AS segment, COUNT(*) AS n_rows,
         COUNT(*) FILTER (WHERE churn = 'Yes') / COUNT(*) AS churn_rate
  FROM {_F} WHERE churn IS NOT NULL GROUP BY ALL),
b AS (SELECT MAX(churn_rate) AS baseline_rate FROM a WHERE segment = 'DSL')
SELECT segment, n_rows, churn_rate, baseline_rate,
       CASE WHEN baseline_rate <> 0 THEN churn_rate / baseline_rate END AS risk_ratio
FROM a, b WHERE segment IS NOT NULL
"""

REVENUE_SUMMARY_SQL = f"""
WITH s AS (
  SELECT COALESCE(SUM(CAST(monthly_charges AS DECIMAL(12, 2))), 0) AS total,
         COALESCE(SUM(CAST(monthly_charges AS DECIMAL(12, 2))) FILTER (WHERE churn = 'No'), 0) AS kept,
         COALESCE(SUM(CAST(monthly_charges AS DECIMAL(12, 2))) FILTER (WHERE churn = 'Yes'), 0) AS lost
  FROM {_F} WHERE monthly_charges IS NOT NULL AND churn IN ('No', 'Yes'))
SELECT c.category, CAST(c.amount AS DECIMAL(18, 2)) AS amount, c.status,
       CAST(12 * s.lost AS DECIMAL(18, 2)) AS annual_lost,
       CAST(s.lost AS DOUBLE) / CAST(s.total AS DOUBLE) AS lost_share
FROM s, LATERAL (VALUES ('Total Potential MRR', s.total, 'Total'),
                        ('Retained MRR', s.kept, 'Retained'),
                        ('Lost MRR (Churn)', s.lost, 'Lost')) c(category, amount, status)
"""

CHURN_RATE_BY_SIGNUP_YEAR_SQL = f"""
SELECT CAST(year(DATE '2024-01-01' - to_months(tenure)) AS INTEGER) AS signup_year,
       COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE churn = 'Yes') AS n_churned,
       100.0 * COUNT(*) FILTER (WHERE churn = 'Yes') / COUNT(*) AS churn_rate_pct
FROM {_F} WHERE churn IS NOT NULL GROUP BY ALL
"""

RETENTION_CURVE_SQL = """
WITH s AS (
  SELECT "Contract" AS contract, tenure, COUNT(*) AS n, COUNT(*) FILTER (WHERE "Churn" = 'Yes') AS n_churned
  FROM telco_customers WHERE "Contract" IS NOT NULL AND tenure IS NOT NULL AND "Churn" IS NOT NULL GROUP BY ALL),
r AS (SELECT *, SUM(n) OVER (PARTITION BY contract ORDER BY tenure DESC) AS n_at_risk FROM s)
SELECT contract, tenure, CAST(n_at_risk AS BIGINT) AS n_at_risk, n_churned,
       PRODUCT(1 - n_churned / n_at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS survival
FROM r
"""

MRR_BRIDGE_SQL = """
WITH o AS (
  SELECT "customerID" AS id, SUM(CAST(COALESCE("MonthlyCharges", 0) AS DECIMAL(12, 2))) AS amount,
         BOOL_OR("MonthlyCharges" IS NULL) AS unknown
  FROM (SELECT DISTINCT * FROM telco_customers WHERE "Churn" IS DISTINCT FROM 'Yes') GROUP BY id),
c AS (
  SELECT "customerID" AS id, SUM(CAST(COALESCE("MonthlyCharges", 0) AS DECIMAL(12, 2))) AS amount,
         BOOL_OR("MonthlyCharges" IS NULL) AS unknown
  FROM (SELECT DISTINCT * FROM telco_active) GROUP BY id),
m AS (
  SELECT CASE WHEN COALESCE(o.id, c.id) = '0000-UNREG' OR o.unknown OR c.unknown THEN 'uncompared'
              WHEN o.id IS NULL THEN 'new' WHEN c.id IS NULL THEN 'lost'
              WHEN c.amount > o.amount THEN 'expansion' WHEN c.amount < o.amount THEN 'contraction'
              ELSE 'unchanged' END AS movement,
         COALESCE(c.amount, 0) - COALESCE(o.amount, 0) AS amount
  FROM o FULL JOIN c ON o.id = c.id
  UNION ALL SELECT 'opening', amount FROM o
  UNION ALL SELECT 'closing', amount FROM c)
SELECT n.movement, COUNT(m.movement) AS n_customers, CAST(COALESCE(SUM(m.amount), 0) AS DECIMAL(18, 2)) AS amount
FROM (VALUES ('opening'), ('new'), ('lost'), ('expansion'), ('contraction'), ('unchanged'), ('uncompared'),
             ('closing')) n(movement)
LEFT JOIN m ON m.movement = n.movement GROUP BY n.movement
"""
