"""Hand-built inputs for small operators; odd rows (nulls, ties, unknown values) included."""

import os
import tempfile

import pytest

from churnwise.functions.columns import row_digest
from churnwise.operators.describe import order_categories, revenue_bridge
from churnwise.operators.evaluation import classify, confusion_matrix, score_drift
from churnwise.operators.profile import duplicate_ids
from churnwise.sources.sinks import (latest_version, new_version_path, read_csv, read_csv_declared,
                                     write_csv_replace, write_version)


def test_order_categories_by_levels_and_measure(spark):
    df = spark.createDataFrame([("Lost", 3.0), ("Total", 9.0), ("Retained", 6.0), ("Other", 1.0)],
                               "category string, amount double")
    by_list = [r["category"] for r in order_categories(df, "category",
                                                       ["Total", "Retained", "Lost"]).collect()]
    assert by_list == ["Total", "Retained", "Lost", "Other"]
    by_measure = [r["category"] for r in order_categories(df, "category", by="amount",
                                                          descending=True).collect()]
    assert by_measure == ["Total", "Retained", "Lost", "Other"]


def test_threshold_edge_and_empty_cells(spark):
    rows = spark.createDataFrame([("Yes", 0.5), ("No", 0.5), ("No", 0.2), (None, 0.9)],
                                 "churn string, score double")
    pred = {(r["churn"], r["score"]): r["predicted"] for r in classify(rows).collect()}
    assert pred[("Yes", 0.5)] == "No"          # exactly the threshold is No
    cells = {(r["prediction"], r["reference"]): r["freq"]
             for r in confusion_matrix(classify(rows)).collect()}
    assert cells == {("No", "No"): 2, ("No", "Yes"): 1, ("Yes", "No"): 0, ("Yes", "Yes"): 0}


def test_csv_infer_and_declared(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    df = spark.createDataFrame([(1, " 4.5 ", None), (2, "", "x")], "a int, b string, c string")
    write_csv_replace(df, out)
    import glob
    current = sorted(glob.glob(out + "/v=*"))[-1]
    inferred = read_csv(spark, current)
    assert dict(inferred.dtypes)["a"] == "int"
    declared = read_csv(spark, current, "a int, b string, c string")
    assert sorted(tuple(r) for r in declared.collect()) == [(1, " 4.5 ", None), (2, "", "x")]


def test_approx_distinct_within_bound(spark, odd_dir):
    from pyspark.sql import functions as F

    from churnwise.plans.statistics import approx_distinct_customers
    raw = spark.read.parquet(os.path.join(odd_dir, "telco_customers.parquet"))
    exact = {r["Contract"]: r["d"] for r in
             raw.groupBy("Contract").agg(F.count_distinct("customerID").alias("d")).collect()}
    for r in approx_distinct_customers(spark, odd_dir).collect():
        e = exact[r["contract"]]
        assert abs(r["approx_customers"] - e) <= (1 if e < 50 else 0.02 * e)


def test_positions_spread_a_hot_group_of_copies(spark):
    from pyspark.sql import functions as F

    from churnwise.operators.ordering import positions
    # Made-up rows: one exact copy repeated 3000 times plus 3000 distinct rows.
    hot = spark.range(3000).select(F.lit("0000-UNREG").alias("id"), F.lit(1.0).alias("x"))
    rest = spark.range(3000).select(F.format_string("%04d-AAAAA", "id").alias("id"),
                                    F.col("id").cast("double").alias("x"))
    df = hot.unionByName(rest)
    out, counts = positions(df, [F.col("id").asc(), F.col("x").asc()], parts=8)
    assert counts[()] == 6000
    got = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in got) < 3000          # the copies were split
    pos = sorted(r["position"] for r in out.select("position").collect())
    assert pos == list(range(1, 6001))


def test_running_sum_paths_agree(spark):
    from pyspark.sql import functions as F

    from churnwise.operators.ordering import running_sums
    base = spark.range(5000).select(
        (F.col("id") % 97).cast("double").alias("s"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("id") % 3)
         .cast("string").alias("g"))
    agg = base.groupBy("g", "s").agg(F.count(F.lit(1)).alias("w"))
    order = [F.col("g").asc_nulls_first(), F.col("s").desc()]
    small, g_small = running_sums(agg, order, {"c": "w"}, ["g"])
    wide, g_wide = running_sums(agg, order, {"c": "w"}, ["g"], parts=4)
    assert sorted(map(tuple, small.collect()), key=str) == sorted(map(tuple, wide.collect()), key=str)
    assert {k: int(v["c"]) for k, v in g_small.items()} == {k: int(v["c"]) for k, v in g_wide.items()}


def test_score_drift_laws(spark):
    from pyspark.sql import functions as F

    base = spark.range(2000).select((F.col("id") / 2000.0).alias("score"))
    same = score_drift(base, base).collect()
    assert len(same) == 10 and abs(same[0]["psi"]) < 1e-12
    assert abs(sum(r["expected_share"] for r in same) - 1) < 1e-12
    shifted = score_drift(base, base.select((F.col("score") * 0.5).alias("score"))).collect()
    assert shifted[0]["psi"] > 0.1
    assert sum(r["n_actual"] for r in shifted) == 2000


def test_csv_keeps_line_breaks_in_texts(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    rows = [(1, "two\nlines"), (2, "a\rb"), (3, "c\r\nd"), (4, None), (5, "")]
    write_csv_replace(spark.createDataFrame(rows, "a int, b string"), out)
    assert sorted(map(tuple, read_csv_declared(spark, out, "a int, b string").collect())) == rows


def test_drift_counts_bins_that_emptied(spark):
    frame = lambda values: spark.createDataFrame([(float(v),) for v in values], "score double")
    moved = score_drift(frame(range(100)), frame([99] * 100)).collect()
    assert moved[0]["psi"] > 5


def test_only_whole_versions_are_current(spark, tmp_path):
    base = f"{tmp_path}/t"
    assert latest_version(spark, base) is None
    rows = spark.range(100).repartition(4)
    whole = write_version(rows, base)
    # Made-up faults: a run stopped before its marker, and a marked version that lost a file.
    rows.limit(25).write.parquet(new_version_path(base))
    assert latest_version(spark, base) == whole
    broken = write_version(rows, base)
    assert latest_version(spark, base) == broken
    os.rename(next(entry.path for entry in os.scandir(broken) if entry.name.endswith(".parquet")), f"{tmp_path}/lost")
    assert latest_version(spark, base) == whole


def test_density_of_equal_scores(spark):
    from churnwise.operators.evaluation import score_density
    rows = spark.createDataFrame([("Yes", 0.5)] * 10 + [("No", 0.0)] * 10, "churn string, score double")
    widths = {r["churn"]: r["bandwidth"] for r in score_density(rows).collect()}
    assert widths == pytest.approx({"Yes": 0.45 * 10 ** -0.2, "No": 0.9 * 10 ** -0.2})


def test_snapshot_defects_gives_every_reason(spark):
    from churnwise.operators.profile import snapshot_defects
    from churnwise.schema import RAW_SCHEMA
    sound = {"tenure": 3, "MonthlyCharges": 20.0, "TotalCharges": " 60.5 ", "PhoneService": "Yes", "MultipleLines": "No",
             "InternetService": "DSL", "StreamingTV": "No"}
    # Made-up rows; the second part of each pair lists the reasons it must get.
    cases = [({}, None), ({"tenure": None, "InternetService": None, "TotalCharges": "7"}, None),
             ({"tenure": 0, "TotalCharges": " "}, None), ({"TotalCharges": "1,000"}, "unreadable total"),
             ({"TotalCharges": "60.5\n"}, "unreadable total"), ({"TotalCharges": None}, "missing total"),
             ({"TotalCharges": "  "}, "missing total"), ({"tenure": -1}, "negative value"),
             ({"tenure": None, "MonthlyCharges": -0.5}, "negative value"), ({"PhoneService": "No"}, "phone conflict"),
             ({"MultipleLines": "No phone service"}, "phone conflict"),
             ({"InternetService": "No", "StreamingTV": "No internet service"}, None),
             ({"StreamingTV": "No internet service"}, "internet conflict"),
             ({"tenure": -2, "TotalCharges": "-5", "PhoneService": "No", "InternetService": "No"},
              "unreadable total, negative value, phone conflict, internet conflict")]
    rows = [tuple((sound | {"customerID": str(n)} | change).get(name) for name in RAW_SCHEMA.names)
            for n, (change, _) in enumerate(cases)]
    found = {r["customer_id"]: r["reasons"] for r in snapshot_defects(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert found == {str(n): reasons for n, (_, reasons) in enumerate(cases) if reasons}


def test_retention_falls_to_zero(spark):
    from churnwise.operators.describe import retention_curve
    rows = [("a", 1, "Yes"), ("a", 1, "No"), ("a", 4, "Yes"), ("a", 4, "Yes"), ("b", 2, "No"), ("b", None, "Yes")]
    found = retention_curve(spark.createDataFrame(rows, "contract string, tenure int, churn string")).collect()
    assert sorted(map(tuple, found)) == [("a", 1, 4, 1, 0.75), ("a", 4, 2, 2, 0.0), ("b", 2, 1, 0, 1.0)]


def test_revenue_bridge_names_every_movement(spark):
    from churnwise.operators.describe import revenue_bridge
    schema = "customerID string, line int, MonthlyCharges double"
    # Made-up lines: repeats, several lines a number, the shared number and unknown charges.
    before = [("up", 1, 10.0), ("up", 1, 10.0), ("down", 1, 9.0), ("down", 2, 9.0), ("same", 1, 5.1), ("left", 1, 7.25),
              ("0000-UNREG", 1, 3.0), ("unknown", 1, None)]
    after = [("up", 1, 10.01), ("down", 1, 9.0), ("same", 1, 5.1), ("new", 1, None), ("come", 1, 4.0), ("0000-UNREG", 1, 8.0),
             ("0000-UNREG", 2, 8.0), ("unknown", 1, 2.0)]
    found = revenue_bridge(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema))
    found = {r["movement"]: (r["n_customers"], float(r["amount"])) for r in found.collect()}
    assert found == {"opening": (6, 43.35 - 0.0), "new": (1, 4.0), "lost": (1, -7.25), "expansion": (1, 0.01),
                     "contraction": (1, -9.0), "unchanged": (1, 0.0), "uncompared": (3, 15.0), "closing": (7, 46.11)}
    none = revenue_bridge(spark.createDataFrame([], schema), spark.createDataFrame([], schema))
    assert {tuple(map(float, r[1:])) for r in none.collect()} == {(0.0, 0.0)} and none.count() == 8


def test_report_text(spark):
    from churnwise.functions.columns import format_figure, format_p_value
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([(456116.5, 0.0009), (2.25, 0.0012345), (42.65, 0.123456), (None, 1.0), (0.0, None)],
                                 "value double, p double")
    found = rows.select(format_figure(F.col("value"), 0, "$"), format_figure(F.col("value"), 1, after="x"),
                        format_p_value(F.col("p"))).collect()
    assert [tuple(r) for r in found] == [
        ("$456,117", "456,116.5x", "<0.001"), ("$2", "2.3x", "0.001235"), ("$43", "42.7x", "0.12346"),
        (None, None, "1"), ("$0", "0.0x", None)]


def test_report_findings_follow_their_jobs(spark, tiny_dir):
    from churnwise.plans import statistics
    found = statistics.report_findings(spark, tiny_dir).collect()
    assert [(r["position"], r["finding"]) for r in found] == list(enumerate(statistics.FINDINGS, 1))
    values = {r["finding"]: r["value"] for r in found}
    revenue = {r["category"]: float(r["amount"]) for r in statistics.revenue_summary(spark, tiny_dir).collect()}
    assert values["potential_mrr"] == revenue["Total Potential MRR"]
    assert values["mean_charge_churned"] == statistics.welch_t_test(spark, tiny_dir).first()["mean_yes"]
    assert all(r["text"] for r in found)


def test_expected_months_follow_the_curve(spark):
    from churnwise.operators.describe import expected_months
    curve = spark.createDataFrame([("a", 1, 0.8), ("a", 4, 0.4), ("a", 9, 0.0)], "contract string, tenure int, survival double")
    stays = spark.createDataFrame([("a", 0), ("a", 3), ("a", 9), ("a", None), ("b", 2), (None, 1)], "contract string, tenure int")
    found = {r["tenure"]: r["expected_months"] for r in expected_months(curve, stays).collect()}
    # From 0: three months at 0.8 and five at 0.4. From 3: five months at half the share.
    assert found == {0: pytest.approx(4.4), 3: pytest.approx(2.5), 9: None, None: None}


def test_group_error_rates_without_anyone_to_count(spark):
    from churnwise.operators.evaluation import group_error_rates
    rows = [("f", "Yes", 0.9, "Yes"), ("f", "Yes", 0.2, "No"), ("f", "No", 0.7, "Yes"), ("f", "No", 0.2, "No"), ("m", "No", 0.1, "No")]
    scored = spark.createDataFrame(rows, "gender string, churn string, churn_risk_score double, predicted_churn string")
    assert sorted(map(tuple, group_error_rates(scored, ["gender"]).collect())) == [
        ("gender", "f", 4, 2, 50.0, 50.0, 50.0, 50.0, 0.5), ("gender", "m", 1, 0, 0.0, 0.0, None, 0.0, 0.1)]


def test_row_digest_tells_rows_apart_as_grouping_does(spark):
    rows = [(0.0, None, "a"), (-0.0, None, "a"), (0.0, "a", None), (None, "a", None), (0.0, "", "a"), (0.0, None, "a ")]
    df = spark.createDataFrame(rows, "amount double, first string, second string")
    digests = [r[0] for r in df.select(row_digest(df, df.columns)).collect()]
    assert digests[0] == digests[1] and len(set(digests)) == 5 == df.distinct().count()
    assert all(len(digest) == 16 for digest in digests)


def test_repeats_are_compared_without_shuffling_whole_rows(spark, capsys):
    # Made-up customers: one repeated exactly, one in conflict, one on a single row.
    rows = [("1", "a", None, 5.0), ("1", "a", None, 5.0), ("2", "a", None, 5.0), ("2", None, "a", 5.0), ("3", "a", "b", 1.0)]
    raw = spark.createDataFrame(rows, "customerID string, Contract string, Partner string, MonthlyCharges double")
    found = duplicate_ids(raw)
    assert sorted(map(tuple, found.collect())) == [("1", 2, 1, False), ("2", 2, 2, True)]
    bridge = revenue_bridge(raw.where("customerID < 3"), raw.where("customerID > 1"))
    assert {r["movement"]: float(r["amount"]) for r in bridge.collect() if r["amount"]} == {
        "opening": 15.0, "closing": 11.0, "lost": -5.0, "new": 1.0}
    for result in (found, bridge):
        capsys.readouterr()
        result.explain()
        shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
        assert shuffles and not any("Partner" in line for line in shuffles)


def test_written_csv_files_stay_bounded(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    version = write_csv_replace(spark.range(0, 1_000_005, 1, 1), out)
    assert len([name for name in os.listdir(version) if name.endswith(".csv")]) == 2
    assert read_csv_declared(spark, out, "id long").count() == 1_000_005
