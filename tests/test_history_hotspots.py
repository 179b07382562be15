"""Customer history and churn hotspots against plain Python over the same rows."""

import datetime as dt
from itertools import combinations

import pytest

from churnwise.operators.history import merge_delivery, one_row_each
from churnwise.operators.hotspots import churn_hotspots, combination_counts
from churnwise.plans import history, tables
from churnwise.schema import SCREENED

JANUARY, FEBRUARY = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def test_merging_deliveries(spark):
    rows = lambda *r: spark.createDataFrame(r, "customer_id string, contract string, partner string")
    empty = spark.createDataFrame([], "customer_id string, valid_from date, valid_to date, contract string, partner string")
    merge = lambda old, new, day: merge_delivery(old, new, day, ["contract", "partner"])
    first = merge(empty, rows(("same", "a", None), ("moved", "a", "No"), ("gone", "a", "No")), JANUARY)
    second = rows(("same", None, "Yes"), ("moved", "b", None), ("new", "c", None))
    once = merge(first, second, FEBRUARY)
    expected = [("gone", JANUARY, FEBRUARY, "a", "No"), ("moved", JANUARY, FEBRUARY, "a", "No"),
                ("moved", FEBRUARY, None, "b", "No"), ("new", FEBRUARY, None, "c", None), ("same", JANUARY, None, "a", "Yes")]
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(expected, key=repr)
    assert sorted(map(tuple, merge(once, second, FEBRUARY).collect()), key=repr) == sorted(expected, key=repr)
    with pytest.raises(ValueError):
        merge(once, second, JANUARY)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_numbers_in_force_are_those_of_the_extract(spark, request, which):
    folder = request.getfixturevalue(which)
    found = history.customer_history(spark, folder).toPandas()
    left_out = {r[0] for r in spark.table("retention.customers_left_out").collect()} | {"0000-UNREG"}
    active = {r[0] for r in tables.active(spark, folder).select("customerID").collect()}
    in_force = found.loc[found["valid_to"].isna(), "customer_id"]
    assert in_force.is_unique and set(in_force) == active - left_out
    assert not found.duplicated(["customer_id", "valid_from"]).any() and not left_out & set(found["customer_id"])


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_hotspots_match_counting_every_combination(spark, request, which):
    columns = SCREENED[:3] + ["contract", "payment_method", "internet_service"]
    df = tables.features(spark, request.getfixturevalue(which))
    rows = [r for r in df.select("churn", *columns).collect() if r["churn"] is not None]
    counts = {}
    for row in rows:
        held = [(c, str(row[c])) for c in columns if row[c] is not None]
        for size in (1, 2, 3):
            for key in combinations(held, size):
                count = counts.setdefault(key, [0, 0])
                count[0] += 1
                count[1] += row["churn"] == "Yes"
    expected = {}
    for key, (n, churned) in counts.items():
        if len(key) > 1 and n >= len(rows) / 100:
            parts = [counts[part] for size in range(1, len(key)) for part in combinations(key, size)]
            if all(churned * m > c * n for m, c in parts):
                expected[key] = (n, churned, 100 * churned / n - max(100 * c / m for m, c in parts))
    found = {tuple((r[f"column_{i}"], r[f"value_{i}"]) for i in (1, 2, 3) if r[f"column_{i}"]):
             (r["n_rows"], r["n_churned"], r["excess_pct"]) for r in churn_hotspots(df, columns).collect()}
    assert found.keys() == expected.keys() and expected
    assert all(found[key] == pytest.approx(value) for key, value in expected.items())


def test_counting_combinations_states_each_attribute_once(spark, capsys):
    columns = ["first", "second", "third", "fourth"]
    df = spark.createDataFrame([(*"abcd", "Yes"), (*"abce", "No")], [*columns, "churn"])
    attributes = [(column, value) for column, value in zip(columns, "abcd")]
    counts = combination_counts(df, attributes, columns)
    counts.explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.count("= d)") == 1
    found = {(r["first"], r["second"], r["third"]): (r["n_rows"], r["n_churned"]) for r in counts.collect()}
    assert len(found) == 14 and found[0, 1, 2] == (2, 1) and found[2, 3, -1] == (1, 1) and found[3, -1, -1] == (1, 1)


def test_customers_whose_rows_disagree_have_no_single_row(spark, capsys):
    rows = [("same", "a", None), ("same", "a", None), ("apart", "a", None), ("apart", None, "a"), ("0000-UNREG", "a", "b")]
    agreed, apart = one_row_each(spark.createDataFrame(rows, "customer_id string, contract string, partner string"), ["contract", "partner"])
    assert [tuple(r) for r in agreed.collect()] == [("same", "a", None)] and [tuple(r) for r in apart.collect()] == [("apart",)]
    for found in (agreed, apart):
        capsys.readouterr()
        found.explain()
        assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("Exchange hashpartitioning") == 1
