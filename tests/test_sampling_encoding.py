"""Split, folds, levels and encodings against their SQL statements, plus laws."""

import hashlib

import pytest
from pyspark.sql import functions as F

from churnwise.operators import sampling
from churnwise.plans import modelling as md
from oracle import check_job

CASES = {
    "stratified_split": (md.stratified_split, md.STRATIFIED_SPLIT_SQL),
    "stratified_folds": (md.stratified_folds, md.STRATIFIED_FOLDS_SQL),
    "holdout_rows": (md.holdout_rows, md.HOLDOUT_ROWS_SQL),
    "category_levels": (md.category_levels, md.CATEGORY_LEVELS_SQL),
    "design_matrix": (md.design_matrix, md.DESIGN_MATRIX_SQL),
    "one_hot_all_levels": (md.one_hot_all_levels, md.ONE_HOT_ALL_LEVELS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    job, sql = CASES[name]
    check_job(spark, job, sql, request.getfixturevalue(which))


def test_fold_sizes_balanced(spark, odd_dir):
    folds = md.stratified_folds(spark, odd_dir)
    sizes = folds.groupBy("churn", "fold").count().groupBy("churn").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r["spread"] <= 1 for r in sizes)


def test_positions_hold_when_one_customer_number_crowds_a_range(spark, monkeypatch):
    monkeypatch.setattr(sampling, "CROWDED", 50)
    # Made-up rows; a third of them share one customer number.
    rows = [("shared" if n % 3 == 0 else str(n), n, "Yes" if n % 4 == 0 else "No") for n in range(900)]
    frame = spark.createDataFrame(rows, "customer_id string, tenure int, churn string")

    def ordered(rows, salt, churn):
        key = lambda r: (hashlib.md5(f"{salt}:{r[0]}".encode()).hexdigest(), r[0], r[1])
        return sorted((r for r in rows if r[2] == churn), key=key)

    expected, folds = {}, {}
    for churn in ("Yes", "No"):
        own = ordered(rows, "42", churn)
        train = own[:-(-7 * len(own) // 10)]
        expected |= {r[1]: "train" if r in train else "holdout" for r in own}
        folds |= {r[1]: place % 10 for place, r in enumerate(ordered(train, "fold:42", churn))}
    split = sampling.stratified_split(frame)
    assert {r["tenure"]: r["split"] for r in split.collect()} == expected
    found = sampling.stratified_folds(split.where("split = 'train'").drop("split"))
    assert {r["tenure"]: r["fold"] for r in found.collect()} == folds


def test_ordinary_rows_are_placed_without_a_global_sort(spark, monkeypatch):
    monkeypatch.setattr(sampling, "positions", None)
    frame = spark.range(5000).selectExpr("cast(id as string) customer_id", "if(id % 4 = 0, 'Yes', 'No') churn")
    split = sampling.stratified_split(frame)
    assert sorted(map(tuple, split.groupBy("churn", "split").count().collect())) == [
        ("No", "holdout", 1125), ("No", "train", 2625), ("Yes", "holdout", 375), ("Yes", "train", 875)]


def test_folds_shuffle_numbers_in_place_of_texts(spark, monkeypatch):
    # Made-up rows that share customer numbers, so that their other columns decide the order.
    texts = [None, "a", "b", "é"]
    rows = [(str(n % 40), texts[n % 4], texts[n // 4 % 4], n % 3, texts[n // 16 % 4], "Yes" if n % 5 else "No") for n in range(700)]
    frame = spark.createDataFrame(rows, "customer_id string, p string, q string, n int, r string, churn string")
    levels, shuffled = {c: texts[1:] for c in "pqr"} | {"churn": ["No", "Yes"]}, []
    place = sampling.class_positions
    monkeypatch.setattr(sampling, "class_positions", lambda *given: shuffled.append(place(*given)) or shuffled[-1])
    found, plain = (sampling.stratified_folds(frame, levels=given) for given in (levels, None))
    assert [list(dict(placed.dtypes).values()).count("string") for placed in shuffled] == [2, 5]
    assert found.schema.names == plain.schema.names and found.exceptAll(plain).isEmpty() and found.count() == 700


def test_level_codes_are_compiled(spark):
    texts = {c: [f"{c}{n}" for n in range(3)] for c in "abcdefghijklmnop"}
    rows = spark.range(100).select(*(F.concat(F.lit(c), (F.col("id") % 3).cast("string")).alias(c) for c in texts))
    packed, _ = sampling.level_codes(rows.columns, texts)
    coded = rows.repartition(2).select(*packed)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = coded._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(packed) == 1 and "*(2) Project" in plan
    with pytest.raises(Exception, match="without a level"):
        rows.select(*sampling.level_codes(rows.columns, texts | {"a": ["a0", "a1"]})[0]).collect()


def test_copies_are_numbered_in_their_fold(spark):
    # Made-up rows; each customer number below 5 stands for 34 exact copies.
    frame = spark.range(300).selectExpr("cast(if(id < 170, id % 5, id) as string) customer_id", "'No' churn")
    found = sampling.stratified_folds(frame, numbered=True).groupBy("customer_id", "fold").agg(
        F.sort_array(F.collect_list("copy")).alias("copies")).collect()
    assert all(r["copies"] == list(range(len(r["copies"]))) for r in found)
    assert max(len(r["copies"]) for r in found) == 4 and len(found) == 180
