"""Combinations of customer attributes whose churn exceeds that of each of their parts.

An attribute is one value of one column. A combination can only be common if its parts
are, so rare attributes are left out before any are combined. Each row then adds to the
counts of its own combinations; tasks sum these up before the shuffle, which carries one
row per task and combination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import is_positive, rate
from churnwise.operators.describe import churn_rate_by_category
from churnwise.schema import LABEL, SCREENED
from churnwise.session import collect_bounded, shared_dir

NONE = -1                       # stands for the attribute that a smaller combination lacks
PARTS = ["first", "second", "third"]


def common_attributes(df: DataFrame, columns: list[str], min_share: float) -> tuple[int, list[tuple[str, str]]]:
    """Number of labelled rows, and the (column, value) pairs that enough of them have, in column order."""
    total = df.where(F.col(LABEL).isNotNull()).count()
    # At most 1 / min_share values of a column can be common.
    found = collect_bounded(
        churn_rate_by_category(df, columns).where(F.col("value").isNotNull() & (F.col("n_rows") >= min_share * total)),
        int(len(columns) / min_share) + 1, "common attributes")
    return total, sorted(((r["column_name"], r["value"]) for r in found), key=lambda a: (columns.index(a[0]), a[1]))


def combination_counts(df: DataFrame, attributes: list[tuple[str, str]], columns: list[str]) -> DataFrame:
    """Rows and churned rows of every combination of one to three ``attributes``, given by their numbers."""
    held = []
    for column in columns:
        number = F.lit(None).cast("int")
        for place, (name, value) in enumerate(attributes):
            if name == column:
                number = F.when(F.col(column).cast("string") == value, F.lit(place)).otherwise(number)
        held.append(number)
    rows = (df.where(F.col(LABEL).isNotNull())
            .select(F.array_compact(F.array(*held)).alias("held"), is_positive(F.col(LABEL)).cast("long").alias("churned"))
            .groupBy("held").agg(F.count("*").alias("n"), F.sum("churned").alias("churned")))
    most = len(columns)
    none = F.array(F.lit(NONE))
    # The outer forms keep Spark from testing each list for emptiness before it is built, which would
    # repeat the long expression behind "held" many times over in the plan.
    one = rows.select("n", "churned", "held", F.posexplode_outer("held").alias("at", "first"))
    one = one.where("first is not null").select("n", "churned", "first", F.slice("held", F.col("at") + 2, most).alias("held"))
    two = one.select("n", "churned", "first", "held", F.posexplode_outer(F.concat(none, "held")).alias("at", "second"))
    # After "none" there is no third attribute.
    rest = F.slice("held", F.col("at") + 1, F.when(F.col("at") == 0, 0).otherwise(most))
    three = two.select("n", "churned", "first", "second", F.explode_outer(F.concat(none, rest)).alias("third"))
    return three.groupBy(*PARTS).agg(F.sum("n").alias("n_rows"), F.sum("churned").alias("n_churned"))


def churn_hotspots(df: DataFrame, columns: list[str] = SCREENED, min_share: float = 0.01) -> DataFrame:
    """Pairs and triples of attributes that churn more than each smaller part of them.

    Only combinations that at least ``min_share`` of the labelled rows have are given.
    ``excess_pct`` is the distance to the part that churns most.
    """
    total, attributes = common_attributes(df, columns, min_share)
    shared_dir(df.sparkSession)
    # Written once, as each combination is compared with others.
    counts = (combination_counts(df, attributes, columns).where(F.col("n_rows") >= min_share * total)
              .withColumn("churn_rate_pct", rate(F.col("n_churned"), F.col("n_rows"), 100.0)).checkpoint())
    a, b, c, none = *map(F.col, PARTS), F.lit(NONE)
    part = lambda *numbers: F.struct(*(n.alias(f"part_{name}") for n, name in zip(numbers, PARTS)))
    singles, pairs = [part(a, none, none), part(b, none, none)], [part(a, b, none), part(a, c, none), part(b, c, none)]
    parts = F.when(c == NONE, F.array(*singles)).otherwise(F.array(*singles, part(c, none, none), *pairs))
    rates = counts.select(*(F.col(name).alias(f"part_{name}") for name in PARTS), F.col("churn_rate_pct").alias("part_rate"))
    figures = ["n_rows", "n_churned", "churn_rate_pct"]
    found = (counts.where(b != NONE).select(*PARTS, *figures, F.inline(parts))
             .join(rates, [f"part_{name}" for name in PARTS])
             .groupBy(*PARTS, *figures).agg(F.max("part_rate").alias("part_rate"))
             .where("churn_rate_pct > part_rate"))
    texts = [F.array(*(F.lit(attribute[i]) for attribute in attributes)).cast("array<string>") for i in (0, 1)]
    named = [F.when(F.col(name) != NONE, F.get(text, F.col(name))).alias(f"{kind}_{i}")
             for i, name in enumerate(PARTS, 1) for kind, text in zip(("column", "value"), texts)]
    return found.select(*named, *figures, (F.col("churn_rate_pct") - F.col("part_rate")).alias("excess_pct"))
