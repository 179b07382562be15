"""Category levels and numeric encodings of the model frame.

Levels are fitted once (a distinct over (column, value) pairs, aggregated
before the shuffle) and collected: their number is set by the columns'
domains, not by the rows, and the collect is bounded. Encodings are then
plain per-row projections that models and scoring share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import label_value, safe_name
from churnwise.operators.describe import long_values
from churnwise.schema import CATEGORICAL, ID, LABEL, NUMERIC
from churnwise.session import collect_bounded

MAX_LEVELS = 100_000
TEXT_COLUMNS = CATEGORICAL + [LABEL]


def category_levels(frame: DataFrame, columns: list[str] = TEXT_COLUMNS) -> DataFrame:
    """(column_name, level, level_index): values per column in code-point order."""
    distinct = (long_values(frame, columns, keep=[])
                .filter(F.col("value").isNotNull())
                .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n")))
    idx = F.row_number().over(Window.partitionBy("column_name").orderBy("value")) - 1
    return distinct.select("column_name", F.col("value").alias("level"),
                           idx.cast("int").alias("level_index"))


def level_lists(levels: DataFrame) -> dict[str, list[str]]:
    """Level lists per text column of a :func:`category_levels` table (collected, size checked)."""
    out: dict[str, list[str]] = {c: [] for c in TEXT_COLUMNS}
    for r in sorted(collect_bounded(levels, MAX_LEVELS, "category levels"),
                    key=lambda r: (r["column_name"], r["level_index"])):
        out.setdefault(r["column_name"], []).append(r["level"])
    return out


def design_names(levels: dict[str, list[str]], drop_first: bool = True) -> list[str]:
    """Design column names: numeric predictors, then one indicator per kept level."""
    names = list(NUMERIC)
    for c in CATEGORICAL:
        names += [safe_name(c, lv) for lv in levels.get(c, [])[1 if drop_first else 0:]]
    return names


def design_columns(levels: dict[str, list[str]], drop_first: bool = True,
                   indicator_type: str = "double") -> list[Column]:
    """Numeric predictors as doubles, then a 0/1 indicator per level (level 0 dropped)."""
    cols = [F.col(c).cast("double") for c in NUMERIC]
    for c in CATEGORICAL:
        for lv in levels.get(c, [])[1 if drop_first else 0:]:
            cols.append(F.when(F.col(c) == F.lit(lv), F.lit(1)).otherwise(F.lit(0))
                        .cast(indicator_type))
    return cols


def design_matrix(frame: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """customer_id, features array<double> (reference-level dummy coding), 0/1 label."""
    return frame.select(ID, F.array(*design_columns(levels)).alias("features"),
                        label_value(F.col(LABEL)).alias("label"))


def one_hot_all_levels(frame: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """One named 0/1 column per level of every text predictor, no level dropped."""
    names = design_names(levels, drop_first=False)
    cols = design_columns(levels, drop_first=False, indicator_type="int")
    return frame.select(ID, *[c.alias(n) for c, n in zip(cols, names)],
                        label_value(F.col(LABEL)).alias("label"))
