"""Column expressions shared by the operators. All are built-in JVM functions."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.schema import NEGATIVE, POSITIVE


def clean_amount(text: Column) -> Column:
    """Billing text to dollars: spaces trimmed, blank or null is 0.

    Only spaces are trimmed. Any other text that is not a decimal number
    fails the job (ANSI cast), as the view must never guess an amount.
    """
    trimmed = F.btrim(text, F.lit(" "))
    return F.coalesce(F.nullif(trimmed, F.lit("")), F.lit("0")).cast("decimal(12,2)")


def is_blank_amount(text: Column) -> Column:
    """Null, or empty once spaces are removed from both ends."""
    return text.isNull() | (F.btrim(text, F.lit(" ")) == F.lit(""))


def signup_month(tenure: Column, anchor: dt.date) -> Column:
    """First day of the month ``tenure`` months before ``anchor``."""
    return F.trunc(F.add_months(F.lit(anchor), -tenure), "month")


def is_positive(label: Column) -> Column:
    return label == F.lit(POSITIVE)


def is_labelled(label: Column) -> Column:
    """Rows whose label is one of the two classes."""
    return label.isin(NEGATIVE, POSITIVE)


def label_value(label: Column) -> Column:
    """Yes/No label as 1.0/0.0."""
    return F.when(label == F.lit(POSITIVE), F.lit(1.0)).when(
        label == F.lit(NEGATIVE), F.lit(0.0))


def rate(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` as a double, null when ``den`` is 0 or null."""
    return F.try_divide(num.cast("double") * F.lit(scale), den.cast("double"))


def row_digest(df: DataFrame, columns: list[str]) -> Column:
    """16 bytes that stand for a row's values in ``columns``: equal rows, nulls included, have equal digests.

    Much less to shuffle than the values themselves.
    """
    # Adding 0 turns a negative zero into the zero that it equals.
    values = [(F.col(c) + F.lit(0.0)).alias(c) if kind in ("double", "float") else F.col(c)
              for c, kind in df.select(*columns).dtypes]
    return F.unhex(F.md5(F.to_json(F.struct(*values))))


def safe_name(prefix: str, level: str) -> str:
    """Column name for a level: lower case, each run of other characters one '_'."""
    body = re.sub(r"[^a-z0-9]+", "_", level.lower()).strip("_")
    return f"{prefix}_{body}"


def format_p_value(p: Column, eps: float = 0.001) -> Column:
    """p-value text for reports: '<eps' below the floor, else at most five significant digits."""
    places = F.round(p, 6).cast("decimal(7,6)")
    digits = F.when(p < 0.1, places).otherwise(F.round(places, 5))
    return (F.when(p.isNull(), F.lit(None).cast("string"))
             .when(p < F.lit(eps), F.lit(f"<{eps:g}"))
             .otherwise(F.regexp_replace(digits.cast("string"), r"\.?0+$", "")))


def format_figure(value: Column, places: int, before: str = "", after: str = "") -> Column:
    """A number as report text: rounded half up, thousands separated, with its unit."""
    rounded = F.round(value.cast("decimal(38,12)"), places)
    return F.concat(F.lit(before), F.format_number(rounded, places), F.lit(after))
