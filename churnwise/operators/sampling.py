"""Seeded stratified split and cross-validation folds with exact class sizes.

Rows are ordered within each class by the md5 digest of a salted customer
number, then the customer number, then every other column, so the result
depends only on the data (never on row order or partitioning) and can be
reproduced in plain SQL.

Digests spread evenly, so their first digits deal the rows into ranges of known
sizes, and each row is numbered within its range. The split only has to number the
one range per class that holds the cut. A range crowded by one customer number gets
its positions from :mod:`ordering`, which never sends it to a single task.

Folds need the order of all rows, so every training row is shuffled once. Texts with known
levels travel as numbers: neighbouring columns share one, in which they keep their order.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.ordering import MAX_GROUPS, positions
from churnwise.schema import ID, LABEL
from churnwise.session import collect_bounded, small_frame

DIGITS = 3                  # hexadecimal digits of the digest that name a range
CROWDED = 200_000           # rows of a range that are numbered in one task, at most
CODED_LEVELS = 60           # values of neighbouring columns that are compared one by one, at most
COPY = "copy"               # number of a row among its exact copies in the same fold, from 0
_DIGEST, _RANGE, _RANK, _EARLIER = "_digest", "_digest_range", "_rank", "_earlier_copies"


def with_digest(df: DataFrame, salt: str, id_col: str) -> DataFrame:
    """Each row's salted digest and the range it falls in; without an id, the range before all others."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), F.col(id_col)))
    number = F.conv(F.substring(digest, 1, DIGITS), 16, 10).cast("int")
    return df.withColumns({_DIGEST: F.unhex(digest), _RANGE: F.coalesce(number, F.lit(-1))})


def range_sizes(keyed: DataFrame, label: str) -> list[tuple]:
    """(class, range, rows before it in its class, rows) in order."""
    found = collect_bounded(keyed.groupBy(label, _RANGE).count(), MAX_GROUPS * (16 ** DIGITS + 1), "classes x ranges")
    sizes, before = [], {}
    for value, number, n in sorted(map(tuple, found), key=lambda r: (r[0] is not None, r[0], r[1])):
        sizes.append((value, number, before.get(value, 0), n))
        before[value] = before.get(value, 0) + n
    return sizes


def class_positions(keyed: DataFrame, sizes: list[tuple], id_col: str, label: str, name: str,
                    columns: list[Column] | None = None) -> DataFrame:
    """The rows of the ranges ``sizes`` with their position in their class, from 1, and the number of copies before them.

    That number is null in crowded ranges.
    ``columns`` gives what to keep of each row, in the order of its columns and sorting as they do.
    """
    fields = f"_class {dict(keyed.dtypes)[label]}, _number int, _before bigint"
    columns = columns or [F.col(c) for c in keyed.columns if c not in (_DIGEST, _RANGE)]
    kept = keyed.select(*columns).columns
    order = [F.col(c).asc_nulls_first() for c in (_DIGEST, id_col, *(c for c in kept if c not in (id_col, label)))]

    def within(ranges: list[tuple]) -> DataFrame:
        starts = F.broadcast(small_frame(keyed.sparkSession, [r[:3] for r in ranges], fields))
        return (keyed.join(starts, F.col(label).eqNullSafe(F.col("_class")) & (F.col(_RANGE) == F.col("_number")))
                .select(*columns, _DIGEST, _RANGE, "_before"))

    parts = []
    crowded = [r for r in sizes if r[3] > CROWDED]
    if len(crowded) < len(sizes) or not sizes:
        window = Window.partitionBy(_RANGE, label).orderBy(*order)
        parts.append(within([r for r in sizes if r[3] <= CROWDED]).withColumns(
            {_RANK: F.row_number().over(window), _EARLIER: F.row_number().over(window) - F.rank().over(window)}))
    if crowded:
        group = [label, _RANGE]
        placed = positions(within(crowded), [*(F.col(c).asc_nulls_first() for c in group), *order], group, _RANK)[0]
        parts.append(placed.withColumn(_EARLIER, F.lit(None).cast("int")))
    parts = [part.select(*kept, (F.col("_before") + F.col(_RANK)).alias(name), _EARLIER) for part in parts]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def class_cut(counts: dict, fraction: float) -> dict:
    """Training rows per class: ceil(fraction x n), in exact rational arithmetic."""
    f = Fraction(str(fraction))
    return {value: math.ceil(f * n) for value, n in counts.items()}


def _per_class(values: dict, label: str) -> Column:
    expr = None
    for v, x in values.items():
        cond = F.col(label).eqNullSafe(F.lit(v))
        expr = F.when(cond, F.lit(x)) if expr is None else expr.when(cond, F.lit(x))
    return expr if expr is not None else F.lit(None)


def stratified_split(frame: DataFrame, seed: int = 42, fraction: float = 0.7,
                     id_col: str = ID, label: str = LABEL) -> DataFrame:
    """Every row with ``split`` 'train' (first ceil(f x n) of its class) or 'holdout'."""
    keyed = with_digest(frame, str(seed), id_col)
    sizes = range_sizes(keyed, label)
    cut = class_cut({value: before + n for value, _, before, n in sizes}, fraction)
    # Only the range in which a class is cut needs the order of its rows.
    divided = [r for r in sizes if r[2] < cut[r[0]] < r[2] + r[3]]
    first_out = _per_class({value: min((r[1] for r in sizes if r[0] == value and r[2] >= cut[value]), default=16 ** DIGITS)
                            for value in cut}, label)
    side = lambda inside: F.when(inside, F.lit("train")).otherwise(F.lit("holdout")).alias("split")
    if not divided:
        return keyed.select(*frame.columns, side(F.col(_RANGE) < first_out))
    is_divided = F.coalesce(F.col(_RANGE) == _per_class({r[0]: r[1] for r in divided}, label), F.lit(False))
    whole = keyed.where(~is_divided).select(*frame.columns, side(F.col(_RANGE) < first_out))
    placed = class_positions(keyed.where(is_divided), divided, id_col, label, "_pos")
    return whole.unionByName(placed.select(*frame.columns, side(F.col("_pos") <= _per_class(cut, label))))


def level_codes(columns: list[str], levels: dict[str, list[str]]) -> tuple[list[Column], dict[str, Column]]:
    """``columns`` with one number for each run of neighbours that have ``levels``, and how to read these back.

    A number sorts as its columns do one after the other, nulls first.
    """
    packed, texts = [], {}
    for coded, run in groupby(columns, lambda c: bool(levels.get(c))):
        run = list(run)
        base = max(len(levels[c]) for c in run) + 1 if coded else 0
        if not coded or base ** len(run) >= 1 << 63 or sum(len(levels[c]) for c in run) > CODED_LEVELS:
            packed += map(F.col, run)
            continue
        name, code = f"_levels_of_{run[0]}", F.lit(0).cast("long")
        for c in run:
            # An unknown value gives no number, and so no code.
            place = F.when(F.col(c).isNull(), F.lit(0).cast("long"))
            for number, level in enumerate(levels[c], 1):
                place = place.when(F.col(c) == level, F.lit(number).cast("long"))
            code = code * base + place
        unknown = F.raise_error(F.lit(f"a value without a level in {', '.join(run)}")).cast("long")
        packed.append(F.coalesce(code, unknown).alias(name))
        for power, c in enumerate(reversed(run)):
            texts[c] = F.get(F.array(F.lit(None).cast("string"), *map(F.lit, levels[c])),
                             F.expr(f"cast(`{name}` div {base ** power} % {base} as int)"))
    return packed, texts


def stratified_folds(train: DataFrame, k: int = 10, salt: str = "fold:42", id_col: str = ID, label: str = LABEL,
                     levels: dict[str, list[str]] | None = None, numbered: bool = False) -> DataFrame:
    """Training rows with ``fold`` = (position in class - 1) mod k.

    With ``numbered``, ``copy`` numbers the exact copies of a row in its fold; it is null where one customer number
    crowds a range.
    ``levels`` may list all values of some text columns in ascending order, which makes the shuffled rows smaller.
    """
    known = {c: values for c, values in (levels or {}).items() if c not in (id_col, label)}
    packed, texts = level_codes(train.columns, known)
    keyed = with_digest(train, salt, id_col)
    placed = class_positions(keyed, range_sizes(keyed, label), id_col, label, "_pos", packed)
    return placed.select(*(texts[c].alias(c) if c in texts else c for c in train.columns),
                         ((F.col("_pos") - 1) % k).cast("int").alias("fold"),
                         # Copies stand one after the other, so every k-th of them is in the same fold.
                         *([F.floor(F.col(_EARLIER) / k).alias(COPY)] if numbered else []))
