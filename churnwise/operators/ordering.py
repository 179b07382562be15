"""Exact positions and running totals in a global order, without a global window.

``Window.orderBy(...)`` with no partition key (or with a two-valued key such as
the churn label) moves every row into one or two tasks. These helpers get the
same exact answer at any scale with a single shuffle:

1. range-partition the rows on the full order key and sort each partition
   (Spark samples the key to choose balanced boundaries; the key should end
   with enough columns to make rows distinct, so even a customer number shared
   by a third of all rows spreads over many partitions), then checkpoint to
   shared storage, which fixes each row's partition and order and cuts the
   lineage;
2. total each (partition, group) - one small row per pair - and turn the
   totals into per-partition starting offsets on the driver;
3. add the offsets to each row's place inside its partition: positions come
   from ``monotonically_increasing_id``; weighted running sums from a window
   over each partition and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.session import collect_bounded, shared_dir, small_frame

_PART = "_range_part"
_IDX = "_range_idx"
_TIE = "_range_tie"
MAX_GROUPS = 1_000


def _sorted_ranges(df: DataFrame, order: Sequence[Column], parts: int | None) -> DataFrame:
    spark = df.sparkSession
    shared_dir(spark)
    # Exact copies share the whole key; a last per-row tiebreaker lets the range
    # partitioner split even a group of copies holding a large share of the
    # rows. Copies are indistinguishable, so their order changes no result.
    keyed = df.withColumn(_TIE, F.monotonically_increasing_id())
    full = [*order, F.col(_TIE).asc()]
    # Without a fixed count, adaptive execution may merge adjacent small ranges,
    # which keeps the global order.
    ranged = (keyed.repartitionByRange(parts, *full) if parts
              else keyed.repartitionByRange(*full))
    return (ranged
                 .sortWithinPartitions(*full)
                 .drop(_TIE)
                 .withColumn(_PART, F.spark_partition_id())
                 .withColumn(_IDX, F.monotonically_increasing_id())
                 .checkpoint(eager=True))


def _group_key(values: tuple) -> tuple:
    # Ascending, nulls first; Python string order is code-point order, which
    # is also Spark's binary string order.
    return tuple((v is not None, v) for v in values)


def _partition_totals(ranged: DataFrame, group: Sequence[str],
                      sums: dict[str, Column]) -> list:
    n = ranged.rdd.getNumPartitions()
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.sum(e).alias(k) for k, e in sums.items()]
    rows = collect_bounded(ranged.groupBy(_PART, *group).agg(*aggs),
                           n * MAX_GROUPS, "range partitions x groups")
    return sorted(rows, key=lambda r: (r[_PART], _group_key(tuple(r[c] for c in group))))


def _with_offsets(ranged: DataFrame, group: Sequence[str], offsets: list,
                  fields: str) -> DataFrame:
    """Join the offsets, rows (partition, *group, *fields), to the rows they belong to."""
    types = dict(ranged.dtypes)
    schema = ", ".join(["_op int"] + [f"`_og_{c}` {types[c]}" for c in group] + [fields])
    off = F.broadcast(small_frame(ranged.sparkSession, offsets, schema))
    cond = [F.col(_PART) == F.col("_op")] + [F.col(c).eqNullSafe(F.col(f"_og_{c}"))
                                             for c in group]
    return ranged.join(off, cond)


def positions(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (),
              name: str = "position", parts: int | None = None
              ) -> tuple[DataFrame, dict[tuple, int]]:
    """Exact 1-based position of each row in ``order``, restarting per ``group``.

    ``order`` must begin with the ``group`` columns, ascending with nulls
    first, so each group is one contiguous key range. Returns the frame and
    the row count of each group.
    """
    ranged = _sorted_ranges(df, order, parts)
    totals = _partition_totals(ranged, group, {})
    seen: dict[tuple, int] = {}
    offsets = []
    before_in_part, last_part = 0, None
    for r in totals:
        if r[_PART] != last_part:
            before_in_part, last_part = 0, r[_PART]
        g = tuple(r[c] for c in group)
        # position = index in partition - rows of earlier groups in this
        # partition + rows of this group in earlier partitions + 1
        offsets.append((r[_PART], *g, seen.get(g, 0) - before_in_part + 1))
        seen[g] = seen.get(g, 0) + r["_rows"]
        before_in_part += r["_rows"]
    in_part = F.col(_IDX) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    out = _with_offsets(ranged, group, offsets, "_offset bigint").select(
        *df.columns, (in_part + F.col("_offset")).alias(name))
    return out, dict(seen)


def running_sums(df: DataFrame, order: Sequence[Column], sums: dict[str, str],
                 group: Sequence[str] = (), parts: int | None = None
                 ) -> tuple[DataFrame, dict[tuple, dict[str, float]]]:
    """Inclusive running sums of numeric columns in ``order``, restarting per ``group``.

    ``sums`` maps output names to input columns. Returns the frame and each
    group's grand totals; nulls add nothing.
    """
    ranged = _sorted_ranges(df, order, parts)
    totals = _partition_totals(ranged, group, {k: F.col(c) for k, c in sums.items()})
    types = {f.name: f.dataType for f in df.schema.fields}
    kinds = {k: "bigint" if isinstance(types[c], (T.LongType, T.IntegerType)) else "double"
             for k, c in sums.items()}
    grand: dict[tuple, dict[str, float]] = {}
    offsets = []
    for r in totals:
        g = tuple(r[c] for c in group)
        so_far = grand.setdefault(g, {k: 0 if kinds[k] == "bigint" else 0.0 for k in sums})
        offsets.append((r[_PART], *g, *so_far.values()))
        for k in sums:
            so_far[k] += r[k] or 0
    placed = _with_offsets(ranged, group, offsets,
                           ", ".join(f"`_from_{k}` {kind}" for k, kind in kinds.items()))
    within = (Window.partitionBy(_PART, *group).orderBy(_IDX)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return placed.select(*[placed[c] for c in df.columns], *[
        (F.col(f"_from_{k}") + F.coalesce(F.sum(c).over(within), F.lit(0))).cast(kinds[k]).alias(k)
        for k, c in sums.items()]), grand


def exact_quantiles(df: DataFrame, value: str, group: str | None,
                    probs: Sequence[float]) -> dict:
    """Linearly interpolated quantiles (value at position (n - 1) p from 0) per group.

    Rows are reduced to distinct (group, value) counts; running counts in value
    order locate the values at the needed positions and only those few rows
    reach the driver. Returns ``{group value: [quantile for p in probs]}``.
    """
    keys = [group] if group else []
    counts = (df.filter(F.col(value).isNotNull())
                .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_w")))
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(value).asc()]
    run, grand = running_sums(counts, order, {"_cum": "_w"}, keys)
    need = {}
    for g, tot in grand.items():
        n = int(tot["_cum"])
        for p in probs:
            h = (n - 1) * p
            need.setdefault(g, set()).update({int(h // 1), int(-(-h // 1))})
    cond = F.lit(False)
    for g, ks in need.items():
        gcond = F.col(group).eqNullSafe(F.lit(g[0])) if keys else F.lit(True)
        hit = F.lit(False)
        for k in ks:
            hit = hit | ((F.col("_cum") - F.col("_w") <= k) & (F.col("_cum") > k))
        cond = cond | (gcond & hit)
    rows = collect_bounded(run.filter(cond), 2 * len(probs) * max(1, len(grand)) + 2,
                           "quantile rows")
    out = {}
    for g, tot in grand.items():
        n = int(tot["_cum"])
        mine = [r for r in rows if tuple(r[k] for k in keys) == g]

        def at(k):
            return next(float(r[value]) for r in mine if r["_cum"] - r["_w"] <= k < r["_cum"])

        qs = []
        for p in probs:
            h = (n - 1) * p
            lo, hi = int(h // 1), int(-(-h // 1))
            qs.append(at(lo) + (h - lo) * (at(hi) - at(lo)))
        out[g[0] if keys else None] = qs
    return out
