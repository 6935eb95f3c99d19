"""Running (changelog) aggregates that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(order)`` puts every row of a key in
one task; a key holding a third of the log would then run in one task. Here
each key is cut into buckets that follow the order. ``even_ranges`` finds ranges that
hold about the same number of rows, however unevenly these are spread over time;
``offset_bucket`` takes spans of offsets, of which each occurs once. Then:

1. the running values are computed inside each (key, bucket);
2. each (key, bucket) is summarised (count, sum, max, last value);
3. a small window over those summaries gives, per bucket, the fold of all
   earlier buckets of the key (the carry);
4. carry and in-bucket values are combined.

The result equals the single-window answer; only step 3 sees whole keys, and it
holds one row per bucket rather than one per record.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

_B = "_bucket"
#: Rows between two cuts of a log, about, and how many cuts to make at most: they are sent to every task.
RANGE_ROWS, MOST_RANGES = 1 << 20, 20_000
SAMPLED_PER_RANGE = 16


@dataclass(frozen=True)
class Fold:
    """One running output column.

    kind:
      ``count``      rows so far, current row included
      ``sum``        running sum of ``expr``, current row included
      ``max``        running max of ``expr``, current row included
      ``prior_max``  max of ``expr`` over earlier rows only
      ``last``       last non-null ``expr`` so far, current row included
      ``prior_last`` last non-null ``expr`` over earlier rows only
      ``next``       first non-null ``expr`` over later rows
    """
    kind: str
    expr: Column | None = None


def _order_struct(order: list) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])


def running_fold(df: DataFrame, key: list[str], order: list, bucket: Column | None,
                 folds: dict[str, Fold], distinct: bool = False, tasks: int | None = None) -> DataFrame:
    """Add the ``folds`` columns to ``df``, computed per ``key`` in ``order``.

    ``bucket`` must never decrease along ``order`` within a key, as the ranges of
    ``even_ranges`` and ``offset_bucket`` do. Without one, each key is a single window.

    With ``distinct``, identical rows (copies of a record) are dropped inside
    the (key, bucket) partitioning the fold shuffles to anyway: copies share
    key and bucket, so one shuffle serves both the de-duplication and the fold.
    ``tasks`` sets its number of tasks, for rows so small that Spark, which goes by
    bytes, would give too many to one.
    """
    base = df if bucket is None else df.withColumn(_B, bucket)
    ordered = [F.col(c) if isinstance(c, str) else c for c in order]
    part = key if bucket is None else key + [_B]
    if distinct:
        base = base.repartition(*([tasks] if tasks else []), *[F.col(c) for c in part]).distinct()
    w_incl = Window.partitionBy(*part).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, 0)
    w_excl = Window.partitionBy(*part).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, -1)
    w_next = Window.partitionBy(*part).orderBy(*ordered).rowsBetween(1, Window.unboundedFollowing)
    okey = _order_struct(order)

    local_cols, total_cols = [], []
    for name, f in folds.items():
        loc, tot = f"_l_{name}", f"_t_{name}"
        e = f.expr
        if f.kind == "count":
            local_cols.append(F.count(F.lit(1)).over(w_incl).alias(loc))
            total_cols.append(F.count(F.lit(1)).alias(tot))
        elif f.kind == "sum":
            local_cols.append(F.sum(e).over(w_incl).alias(loc))
            total_cols.append(F.sum(e).alias(tot))
        elif f.kind == "max":
            local_cols.append(F.max(e).over(w_incl).alias(loc))
            total_cols.append(F.max(e).alias(tot))
        elif f.kind == "prior_max":
            local_cols.append(F.max(e).over(w_excl).alias(loc))
            total_cols.append(F.max(e).alias(tot))
        elif f.kind == "last":
            local_cols.append(F.last(e, ignorenulls=True).over(w_incl).alias(loc))
            total_cols.append(F.max_by(e, F.when(e.isNotNull(), okey)).alias(tot))
        elif f.kind == "prior_last":
            local_cols.append(F.last(e, ignorenulls=True).over(w_excl).alias(loc))
            total_cols.append(F.max_by(e, F.when(e.isNotNull(), okey)).alias(tot))
        elif f.kind == "next":
            local_cols.append(F.first(e, ignorenulls=True).over(w_next).alias(loc))
            total_cols.append(F.min_by(e, F.when(e.isNotNull(), okey)).alias(tot))
        else:
            raise ValueError(f"unknown fold kind {f.kind!r}")

    local = base.select("*", *local_cols)
    if bucket is None:
        return local.select(*df.columns, *(F.col(f"_l_{name}").alias(name) for name in folds))
    totals = local.groupBy(*part).agg(*total_cols)

    w_prev = Window.partitionBy(*key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    w_later = Window.partitionBy(*key).orderBy(_B).rowsBetween(1, Window.unboundedFollowing)
    carry_cols = []
    for name, f in folds.items():
        tot, car = F.col(f"_t_{name}"), f"_c_{name}"
        if f.kind in ("count", "sum"):
            carry_cols.append(F.sum(tot).over(w_prev).alias(car))
        elif f.kind in ("max", "prior_max"):
            carry_cols.append(F.max(tot).over(w_prev).alias(car))
        elif f.kind in ("last", "prior_last"):
            carry_cols.append(F.last(tot, ignorenulls=True).over(w_prev).alias(car))
        else:
            carry_cols.append(F.first(tot, ignorenulls=True).over(w_later).alias(car))
    carry = totals.select(*part, *carry_cols)
    carry = carry.select(*[F.col(c).alias(f"_k_{c}") for c in part],
                         *[c for c in carry.columns if c.startswith("_c_")])

    cond = reduce(lambda a, b: a & b,
                  [local[c].eqNullSafe(carry[f"_k_{c}"]) for c in part])
    joined = local.join(carry, cond, "left")
    outs = []
    for name, f in folds.items():
        loc, car = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if f.kind == "count":
            outs.append((loc + F.coalesce(car, F.lit(0))).alias(name))
        elif f.kind == "sum":
            outs.append(F.when(loc.isNull() & car.isNull(), F.lit(None))
                        .otherwise(F.coalesce(loc, F.lit(0)) + F.coalesce(car, F.lit(0)))
                        .alias(name))
        elif f.kind in ("max", "prior_max"):
            outs.append(F.greatest(loc, car).alias(name))
        else:
            outs.append(F.coalesce(loc, car).alias(name))
    return joined.select(*df.columns, *outs)


def even_ranges(rows: DataFrame, order: list[str], range_rows: int = RANGE_ROWS) -> Column | None:
    """The range of a row among ranges of about ``range_rows`` rows that follow ``order``; None for a single one.

    ``order`` names the first columns that a fold is ordered by: timestamps and integers,
    of which enough are taken to tell most rows apart. ``rows`` are the rows to fold, or
    the log that they come from; only those columns are read. A sample of a few rows per
    range comes to the driver and gives the cuts, which are then part of the expression.
    A row is placed by binary search, so a task that is run again places it alike.
    """
    types = dict(rows.dtypes)
    number = {c: F.unix_micros(c) if types[c] == "timestamp" else F.col(c).cast("bigint") for c in order}
    n_rows = rows.count()
    n_ranges = min(MOST_RANGES, math.ceil(n_rows / range_rows))
    if n_ranges < 2:
        return None
    sample = rows.select(*(x.alias(c) for c, x in number.items())).sample(min(1.0, SAMPLED_PER_RANGE * n_ranges / n_rows), seed=1)
    places = sorted(tuple(-1 << 63 if x is None else int(x) for x in row) for row in sample.toLocalIterator())
    cuts = sorted({places[len(places) * k // n_ranges] for k in range(1, n_ranges)}) if places else []
    if not cuts:
        return None
    fields = [f"c{i}" for i in range(len(order))]
    table = F.from_json(F.lit(json.dumps([dict(zip(fields, cut)) for cut in cuts])),
                        f"array<struct<{','.join(f'{f}:bigint' for f in fields)}>>")
    here = F.struct(*(F.coalesce(x, F.lit(-1 << 63)).alias(f) for f, x in zip(fields, number.values())))
    steps = [1 << k for k in range(len(cuts).bit_length() - 1, -1, -1)]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) <= here, at + step).otherwise(at))


def offset_bucket(partition: str = "partition", offset: str = "offset",
                  span: int = 1 << 20) -> Column:
    """Offset-range bucket for orders that start with partition, then offset."""
    return F.struct(F.col(partition).alias("p"), F.floor(F.col(offset) / F.lit(span)).alias("r"))
