"""Keyed-record operators as DataFrame -> DataFrame functions.

These are the building blocks of the stream applications, written so they
compose with ``df.transform``: filters and mappers over key and value
columns, keyed counts and folds, the count of keys per current value with
retraction, and lookups of a stream in a table. They run unchanged on batch
and streaming DataFrames except where noted (running forms are batch-only;
their streaming counterparts are the stateful queries in
``keyedflow.streaming``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from keyedflow.functions.json import lenient_long
from keyedflow.operators.running import Fold, running_fold
from keyedflow.operators.tables import latest_by_key


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Projections and filters ---------------------------------------------------

def filter_contains(df: DataFrame, col: Column | str, literal: str) -> DataFrame:
    """Rows whose text column contains ``literal`` (null text never passes)."""
    return df.filter(F.coalesce(_c(col).contains(literal), F.lit(False)))


def filter_allowlist(df: DataFrame, col: Column | str, values) -> DataFrame:
    """Rows whose column is exactly one of ``values`` (no trimming or case folding)."""
    return df.filter(F.coalesce(_c(col).isin(*values), F.lit(False)))


def filter_json_threshold(df: DataFrame, variant: Column | str, path: str, threshold: int) -> DataFrame:
    """Rows whose JSON number at ``path`` is strictly above ``threshold``.

    The field is read leniently: numbers truncate, integer strings are read,
    and anything missing or unreadable counts as 0.
    """
    return df.filter(lenient_long(_c(variant), path) > threshold)


def map_values(df: DataFrame, expr: Column, value: str = "value") -> DataFrame:
    """Replace the value column, keeping the key."""
    return df.withColumn(value, expr)


def select_key(df: DataFrame, expr: Column, key: str = "key") -> DataFrame:
    """Re-key each record; the next keyed step shuffles on the new key."""
    return df.withColumn(key, expr)


def flat_map_values(df: DataFrame, values: Column, value: str = "value",
                    position: str = "position") -> DataFrame:
    """Zero or more records per input, one per array element, with its position."""
    rest = [c for c in df.columns if c not in (value, position)]
    return df.select(*rest, F.posexplode(values).alias(position, value))


def skip_bad_records(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Split records into (good, rejects); rejects carry ``reject_reason``.

    ``reason`` is null for a good record and names the failed check otherwise.
    """
    tagged = df.withColumn("reject_reason", reason)
    good = tagged.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    return good, tagged.filter(F.col("reject_reason").isNotNull())


def project_fields(df: DataFrame, names, keep=(), absent_type: str = "string") -> DataFrame:
    """Pick columns by name; a name the row type lacks reads as a typed null."""
    cols = [F.col(c) for c in keep]
    for n in names:
        cols.append(F.col(n) if n in df.columns else F.lit(None).cast(absent_type).alias(n))
    return df.select(*cols)


# Keyed aggregates ------------------------------------------------------------

def count_by_key(df: DataFrame, key: str = "key", value: str | None = "value") -> DataFrame:
    """All-time count per key; null keys (and null values, when given) are skipped."""
    keep = F.col(key).isNotNull()
    if value is not None:
        keep = keep & F.col(value).isNotNull()
    return df.filter(keep).groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def aggregate_by_key(df: DataFrame, key: str, amount: Column | str, time: Column | str,
                     floor: Column | None = None) -> DataFrame:
    """Fold per key into (count, sum of amount, latest time), from (0, 0, ``floor``)."""
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("count"),
                              F.sum(_c(amount)).cast("bigint").alias("balance"),
                              F.max(_c(time)).alias("time"))
    if floor is not None:
        agg = agg.withColumn("time", F.greatest(F.col("time"), floor))
    return agg


def global_table(df: DataFrame, key: str, order: list, keep: list[str]) -> DataFrame:
    """Latest row per key as a lookup table; tombstones (null ``value``) remove the key.

    Spark broadcasts it to a join when its size at run time allows.
    """
    table = latest_by_key(df, [key], order, keep)
    if "value" in keep:
        table = table.filter(F.col("value").isNotNull())
    return table


def regroup_count(table: DataFrame, group: str, seen: DataFrame | None = None) -> DataFrame:
    """Keys per current group value; a group seen before and now empty stays at 0.

    ``table`` holds one row per key with its current ``group``; ``seen`` lists
    every group value ever taken (defaults to the current ones).
    """
    counts = table.groupBy(group).agg(F.count(F.lit(1)).alias("count"))
    if seen is None:
        return counts
    return (seen.select(group).distinct().join(counts, group, "left")
            .select(group, F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


# Running (changelog) forms -------------------------------------------------------

def running_count(df: DataFrame, key: str, order: list, bucket: Column | None) -> DataFrame:
    """Count of the key so far after every record (1, 2, 3, ...)."""
    return running_fold(df, [key], order, bucket, {"count": Fold("count")})


def running_balance(df: DataFrame, key: str, order: list, bucket: Column | None,
                    amount: Column | str, time: Column | str) -> DataFrame:
    """Count, balance and latest time of the key after every record."""
    return running_fold(df, [key], order, bucket,
                        {"count": Fold("count"), "balance": Fold("sum", _c(amount)),
                         "time_so_far": Fold("max", _c(time))})


def retraction_changelog(df: DataFrame, key: str, group: str, order: list[str], bucket: Column | None,
                         distinct: bool = False) -> DataFrame:
    """Group-count updates as keys move between groups.

    For each record in ``order``: if its key was in a group, a row with step 0
    for that old group carrying its count after the key left; then a row with
    step 1 for the new group carrying its count after the key joined. Both
    running steps are bucketed (see ``running_fold``), so neither a busy key
    nor a group holding a third of the records runs in a single task.
    """
    with_prev = running_fold(df, [key], order, bucket, {"_prev": Fold("prior_last", F.col(group))},
                             distinct=distinct)
    leave = with_prev.filter(F.col("_prev").isNotNull()).select(
        *order, F.lit(0).alias("step"), F.col("_prev").alias(group), F.lit(-1).alias("_delta"))
    arrive = with_prev.select(*order, F.lit(1).alias("step"), group, F.lit(1).alias("_delta"))
    counted = running_fold(leave.unionByName(arrive), [group], order + ["step"], bucket,
                           {"count": Fold("sum", F.col("_delta"))})
    return counted.drop("_delta").withColumn("count", F.col("count").cast("bigint"))


# Lookups ---------------------------------------------------------------------------

def enrich_left(facts: DataFrame, table: DataFrame, fact_key: Column | str, table_key: str,
                joiner: Column | None = None) -> DataFrame:
    """Each fact with its table row (or nulls); ``matched`` tells which."""
    t = table.withColumnRenamed(table_key, "_tkey")
    out = facts.join(t, _c(fact_key) == F.col("_tkey"), "left").withColumn(
        "matched", F.col("_tkey").isNotNull()).drop("_tkey")
    return out.withColumn("joined", joiner) if joiner is not None else out


def enrich_inner(facts: DataFrame, table: DataFrame, fact_key: Column | str, table_key: str,
                 joiner: Column | None = None) -> DataFrame:
    """Facts that find their table row; misses are dropped."""
    return enrich_left(facts, table, fact_key, table_key, joiner).filter("matched").drop("matched")
