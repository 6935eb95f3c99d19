"""Log positions: partition bounds, consumer lag, position resets and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def partition_bounds(log: DataFrame) -> DataFrame:
    """Per (topic, partition): ``first`` offset and ``end`` = last offset + 1.

    Copies of a record do not move min or max, so no de-duplication is needed;
    the aggregate combines map-side and returns one row per topic partition.
    """
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("first"), (F.max("offset") + 1).alias("end"))


def with_bounds(positions: DataFrame, bounds: DataFrame) -> DataFrame:
    """Positions with the first and end offsets of their partition (null when empty).

    Both sides are aggregates or small tables, so Spark picks the join from
    their sizes while it runs and the logs are read once.
    """
    return positions.join(bounds, ["topic", "partition"], "left")


def lag(positions: DataFrame, bounds: DataFrame) -> DataFrame:
    p = with_bounds(positions, bounds)
    return p.select("group_id", "topic", "partition", "committed",
                    F.col("end").alias("end_offset"),
                    (F.col("end") - F.col("committed")).alias("lag"))


def reset(positions: DataFrame, bounds: DataFrame, shift: int = -2,
          mode: str = "shift", keep: tuple[str, ...] = ()) -> DataFrame:
    """New committed positions: shifted (``mode='shift'``) or at the earliest offset.

    A shifted position is clamped into [first, end]; a partition with no
    records keeps its position. ``keep`` may add the partition's ``first`` and ``end``.
    """
    p = with_bounds(positions, bounds)
    if mode == "earliest":
        moved = F.col("first")
    elif mode == "shift":
        moved = F.greatest(F.col("first"), F.least(F.col("end"), F.col("committed") + F.lit(shift)))
    else:
        raise ValueError(f"unknown reset mode {mode!r}")
    new = F.when(F.col("first").isNull(), F.col("committed")).otherwise(moved)
    return p.select("group_id", "topic", "partition", "committed", new.alias("new_committed"), *keep)


#: Offsets of a log partition that a task of a replay gets at most.
SPAN = 1 << 20


def replay_from(records: DataFrame, starts: DataFrame, span: int = SPAN) -> DataFrame:
    """Every record at or after each group's start position in its partition.

    ``starts`` (group_id, topic, partition, start, end) gives where the partition ends,
    too. Both sides are cut into spans of offsets and joined on these, so that a shuffle
    never puts a whole log partition into one task. Spark sends ``starts`` to all tasks
    instead where its size allows, which it knows if ``starts`` is a stored table.
    """
    spans = starts.filter("start < end").select(
        "group_id", "topic", "partition", "start", F.explode(F.expr(f"sequence(start div {span}, (end - 1) div {span})")).alias("span"))
    return (records.withColumn("span", F.expr(f"offset div {span}")).join(spans, ["topic", "partition", "span"])
            .filter("offset >= start").select("group_id", *records.columns))
