"""Changelog to table: the latest record per key, and log compaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def latest_by_key(df: DataFrame, key: list[str], order: list[str | Column],
                  keep: list[str]) -> DataFrame:
    """One row per ``key``: the ``keep`` columns of its row last in ``order``.

    ``max_by`` is an ordinary aggregate, so Spark combines map-side before the
    shuffle: a key holding a third of the log still leaves each map task with a
    single row for it. Null values are kept (a tombstone is a real last value).
    """
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    row = F.struct(*[F.col(c) for c in keep])
    latest = df.groupBy(*key).agg(F.max_by(row, ordering).alias("_last"))
    return latest.select(*key, *[F.col("_last")[c].alias(c) for c in keep])
