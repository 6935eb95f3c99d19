"""De-duplication of landed records and of producer retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def dedupe_by_send_id(log: DataFrame, send_id: str) -> DataFrame:
    """Keep one record per send id: the one with the smallest (partition, offset).

    Records without a send id are each kept once (copies are identical rows,
    so a hash ``distinct`` suffices). Rows sharing a send id meet in one
    aggregate with map-side combining; retries come in small groups, and even
    a large group shrinks to one row per map task.
    """
    cols = [c for c in log.columns]
    with_id = log.filter(F.col(send_id).isNotNull())
    order = F.struct(F.col("partition"), F.col("offset"))
    first = with_id.groupBy(send_id).agg(F.min_by(F.struct(*cols), order).alias("_r"))
    kept = first.select(*[F.col("_r")[c].alias(c) for c in cols])
    without = log.filter(F.col(send_id).isNull()).distinct()
    return kept.unionByName(without)
