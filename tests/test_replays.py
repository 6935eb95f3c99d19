"""Replays find every record from a position on, however the offsets are cut and joined."""

from __future__ import annotations

from collections import Counter

import pytest

from keyedflow.plans import logs
from tests.conftest import data_dir


@pytest.mark.parametrize("span, threshold", [(1 << 20, "10MB"), (7, "10MB"), (7, "-1")])
def test_replay_equals_a_direct_search(spark, span, threshold):
    """With the positions sent to all tasks, and with both sides shuffled by spans of offsets."""
    folder, before = data_dir("odd"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        got = Counter((r["group_id"], r["topic"], r["partition"], r["offset"])
                      for r in logs.replay_from_position(spark, folder, span=span).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    held: dict = {}
    for r in logs.all_logs(spark, folder, "topic", "partition", "offset").distinct().collect():
        held.setdefault((r["topic"], r["partition"]), []).append(r["offset"])
    want = Counter()
    for p in spark.read.parquet(f"{folder}/consumer_positions.parquet").distinct().collect():
        offsets = held.get((p["topic"], p["partition"]), [])
        if offsets:
            start = max(min(offsets), min(max(offsets) + 1, p["committed"] - 2))
            want.update((p["group_id"], p["topic"], p["partition"], o) for o in offsets if o >= start)
    assert got == want and want
