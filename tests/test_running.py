"""Running values over ranges of even size equal those of one window per key. Records are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from keyedflow.operators.running import even_ranges
from keyedflow.plans import  words

ORDER = ["timestamp", "partition", "offset"]


def records(spark, seconds: int):
    """1200 records of one key and 60 of two others, all within ``seconds``."""
    rng, start = random.Random(seconds), dt.datetime(2026, 6, 1, 12)
    keys = ["hot"] * 1200 + ["cold"] * 30 + [None] * 30
    return spark.createDataFrame(
        [(key, start + dt.timedelta(seconds=rng.randrange(seconds)), i % 3, i, rng.choice([None, i % 17])) for i, key in enumerate(keys)],
        "key string, timestamp timestamp, partition int, offset bigint, amount int").repartition(4)


def test_ranges_follow_the_order(spark):
    log = records(spark, 60)
    placed = log.select(*ORDER, even_ranges(log, ORDER, 50).alias("range")).orderBy(*ORDER).collect()
    found = [r["range"] for r in placed]
    assert found == sorted(found) and len(set(found)) > 20


def test_few_rows_need_no_cut(spark):
    log = records(spark, 60)
    assert even_ranges(log, ORDER) is None and even_ranges(log.limit(0), ORDER) is None


def test_more_lines_get_more_tasks(spark, tmp_path, monkeypatch):
    """However few bytes their words have."""
    from tests.test_fixtures import write_log

    monkeypatch.setattr(words, "TASK_LINES", 10)
    write_log(spark, str(tmp_path), "text_lines", "word-count-input", [{"value": f"a b{n}", "offset": n} for n in range(400)])
    log = words.word_count_changelog(spark, str(tmp_path))
    assert log.rdd.getNumPartitions() == 40
    assert sorted(r["count"] for r in log.filter("word = 'a'").collect()) == list(range(1, 401))
