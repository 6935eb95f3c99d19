"""Published totals, readers from the tail, and what is built on the post index."""

from __future__ import annotations

import datetime as dt
import json

from keyedflow.plans import bank, colours, words
from keyedflow.streaming import topics
from tests.conftest import data_dir

ODD = "odd"


def published(spark, out, topic):
    return {r["key"]: bytes(r["value"]) for r in topics.last_values(spark, out, (topic,)).collect()}


def test_all_output_topics_equal_the_batch_jobs(spark, scratch):
    got = {(r["topic"], r["key"]): bytes(r["value"]) for r in
           topics.output_topics_stream(spark, data_dir(ODD), scratch).collect()}
    want = {(topics.WORD_COUNTS, r["word"]): r["count"].to_bytes(8, "big")
            for r in words.word_count(spark, data_dir(ODD)).collect()}
    want |= {(topics.COLOUR_COUNTS, r["colour"]): r["count"].to_bytes(8, "big")
             for r in colours.favourite_colour(spark, data_dir(ODD)).collect()}
    want |= {(topics.BALANCES, r["account"]): r["value"].encode()
             for r in bank.bank_balance(spark, data_dir(ODD)).collect()}
    assert got == want


def post(id_str, text, created_at="2026-06-03T10:20:30.5Z", user="7"):
    """A post made up for the test."""
    return {"value": json.dumps({"id_str": id_str, "text": text, "created_at": created_at, "user": {"id_str": user}})}
