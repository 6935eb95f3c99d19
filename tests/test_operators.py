"""The keyed operators on small frames built in the test (records made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyedflow.functions.json import json_object
from keyedflow.operators import keyed
from keyedflow.operators.columns import evaluate_once
from keyedflow.operators.running import Fold, even_ranges, offset_bucket, running_fold
from keyedflow.operators.schemas import validation_reason


def test_filters_and_mappers(spark):
    df = spark.createDataFrame([("ann", "Ann,Blue"), ("bob", "nocomma"), (None, None), ("cy", "cy,red")],
                               "key string, value string")
    assert keyed.filter_contains(df, "value", ",").count() == 2
    lowered = keyed.map_values(df, F.lower("value"))
    assert keyed.filter_allowlist(lowered, F.get(F.split("value", ","), 1), ["blue", "red"]).count() == 2
    rekeyed = keyed.select_key(df, F.upper("key"))
    assert sorted(r["key"] for r in rekeyed.collect() if r["key"]) == ["ANN", "BOB", "CY"]
    words = keyed.flat_map_values(df.filter("value is not null"), F.split("value", ","))
    assert [(r["position"], r["value"]) for r in words.filter("key = 'cy'").orderBy("position").collect()] == \
        [(0, "cy"), (1, "red")]
    good, bad = keyed.skip_bad_records(df, F.when(F.col("value").isNull(), "null_value"))
    assert good.count() == 3 and [r["reject_reason"] for r in bad.collect()] == ["null_value"]
    picked = keyed.project_fields(df, ["key", "not_here"])
    assert picked.columns == ["key", "not_here"] and picked.filter("not_here is not null").count() == 0


def test_json_threshold_is_strict_and_lenient(spark):
    vals = ['{"user":{"followers_count":1001}}', '{"user":{"followers_count":1000}}',
            '{"user":{"followers_count":"2000"}}', '{"user":{"followers_count":1000.9}}',
            '{"user":null}', '{"user":{"followers_count":true}}', '{bad', None]
    df = spark.createDataFrame([(v,) for v in vals], "value string").select(
        "value", json_object(F.col("value")).alias("v"))
    kept = keyed.filter_json_threshold(evaluate_once(df), "v", "$.user.followers_count", 1000)
    assert sorted(r["value"] for r in kept.collect()) == sorted(vals[i] for i in (0, 2))


def test_keyed_aggregates_and_regroup(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 3), ("b", 7, 1), (None, 1, 1)],
                               "key string, amount int, t int")
    counts = {r["key"]: r["count"] for r in keyed.count_by_key(df, "key", "amount").collect()}
    assert counts == {"a": 2, "b": 1}
    agg = {r["key"]: (r["count"], r["balance"], r["time"]) for r in
           keyed.aggregate_by_key(df.filter("key is not null"), "key", "amount", "t").collect()}
    assert agg == {"a": (2, 3, 5), "b": (1, 7, 1)}
    table = spark.createDataFrame([("u1", "red"), ("u2", "red")], "user string, colour string")
    seen = spark.createDataFrame([("blue",), ("red",)], "colour string")
    assert {r["colour"]: r["count"] for r in keyed.regroup_count(table, "colour", seen).collect()} == \
        {"blue": 0, "red": 2}


def test_running_forms_match_plain_windows(spark):
    rows = [("k", 0, o, o % 7) for o in range(0, 50)] + [("j", 1, o, 3) for o in range(10)]
    df = spark.createDataFrame(rows, "account string, partition int, offset bigint, amount int")
    small_buckets = offset_bucket("partition", "offset", span=4)
    out = keyed.running_balance(df, "account", ["partition", "offset"], small_buckets, "amount", "amount")
    got = {(r["account"], r["offset"]): (r["count"], r["balance"]) for r in out.collect()}
    total = {}
    for acct, _, off, amt in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        c, b = total.get(acct, (0, 0))
        total[acct] = (c + 1, b + amt)
        assert got[(acct, off)] == total[acct]
    nexts = running_fold(df, ["account"], ["partition", "offset"], small_buckets,
                         {"nxt": Fold("next", F.col("offset")), "prev": Fold("prior_last", F.col("offset"))})
    for r in nexts.collect():
        assert r["nxt"] == (r["offset"] + 1 if r["offset"] + 1 < (50 if r["account"] == "k" else 10) else None)
        assert r["prev"] == (r["offset"] - 1 if r["offset"] > 0 else None)


def test_retraction_changelog_counts(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 6, 1)
    moves = [("ann", "blue"), ("bob", "green"), ("ann", "red"), ("cy", "red"), ("cy", "red")]
    df = spark.createDataFrame([(t0 + dt.timedelta(hours=i), 0, i, u, c) for i, (u, c) in enumerate(moves)],
                               "timestamp timestamp, partition int, offset bigint, user string, colour string")
    log = keyed.retraction_changelog(df, "user", "colour", ["timestamp", "partition", "offset"],
                                     even_ranges(df, ["timestamp", "offset"], 2))
    got = [(r["offset"], r["step"], r["colour"], r["count"]) for r in log.orderBy("offset", "step").collect()]
    assert got == [(0, 1, "blue", 1), (1, 1, "green", 1), (2, 0, "blue", 0), (2, 1, "red", 1),
                   (3, 1, "red", 2), (4, 0, "red", 1), (4, 1, "red", 2)]


def test_lookups(spark):
    facts = spark.createDataFrame([("u1", "p1"), ("u2", "p2")], "key string, value string")
    updates = spark.createDataFrame([("u1", "v0", 0), ("u1", "v1", 1), ("u2", "v2", 2), ("u2", None, 3)],
                                    "key string, value string, offset bigint")
    table = keyed.global_table(updates, "key", ["offset"], ["value", "offset"])
    left = {r["key"]: r["matched"] for r in keyed.enrich_left(facts, table.select("key", F.col("value").alias("info")),
                                                              "key", "key").collect()}
    assert left == {"u1": True, "u2": False}
    inner = keyed.enrich_inner(facts, table.select("key", F.col("value").alias("info")), "key", "key")
    assert [r["info"] for r in inner.collect()] == ["v1"]


def test_validation_reasons(spark):
    record = [("city", "string"), ("floors", "int")]
    cases = {'{"city": "Oslo", "floors": 4}': None, ' {"floors": -1, "city": "", "x": []}\n': None,
             '{"floors": 4}': "missing:city", '{"city": "Oslo"}': "missing:floors",
             '{"city": ["Oslo"], "floors": 4}': "wrong_type:city", '{"city": "Oslo", "floors": "4"}': "wrong_type:floors",
             '[{"city": "Oslo", "floors": 4}]': "not_json", "": "not_json"}
    df = spark.createDataFrame([(v,) for v in cases], "value string")
    out = df.select("value", validation_reason(json_object(F.col("value")), record).alias("r"))
    assert {r["value"]: r["r"] for r in out.collect()} == cases


def test_json_object_is_one_whole_object(spark):
    good = ['{}', ' {"a": "}{"}\n', '{"a": {"b": [1, 2]}}']
    bad = ['{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1} x', '{"a":1', '{"a":1}]', '{"a":1},"#end of text"',
           '[1]', '1', '', 'null', None]
    df = spark.createDataFrame([(v,) for v in good + bad], "value string")
    kept = df.filter(json_object(F.col("value")).isNotNull())
    assert sorted(r["value"] for r in kept.collect()) == sorted(good)
