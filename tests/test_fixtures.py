"""Small hand-built logs with known answers: tokens, retraction, balances,
as-of lookups, lenient post fields, Avro bodies and log positions."""

from __future__ import annotations

import datetime as dt
import json
import math
import struct

from pyspark.sql import functions as F

from keyedflow.functions.avro_binary import decode_body, encode_body, parse_record_schema
from keyedflow.functions.text import split_words
from keyedflow.plans import bank, colours, customers, logs, users, words
from keyedflow.sources.logs import LOG_SCHEMA, LOG_SCHEMA_WITH_HEADERS

T0 = dt.datetime(2026, 6, 1)


def write_log(spark, folder: str, name: str, topic: str, rows: list[dict], headers: bool = False) -> None:
    """Write a landed log table ``name`` from dicts (key/value as text or None)."""
    out = []
    for i, r in enumerate(rows):
        key = r.get("key")
        value = r.get("value")
        rec = (None if key is None else key.encode("utf-8") if isinstance(key, str) else key,
               None if value is None else value.encode("utf-8") if isinstance(value, str) else value,
               topic, r.get("partition", 0), r.get("offset", i),
               r.get("timestamp", T0 + dt.timedelta(seconds=i)), 0)
        if headers:
            rec = rec + (r.get("headers", []),)
        out.append(rec)
    schema = LOG_SCHEMA_WITH_HEADERS if headers else LOG_SCHEMA
    spark.createDataFrame(out, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_split_words_matches_string_split(spark):
    cases = {"a  b ": ["a", "", "b"], " a": ["", "a"], "": [""], "  ": [], "a\tb": ["a\tb"]}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["w"] for r in df.select("s", split_words(F.col("s")).alias("w")).collect()}
    assert got == cases


def test_word_counts_follow_time_order(spark, scratch):
    """A later offset with an earlier time counts first; empty tokens are words, tabs are not blanks."""
    late, early = T0 + dt.timedelta(hours=3), T0
    write_log(spark, scratch, "text_lines", "word-count-input",
              [{"value": "Ebb  ebb", "timestamp": late}, {"value": "flow\tebb EBB ", "timestamp": early},
               {"value": "   ", "timestamp": late}, {"value": None}, {"value": "", "timestamp": late}])
    log = words.word_count_changelog(spark, scratch).orderBy("offset", "position").collect()
    assert [(r["offset"], r["word"], r["count"]) for r in log] == [
        (0, "ebb", 2), (0, "", 1), (0, "ebb", 3), (1, "flow\tebb", 1), (1, "ebb", 1), (4, "", 2)]
    final = {r["word"]: r["count"] for r in words.word_count(spark, scratch).collect()}
    assert final == {"ebb": 3, "": 2, "flow\tebb": 1}


def test_favourite_colour_retraction(spark, scratch):
    lines = ["Ann,Blue", "bob,green", "ANN,red", "cy,red,extra", "bob,yellow", "nocomma",
             "dee, red", "cy,RED", "eve,", ","]
    write_log(spark, scratch, "colour_choices", "favourite-colour-input", [{"value": v} for v in lines])
    final = {r["colour"]: r["count"] for r in colours.favourite_colour(spark, scratch).collect()}
    assert final == {"blue": 0, "green": 1, "red": 2}
    log = colours.favourite_colour_changelog(spark, scratch).orderBy("offset", "step").collect()
    assert [(r["offset"], r["colour"], r["count"]) for r in log] == [
        (0, "blue", 1), (1, "green", 1), (2, "blue", 0), (2, "red", 1), (3, "red", 2),
        (7, "red", 1), (7, "red", 2)]
    rejects = {r["offset"]: r["reason"] for r in colours.colour_choice_rejects(spark, scratch).collect()}
    assert rejects == {4: "colour_not_allowed", 5: "no_comma", 6: "colour_not_allowed",
                       8: "colour_not_allowed", 9: "colour_not_allowed"}


def test_balances_late_and_pre_epoch(spark, scratch):
    def tx(name, amount, time):
        return '{"name":"%s","amount":%s,"time":"%s"}' % (name, amount, time)

    rows = [{"key": "john", "value": tx("john", 46, "2024-01-01T00:00:10Z")},
            {"key": "alice", "value": tx("alice", 0, "2024-01-01T00:00:11.123999Z")},
            {"key": "john", "value": tx("john", 99, "2024-01-01T00:00:05Z")},
            {"key": "john", "value": tx("john", -5, "2024-01-01T00:00:12.5Z")},
            {"key": "old", "value": tx("old", 1, "1969-12-31T00:00:00Z")},
            {"key": "john", "value": tx("john", '"7"', "2024-01-01T00:00:13Z")},
            {"key": "john", "value": tx("john", "2.9", "2026-06-31T00:00:00Z")},
            {"key": "john", "value": '{"name":"john","time":"2024-01-01T00:00:13Z"}'},
            {"key": None, "value": tx("x", 1, "2024-01-01T00:00:13Z")},
            {"key": "john", "value": '{"name":"john","amount":1'}]
    write_log(spark, scratch, "bank_transactions", "bank-transactions", rows, headers=True)
    got = {r["account"]: r["value"] for r in bank.bank_balance(spark, scratch).collect()}
    assert got == {"john": '{"count":4,"balance":147,"time":"2024-01-01T00:00:13Z"}',
                   "alice": '{"count":1,"balance":0,"time":"2024-01-01T00:00:11.123Z"}',
                   "old": '{"count":1,"balance":1,"time":"1970-01-01T00:00:00Z"}'}
    hist = [(r["offset"], r["count"], r["balance"]) for r in
            bank.bank_balance_history(spark, scratch).filter("account = 'john'").orderBy("offset").collect()]
    assert hist == [(0, 1, 46), (2, 2, 145), (3, 3, 140), (5, 4, 147)]
    late = [(r["offset"], r["lateness_ms"]) for r in bank.late_transactions(spark, scratch).collect()]
    assert late == [(2, 5000)]
    reasons = {r["offset"]: r["reason"] for r in bank.transaction_rejects(spark, scratch).collect()}
    assert reasons == {6: "bad_time", 7: "no_amount", 8: "null_key", 9: "bad_json"}


def test_enrichment_as_of_and_snapshot(spark, scratch):
    ts = [T0 + dt.timedelta(minutes=i) for i in range(8)]
    write_log(spark, scratch, "user_purchases", "user-purchases",
              [{"key": "u", "value": p, "offset": i, "timestamp": ts[t]}
               for i, (p, t) in enumerate([("p1", 1), ("p2", 3), ("p3", 5), ("p4", 7)])])
    write_log(spark, scratch, "user_profiles", "user-table",
              [{"key": "u", "value": v, "offset": i, "timestamp": ts[t]}
               for i, (v, t) in enumerate([("v1", 2), ("v2", 4), (None, 6)])])
    asof = {r["offset"]: r["enriched"] for r in users.purchase_enrichment_as_of(spark, scratch, f"{scratch}/a").collect()}
    assert asof == {0: "Purchase=p1,UserInfo=null", 1: "Purchase=p2,UserInfo=[v1]",
                    2: "Purchase=p3,UserInfo=[v2]", 3: "Purchase=p4,UserInfo=null"}
    left = users.purchase_enrichment_left(spark, scratch, f"{scratch}/l").collect()
    assert all(not r["matched"] for r in left) and len(left) == 4
    assert users.user_snapshot(spark, scratch).count() == 0


V1_TEXT = ('{"type":"record","name":"CustomerV1","fields":[{"name":"first_name","type":"string"},'
           '{"name":"last_name","type":"string"},{"name":"age","type":"int"},{"name":"height","type":"float"},'
           '{"name":"weight","type":"float"},{"name":"automated_email","type":"boolean","default":true}]}')
V2_TEXT = ('{"type":"record","name":"Customer","fields":[{"name":"first_name","type":"string"},'
           '{"name":"last_name","type":"string"},{"name":"age","type":"int"},{"name":"height","type":"float"},'
           '{"name":"weight","type":"float"},{"name":"phone_number","type":["null","string"],"default":null},'
           '{"name":"email","type":"string","default":"missing@example.com"}]}')


def test_avro_body_bytes():
    """Zigzag integers, length-prefixed text, little-endian floats and union branches, written out by hand."""
    _, v1 = parse_record_schema(V1_TEXT)
    _, v2 = parse_record_schema(V2_TEXT)
    start = b"\x04\xc3\xa9" + b"\x00" + b"\x01"  # "é", an empty last name, age -1
    floats = struct.pack("<f", 0.5) + struct.pack("<f", float("inf"))
    one, two = start + floats + b"\x01", start + floats + b"\x00" + b"\x02@"
    got = decode_body(one, v1)
    assert got == {"first_name": "é", "last_name": "", "age": -1, "height": 0.5, "weight": float("inf"),
                   "automated_email": True}
    assert decode_body(two, v2)["phone_number"] is None and decode_body(two, v2)["email"] == "@"
    assert encode_body(got, v1) == one and encode_body(decode_body(two, v2), v2) == two
    for wrong in (one[:-1], one + b"\x00", start + floats + b"\x02", b"\x7f" + one[1:], b""):
        assert decode_body(wrong, v1) is None


def customer_tables(spark, folder, values, schemas=((41, 1, V1_TEXT), (42, 2, V2_TEXT))):
    write_log(spark, folder, "customer_messages", "customer-avro", [{"value": v} for v in values])
    spark.createDataFrame([(i, "customer-avro-value", n, text) for i, n, text in schemas],
                          "schema_id int, subject string, version int, schema string") \
        .write.mode("overwrite").parquet(f"{folder}/schema_registry.parquet")


def customer_message(schema_id, **changes):
    row = {"first_name": "Ada", "last_name": "", "age": 0, "height": float("nan"), "weight": 1.5,
           "automated_email": False, "phone_number": None, "email": "a@b.test", **changes}
    _, fields = parse_record_schema({41: V1_TEXT, 42: V2_TEXT}[schema_id])
    return b"\x00" + schema_id.to_bytes(4, "big") + encode_body(row, fields)


def test_versioned_messages_keep_nan_apart_from_null(spark, scratch):
    one, two = customer_message(41), customer_message(42, phone_number="1", height=2.0)
    bad = [None, b"", b"\x02" + one[1:], b"\x00\x00\x00\x00\x07" + one[5:], two + b"\x00"]
    customer_tables(spark, scratch, [one, two] + bad)
    as2 = {r["offset"]: r for r in customers.versioned_customers_v2(spark, scratch).collect()}
    assert sorted(as2) == [0, 1] and math.isnan(as2[0]["height"]) and as2[1]["height"] == 2.0
    assert (as2[0]["email"], as2[0]["phone_number"]) == ("missing@example.com", None)
    as1 = {r["offset"]: r["automated_email"] for r in customers.versioned_customers_v1(spark, scratch).collect()}
    assert as1 == {0: False, 1: True}
    published = {r["offset"]: bytes(r["value"]) for r in customers.publish_versioned(spark, scratch, f"{scratch}/p").collect()}
    assert published == {0: customer_message(42, email="missing@example.com"), 1: two}
    rejected = {r["offset"] for r in customers.customer_message_rejects(spark, scratch, f"{scratch}/r").collect()}
    assert rejected == {2, 3, 4, 5, 6}


def test_messages_are_decoded_once(spark, scratch):
    customer_tables(spark, scratch, [customer_message(41)])
    plan = customers.versioned_customers_v2(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_conformed_rows_and_envelopes(spark, scratch):
    customer_tables(spark, scratch, [customer_message(41, height=1.25), customer_message(42, height=3.0, phone_number="9")])
    shaped = {r["offset"]: (r["email"], r["phone_number"], r["height"]) for r in
              customers.conform_to_schema(spark, scratch).collect()}
    assert shaped == {0: ("missing@example.com", None, 1.25), 1: ("missing@example.com", None, 3.0)}
    texts = {r["offset"]: json.loads(r["json"]) for r in customers.json_envelope_export(spark, scratch, f"{scratch}/e").collect()}
    assert texts[1]["payload"] == {"first_name": "Ada", "last_name": "", "age": 0, "height": 3.0, "weight": 1.5,
                                   "phone_number": "9", "email": "a@b.test"}
    assert {f["field"]: (f["type"], f["optional"]) for f in texts[0]["schema"]["fields"]}["phone_number"] == ("string", True)
    loaded = {r["offset"]: (r["age"], r["height"], r["phone_number"]) for r in
              customers.json_envelope_load(spark, scratch, f"{scratch}/l").collect()}
    assert loaded == {0: (0, 1.25, None), 1: (0, 3.0, "9")}


def test_schema_compatibility_of_unions_and_empty_records(spark, scratch):
    record = lambda *fields: json.dumps({"type": "record", "name": "R", "fields": [*fields]})
    either, other = ({"name": "f", "type": t} for t in (["null", "string"], ["string", "null"]))
    schemas = (1, 1, record()), (2, 2, record(either)), (3, 3, record(other)), (4, 4, record({"name": "f", "type": "string"}))
    customer_tables(spark, scratch, [], schemas)
    got = {(r["reader_version"], r["writer_version"]): r["compatible"]
           for r in customers.schema_compatibility(spark, scratch).collect()}
    assert len(got) == 12 and all(got[1, w] for w in (2, 3, 4)) and not any(got[r, 1] for r in (2, 3, 4))
    assert got[2, 3] and got[3, 2] and got[2, 4] and not got[4, 2]


def test_log_positions(spark, scratch):
    write_log(spark, scratch, "bank_transactions", "bank-transactions",
              [{"key": "k", "value": "v", "offset": o} for o in range(25)], headers=True)
    for name, topic in [("text_lines", "word-count-input"), ("colour_choices", "favourite-colour-input"),
                        ("user_profiles", "user-table"), ("user_purchases", "user-purchases"),
                        ("posts", "twitter_tweets"), ("customer_messages", "customer-avro")]:
        write_log(spark, scratch, name, topic, [])
    spark.createDataFrame([("g", "bank-transactions", 0, 20), ("g", "bank-transactions", 1, 7)],
                          "group_id string, topic string, partition int, committed bigint") \
        .write.mode("overwrite").parquet(f"{scratch}/consumer_positions.parquet")
    assert [r["offset"] for r in logs.replay_range(spark, scratch).orderBy("offset").collect()] == [15, 16, 17, 18, 19]
    lag = {r["partition"]: (r["end_offset"], r["lag"]) for r in logs.consumer_lag(spark, scratch).collect()}
    assert lag == {0: (25, 5), 1: (None, None)}
    reset = {r["partition"]: r["new_committed"] for r in logs.reset_positions(spark, scratch).collect()}
    assert reset == {0: 18, 1: 7}
    earliest = {r["partition"]: r["new_committed"]
                for r in logs.reset_positions(spark, scratch, mode="earliest").collect()}
    assert earliest == {0: 0, 1: 7}
    replay = sorted(r["offset"] for r in logs.replay_from_position(spark, scratch).collect())
    assert replay == list(range(18, 25))


def test_lag_over_time_uses_the_largest_offset_so_far(spark, scratch):
    minutes = lambda m: T0 + dt.timedelta(minutes=m)
    write_log(spark, scratch, "posts", "twitter_tweets",
              [{"offset": o, "timestamp": minutes(m)} for o, m in ((0, 0), (7, 10), (5, 70), (9, 200), (9, 200))])
    for name, topic in [("text_lines", "word-count-input"), ("colour_choices", "favourite-colour-input"),
                        ("user_profiles", "user-table"), ("user_purchases", "user-purchases"),
                        ("bank_transactions", "bank-transactions"), ("customer_messages", "customer-avro")]:
        write_log(spark, scratch, name, topic, [], headers=name == "bank_transactions")
    polls = [("g", "twitter_tweets", 0, c, minutes(m)) for c, m in ((0, -1), (1, 0), (6, 75), (6, 75), (20, 200))]
    spark.createDataFrame(polls, "group_id string, topic string, partition int, committed bigint, taken_at timestamp") \
        .write.parquet(f"{scratch}/position_history.parquet")
    got = logs.consumer_lag_history(spark, scratch).orderBy("taken_at").collect()
    assert [(r["committed"], r["end_offset"], r["lag"]) for r in got] == [(0, None, None), (1, 1, 0), (6, 8, 2), (20, 10, -10)]


def test_keys_without_words_are_estimated_too(spark, scratch):
    write_log(spark, scratch, "text_lines", "word-count-input",
              [{"key": "a", "value": "x y"}, {"key": "b", "value": None}, {"key": "c", "value": "  "}])
    got = {r["feed"]: r["distinct_words"] for r in words.approx_distinct_words(spark, scratch).filter("scope = 'key'").collect()}
    assert got == {"a": 2, "b": 0, "c": 0}
