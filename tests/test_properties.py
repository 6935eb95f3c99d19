"""Property checks with generated inputs: the tokenizer against String.split
semantics, bucketed running folds against a single ordered pass, and the Avro
body codec round trip."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from keyedflow.functions.avro_binary import decode_body, encode_body, parse_record_schema
from keyedflow.functions.text import split_words
from keyedflow.operators.running import Fold, offset_bucket, running_fold
from tests.bruteforce import java_split_space

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

lines = st.lists(st.text(alphabet=st.sampled_from(list("ab \t,Σİ")), max_size=8), min_size=1, max_size=30)


@SETTINGS
@given(lines)
def test_split_words_matches_java_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r["i"]: r["w"] for r in df.select("i", split_words(F.col("s")).alias("w")).collect()}
    assert got == {i: java_split_space(t) for i, t in enumerate(texts)}


events = st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(0, 3), st.integers(-5, 50)),
                  min_size=1, max_size=60)


@SETTINGS
@given(events)
def test_bucketed_fold_equals_one_pass(spark, rows):
    data = [(k, p, i, v) for i, (k, p, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, p int, o bigint, v int")
    out = running_fold(df, ["k"], ["p", "o"], offset_bucket("p", "o", span=3),
                       {"n": Fold("count"), "s": Fold("sum", F.col("v")), "m": Fold("max", F.col("v")),
                        "pm": Fold("prior_max", F.col("v")), "last": Fold("prior_last", F.col("v")),
                        "nxt": Fold("next", F.col("v"))})
    got = {r["o"]: (r["n"], r["s"], r["m"], r["pm"], r["last"], r["nxt"]) for r in out.collect()}
    want = {}
    for k in {r[0] for r in data}:
        seq = sorted((r for r in data if r[0] == k), key=lambda r: (r[1], r[2]))
        for j, r in enumerate(seq):
            before = [x[3] for x in seq[:j]]
            upto = before + [r[3]]
            want[r[2]] = (j + 1, sum(upto), max(upto), max(before) if before else None,
                          before[-1] if before else None, seq[j + 1][3] if j + 1 < len(seq) else None)
    assert got == want


SCHEMA = ('{"type":"record","name":"R","fields":[{"name":"s","type":"string"},{"name":"i","type":"int"},'
          '{"name":"l","type":"long"},{"name":"f","type":"float"},{"name":"b","type":"boolean"},'
          '{"name":"o","type":["null","string"],"default":null}]}')

records = st.fixed_dictionaries({
    "s": st.text(max_size=20), "i": st.integers(-(2 ** 31), 2 ** 31 - 1),
    "l": st.integers(-(2 ** 63), 2 ** 63 - 1), "f": st.floats(width=32, allow_nan=False),
    "b": st.booleans(), "o": st.none() | st.text(max_size=5)})


@settings(max_examples=200, deadline=None)
@given(records)
def test_avro_body_round_trip(rec):
    _, fields = parse_record_schema(SCHEMA)
    body = encode_body(rec, fields)
    back = decode_body(body, fields)
    assert back is not None
    for k, v in rec.items():
        if k == "f":
            assert back[k] == v or (math.isinf(v) and back[k] == v)
        else:
            assert back[k] == v
    assert decode_body(body + b"\x00", fields) is None
    assert decode_body(body[:-1], fields) is None or len(body) == 0
