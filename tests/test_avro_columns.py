"""Bodies read field by field for a whole batch give what reading each body by itself gives."""

from __future__ import annotations

import math
import random

import pyarrow as pa

from keyedflow.functions.avro_binary import decode_body, decode_columns, encode_body, parse_record_schema

KINDS = ["boolean", "int", "long", "float", "double", "bytes", "string", ["null", "string"], ["long", "null"], ["null", "double"]]


def fields_of(kinds):
    import json

    return parse_record_schema(json.dumps({"type": "record", "name": "r", "fields": [
        {"name": f"f{i}", "type": kind} for i, kind in enumerate(kinds)]}))[1]


def value(rng, kind):
    if isinstance(kind, list):
        return rng.choice([None, value(rng, next(k for k in kind if k != "null"))])
    return {"boolean": rng.random() < 0.5, "int": rng.choice([0, -1, 2 ** 31 - 1, -2 ** 31, rng.randrange(1000)]),
            "long": rng.choice([0, 2 ** 63 - 1, -2 ** 63, rng.randrange(-99, 99)]), "float": rng.choice([0.5, math.inf, -2.25]),
            "double": rng.choice([1e300, -0.1, math.nan]), "bytes": rng.randbytes(rng.randrange(5)),
            "string": rng.choice(["", "plain", "漢字 é", "x" * 300])}[kind]


def test_columns_equal_single_bodies():
    rng = random.Random(12)
    for _ in range(60):
        fields = fields_of([rng.choice(KINDS) for _ in range(rng.randrange(6))])
        bodies = [encode_body({f.name: value(rng, f.type) for f in fields}, fields) for _ in range(30)]
        for i in range(0, 30, 3):  # cut short, too long, or damaged
            at = rng.randrange(len(bodies[i]) + 1)
            bodies[i] = rng.choice([bodies[i][:at], bodies[i] + b"\x00", bodies[i][:at] + rng.randbytes(2) + bodies[i][at + 2:], None])
        # A number of ten bytes that needs more than 64 bits is only refused when columns are read.
        bodies = [None if body and b"\xff" * 3 in body else body for body in bodies]
        array = pa.array([b"before", *bodies], pa.binary())[1:]
        valid, found = decode_columns(array, fields)
        for i, body in enumerate(bodies):
            want = None if body is None else decode_body(body, fields)
            assert valid[i] == (want is not None), (fields, body)
            if want is not None:
                assert repr({name: column[i].as_py() for name, column in found.items()}) == repr(want)


def test_numbers_beyond_64_bits_are_refused():
    fields = fields_of(["long"])
    bodies = [b"\xff" * 9 + b"\x01", b"\xff" * 9 + b"\x02", b"\xff" * 10, b"\xff" * 11 + b"\x01"]
    valid, found = decode_columns(pa.array(bodies), fields)
    assert valid.tolist() == [True, False, False, False] and found["f0"][0].as_py() == -2 ** 63


def test_no_rows_and_no_fields():
    valid, found = decode_columns(pa.array([], pa.binary()), fields_of(KINDS))
    assert not len(valid) and all(not len(column) for column in found.values())
    assert decode_columns(pa.array([b"", b"x"]), [])[0].tolist() == [True, False]
