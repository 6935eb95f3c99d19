"""Fields of JSON topics, and searches over posts. Records are made up for the test."""

from __future__ import annotations

import collections
import json
import math
import re

import pyarrow.parquet as pq
import pytest

from keyedflow.plans import inventory
from tests.conftest import data_dir


@pytest.mark.parametrize("value, fields", [
    ('{"a": 1, "b": {"c/d": [{"x": 1}], "~": null}}', {"/a": "integer", "/b": "object", "/b/c~1d": "array", "/b/~0": "null"}),
    ('{"a": 1.0, "b": 1e2, "c": -0, "d": ' + "9" * 5000 + "}", {"/a": "number", "/b": "number", "/c": "integer", "/d": "integer"}),
    ('{"a": 1, "a": "x", "": true, "\\u0041": {}}', {"/a": "string", "/": "boolean", "/A": "object"}),
    ('{"a": NaN}', {}), ('{"a": 1', {}), ('{"a": 1} {}', {}), ("[{}]", {}), ("", {}), (None, {}), ('{"\\ud800": 1}', {"/?": "integer"}),
])
def test_fields_of_a_value(value, fields):
    assert dict(inventory.json_fields(value and value.encode())) == fields


@pytest.mark.parametrize("most", [1, 100_000])
@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_inventory_counts_each_record_once(spark, monkeypatch, name, most):
    monkeypatch.setattr(inventory, "MOST_FIELDS", most)
    expected = collections.defaultdict(list)
    for table in inventory.JSON_TOPICS:
        rows = pq.read_table(f"{data_dir(name)}/{table}.parquet", columns=["topic", "partition", "offset", "timestamp", "value"])
        for row in {(r["partition"], r["offset"]): r for r in rows.to_pylist()}.values():
            for field in inventory.json_fields(row["value"]):
                expected[row["topic"], *field].append(row["timestamp"].replace(tzinfo=None))
    got = inventory.json_field_inventory(spark, data_dir(name)).selectExpr(
        "topic", "path", "type", "records", "string(first_seen) first", "string(last_seen) last").collect()
    text = lambda time: re.sub(r"(\.\d*?)0+$", r"\1", str(time)).rstrip(".")
    assert {tuple(r) for r in got} == {(*key, len(at), text(min(at)), text(max(at))) for key, at in expected.items()}
    assert len(got) == len(expected) > 10
