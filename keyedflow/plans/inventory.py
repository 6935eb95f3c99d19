"""Which fields the topics of schemaless JSON hold, to declare schemas and to notice drift."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyedflow.session import job
from keyedflow.sources.logs import read_records

JSON_TOPICS = ("bank_transactions", "posts")

#: Fields that a task counts in memory before it hands the counts on.
MOST_FIELDS = 100_000

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}
_INSTANT = pa.timestamp("us", "UTC")
_COUNTED = "topic string, path string, type string, records long, first_seen timestamp, last_seen timestamp"


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


# Only the kind of a number counts, so that numbers of any size read as zero.
_decoder = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_no_constant)


def json_fields(value: bytes | None) -> Iterator[tuple[str, str]]:
    """(path, type) of every field of a JSON object and of the objects in it, arrays left out.

    Paths are JSON Pointers. Of fields with the same name the last one counts. What isn't one
    whole JSON object has no fields; nor has one nested deeper than the parser can follow.
    """
    try:
        whole = _decoder.decode((value or b"").decode("utf-8", "replace"))
    except (ValueError, RecursionError):
        return
    around = [("", whole)] if isinstance(whole, dict) else []
    while around:
        above, fields = around.pop()
        for name, field in fields.items():
            path = f"{above}/{name.replace('~', '~0').replace('/', '~1')}"
            yield path.encode("utf-8", "replace").decode(), _TYPES[type(field)]
            if isinstance(field, dict):
                around.append((path, field))


def _counts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple, list[int]] = {}
    for part in parts:
        times = part["timestamp"].cast(pa.int64()).to_pylist()
        for topic, value, time in zip(part["topic"].to_pylist(), part["value"].to_pylist(), times):
            for field in json_fields(value):
                seen = held.setdefault((topic, *field), [0, time, time])
                seen[:] = seen[0] + 1, min(seen[1], time), max(seen[2], time)
            if len(held) >= MOST_FIELDS:
                yield _batch(held)
                held = {}
    if held:
        yield _batch(held)


def _batch(held: dict[tuple, list[int]]) -> pa.RecordBatch:
    topics, paths, types = zip(*held)
    records, first, last = zip(*held.values())
    return pa.RecordBatch.from_pydict({
        "topic": topics, "path": paths, "type": types, "records": records,
        "first_seen": pa.array(first, pa.int64()).cast(_INSTANT), "last_seen": pa.array(last, pa.int64()).cast(_INSTANT)})


def field_inventory(records: DataFrame) -> DataFrame:
    """Per topic, path and type: the records that hold it, and the first and last of their times.

    Tasks count before the shuffle, so a field of all records sends one row per task.
    """
    return (records.select("topic", "value", "timestamp").mapInArrow(_counts, _COUNTED)
            .groupBy("topic", "path", "type")
            .agg(F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))


@job
def json_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and JSON type in the transactions and the posts, with counts and time range."""
    transactions, posts = (read_records(spark, tables_dir, name, "value", "timestamp") for name in JSON_TOPICS)
    return field_inventory(transactions.union(posts))
