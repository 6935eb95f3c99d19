"""Appends gated by schema: what is stored, what is refused, and what a crash leaves. Rows are made up for the test."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from keyedflow.plans import appends
from keyedflow.sources import gated_store as store
from tests.conftest import data_dir


def schema(*fields) -> str:
    return json.dumps({"type": "record", "name": "Reading", "fields": [
        {"name": name, "type": kind} | ({"default": default[0]} if default else {}) for name, kind, *default in fields]})


FIRST = schema(("place", "string"))
WIDER = schema(("place", "string"), ("height", "int", 7))
OTHER = schema(("depth", "int"))


def append(spark, folder, schema_text, *rows, batch=None):
    columns = ", ".join(f"{f['name']} {f['type']}" for f in json.loads(schema_text)["fields"])
    return store.append(spark, folder, spark.createDataFrame([*rows], columns), schema_text, batch)


def read(spark, folder):
    return sorted(map(tuple, store.read(spark, folder).collect()))


def test_rows_are_read_under_the_last_schema(spark, scratch):
    append(spark, scratch, FIRST, ("quay",))
    append(spark, scratch, WIDER, ("mole", 3))
    append(spark, scratch, WIDER)
    assert read(spark, scratch) == [("mole", 3), ("quay", 7)]
    for refused in (OTHER, schema(("place", "int")), '"string"'):
        with pytest.raises(store.SchemaRefused):
            store.append(spark, scratch, spark.range(1), refused)
    assert read(spark, scratch) == [("mole", 3), ("quay", 7)]


@pytest.mark.parametrize("written", [False, True])
def test_a_crash_before_the_commit_leaves_nothing_of_the_batch(spark, scratch, monkeypatch, written):
    """Whether the writer stops while it writes data or between data and commit."""
    append(spark, scratch, FIRST, ("quay",))

    def crash(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(store, "_commit" if written else "write_avro", crash)
        with pytest.raises(KeyboardInterrupt):
            append(spark, scratch, WIDER, ("lost", 1))
    assert read(spark, scratch) == [("quay",)]
    # The lost schema binds nobody, and the stored one still refuses what can't read it.
    with pytest.raises(store.SchemaRefused):
        append(spark, scratch, OTHER, (4,))
    append(spark, scratch, schema(("place", "string"), ("height", "string", "low")), ("mole", "high"))
    assert read(spark, scratch) == [("mole", "high"), ("quay", "low")]


def test_of_two_writers_at_a_time_the_later_one_is_checked_again(spark, scratch, monkeypatch):
    append(spark, scratch, FIRST, ("quay",))
    commit, started = store._commit, []

    def overtaken(*args):
        if not started:
            started.append(True)
            append(spark, scratch, schema(("place", "string"), ("height", "string", "low")), ("mole", "high"))
        return commit(*args)

    monkeypatch.setattr(store, "_commit", overtaken)
    with pytest.raises(store.SchemaRefused):
        append(spark, scratch, WIDER, ("pier", 3))
    assert read(spark, scratch) == [("mole", "high"), ("quay", "low")]


def test_a_named_batch_is_stored_once(spark, scratch):
    assert append(spark, scratch, FIRST, ("quay",), batch="1")
    assert not append(spark, scratch, FIRST, ("quay",), batch="1")
    assert read(spark, scratch) == [("quay",)]


def test_a_job_run_again_on_its_store_changes_nothing(spark, scratch):
    first, again = (Counter(map(tuple, appends.schema_gated_append(spark, data_dir("odd"), scratch).collect())) for _ in range(2))
    assert first == again


def test_batches_under_changing_schemas(spark):
    df = appends.schema_gated_append(spark, data_dir("sf0.01"))
    assert df.columns == ["f3", "f1", "f2", "batch_id", "row_id", "refused"]
    got = df.collect()
    batches = {r["batch_id"] for r in got if r["refused"] == "schema"}
    assert batches == {2, 4, 5, 6, 8, 10}
    rows = spark.read.parquet(f"{data_dir('sf0.01')}/probe_rows.parquet").distinct().collect()
    unfit = {r["row_id"]: r["refused"] for r in got if r["row_id"] is not None}
    values = Counter()
    for r in rows:
        if r["batch_id"] in batches:
            continue
        try:
            v = json.loads(r["payload"] or "")
        except ValueError:
            v = None
        whole = isinstance(v, dict) and isinstance(v.get("f1"), str)
        bits = {3: 31, 7: 63, 9: 63}.get(r["batch_id"])
        if whole and bits:
            f2 = v.get("f2", 0)
            whole = type(f2) is int and -2 ** bits <= f2 < 2 ** bits
        if whole and r["batch_id"] in (7, 9):
            whole = isinstance(v.get("f3"), (str, type(None)))
        whole = whole and r["batch_id"] is not None
        assert whole == (r["row_id"] not in unfit), r
        if whole:
            values[v.get("f3") if r["batch_id"] in (7, 9) else None, v["f1"],
                   v.get("f2", {3: 0, 7: 0}.get(r["batch_id"], 5)) if bits else 5] += 1
    assert values == Counter((r["f3"], r["f1"], r["f2"]) for r in got if r["refused"] is None)
