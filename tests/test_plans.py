"""Physical-plan properties: pushed filters, pruned scans, no Python in the
JVM-only jobs, bucketed windows for running values, broadcast lookups when small."""

from __future__ import annotations

from keyedflow.plans import bank, colours, logs, users, words
from tests.conftest import data_dir


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_replay_range_pushes_filters_to_the_scan(spark):
    plan = executed_plan(logs.replay_range(spark, data_dir("sf0.01")))
    assert "EqualTo(partition,0)" in plan and "GreaterThanOrEqual(offset,15)" in plan


def test_jvm_only_jobs_run_no_python(spark):
    for job in (bank.bank_balance, words.word_count, colours.favourite_colour, logs.delivery_report):
        plan = executed_plan(job(spark, data_dir("sf0.01")))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_scans_read_only_needed_columns(spark):
    plan = executed_plan(logs.consumer_lag(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan


def test_running_values_are_bucketed(spark):
    plan = executed_plan(bank.bank_balance_history(spark, data_dir("sf0.01")))
    assert "_bucket" in plan and "Window" in plan


def test_small_lookup_table_is_broadcast(spark):
    sf = data_dir("sf0.01")
    df = users.enrich_left(users.purchases(spark, sf), users.snapshot(users._profiles(spark, sf)))
    assert "BroadcastHashJoin" in executed_plan(df)
