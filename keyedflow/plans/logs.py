"""Jobs over the landed logs as logs: scans, delivery reports, consumer
positions, replays, record ids, key spread, clean merges and keyed ingest."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyedflow.functions.records import header_text, record_id
from keyedflow.functions.text import utf8
from keyedflow.operators.offsets import SPAN, lag, partition_bounds, replay_from, reset
from keyedflow.operators.running import RANGE_ROWS, Fold, even_ranges, running_fold
from keyedflow.session import job, run_dir
from keyedflow.sources.tables import merge_by_id, stored
from keyedflow.sources.logs import (
    RECORD_ID, all_logs, distinct_records, read_records, read_table,
)


@job
def topic_scan(spark: SparkSession, tables_dir: str, table: str = "bank_transactions") -> DataFrame:
    """A landed topic read from the beginning as decoded records."""
    log = read_table(spark, tables_dir, table)
    has_headers = "headers" in log.columns
    cols = ["key", "value", "timestamp"] + (["headers"] if has_headers else [])
    recs = distinct_records(log, *cols)
    tx_id = header_text(F.col("headers"), "tx-id") if has_headers else F.lit(None).cast("string")
    return recs.select("topic", "partition", "offset", "timestamp", utf8("key").alias("key"),
                       utf8("value").alias("value"), tx_id.alias("tx_id"))


@job
def delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: distinct record count, offset range and time range."""
    ids = all_logs(spark, tables_dir, "topic", "partition", "offset", "timestamp")
    once = ids.groupBy(*RECORD_ID).agg(F.min("timestamp").alias("timestamp"))
    return once.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"))


def _positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "consumer_positions").dropDuplicates(
        ["group_id", "topic", "partition"])


def _bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_bounds(all_logs(spark, tables_dir, "topic", "partition", "offset"))


@job
def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed position, log end and lag of each group on each topic partition."""
    return lag(_positions(spark, tables_dir), _bounds(spark, tables_dir))


@job
def consumer_lag_history(spark: SparkSession, tables_dir: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Lag of each group on each topic partition at every poll of its position.

    The log end at a poll is the largest offset of the records up to then. Polls are
    put among the log's records in time order, and a running maximum in ranges of even size
    gives each its log end, so no task holds a whole topic partition.
    """
    polls = read_table(spark, tables_dir, "position_history").select(
        "group_id", "topic", "partition", "taken_at", "committed").distinct()
    records = all_logs(spark, tables_dir, "topic", "partition", "offset", "timestamp").select(
        "topic", "partition", F.col("timestamp").alias("taken_at"), "offset", F.lit(0).alias("poll"))
    moments = polls.select("topic", "partition", "taken_at").distinct().select(
        "*", F.lit(None).cast("bigint").alias("offset"), F.lit(1).alias("poll"))
    merged, order = records.unionByName(moments), ["taken_at", "poll", "offset"]
    ends = running_fold(merged, key=["topic", "partition"], order=order, bucket=even_ranges(records, order, range_rows),
                        folds={"last": Fold("max", F.col("offset"))})
    ends = ends.filter("poll = 1").select("topic", "partition", "taken_at", (F.col("last") + 1).alias("end_offset"))
    return polls.join(ends, ["topic", "partition", "taken_at"]).select(
        "group_id", "topic", "partition", "taken_at", "committed", "end_offset",
        (F.col("end_offset") - F.col("committed")).alias("lag"))


@job
def reset_positions(spark: SparkSession, tables_dir: str, shift: int = -2,
                    mode: str = "shift") -> DataFrame:
    """Dry-run of moving every group's position by ``shift`` (or to the earliest)."""
    return reset(_positions(spark, tables_dir), _bounds(spark, tables_dir), shift, mode)


@job
def replay_from_position(spark: SparkSession, tables_dir: str, shift: int = -2, span: int = SPAN) -> DataFrame:
    """Backfill: per group, every record from its reset position to the log end."""
    starts = reset(_positions(spark, tables_dir), _bounds(spark, tables_dir), shift, keep=("end",)).select(
        "group_id", "topic", "partition", F.col("new_committed").alias("start"), "end")
    starts = stored(starts, f"{run_dir(spark, 'replay_from_position')}/starts")
    recs = all_logs(spark, tables_dir, "topic", "partition", "offset", "key", "value")
    out = replay_from(recs, starts, span).distinct()
    return out.select("group_id", "topic", "partition", "offset",
                      utf8("key").alias("key"), utf8("value").alias("value"))


@job
def replay_range(spark: SparkSession, tables_dir: str, partition: int = 0, start: int = 15,
                 n: int = 5, table: str = "bank_transactions") -> DataFrame:
    """The first ``n`` records at or after ``start`` in one partition.

    The partition and offset predicates reach the Parquet scan; returns fewer
    rows when fewer exist instead of waiting.
    """
    log = read_table(spark, tables_dir, table).filter(
        (F.col("partition") == partition) & (F.col("offset") >= start))
    recs = distinct_records(log, "key", "value", "timestamp")
    first = recs.orderBy("offset").limit(n)
    return first.select("partition", "offset", utf8("key").alias("key"),
                        utf8("value").alias("value"), "timestamp")


@job
def record_ids(spark: SparkSession, tables_dir: str, table: str = "posts") -> DataFrame:
    """Fallback document id ``topic_partition_offset`` for every record."""
    recs = read_records(spark, tables_dir, table)
    return recs.select("partition", "offset",
                       record_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("doc_id"))


@job
def approx_keys_per_partition(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct non-null keys per topic partition (HyperLogLog++).

    Sketches merge map-side; copies of a record cannot change the estimate.
    """
    logs = all_logs(spark, tables_dir, "topic", "partition", "key")
    return logs.groupBy("topic", "partition").agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys"))


def merge_into_clean_log(spark: SparkSession, incoming: DataFrame, clean_dir: str) -> int:
    """Append to the clean log the records whose id it does not hold yet.

    Copies inside ``incoming`` are stored once; records already stored are not
    added again (an anti-join on the record id), so re-running a merge adds
    nothing. Returns the rows added.
    """
    return merge_by_id(spark, incoming, clean_dir, RECORD_ID)


@job
def log_merge_dedupe(spark: SparkSession, tables_dir: str, clean_dir: str | None = None,
                     cutoff: str = "2026-06-16 00:00:00") -> DataFrame:
    """Merge the transaction log into a clean table in two overlapping runs.

    Run 1 merges the records before ``cutoff``, run 2 the whole log again; the
    clean table ends with each record exactly once.
    """
    clean = clean_dir or f"{run_dir(spark, 'log_merge_dedupe')}/clean"
    log = read_table(spark, tables_dir, "bank_transactions")
    merge_into_clean_log(spark, log.filter(F.col("timestamp") < F.lit(cutoff).cast("timestamp")), clean)
    merge_into_clean_log(spark, log, clean)
    return spark.read.parquet(clean).select(*log.columns)


@job
def keyed_line_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      table: str = "colour_choices", sep: str = ",") -> DataFrame:
    """Split ``key<sep>value`` lines at the first separator into keyed records.

    Lines without a separator and null values go to a rejects output.
    """
    out = out_dir or run_dir(spark, "keyed_line_ingest")
    recs = read_records(spark, tables_dir, table, "value", "timestamp")
    text = utf8("value")
    has_sep = F.instr(text, sep) > 0
    parts = F.split(text, re.escape(sep), 2)
    parsed = recs.select(
        "partition", "offset", "timestamp", text.alias("line"),
        F.when(has_sep, F.get(parts, 0)).alias("key"),
        F.when(has_sep, F.get(parts, 1)).alias("value"))
    parsed.filter(F.col("key").isNull()).select(
        "partition", "offset", "line",
        F.when(F.col("line").isNull(), "null_value").otherwise("no_separator").alias("reason")
    ).write.mode("overwrite").parquet(f"{out}/rejects")
    parsed.filter(F.col("key").isNotNull()).select(
        "partition", "offset", "timestamp", "key", "value").write.mode("overwrite").parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records")


# SQL stating the expected result (DuckDB, tables as views under their names) for the jobs above
# whose result plain SQL states exactly. Tests compare the jobs against them.

_ALL_LOG_IDS = " UNION ALL ".join(
    f"SELECT topic, partition, \"offset\", timestamp, key, value FROM {name}"
    for name in ("bank_transactions", "text_lines", "colour_choices", "user_profiles",
                 "user_purchases", "posts", "customer_messages"))

DELIVERY_REPORT_SQL = f"""
WITH ids AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM ({_ALL_LOG_IDS}))
SELECT topic, partition, count(*) AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM ids GROUP BY topic, partition
"""

_BOUNDS_SQL = f"""
bounds AS (SELECT topic, partition, min("offset") AS first, max("offset") + 1 AS "end"
           FROM ({_ALL_LOG_IDS}) GROUP BY topic, partition),
positions AS (SELECT DISTINCT group_id, topic, partition, committed FROM consumer_positions)
"""

CONSUMER_LAG_SQL = f"""
WITH {_BOUNDS_SQL}
SELECT p.group_id, p.topic, p.partition, p.committed, b."end" AS end_offset,
       b."end" - p.committed AS lag
FROM positions p LEFT JOIN bounds b ON p.topic = b.topic AND p.partition = b.partition
"""

RESET_POSITIONS_SQL = f"""
WITH {_BOUNDS_SQL}
SELECT p.group_id, p.topic, p.partition, p.committed,
       CASE WHEN b.first IS NULL THEN p.committed
            ELSE greatest(b.first, least(b."end", p.committed - 2)) END AS new_committed
FROM positions p LEFT JOIN bounds b ON p.topic = b.topic AND p.partition = b.partition
"""

REPLAY_RANGE_SQL = """
SELECT DISTINCT partition, "offset", decode(key) AS key, decode(value) AS value, timestamp
FROM bank_transactions WHERE partition = 0 AND "offset" >= 15
ORDER BY "offset" LIMIT 5
"""

RECORD_IDS_SQL = """
SELECT DISTINCT partition, "offset", topic || '_' || partition || '_' || "offset" AS doc_id FROM posts
"""

TOPIC_SCAN_SQL = """
SELECT DISTINCT topic, partition, "offset", timestamp, decode(key) AS key, decode(value) AS value,
       decode(list_filter(headers, lambda h: h.key = 'tx-id')[1].value) AS tx_id
FROM bank_transactions
"""

KEYED_LINE_INGEST_SQL = """
WITH recs AS (SELECT DISTINCT partition, "offset", timestamp, decode(value) AS line FROM colour_choices)
SELECT partition, "offset", timestamp, substr(line, 1, strpos(line, ',') - 1) AS key,
       substr(line, strpos(line, ',') + 1) AS value
FROM recs WHERE line IS NOT NULL AND strpos(line, ',') > 0
"""
