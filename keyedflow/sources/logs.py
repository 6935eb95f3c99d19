"""Landed broker logs: reading tables and writing topic folders.

A landed log has one row per record with the column names of Spark's Kafka
source (key, value, topic, partition, offset, timestamp, timestampType and,
for some logs, headers). A record is identified by (topic, partition, offset);
an at-least-once landing may store the same record more than once as identical
rows, so most jobs start from ``distinct_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

RECORD_ID = ["topic", "partition", "offset"]

# The seven landed logs and the topic each one holds.
LOG_TOPICS = {
    "bank_transactions": "bank-transactions",
    "text_lines": "word-count-input",
    "colour_choices": "favourite-colour-input",
    "user_profiles": "user-table",
    "user_purchases": "user-purchases",
    "posts": "twitter_tweets",
    "customer_messages": "customer-avro",
}

ENVELOPE = ["key", "value", "topic", "partition", "offset", "timestamp"]

LOG_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")
LOG_SCHEMA_WITH_HEADERS = LOG_SCHEMA + ", headers array<struct<key:string,value:binary>>"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables (``<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it has fewer splits than that.

    For jobs that decode payloads before their first shuffle. Large inputs
    have many splits and are returned unchanged; a small table stored as one
    row group would otherwise be decoded by a single task.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def distinct_records(log: DataFrame, *columns: str) -> DataFrame:
    """One row per record id, keeping only ``columns`` besides the id.

    Copies of a record are identical rows (an at-least-once landing writes the
    same bytes again), so a plain ``distinct`` over the id and the kept columns
    is exact. It runs as a hash aggregate with map-side de-duplication, where a
    ``dropDuplicates`` on the id alone would fall back to a sort-based
    aggregate for the binary columns. Columns are pruned before the shuffle,
    whose hash covers the record id, so it is even however keys are skewed.
    """
    keep = list(dict.fromkeys(RECORD_ID + list(columns)))
    return log.select(*keep).distinct()


def read_records(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return distinct_records(read_table(spark, tables_dir, name), *columns)


def all_logs(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The seven logs as one DataFrame of ``columns`` (no de-duplication)."""
    frames = [read_table(spark, tables_dir, name).select(*columns) for name in LOG_TOPICS]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def write_topic(records: DataFrame, topic_dir: str, mode: str = "append") -> None:
    """Append envelope rows to a topic folder as Snappy-compressed Parquet."""
    cols = [c for c in ENVELOPE + ["timestampType", "headers"] if c in records.columns]
    (records.select(*cols).write.mode(mode).option("compression", "snappy")
     .parquet(topic_dir))


def envelope(key, value, topic: str, partition, offset, timestamp) -> list:
    """Columns of a new record, in envelope order."""
    return [key.cast("binary").alias("key"), value.cast("binary").alias("value"),
            F.lit(topic).alias("topic"), partition.cast("int").alias("partition"),
            offset.cast("bigint").alias("offset"), timestamp.alias("timestamp"),
            F.lit(0).alias("timestampType")]
