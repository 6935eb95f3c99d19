"""Streams between topics: totals published as keyed records, and readers that start at a log's tail.

A published record holds a key's new total, never a difference, so a consumer
that keeps the last value per key has the table. All records of a key go to one
partition, and a later update has a higher offset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedflow.functions.text import utf8
from keyedflow.operators.keyed import aggregate_by_key
from keyedflow.plans import bank, words
from keyedflow.session import job, run_dir
from keyedflow.sources.logs import LOG_SCHEMA, envelope, table_path, write_topic
from keyedflow.sources.tables import exists
from keyedflow.streaming import jobs
from keyedflow.streaming.jobs import CAUGHT_UP

WORD_COUNTS, COLOUR_COUNTS, BALANCES = "word-count-output", "favourite-colour-output", "bank-balance-exactly-once"
PARTITIONS = 6
#: An offset is made of the batch, one of 2^12 slices of the partition and the place there.
SLICE_BITS, PLACE_BITS = 12, 28


def big_endian(number: Column) -> Column:
    """A 64-bit integer as eight bytes, the most significant first."""
    return F.unhex(F.lpad(F.hex(number.cast("bigint")), 16, "0"))


def publish_totals(totals: DataFrame, batch_id: int, topic_dir: str, topic: str) -> None:
    """Write the totals (key string, value binary; one row per key) that a batch changed.

    A key's hash gives its partition and a slice of it. Slices are numbered by
    themselves, so no task holds a whole partition. A batch written again after a
    crash replaces its folder and gives every record the same offset.
    """
    place = F.xxhash64("key")
    placed = totals.select(
        "key", "value", F.pmod(place, F.lit(PARTITIONS)).alias("partition"),
        F.pmod(F.shiftright(place, 16), F.lit(1 << SLICE_BITS)).alias("slice"))
    number = F.row_number().over(Window.partitionBy("partition", "slice").orderBy("key"))
    offset = F.lit(batch_id << SLICE_BITS + PLACE_BITS) + F.shiftleft("slice", PLACE_BITS) + number
    records = placed.select(*envelope(F.col("key"), F.col("value"), topic, F.col("partition"), offset,
                                      F.current_timestamp()))
    write_topic(records, f"{topic_dir}/batch-{batch_id:09d}", mode="overwrite")


def _published(totals: DataFrame, out: str, topic: str, checkpoint: str, trigger: dict, shape) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        publish_totals(shape(batch), batch_id, f"{out}/{topic}", topic)

    return (totals.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def start_word_count_topic(spark: SparkSession, source: str, out: str, checkpoint: str,
                           max_files: int | None = None, trigger: dict = CAUGHT_UP) -> StreamingQuery:
    """Publish the count of every word that a batch changed."""
    counts = words.count_words(words.tokens(jobs._records(spark, source, max_files=max_files)))
    return _published(counts, out, WORD_COUNTS, checkpoint, trigger, lambda batch: batch.select(
        F.col("word").alias("key"), big_endian(F.col("count")).alias("value")))


def start_balance_topic(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files: int | None = None, trigger: dict = CAUGHT_UP) -> StreamingQuery:
    """Publish the balance document of every account that a batch changed."""
    valid = bank.valid_transactions(jobs._records(spark, source, headers=True, max_files=max_files),
                                    keep=["account", "amount", "time_ms"])
    return _published(
        aggregate_by_key(valid, "account", "amount", "time_ms"), out, BALANCES, checkpoint, trigger,
        lambda batch: bank.finish_balances(batch).select(
            F.col("account").alias("key"), F.col("value").cast("binary").alias("value")))


def start_colour_count_topic(spark: SparkSession, user_topic: str, out: str, table_dir: str, checkpoint: str,
                             max_files: int | None = None, trigger: dict = CAUGHT_UP) -> StreamingQuery:
    """Count the users per colour and publish the count of every colour that a batch changed."""
    def publish(changed: DataFrame, batch_id: int) -> None:
        publish_totals(changed.select(F.col("colour").alias("key"), big_endian(F.col("count")).alias("value")),
                       batch_id, f"{out}/{COLOUR_COUNTS}", COLOUR_COUNTS)

    return jobs.start_colour_stage_two(spark, user_topic, table_dir, checkpoint, max_files, trigger, then=publish)


def last_values(spark: SparkSession, out: str, topics: tuple[str, ...]) -> DataFrame:
    """The topics read back: topic, key and the value at the key's highest offset."""
    logs = [spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{out}/{topic}")
            for topic in topics]
    return (reduce(DataFrame.unionByName, logs).groupBy("topic", utf8("key").alias("key"))
            .agg(F.max_by("value", "offset").alias("value")))


@job
def output_topics_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Running word counts, colour counts and account balances on their output topics, read back."""
    out = out_dir or run_dir(spark, "output_topics_stream")
    chk = f"{out}/_checkpoint"
    jobs._finish([
        start_word_count_topic(spark, table_path(tables_dir, "text_lines"), out, f"{chk}/words", max_files),
        start_balance_topic(spark, table_path(tables_dir, "bank_transactions"), out, f"{chk}/balances", max_files),
        jobs.start_colour_stage_one(spark, table_path(tables_dir, "colour_choices"), f"{out}/user-colour",
                                    f"{chk}/choices", max_files)])
    jobs._finish([start_colour_count_topic(spark, f"{out}/user-colour", out, f"{out}/user-table", f"{chk}/colours",
                                           max_files)])
    return last_values(spark, out, (WORD_COUNTS, COLOUR_COUNTS, BALANCES))


# Reading from the tail --------------------------------------------------------------

TAIL_SCHEMA = "partition int, offset bigint, timestamp timestamp, value string"


def start_tail_reader(spark: SparkSession, source: str, out: str, checkpoint: str, since: str,
                      max_files: int | None = None, trigger: dict = CAUGHT_UP) -> StreamingQuery:
    """Read a log from where each partition ended at the moment ``since``.

    The first start stores these positions beside the progress, and a restart goes
    on from there. A partition without records before ``since`` is read whole.
    """
    saved = f"{checkpoint}/start"
    if not exists(spark, f"{saved}/_SUCCESS"):
        log = spark.read.schema(LOG_SCHEMA).parquet(source)
        (log.filter(F.col("timestamp") < F.lit(since).cast("timestamp")).groupBy(F.col("partition").alias("from_partition"))
         .agg((F.max("offset") + 1).alias("from_offset")).write.mode("overwrite").parquet(saved))
    start = spark.read.schema("from_partition int, from_offset bigint").parquet(saved)
    records = jobs._records(spark, source, max_files=max_files)
    tail = records.join(start, records["partition"] == start["from_partition"], "left").filter(
        "from_offset is null or offset >= from_offset")
    return (tail.select("partition", "offset", "timestamp", utf8("value").alias("value"))
            .writeStream.format("parquet").outputMode("append").option("path", out)
            .option("checkpointLocation", f"{checkpoint}/progress").trigger(**trigger).start())


@job
def topic_tail(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
               since: str = "2026-06-16T00:00:00Z") -> DataFrame:
    """The post topic as a reader gets it that starts at the log's end of the moment ``since``."""
    out = out_dir or run_dir(spark, "topic_tail")
    jobs._finish([start_tail_reader(spark, table_path(tables_dir, "posts"), f"{out}/records", f"{out}/_checkpoint",
                                    since)])
    return spark.read.schema(TAIL_SCHEMA).parquet(f"{out}/records")
