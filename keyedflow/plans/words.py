"""The text log: tokens, word counts, their changelog and text exports.

Tokens follow the word-count application: the value is decoded as UTF-8,
lower-cased and split on the single space character, so empty tokens between
double spaces count as words and tabs stay inside words.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from keyedflow.functions.text import print_or_null, utf8, words_of
from keyedflow.operators.keyed import count_by_key, flat_map_values
from keyedflow.operators.running import RANGE_ROWS, Fold, even_ranges, running_fold
from keyedflow.session import job, run_dir
from keyedflow.sources.logs import distinct_records, envelope, read_table, write_topic


def _lines(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return distinct_records(read_table(spark, tables_dir, "text_lines"), *cols)


def tokens(records: DataFrame) -> DataFrame:
    """One row per token: partition, offset, timestamp, key, position, word."""
    rows = records.filter(F.col("value").isNotNull())
    cols = [c for c in ("partition", "offset", "timestamp", "key") if c in rows.columns]
    lines = rows.select(*cols, words_of(F.col("value")).alias("_words"))
    return flat_map_values(lines, F.col("_words"), value="word").drop("_words")


def count_words(toks: DataFrame) -> DataFrame:
    """All-time count per word; map-side combining flattens frequent words."""
    return count_by_key(toks, key="word", value=None)


@job
def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of every word of the text log."""
    return count_words(tokens(_lines(spark, tables_dir, "value")))


@job
def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line exploded into its lower-cased words with positions."""
    return tokens(_lines(spark, tables_dir, "value")).select("partition", "offset", "position", "word")


#: Lines between two cuts: a line can hold a frequent word several times, and one task sorts a word's range.
RANGE_LINES = RANGE_ROWS >> 5
#: Lines whose words make the work of one task, about.
TASK_LINES = 1 << 14


@job
def word_count_changelog(spark: SparkSession, tables_dir: str, range_rows: int = RANGE_LINES) -> DataFrame:
    """Running count of each word after every occurrence.

    Occurrences are ordered by (timestamp, partition, offset, position). Ranges of
    ``range_rows`` lines split a frequent word over many tasks.
    """
    log = read_table(spark, tables_dir, "text_lines").select("partition", "offset", "value", "timestamp")
    folded = running_fold(tokens(log), key=["word"], order=["timestamp", "partition", "offset", "position"],
                          bucket=even_ranges(log, ["timestamp", "partition", "offset"], range_rows),
                          folds={"count": Fold("count")}, distinct=True,
                          tasks=max(spark.sparkContext.defaultParallelism, math.ceil(log.count() / TASK_LINES)))
    return folded.select("partition", "offset", F.col("position").cast("int").alias("position"),
                         "word", "count")


@job
def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties broken by word in code point order.

    ``orderBy().limit()`` plans a per-partition top-k followed by a merge of k
    rows per partition, so no task sorts the whole vocabulary.
    """
    top = word_count(spark, tables_dir).orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


@job
def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct words per feed key and over the whole log.

    HyperLogLog++ sketches merge map-side, so a feed holding most lines still
    sends one sketch per map task. Copies of a record cannot change a distinct
    count, so no de-duplication pass is needed. ``rsd`` = 0.005 keeps estimates
    well inside 2%.
    """
    log = read_table(spark, tables_dir, "text_lines").select("key", "value")
    # A line without words keeps its key in the result; its null word isn't counted.
    toks = log.select(utf8("key").alias("feed"), F.explode_outer(words_of(F.col("value"))).alias("word"))
    sketches = toks.rollup("feed").agg(F.approx_count_distinct("word", rsd).alias("n"),
                                       F.grouping("feed").alias("g"))
    return sketches.select(F.when(F.col("g") == 1, "all").otherwise("key").alias("scope"),
                           "feed", F.col("n").cast("double").alias("distinct_words"))


def dump_lines(records: DataFrame) -> DataFrame:
    line = F.concat(F.lit("Key: "), print_or_null(utf8("key")),
                    F.lit(", Value: "), print_or_null(utf8("value")),
                    F.lit(", Partition: "), F.col("partition").cast("string"),
                    F.lit(", Offset: "), F.col("offset").cast("string"))
    return records.select("partition", "offset", line.alias("line"))


@job
def record_dump(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every text-log record as ``Key: k, Value: v, Partition: p, Offset: o``.

    The lines are written as a text export and the written rows returned.
    """
    out = out_dir or run_dir(spark, "record_dump")
    dumped = dump_lines(_lines(spark, tables_dir, "key", "value"))
    dumped.write.mode("overwrite").parquet(f"{out}/rows")
    dumped.select("line").write.mode("overwrite").text(f"{out}/text")
    return spark.read.parquet(f"{out}/rows")


def dense_offsets(df: DataFrame, out_partition: str, order: list, bucket) -> DataFrame:
    """Number rows 0, 1, 2, ... within each output partition, following ``order``.

    A whole output partition is never sorted in one task: the numbering is a
    running count cut into ``bucket`` ranges (see ``running_fold``).
    """
    folded = running_fold(df, key=[out_partition], order=order, bucket=bucket,
                          folds={"_n": Fold("count")})
    return folded.withColumn("new_offset", F.col("_n") - 1).drop("_n")


@job
def publish_unkeyed(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    partitions: int = 4, topic: str = "word-count-archive",
                    range_rows: int = RANGE_ROWS) -> DataFrame:
    """Republish every text line as an unkeyed record into a new topic folder.

    Records are spread over ``partitions`` by a hash of their source id; each
    output partition gets dense offsets in (timestamp, partition, offset) order.
    """
    out = out_dir or run_dir(spark, "publish_unkeyed")
    recs = _lines(spark, tables_dir, "value", "timestamp")
    placed = recs.withColumn("new_partition",
                             F.pmod(F.xxhash64("partition", "offset"), F.lit(partitions)).cast("int"))
    order = ["timestamp", "partition", "offset"]
    numbered = dense_offsets(placed, "new_partition", order, even_ranges(
        read_table(spark, tables_dir, "text_lines"), order, range_rows))
    rows = numbered.select(*envelope(F.lit(None).cast("binary"), F.col("value"), topic,
                                     F.col("new_partition"), F.col("new_offset"), F.col("timestamp")))
    write_topic(rows, f"{out}/{topic}")
    return spark.read.parquet(f"{out}/{topic}").select("key", "value", "topic", "partition",
                                                       "offset", "timestamp")


# SQL stating the expected result (DuckDB) for the record dump: plain concatenation, nulls printed as null.
RECORD_DUMP_SQL = """
WITH recs AS (SELECT DISTINCT partition, "offset", key, value FROM text_lines)
SELECT partition, "offset",
       'Key: ' || coalesce(decode(key), 'null') || ', Value: ' || coalesce(decode(value), 'null')
       || ', Partition: ' || partition || ', Offset: ' || "offset" AS line
FROM recs
"""
