"""Reading and writing topics on a Kafka cluster with Spark's Kafka source and sink.

The rows have the same envelope as the landed logs (key, value, topic,
partition, offset, timestamp, timestampType, headers), so every job accepts
either. The Kafka data source ships as a separate Spark package; these helpers
only set its options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def topic_stream(spark: SparkSession, servers: str, topics: str | list[str],
                 starting: str = "earliest", max_offsets_per_trigger: int | None = None,
                 include_headers: bool = False) -> DataFrame:
    """Stream of records from ``topics``, from the earliest or latest offsets.

    ``max_offsets_per_trigger`` bounds each micro-batch (a paced consumer).
    """
    names = topics if isinstance(topics, str) else ",".join(topics)
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", names).option("startingOffsets", starting)
         .option("includeHeaders", str(include_headers).lower()))
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return r.load()


def topic_batch(spark: SparkSession, servers: str, topics: str | list[str],
                starting: str = "earliest", ending: str = "latest") -> DataFrame:
    """The records of ``topics`` between two offset positions, as a batch."""
    names = topics if isinstance(topics, str) else ",".join(topics)
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", names).option("startingOffsets", starting)
            .option("endingOffsets", ending).load())


def publish(records: DataFrame, servers: str, topic: str) -> None:
    """Append key/value records to ``topic``; equal keys go to one partition."""
    cols = [c for c in ("key", "value", "headers") if c in records.columns]
    (records.selectExpr(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
