"""Avro file datasets through Spark's built-in Avro file format.

The short name ``avro`` is registered only when the spark-avro package is on
the classpath; the format class itself ships with Spark, so it is addressed by
its full name, which works in both cases.
"""

from __future__ import annotations

import json
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

_AVRO_TYPE = {
    T.StringType: "string", T.IntegerType: "int", T.LongType: "long", T.FloatType: "float",
    T.DoubleType: "double", T.BooleanType: "boolean", T.BinaryType: "bytes",
}


def write_avro(df: DataFrame, path: str, schema_text: str | None = None, mode: str = "append",
               compression: str | None = None) -> None:
    """Write ``df`` as Avro files, under ``schema_text`` when given."""
    w = df.write.format(AVRO).mode(mode)
    if schema_text:
        w = w.option("avroSchema", schema_text)
    if compression:
        w = w.option("compression", compression)
    w.save(path)


def read_avro(spark: SparkSession, paths: str | list[str], reader_schema: str | None = None) -> DataFrame:
    """Read Avro files by their embedded schema, or resolved to ``reader_schema``."""
    r = spark.read.format(AVRO)
    if reader_schema:
        r = r.option("avroSchema", reader_schema)
    return r.load(paths if isinstance(paths, list) else [paths])


def derive_schema(df: DataFrame, name: str = "Row", namespace: str | None = None) -> str:
    """Avro record schema derived from the rows of ``df``.

    Every column becomes a field of the matching type; a column is a union with
    null only if it actually holds nulls (one aggregate pass finds out).
    """
    cols = df.schema.fields
    counts = df.agg(*[F.count(F.col(f.name)).alias(f.name) for f in cols],
                    F.count(F.lit(1)).alias("_rows")).collect()[0]
    fields = []
    for f in cols:
        kind = next((v for k, v in _AVRO_TYPE.items() if isinstance(f.dataType, k)), None)
        if kind is None:
            raise ValueError(f"column {f.name} has no flat Avro type")
        has_nulls = counts[f.name] < counts["_rows"]
        fields.append({"name": f.name, "type": ["null", kind] if has_nulls else kind}
                      | ({"default": None} if has_nulls else {}))
    doc = {"type": "record", "name": name, "fields": fields}
    if namespace:
        doc["namespace"] = namespace
    return json.dumps(doc)


@contextmanager
def deflate_level(spark: SparkSession, level: int):
    """Use ``level`` for deflate-compressed Avro output within the block."""
    key = "spark.sql.avro.deflate.level"
    old = spark.conf.get(key, None)
    spark.conf.set(key, str(level))
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
