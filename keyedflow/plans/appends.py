"""Appends of JSON payloads to one store while their schema changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keyedflow.functions.avro_binary import Field, parse_record_schema, spark_type
from keyedflow.functions.json import json_object
from keyedflow.operators.schemas import default_column, validation_reason
from keyedflow.session import job, run_dir
from keyedflow.sources import gated_store
from keyedflow.sources.logs import read_table


def _value(field: Field) -> Column:
    """A payload's value for the field; an absent one takes the default."""
    value = F.try_variant_get("payload", f"$.{field.name}", spark_type(field.type).simpleString())
    absent = F.try_variant_get("payload", f"$.{field.name}", "variant").isNull()
    return (F.when(absent, default_column(field)).otherwise(value) if field.has_default else value).alias(field.name)


def _fault(fields: list[Field]) -> Column:
    """Why a payload does not fit the fields, or null."""
    faults = [F.when(F.col("payload").isNull(), F.lit("not_json"))]
    for field in fields:
        branches = field.type if isinstance(field.type, list) else [field.type]
        kind = next(branch for branch in branches if branch != "null")
        given = F.try_variant_get("payload", f"$.{field.name}", "variant")
        fits = (given.isNull() & F.lit(field.has_default)) | (
            F.coalesce(F.schema_of_variant(given) == "VOID", F.lit(False)) & F.lit("null" in branches))
        faults.append(F.when(~fits, validation_reason(F.col("payload"), [(field.name, kind)])))
    return F.coalesce(*faults)


@job
def schema_gated_append(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """All stored rows under the last accepted schema, then what was not stored.

    The batches are appended in the order of their ids, each if its schema can read the
    rows stored before. Stored rows have no ``refused``. A refused batch gives one row with
    its batch_id and ``schema``; a row that does not fit its batch's schema, or has no
    batch, gives its row_id and the reason. Rows that appear twice count once. Run again
    on the same store, the job goes on after the last batch that it stored.
    """
    store = store_dir or f"{run_dir(spark, 'schema_gated_append')}/store"
    rows = read_table(spark, tables_dir, "probe_rows").select("row_id", "batch_id", "payload").distinct()
    batches = read_table(spark, tables_dir, "probe_batches").orderBy("batch_id").collect()
    known = F.coalesce(F.col("batch_id").isin([b["batch_id"] for b in batches]), F.lit(False))
    reports = [rows.filter(~known).select("batch_id", "row_id", F.lit("no_batch").alias("refused"))]
    for batch_id, schema in ((b["batch_id"], b["schema"]) for b in batches):
        try:
            fields = parse_record_schema(schema)[1]
        except ValueError:
            fields = []
        parsed = rows.filter(F.col("batch_id") == batch_id).withColumn("payload", json_object(F.col("payload")))
        checked = parsed.withColumn("refused", _fault(fields))
        try:
            gated_store.append(spark, store, checked.filter("refused is null").select(*map(_value, fields)), schema, str(batch_id))
            reports.append(checked.filter("refused is not null").select("batch_id", "row_id", "refused"))
        except gated_store.SchemaRefused:
            reports.append(spark.createDataFrame([(batch_id, None, "schema")], "batch_id long, row_id long, refused string"))
    stored = [gated_store.read(spark, store)] if gated_store.commits(spark, store) else []
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), stored + reports)
