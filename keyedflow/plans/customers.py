"""Typed customer records across schema versions.

The customer topic holds schema-tagged messages: byte 0x00, the writer's
schema id as a 4-byte big-endian int, then the Avro body written with that
schema. Writer schemas come from the registry. Readers pick a version and
every message is resolved to it by field name and defaults, whichever version
wrote it. Messages that cannot be decoded are quarantined with a reason.

The same records also move through Avro files (written under a declared or a
derived schema and read back under either version) and through
self-describing JSON envelopes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from keyedflow.functions.avro_binary import Field, decoder, encoder, spark_type
from keyedflow.functions.records import magic_ok, schema_id_of, schema_tag
from keyedflow.operators.columns import evaluate_once
from keyedflow.operators.schemas import conform, required_present, resolve_versions
from keyedflow.session import job, run_dir
from keyedflow.sources.avro_files import deflate_level, derive_schema, read_avro, write_avro
from keyedflow.sources.logs import read_records, read_table
from keyedflow.sources.registry import by_id, load_subject

SUBJECT = "customer-avro-value"
V1_ID = 41
V2_ID = 42


def _writers(spark: SparkSession, tables_dir: str, subject: str = SUBJECT) -> dict:
    return load_subject(spark, tables_dir, subject)


def decode_messages(records: DataFrame, writers: dict[int, list[Field]]) -> DataFrame:
    """partition, offset, schema_id, reason (null when valid) and the decoded struct ``_d``."""
    value = F.col("value")
    sid = schema_id_of(value)
    known = sid.isin(*writers.keys()) if writers else F.lit(False)
    body = F.expr("substring(value, 6)")
    staged = records.select("partition", "offset", "value", sid.alias("schema_id"),
                            magic_ok(value).alias("_magic"), known.alias("_known"), body.alias("_body"))
    decoded = staged.withColumn("_d", decoder(writers)(F.col("schema_id"), F.col("_body")))
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(~F.col("_magic"), "bad_magic")
              .when(~F.coalesce(F.col("_known"), F.lit(False)), "unknown_schema")
              .when(~F.col("_d")["_ok"], "bad_body"))
    return evaluate_once(decoded.select("partition", "offset", "schema_id", reason.alias("reason"), "_d"))


def messages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict]:
    schemas = _writers(spark, tables_dir)
    writers = {sid: list(r.fields) for sid, r in schemas.items()}
    recs = read_records(spark, tables_dir, "customer_messages", "value")
    return decode_messages(recs, writers), schemas


def versioned(spark: SparkSession, tables_dir: str, reader_id: int) -> DataFrame:
    """Valid messages resolved to the reader version: partition, offset, schema_id, fields."""
    msgs, schemas = messages(spark, tables_dir)
    writers = {sid: list(r.fields) for sid, r in schemas.items()}
    reader = list(by_id(schemas, reader_id).fields)
    valid = msgs.filter(F.col("reason").isNull())
    return valid.select("partition", "offset", "schema_id",
                        *resolve_versions(F.col("schema_id"), F.col("_d"), writers, reader))


@job
def versioned_customers_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer topic as one table in version 2."""
    return versioned(spark, tables_dir, V2_ID)


@job
def versioned_customers_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer topic as one table in version 1."""
    return versioned(spark, tables_dir, V1_ID)


@job
def customer_message_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Undecodable customer messages with the reason, written to a side table."""
    out = out_dir or run_dir(spark, "customer_message_rejects")
    msgs, _ = messages(spark, tables_dir)
    msgs.filter(F.col("reason").isNotNull()).select("partition", "offset", "schema_id", "reason") \
        .write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


@job
def publish_versioned(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      schema_id: int = V2_ID) -> DataFrame:
    """Customer rows as schema-tagged messages: 0x00, the id, the Avro body."""
    out = out_dir or run_dir(spark, "publish_versioned")
    schemas = _writers(spark, tables_dir)
    fields = list(by_id(schemas, schema_id).fields)
    rows = versioned(spark, tables_dir, schema_id)
    body = encoder(fields)(F.struct(*[F.col(f.name) for f in fields]))
    msgs = rows.select("partition", "offset", F.concat(schema_tag(schema_id), body).alias("value"))
    msgs.write.mode("overwrite").parquet(f"{out}/customer-avro")
    return spark.read.parquet(f"{out}/customer-avro")


@job
def project_fields(spark: SparkSession, tables_dir: str,
                   names: tuple[str, ...] = ("first_name", "age", "not_here"),
                   reader_id: int = V1_ID) -> DataFrame:
    """Named fields of decoded records; a name the schema lacks reads as null."""
    rows = versioned(spark, tables_dir, reader_id)
    cols = [F.col(n) if n in rows.columns and n not in ("partition", "offset", "schema_id")
            else F.lit(None).cast("string").alias(n) for n in names]
    return rows.select("partition", "offset", *cols)


@job
def conform_to_schema(spark: SparkSession, tables_dir: str, source_id: int = V1_ID,
                      target_id: int = V2_ID) -> DataFrame:
    """Version-1 rows shaped to the version-2 schema by name and defaults."""
    schemas = _writers(spark, tables_dir)
    rows = versioned(spark, tables_dir, source_id)
    return conform(rows, list(by_id(schemas, target_id).fields), keep=["partition", "offset"])


# Type names of self-describing JSON envelopes, per Avro primitive type.
ENVELOPE_TYPES = {"string": "string", "int": "int32", "long": "int64", "float": "float",
                  "double": "double", "boolean": "boolean", "bytes": "bytes"}
_ENVELOPE_SPARK = {"string": T.StringType(), "int32": T.IntegerType(), "int64": T.LongType(),
                   "float": T.FloatType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
                   "bytes": T.BinaryType(), "int8": T.ByteType(), "int16": T.ShortType()}


def envelope_json(rows: DataFrame, fields: list[Field]) -> DataFrame:
    """Each row as ``{"schema": {...}, "payload": {...}}`` JSON text."""
    schema_fields = []
    for f in fields:
        base = f.type if isinstance(f.type, str) else next(b for b in f.type if b != "null")
        optional = isinstance(f.type, list) and "null" in f.type
        schema_fields.append(F.struct(F.lit(f.name).alias("field"),
                                      F.lit(ENVELOPE_TYPES[base]).alias("type"),
                                      F.lit(optional).alias("optional")))
    schema = F.struct(F.lit("struct").alias("type"), F.lit(False).alias("optional"),
                      F.array(*schema_fields).alias("fields"))
    payload = F.struct(*[F.col(f.name) for f in fields])
    doc = F.to_json(F.struct(schema.alias("schema"), payload.alias("payload")),
                    {"ignoreNullFields": "false"})
    return rows.select("partition", "offset", doc.alias("json"))


def export_envelopes(spark: SparkSession, tables_dir: str, out: str, schema_id: int = V2_ID) -> str:
    schemas = _writers(spark, tables_dir)
    rows = versioned(spark, tables_dir, schema_id)
    env = envelope_json(rows, list(by_id(schemas, schema_id).fields))
    env.write.mode("overwrite").parquet(f"{out}/envelopes")
    env_text = spark.read.parquet(f"{out}/envelopes")
    env_text.select("json").write.mode("overwrite").text(f"{out}/envelopes_text")
    return f"{out}/envelopes"


@job
def json_envelope_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer rows exported as self-describing JSON (schema and payload)."""
    out = out_dir or run_dir(spark, "json_envelope_export")
    return spark.read.parquet(export_envelopes(spark, tables_dir, out))


def load_envelopes(envelopes: DataFrame) -> DataFrame:
    """Typed rows from envelopes, using the types their schema member declares.

    Only the distinct field names and types come to the driver; they become the
    columns. A payload is parsed once and each field is read as its own row's type.
    """
    declared = F.from_json(F.get_json_object("json", "$.schema.fields"), "array<struct<field:string,type:string>>")
    rows = evaluate_once(envelopes.select(
        "partition", "offset", F.try_parse_json("json").alias("_v"), F.map_from_entries(declared).alias("_types")))
    types: dict[str, list[str]] = {}
    for row in rows.select(F.explode("_types").alias("field", "type")).distinct().orderBy("field", "type").collect():
        types.setdefault(row["field"], []).append(row["type"])

    def value(name: str, kind: str):
        path, target = f"$.payload['{name}']", _ENVELOPE_SPARK[kind].simpleString()
        if kind == "bytes":
            return F.unbase64(F.try_variant_get("_v", path, "string"))
        return F.try_variant_get("_v", path, target)

    return rows.select("partition", "offset", *(
        F.coalesce(*(F.when(F.col("_types")[name] == kind, value(name, kind)) for kind in kinds)).alias(name)
        for name, kinds in types.items()))


@job
def json_envelope_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Envelopes exported from the topic, loaded back into typed rows."""
    out = out_dir or run_dir(spark, "json_envelope_load")
    return load_envelopes(spark.read.parquet(export_envelopes(spark, tables_dir, out)))


@job
def avro_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
               schema_id: int = V2_ID) -> DataFrame:
    """Decoded customers written as Avro under the declared schema, read back.

    Rows with a null in a required field are rejected before the write.
    """
    out = out_dir or run_dir(spark, "avro_write")
    reg = by_id(_writers(spark, tables_dir), schema_id)
    fields = list(reg.fields)
    rows = versioned(spark, tables_dir, schema_id)
    ok = required_present(fields)
    rows.filter(~ok).write.mode("overwrite").parquet(f"{out}/rejects")
    write_avro(rows.filter(ok).select(*[f.name for f in fields]), f"{out}/customers", reg.text,
               mode="overwrite")
    return read_avro(spark, f"{out}/customers")


@job
def avro_write_derived(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       level: int = 9) -> DataFrame:
    """Decoded customers as Avro with a schema derived from the table, deflate level ``level``."""
    out = out_dir or run_dir(spark, "avro_write_derived")
    rows = versioned(spark, tables_dir, V2_ID)
    rows.write.mode("overwrite").parquet(f"{out}/staged")
    staged = spark.read.parquet(f"{out}/staged")
    schema = derive_schema(staged, name="Customer")
    with deflate_level(spark, level):
        write_avro(staged, f"{out}/customers", schema, mode="overwrite", compression="deflate")
    return read_avro(spark, f"{out}/customers")


def archive_by_writer(spark: SparkSession, tables_dir: str, out: str) -> dict[int, str]:
    """Land valid messages as Avro file sets, one per writer schema, each with
    the fields as written and that writer's schema embedded."""
    msgs, schemas = messages(spark, tables_dir)
    valid = msgs.filter(F.col("reason").isNull()).persist()
    paths = {}
    try:
        for sid, reg in schemas.items():
            path = f"{out}/schema_id={sid}"
            rows = valid.filter(F.col("schema_id") == sid).select(
                *[F.col("_d")[f.name].cast(spark_type(f.type)).alias(f.name) for f in reg.fields])
            write_avro(rows, path, reg.text, mode="overwrite")
            paths[sid] = path
    finally:
        valid.unpersist()
    return paths


@job
def avro_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
              schema_id: int = V1_ID) -> DataFrame:
    """One Avro file set read by the schema embedded in its files."""
    out = out_dir or run_dir(spark, "avro_scan")
    paths = archive_by_writer(spark, tables_dir, out)
    return read_avro(spark, paths[schema_id])


def _read_sets_as(spark: SparkSession, tables_dir: str, out: str, reader_id: int) -> DataFrame:
    paths = archive_by_writer(spark, tables_dir, out)
    reader = by_id(_writers(spark, tables_dir), reader_id)
    return read_avro(spark, list(paths.values()), reader.text)


@job
def customer_files_read_as_v2(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both writer versions' Avro files read through the version-2 schema."""
    return _read_sets_as(spark, tables_dir, out_dir or run_dir(spark, "customer_files"), V2_ID)


@job
def customer_files_read_as_v1(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both writer versions' Avro files read through the version-1 schema."""
    return _read_sets_as(spark, tables_dir, out_dir or run_dir(spark, "customer_files"), V1_ID)


# Writer-to-reader type promotions, as "writer>reader".
_PROMOTION_PAIRS = ["int>long", "int>float", "int>double", "long>float", "long>double",
                    "float>double", "string>bytes", "bytes>string"]


def compatibility(registry: DataFrame) -> DataFrame:
    """For each subject and ordered pair of versions, whether reader can read writer."""
    fields = registry.select(
        "subject", "version",
        F.explode(F.from_json("schema", "struct<fields: array<string>>")["fields"]).alias("f"))
    fields = fields.select(
        "subject", "version", F.get_json_object("f", "$.name").alias("name"),
        F.regexp_replace(F.get_json_object("f", "$.type"), r"\s", "").alias("type"),
        F.array_contains(F.json_object_keys("f"), "default").alias("has_default"))
    versions = registry.select("subject", "version").distinct()
    pairs = (versions.select("subject", F.col("version").alias("reader_version"))
             .join(versions.select("subject", F.col("version").alias("writer_version")), "subject")
             .filter(F.col("reader_version") != F.col("writer_version")))
    rf = fields.select("subject", F.col("version").alias("reader_version"), "name",
                       F.col("type").alias("r_type"), "has_default")
    wf = fields.select("subject", F.col("version").alias("writer_version"), "name",
                       F.col("type").alias("w_type"))
    checks = pairs.join(rf, ["subject", "reader_version"], "left").join(
        wf, ["subject", "writer_version", "name"], "left")
    promos = F.array(*[F.lit(p) for p in _PROMOTION_PAIRS])

    def branches(name: str):
        return F.when(F.col(name).startswith("["), F.from_json(name, "array<string>")).otherwise(F.array(F.col(name)))

    # Every type the writer may have used must be one the reader takes, in any order.
    accepts = F.forall(branches("w_type"), lambda w: F.exists(branches("r_type"), lambda r: (
        (r == w) | F.array_contains(promos, F.concat(w, F.lit(">"), r)))))
    ok = F.when(F.col("w_type").isNull(), F.col("has_default")).otherwise(accepts)
    return checks.groupBy("subject", "reader_version", "writer_version").agg(
        F.coalesce(F.bool_and(ok), F.lit(True)).alias("compatible"))


@job
def schema_compatibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader/writer compatibility of every ordered pair of registered versions."""
    return compatibility(read_table(spark, tables_dir, "schema_registry"))
