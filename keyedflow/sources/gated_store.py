"""A store of Avro rows that admits a batch only if its schema can read all rows stored before.

Every append writes its files to a folder of its own, then one commit record that
names this folder together with the schema. Readers follow the commit records, so a
batch whose writer stopped before the commit is not there at all, neither its rows nor
its schema. Commits are numbered, and a number can be taken once: of two writers at a
time, one finds its number taken and checks its schema again.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from keyedflow.functions.avro_binary import parse_record_schema
from keyedflow.operators.schemas import readable
from keyedflow.sources.avro_files import read_avro, write_avro
from keyedflow.sources.tables import exists, list_names


class SchemaRefused(ValueError):
    """A batch's schema cannot read the rows already stored."""


@dataclass(frozen=True)
class Commit:
    """One append: its files' folder, their schema and the name that the caller gave the batch."""

    folder: str
    schema: str
    batch: str | None


def can_read(reader_text: str, writer_text: str) -> bool:
    """Whether records written with ``writer_text`` can be read with ``reader_text``."""
    try:
        _, reader = parse_record_schema(reader_text)
        _, writer = parse_record_schema(writer_text)
    except (ValueError, KeyError, TypeError):
        return False
    written = {field.name: field for field in writer}
    return all(readable(written[f.name].type, f.type) if f.name in written else f.has_default for f in reader)


def commits(spark: SparkSession, store_dir: str) -> list[Commit]:
    """What was appended, in order."""
    names = [name for name in list_names(spark, f"{store_dir}/commits") if name.endswith(".json")]
    if not names:
        return []
    files = spark.read.text([f"{store_dir}/commits/{name}" for name in names], wholetext=True)
    found = {record.pop("number"): Commit(**record) for record in (json.loads(row["value"]) for row in files.collect())}
    return [found[number] for number in sorted(found)]


def _commit(spark: SparkSession, store_dir: str, number: int, commit: Commit) -> bool:
    """Write the record under its number; False if the number is taken. It appears whole or not at all."""
    jvm = spark.sparkContext._jvm
    conf, path = spark.sparkContext._jsc.hadoopConfiguration(), jvm.org.apache.hadoop.fs.Path
    target = path(f"{store_dir}/commits/{number:09d}.json")
    draft = path(f"{store_dir}/drafts/{uuid.uuid4().hex}")
    with_scheme = target.getFileSystem(conf).makeQualified
    out = target.getFileSystem(conf).create(draft, False)
    try:
        out.write(bytearray(json.dumps({"number": number, **asdict(commit)}).encode()))
    finally:
        out.close()
    target.getFileSystem(conf).mkdirs(target.getParent())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(with_scheme(target).toUri(), conf)
    try:
        files.rename(with_scheme(draft), with_scheme(target), options)
    except Py4JJavaError:
        if exists(spark, str(target)):
            return False
        raise
    return True


def append(spark: SparkSession, store_dir: str, rows: DataFrame, schema_text: str, batch: str | None = None) -> bool:
    """Append ``rows`` under ``schema_text`` if that schema reads all schemas used so far, else raise SchemaRefused.

    A named ``batch`` that is already stored is left as it is, so a job can be run again
    from its start. Returns whether rows were added.
    """
    folder = None
    while True:
        stored = commits(spark, store_dir)
        if batch is not None and any(commit.batch == batch for commit in stored):
            return False
        if not all(can_read(schema_text, text) for text in {schema_text, *(commit.schema for commit in stored)}):
            raise SchemaRefused("the new schema cannot read rows already stored")
        if folder is None:
            folder = uuid.uuid4().hex
            write_avro(rows, f"{store_dir}/data/{folder}", schema_text, mode="error")
        if _commit(spark, store_dir, len(stored), Commit(folder, schema_text, batch)):
            return True


def read(spark: SparkSession, store_dir: str) -> DataFrame:
    """All committed rows under the schema of the last commit."""
    stored = commits(spark, store_dir)
    if not stored:
        raise FileNotFoundError(f"nothing is committed under {store_dir}")
    return read_avro(spark, [f"{store_dir}/data/{commit.folder}" for commit in stored], stored[-1].schema)
