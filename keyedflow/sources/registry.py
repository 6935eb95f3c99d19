"""Schema registry table: registered Avro schemas by id, subject and version.

Schemas are metadata that the plan needs before any row is read (to decide how
each writer version resolves to the reader version), so they are read to the
driver, those of one subject at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession, functions as F

from keyedflow.functions.avro_binary import Field, parse_record_schema
from keyedflow.sources.logs import read_table


@dataclass(frozen=True)
class Registered:
    schema_id: int
    subject: str
    version: int
    text: str
    name: str
    fields: tuple[Field, ...]


def load_subject(spark: SparkSession, tables_dir: str, subject: str) -> dict[int, Registered]:
    """Schemas of one subject, keyed by schema id."""
    rows = (read_table(spark, tables_dir, "schema_registry")
            .filter(F.col("subject") == subject)
            .select("schema_id", "subject", "version", "schema").collect())
    out = {}
    for r in rows:
        name, fields = parse_record_schema(r["schema"])
        out[int(r["schema_id"])] = Registered(int(r["schema_id"]), r["subject"], int(r["version"]),
                                              r["schema"], name, tuple(fields))
    return out


def by_id(schemas: dict[int, Registered], schema_id: int) -> Registered:
    if schema_id not in schemas:
        raise KeyError(f"schema id {schema_id} is not registered for this subject")
    return schemas[schema_id]
