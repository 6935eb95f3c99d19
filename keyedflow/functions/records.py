"""Expressions over the record envelope: headers, ids and schema-tagged values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def header_text(headers: Column, name: str) -> Column:
    """Value of the first header called ``name`` as UTF-8 text; null when there is none."""
    first = F.get(F.filter(headers, lambda h: h["key"] == F.lit(name)), 0)
    return first["value"].cast("string")


def record_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Fallback document id ``topic_partition_offset`` in plain decimal."""
    return F.concat_ws("_", topic, partition.cast("string"), offset.cast("string"))


def magic_ok(value: Column) -> Column:
    """True when a schema-tagged value has a full 5-byte header starting with 0x00."""
    return (F.length(value) >= 5) & (F.substring(value, 1, 1) == F.unhex(F.lit("00")))


def schema_id_of(value: Column) -> Column:
    """Bytes 1-4 of a value as a big-endian signed int; null for values under 5 bytes."""
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return F.when(F.length(value) >= 5, signed.cast("int"))


def schema_tag(schema_id: int) -> Column:
    """The 5-byte header of a schema-tagged message: 0x00 then the id, big-endian."""
    return F.unhex(F.lit("00" + format(schema_id & 0xFFFFFFFF, "08x")))
