"""Avro binary bodies of flat records, decoded and encoded in Arrow batches.

Schema-tagged messages carry a bare Avro body (no file header). Spark decodes
those with ``from_avro`` when the spark-avro package is loaded; without it, this
module does the same for the flat records the message topics use (fields of
null, boolean, int, long, float, double, bytes, string, and unions of those).
It runs inside ``arrow_udf`` batches, so Spark still partitions the work.

A body is valid only if it decodes completely as one record of the writer
schema with no bytes left over.
"""

from __future__ import annotations

import json
import struct
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F, types as T

# The codec runs in Python workers; shipping this module's code with the UDF
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRIMITIVE_SPARK = {
    "boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType(),
    "float": T.FloatType(), "double": T.DoubleType(), "bytes": T.BinaryType(),
    "string": T.StringType(),
}


@dataclass(frozen=True)
class Field:
    name: str
    type: object          # a primitive name or a list of them (a union)
    has_default: bool
    default: object


def parse_record_schema(text: str) -> tuple[str, list[Field]]:
    """(record name, fields) of a flat Avro record schema given as JSON text."""
    doc = json.loads(text)
    if not isinstance(doc, dict) or doc.get("type") != "record":
        raise ValueError("expected an Avro record schema")
    fields = []
    for f in doc["fields"]:
        t = f["type"]
        branches = t if isinstance(t, list) else [t]
        for b in branches:
            if not isinstance(b, str) or (b != "null" and b not in _PRIMITIVE_SPARK):
                raise ValueError(f"unsupported Avro type {b!r} in field {f['name']}")
        fields.append(Field(f["name"], t, "default" in f, f.get("default")))
    return doc.get("name", ""), fields


def spark_type(avro_type) -> T.DataType:
    """Spark type of a field type; a union with null maps to its other branch."""
    if isinstance(avro_type, list):
        other = [b for b in avro_type if b != "null"]
        if len(other) != 1:
            raise ValueError(f"unsupported union {avro_type!r}")
        return _PRIMITIVE_SPARK[other[0]]
    return _PRIMITIVE_SPARK[avro_type]


class _Short(Exception):
    pass


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift, acc = 0, 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise _Short()
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
    return (acc >> 1) ^ -(acc & 1), pos


def _read(buf: bytes, pos: int, t: str):
    if t == "null":
        return None, pos
    if t == "boolean":
        if pos >= len(buf) or buf[pos] > 1:
            raise _Short()
        return buf[pos] == 1, pos + 1
    if t in ("int", "long"):
        v, pos = _read_long(buf, pos)
        if t == "int" and not -(2 ** 31) <= v < 2 ** 31:
            raise _Short()
        return v, pos
    if t == "float":
        if pos + 4 > len(buf):
            raise _Short()
        return struct.unpack_from("<f", buf, pos)[0], pos + 4
    if t == "double":
        if pos + 8 > len(buf):
            raise _Short()
        return struct.unpack_from("<d", buf, pos)[0], pos + 8
    n, pos = _read_long(buf, pos)
    if n < 0 or pos + n > len(buf):
        raise _Short()
    raw = bytes(buf[pos:pos + n])
    return (raw if t == "bytes" else raw.decode("utf-8", "replace")), pos + n


def decode_body(buf: bytes, fields: list[Field]) -> dict | None:
    """Field values of one body, or None when it is short, malformed or too long."""
    pos, out = 0, {}
    try:
        for f in fields:
            t = f.type
            if isinstance(t, list):
                idx, pos = _read_long(buf, pos)
                if not 0 <= idx < len(t):
                    return None
                t = t[idx]
            out[f.name], pos = _read(buf, pos, t)
    except _Short:
        return None
    return out if pos == len(buf) else None


def _write_long(v: int) -> bytes:
    n = (v << 1) ^ (v >> 63)
    n &= (1 << 64) - 1
    out = bytearray()
    while n & ~0x7F:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _write(v, t: str) -> bytes:
    if t == "null":
        return b""
    if t == "boolean":
        return b"\x01" if v else b"\x00"
    if t in ("int", "long"):
        return _write_long(int(v))
    if t == "float":
        return struct.pack("<f", v)
    if t == "double":
        return struct.pack("<d", v)
    raw = v if t == "bytes" else str(v).encode("utf-8")
    return _write_long(len(raw)) + raw


def encode_body(row: dict, fields: list[Field]) -> bytes:
    """Avro binary encoding of one record (fields in schema order)."""
    out = bytearray()
    for f in fields:
        v = row.get(f.name)
        t = f.type
        if isinstance(t, list):
            if v is None:
                idx = t.index("null")
            else:
                idx = next(i for i, b in enumerate(t) if b != "null")
            out += _write_long(idx)
            t = t[idx]
        elif v is None:
            raise ValueError(f"null in required field {f.name}")
        out += _write(v, t)
    return bytes(out)


def decoded_struct_type(writers: dict[int, list[Field]]) -> T.StructType:
    """Struct of every field any writer schema has (by name), plus ``_ok``."""
    seen: dict[str, T.DataType] = {}
    for fields in writers.values():
        for f in fields:
            seen.setdefault(f.name, spark_type(f.type))
    return T.StructType([T.StructField("_ok", T.BooleanType())]
                        + [T.StructField(n, t) for n, t in seen.items()])


class _Columns:
    """The bodies of a batch, read field by field: where each body's next byte is, and whether it is valid so far."""

    def __init__(self, bodies: pa.Array):
        offsets = np.frombuffer(bodies.buffers()[1], np.int32)[bodies.offset:bodies.offset + len(bodies) + 1].astype(np.int64)
        held = bodies.buffers()[2]
        # Eight more bytes let a number be looked up at the very end; whether it fits is checked apart.
        self.data = np.append(np.frombuffer(held or b"", np.uint8)[:offsets[-1]], np.zeros(8, np.uint8))
        self.at, self.end = offsets[:-1].copy(), offsets[1:]
        self.valid = np.ones(len(bodies), bool) if not bodies.null_count else bodies.is_valid().to_numpy(zero_copy_only=False)

    def long(self, rows: np.ndarray) -> np.ndarray:
        """A zigzag number of up to ten bytes for each of the rows."""
        found, more = np.zeros(len(rows), np.uint64), np.flatnonzero(self.valid[rows])
        for shift in range(0, 70, 7):
            here = rows[more]
            short = self.at[here] >= self.end[here]
            self.valid[here[short]] = False
            more, here = more[~short], here[~short]
            byte = self.data[self.at[here]]
            self.at[here] += 1
            if shift == 63:
                self.valid[here[byte > 1]] = False
            found[more] |= (byte & np.uint8(0x7F)).astype(np.uint64) << np.uint64(shift)
            more = more[byte > 0x7F]
            if not len(more):
                break
        return (found >> np.uint64(1)).astype(np.int64) ^ -(found & np.uint64(1)).astype(np.int64)

    def fixed(self, rows: np.ndarray, kind: str) -> np.ndarray:
        size = np.dtype(kind).itemsize
        self.valid[rows] &= self.at[rows] + size <= self.end[rows]
        start = np.where(self.valid[rows], self.at[rows], 0)
        self.at[rows] += size
        return self.data[start[:, None] + np.arange(size)].view(kind)[:, 0]

    def text(self, rows: np.ndarray, string: bool) -> pa.Array:
        size = self.long(rows)
        self.valid[rows] &= (size >= 0) & (size <= self.end[rows] - self.at[rows])
        size = np.where(self.valid[rows], size, 0)
        ends = np.cumsum(size)
        held = self.data[np.arange(size.sum()) + np.repeat(self.at[rows] - ends + size, size)]
        self.at[rows] += size
        found = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(held)])
        if not string:
            return found
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:  # some bytes aren't UTF-8
            return pa.array([raw.decode("utf-8", "replace") for raw in found.to_pylist()], pa.string())

    def value(self, rows: np.ndarray, kind: str) -> pa.Array:
        if kind == "null":
            return pa.nulls(len(rows))
        if kind in ("string", "bytes"):
            return self.text(rows, kind == "string")
        if kind in ("float", "double"):
            return pa.array(self.fixed(rows, "<f4" if kind == "float" else "<f8"))
        if kind == "boolean":
            found = self.fixed(rows, "u1")
            self.valid[rows] &= found <= 1
            return pa.array(found == 1)
        found = self.long(rows)
        if kind == "int":
            self.valid[rows] &= found == found.astype(np.int32)
            found = found.astype(np.int32)
        return pa.array(found)


def decode_columns(bodies: pa.Array, fields: list[Field]) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Which bodies are valid, and the values of every field; those of invalid bodies mean nothing."""
    read, found = _Columns(bodies), {}
    every = np.arange(len(bodies))
    for field in fields:
        if not isinstance(field.type, list):
            found[field.name] = read.value(every, field.type)
            continue
        branch, parts, places = read.long(every), [], []
        read.valid &= (branch >= 0) & (branch < len(field.type))
        for i, kind in enumerate(field.type):
            rows = np.flatnonzero((branch == i) & read.valid)
            parts.append(read.value(rows, kind).cast(_ARROW_OF[spark_type(field.type).typeName()]))
            places.append(rows)
        at = np.full(len(bodies), -1)
        at[np.concatenate(places)] = np.arange(sum(map(len, places)))
        found[field.name] = pa.concat_arrays(parts).take(pa.array(at, mask=at < 0))
    return read.valid & (read.at == read.end), found


_ARROW_OF = {"boolean": pa.bool_(), "integer": pa.int32(), "long": pa.int64(), "bigint": pa.int64(), "float": pa.float32(),
             "double": pa.float64(), "binary": pa.binary(), "string": pa.string()}


def decoder(writers: dict[int, list[Field]]):
    """An Arrow UDF (schema_id, body) -> struct of decoded fields and ``_ok``.

    The bodies of one schema are read field by field, for all rows of a batch at a time.
    Arrow arrays keep a NaN apart from a missing value.
    """
    out_type = decoded_struct_type(writers)
    kinds = {f.name: _ARROW_OF[f.dataType.typeName()] for f in out_type.fields if f.name != "_ok"}

    @F.arrow_udf(out_type)
    def decode(schema_id: pa.Array, body: pa.Array) -> pa.Array:
        ids = schema_id.fill_null(-1).to_numpy(zero_copy_only=False)
        valid, places = np.zeros(len(ids), bool), []
        columns: dict[str, list[pa.Array]] = {name: [] for name in kinds}
        for sid, fields in writers.items():
            rows = np.flatnonzero(ids == sid)
            valid[rows], found = decode_columns(body.take(pa.array(rows)), fields)
            places.append(rows)
            for name, kind in kinds.items():
                columns[name].append(found[name].cast(kind) if name in found else pa.nulls(len(rows), kind))
        at = np.full(len(ids), -1)
        if places:
            at[np.concatenate(places)] = np.arange(sum(map(len, places)))
        order = pa.array(at, mask=~valid)
        return pa.StructArray.from_arrays([pa.array(valid), *(pa.concat_arrays(parts).take(order) for parts in columns.values())],
                                          names=["_ok", *columns])

    return decode


def encoder(fields: list[Field]):
    """An Arrow UDF struct-of-fields -> Avro body (binary)."""

    @F.arrow_udf(T.BinaryType())
    def encode(rows: pa.Array) -> pa.Array:
        return pa.array([encode_body(row, fields) for row in rows.to_pylist()], pa.binary())

    return encode
