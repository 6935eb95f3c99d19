"""Lenient and strict JSON reading on top of Spark's variant type.

Payloads are parsed once into a variant; fields are read from it by path, so a
job that needs three fields does not parse the text three times.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
_END = "#end of text"
_NUMERIC_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def json_object(text: Column) -> Column:
    """The payload as a variant when it is one JSON object, else null.

    ``try_parse_json`` stops after the first value, so the text is parsed as the
    first element of an array that a marker ends: anything after the object breaks
    the array or comes between the two. Truncated or unparsable text and other JSON
    values give null.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    alone = (F.try_variant_get(pair, "$[1]", "string") == _END) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(text.rlike(r"\A[ \t\n\r]*\{") & alone, F.try_variant_get(pair, "$[0]", "variant"))


def json_field(v: Column, path: str) -> Column:
    """Sub-value at ``path`` as a variant; null when absent (JSON null is kept)."""
    return F.try_variant_get(v, path, "variant")


def json_has(v: Column, path: str) -> Column:
    """True when ``path`` exists, even if it holds JSON null."""
    return json_field(v, path).isNotNull()


def json_type(x: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>."""
    return F.schema_of_variant(x)


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def lenient_long(v: Column, path: str) -> Column:
    """Read an integer field the lenient way, never null.

    A JSON number truncates toward zero, a string holding an integer gives that
    integer; absent, null, out-of-range or any other value gives 0.
    """
    x = json_field(v, path)
    t = json_type(x)
    as_long = F.try_variant_get(x, "$", "bigint")
    as_text = F.try_variant_get(x, "$", "string")
    return (F.when(_is_number(t), F.coalesce(as_long, F.lit(0)))
            .when((t == "STRING") & as_text.rlike(_INTEGER_TEXT), F.coalesce(as_long, F.lit(0)))
            .otherwise(F.lit(0))).cast("bigint")


def json_string(v: Column, path: str) -> Column:
    """The field when it is a JSON string, else null."""
    x = json_field(v, path)
    return F.when(json_type(x) == "STRING", F.try_variant_get(x, "$", "string"))


def json_text(v: Column, path: str) -> Column:
    """The field as text: strings as they are, numbers in decimal; null when absent or null."""
    x = json_field(v, path)
    t = json_type(x)
    return (F.when(t == "STRING", F.try_variant_get(x, "$", "string"))
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.startswith("DECIMAL"),
                  F.try_variant_get(x, "$", "string"))
            .when(t.isin("DOUBLE", "FLOAT", "BOOLEAN"), F.try_variant_get(x, "$", "string")))


def json_integer(v: Column, path: str) -> Column:
    """The field when it is a JSON integer that fits 64 bits, else null."""
    x = json_field(v, path)
    return F.when(json_type(x).isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                  F.try_variant_get(x, "$", "bigint"))
