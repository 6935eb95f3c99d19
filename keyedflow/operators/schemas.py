"""Schema conformance and evolution for typed records.

Rows written under one version of a record schema are read under another by
name: fields the reader lacks are dropped, reader fields the writer lacks take
the reader's default, and a reader field without a default that the writer
lacks makes the pair unreadable. Defaults fill absent *columns*, never null
cells. Writer types may be promoted (int to long, float or double; long to
float or double; float to double; string and bytes either way).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from keyedflow.functions.avro_binary import Field, spark_type

# Avro type promotions a reader applies to a writer's value: (writer, reader).
PROMOTIONS = {
    ("int", "long"), ("int", "float"), ("int", "double"),
    ("long", "float"), ("long", "double"), ("float", "double"),
    ("string", "bytes"), ("bytes", "string"),
}


def _branches(t) -> list:
    return t if isinstance(t, list) else [t]


def readable(writer_type, reader_type) -> bool:
    """Whether a writer field type can be read as the reader field type."""
    if writer_type == reader_type:
        return True
    for w in _branches(writer_type):
        if not any(w == r or (w, r) in PROMOTIONS for r in _branches(reader_type)):
            return False
    return True


def default_column(f: Field) -> Column:
    return F.lit(f.default).cast(spark_type(f.type))


def resolve_versions(schema_id: Column, decoded: Column, writers: dict[int, list[Field]],
                     reader: list[Field]) -> list[Column]:
    """Reader-version columns for rows decoded under several writer versions.

    The per-version choice is made at planning time, so the plan holds one
    CASE per reader field and no per-row schema work.
    """
    out = []
    for rf in reader:
        expr = None
        for sid, wfields in writers.items():
            wf = next((w for w in wfields if w.name == rf.name), None)
            if wf is not None:
                if not readable(wf.type, rf.type):
                    raise ValueError(f"writer {sid} field {rf.name} cannot be read as {rf.type}")
                value = decoded[rf.name].cast(spark_type(rf.type))
            elif rf.has_default:
                value = default_column(rf)
            else:
                raise ValueError(f"writer {sid} lacks {rf.name}, which has no default")
            expr = F.when(schema_id == sid, value) if expr is None else expr.when(schema_id == sid, value)
        out.append(expr.alias(rf.name))
    return out


def conform(df: DataFrame, target: list[Field], keep: list[str] = ()) -> DataFrame:
    """Shape ``df`` to ``target``: keep its fields (cast), fill absent ones from
    defaults, drop the rest. ``keep`` columns are carried in front."""
    cols = [F.col(c) for c in keep]
    for f in target:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(spark_type(f.type)).alias(f.name))
        elif f.has_default:
            cols.append(default_column(f).alias(f.name))
        else:
            raise ValueError(f"field {f.name} is absent and has no default")
    return df.select(*cols)


def required_present(target: list[Field]) -> Column:
    """True for rows with a value in every field that is not a union with null."""
    cond = F.lit(True)
    for f in target:
        if not (isinstance(f.type, list) and "null" in f.type):
            cond = cond & F.col(f.name).isNotNull()
    return cond


# JSON value types that satisfy a declared field type.
_JSON_TYPES = {
    "string": lambda t, x: t == "STRING",
    "boolean": lambda t, x: t == "BOOLEAN",
    "int": lambda t, x: t.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    & F.try_variant_get(x, "$", "bigint").between(-(2 ** 31), 2 ** 31 - 1),
    "long": lambda t, x: t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
    "float": lambda t, x: t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE") | t.startswith("DECIMAL"),
    "double": lambda t, x: t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE") | t.startswith("DECIMAL"),
}


def validation_reason(v: Column, record: list[tuple[str, str]]) -> Column:
    """Why a parsed JSON payload fails a record of required fields, or null.

    ``v`` is the payload as a variant (null when it is not one JSON object);
    the first failure wins: ``not_json``, then per field in order
    ``missing:<field>`` or ``wrong_type:<field>`` (JSON null is a wrong type).
    Extra fields are allowed.
    """
    reason = F.when(v.isNull(), F.lit("not_json"))
    for name, kind in record:
        x = F.try_variant_get(v, f"$.{name}", "variant")
        good = _JSON_TYPES[kind](F.schema_of_variant(x), x)
        reason = reason.when(x.isNull(), F.lit(f"missing:{name}")).when(~good, F.lit(f"wrong_type:{name}"))
    return reason
