"""Column expressions used by the jobs. All run JVM-side inside whole-stage codegen."""

from keyedflow.functions.text import utf8, split_words, delimited_field, print_or_null, words_of
from keyedflow.functions.json import (
    json_object, json_field, json_type, lenient_long, json_text, json_string, json_has,
)
from keyedflow.functions.time import parse_utc_instant, truncate_ms, format_instant_ms, epoch
from keyedflow.functions.records import header_text, record_id, schema_id_of, magic_ok

__all__ = [
    "utf8", "split_words", "delimited_field", "print_or_null", "words_of",
    "json_object", "json_field", "json_type", "lenient_long", "json_text", "json_string",
    "json_has", "parse_utc_instant", "truncate_ms", "format_instant_ms", "epoch",
    "header_text", "record_id", "schema_id_of", "magic_ok",
]
