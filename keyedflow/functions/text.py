"""Text expressions: decoding, tokenising and delimited fields."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def utf8(col: Column | str) -> Column:
    """Binary payload decoded as UTF-8; what isn't valid becomes U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def split_words(text: Column) -> Column:
    """Split on the single space U+0020 the way ``String.split(" ")`` does.

    Inner and leading empty tokens stay, trailing ones are dropped, an empty
    line gives one empty token and an all-space line gives none. Tabs and other
    white space stay inside tokens.
    """
    return (F.when(text.rlike(r"\A +\z"), F.array().cast("array<string>"))
            .otherwise(F.split(F.rtrim(text), " ")))


def words_of(value: Column) -> Column:
    """Lower-cased tokens of a binary text payload (null for a null payload)."""
    return split_words(F.lower(utf8(value)))


def delimited_field(text: Column, sep: str, index: int) -> Column:
    """Field ``index`` of ``text`` split on the literal ``sep``; null when absent.

    No quoting and no trimming; fields beyond ``index`` are ignored.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.get(F.split(text, pattern), index)


def print_or_null(text: Column) -> Column:
    """Text as printed by string concatenation: a null prints as ``null``."""
    return F.coalesce(text, F.lit("null"))
