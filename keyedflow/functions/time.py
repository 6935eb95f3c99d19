"""ISO-8601 instants: strict parsing, millisecond truncation and formatting."""

from __future__ import annotations

from pyspark.sql import Column, functions as F



def epoch() -> Column:
    """1970-01-01T00:00:00Z as a timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp")

# yyyy-MM-ddTHH:mm:ss, an optional fraction of any length, and a trailing Z.
_INSTANT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?Z\z"


def parse_utc_instant(text: Column) -> Column:
    """Timestamp of an ISO-8601 UTC instant with a trailing ``Z``, else null.

    Any number of fraction digits is accepted; digits below the microsecond are
    dropped (truncation). Impossible dates such as 2026-06-31 give null.
    """
    seconds = F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast("timestamp")
    fraction = F.rtrim(F.substring(text, 21, 6), F.lit("Z"))
    micros = F.rpad(fraction, 6, "0").try_cast("bigint")
    return F.when(text.rlike(_INSTANT), F.timestamp_micros(F.unix_micros(seconds) + micros))


def truncate_ms(ts: Column) -> Column:
    """Drop digits below the millisecond."""
    return F.date_trunc("millisecond", ts)


def format_instant_ms(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` with the fraction left out when it is zero."""
    text = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return F.regexp_replace(text, r"\.000Z$", "Z")
