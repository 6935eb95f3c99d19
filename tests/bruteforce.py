"""Plain-Python statements of what the jobs compute, record by record.

Used only by tests: each function reads a table with pyarrow and computes the
expected result the slow, obvious way, independently of the Spark plans.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq

INT64 = (-(2 ** 63), 2 ** 63 - 1)


def records(tables_dir: str, name: str) -> list[dict]:
    """Distinct records of a landed log, as dicts."""
    rows = pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        rid = (r["topic"], r["partition"], r["offset"])
        if rid in seen:
            continue
        seen.add(rid)
        out.append(r)
    return out


def text(b) -> str | None:
    return None if b is None else bytes(b).decode("utf-8", "replace")


def java_split_space(s: str) -> list[str]:
    """``String.split(" ")``: trailing empty tokens dropped; "" gives [""]."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens(tables_dir: str) -> list[tuple]:
    out = []
    for r in records(tables_dir, "text_lines"):
        if r["value"] is None:
            continue
        for i, w in enumerate(java_split_space(text(r["value"]).lower())):
            out.append((r["timestamp"], r["partition"], r["offset"], i, w, r["key"]))
    return out


def word_count(tables_dir: str) -> dict[str, int]:
    counts: dict[str, int] = defaultdict(int)
    for t in tokens(tables_dir):
        counts[t[4]] += 1
    return dict(counts)


def word_count_changelog(tables_dir: str) -> dict[tuple, tuple]:
    seen: dict[str, int] = defaultdict(int)
    out = {}
    for ts, p, o, i, w, _ in sorted(tokens(tables_dir), key=lambda t: t[:4]):
        seen[w] += 1
        out[(p, o, i)] = (w, seen[w])
    return out


def strict_object(s: str | None):
    """The JSON object ``s`` holds, or None when it is not exactly one object."""
    if s is None:
        return None
    try:
        v = json.loads(s, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def lenient_int(x) -> int:
    if isinstance(x, bool) or x is None:
        return 0
    if isinstance(x, int):
        return x if INT64[0] <= x <= INT64[1] else 0
    if isinstance(x, float):
        if x != x or abs(x) >= 2 ** 63:
            return 0
        return int(x)
    if isinstance(x, str) and re.fullmatch(r"[+-]?[0-9]+", x):
        v = int(x)
        return v if INT64[0] <= v <= INT64[1] else 0
    return 0


_INSTANT = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?Z")


def parse_instant(s) -> dt.datetime | None:
    """Microsecond-truncated instant of an ISO-8601 UTC text with a trailing Z."""
    if not isinstance(s, str):
        return None
    m = _INSTANT.fullmatch(s)
    if not m:
        return None
    y, mo, d, h, mi, se, frac = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se))
    except ValueError:
        return None
    micros = int((frac or "")[:6].ljust(6, "0"))
    return base + dt.timedelta(microseconds=micros)


def transaction(r: dict):
    """(reason, account, amount, time) of one bank record."""
    if r["key"] is None:
        return ("null_key", None, None, None)
    if r["value"] is None:
        return ("null_value", None, None, None)
    v = strict_object(text(r["value"]))
    if v is None:
        return ("bad_json", None, None, None)
    if "amount" not in v:
        return ("no_amount", None, None, None)
    t = parse_instant(v.get("time"))
    if t is None:
        return ("bad_time", None, None, None)
    return (None, text(r["key"]), lenient_int(v["amount"]), t)


def truncate_ms(t: dt.datetime) -> dt.datetime:
    return t.replace(microsecond=t.microsecond // 1000 * 1000)


EPOCH = dt.datetime(1970, 1, 1)


def format_ms(t: dt.datetime) -> str:
    base = t.strftime("%Y-%m-%dT%H:%M:%S")
    ms = t.microsecond // 1000
    return base + (f".{ms:03d}Z" if ms else "Z")


def bank_balance(tables_dir: str) -> dict[str, tuple]:
    acc: dict[str, list] = {}
    for r in records(tables_dir, "bank_transactions"):
        reason, account, amount, t = transaction(r)
        if reason is not None:
            continue
        a = acc.setdefault(account, [0, 0, None])
        a[0] += 1
        a[1] += amount
        tm = truncate_ms(t)
        a[2] = tm if a[2] is None or tm > a[2] else a[2]
    out = {}
    for account, (n, bal, t) in acc.items():
        t = max(t, EPOCH)
        out[account] = (n, bal, t, '{"count":%d,"balance":%d,"time":"%s"}' % (n, bal, format_ms(t)))
    return out


def balance_history(tables_dir: str) -> dict[tuple, tuple]:
    valid = []
    for r in records(tables_dir, "bank_transactions"):
        reason, account, amount, t = transaction(r)
        if reason is None:
            valid.append((r["partition"], r["offset"], account, amount, truncate_ms(t)))
    state: dict[str, list] = {}
    out = {}
    for p, o, account, amount, t in sorted(valid):
        s = state.setdefault(account, [0, 0, None])
        prior = s[2]
        s[0] += 1
        s[1] += amount
        s[2] = t if prior is None or t > prior else prior
        out[(p, o)] = (account, s[0], s[1], max(s[2], EPOCH), prior)
    return out


ALLOWED = ("green", "blue", "red")


def kept_choices(tables_dir: str) -> list[tuple]:
    out = []
    for r in records(tables_dir, "colour_choices"):
        line = text(r["value"])
        if line is None or "," not in line:
            continue
        fields = line.split(",")
        colour = fields[1].lower()
        if colour not in ALLOWED:
            continue
        out.append((r["timestamp"], r["partition"], r["offset"], fields[0].lower(), colour))
    return sorted(out)


def favourite_colour(tables_dir: str) -> tuple[dict, dict]:
    """(final counts, changelog keyed by (partition, offset, step))."""
    current: dict[str, str] = {}
    counts: dict[str, int] = defaultdict(int)
    log = {}
    for ts, p, o, user, colour in kept_choices(tables_dir):
        if user in current:
            old = current[user]
            counts[old] -= 1
            log[(p, o, 0)] = (old, counts[old])
        current[user] = colour
        counts[colour] += 1
        log[(p, o, 1)] = (colour, counts[colour])
    return dict(counts), log


TERMS = ("kafka", "bitcoin", "usa", "politics", "sport", "soccer")


def words_of(s: str) -> list[str]:
    out, cur = [], []
    for ch in s:
        if ch.isalpha() or ch.isdigit() or ch.isnumeric():
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def post_facts(tables_dir: str) -> dict[tuple, dict]:
    out = {}
    for r in records(tables_dir, "posts"):
        v = strict_object(text(r["value"]))
        tracked = False
        followers = 0
        if v is not None:
            t = v.get("text")
            if isinstance(t, str):
                tracked = any(w in TERMS for w in words_of(t.lower()))
            user = v.get("user")
            if isinstance(user, dict):
                followers = lenient_int(user.get("followers_count"))
        out[(r["partition"], r["offset"])] = {"tracked": tracked, "followers": followers,
                                              "value": text(r["value"]), "obj": v, "ts": r["timestamp"]}
    return out
