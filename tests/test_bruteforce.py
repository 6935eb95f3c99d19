"""Jobs against plain-Python computations over the odd and sf0.01 tables."""

from __future__ import annotations

import datetime as dt

import pytest

from keyedflow.plans import bank, colours, words
from tests import bruteforce as bf
from tests.conftest import data_dir

TABLES = ["odd", "sf0.01"]


def _naive(t):
    if t is None:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


@pytest.mark.parametrize("tables", TABLES)
def test_word_count(spark, tables):
    want = bf.word_count(data_dir(tables))
    got = {r["word"]: r["count"] for r in words.word_count(spark, data_dir(tables)).collect()}
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_word_count_changelog(spark, tables):
    want = bf.word_count_changelog(data_dir(tables))
    got = {(r["partition"], r["offset"], r["position"]): (r["word"], r["count"])
           for r in words.word_count_changelog(spark, data_dir(tables)).collect()}
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_top_words(spark, tables):
    counts = bf.word_count(data_dir(tables))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], [ord(c) for c in kv[0]]))[:100]
    got = [(r["rank"], r["word"], r["count"]) for r in
           words.top_words(spark, data_dir(tables)).orderBy("rank").collect()]
    assert got == [(i + 1, w, c) for i, (w, c) in enumerate(ranked)]


@pytest.mark.parametrize("tables", TABLES)
def test_approx_distinct_words_within_two_percent(spark, tables):
    toks = bf.tokens(data_dir(tables))
    exact: dict = {}
    for t in toks:
        exact.setdefault(("key", bf.text(t[5])), set()).add(t[4])
        exact.setdefault(("all", None), set()).add(t[4])
    got = {(r["scope"], r["feed"]): r["distinct_words"]
           for r in words.approx_distinct_words(spark, data_dir(tables)).collect()}
    assert set(got) == set(exact)
    for k, s in exact.items():
        assert abs(got[k] - len(s)) <= 0.02 * len(s), (k, got[k], len(s))


@pytest.mark.parametrize("tables", TABLES)
def test_bank_balance(spark, tables):
    want = bf.bank_balance(data_dir(tables))
    got = {r["account"]: (r["count"], r["balance"], _naive(r["time"]), r["value"])
           for r in bank.bank_balance(spark, data_dir(tables)).collect()}
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_transaction_rejects_partition_the_records(spark, tables):
    recs = bf.records(data_dir(tables), "bank_transactions")
    want = {(r["partition"], r["offset"]): bf.transaction(r)[0] for r in recs}
    want = {k: v for k, v in want.items() if v is not None}
    got = {(r["partition"], r["offset"]): r["reason"]
           for r in bank.transaction_rejects(spark, data_dir(tables)).collect()}
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_bank_balance_history_and_late(spark, tables):
    want = bf.balance_history(data_dir(tables))
    got = {(r["partition"], r["offset"]): (r["account"], r["count"], r["balance"], _naive(r["time"]))
           for r in bank.bank_balance_history(spark, data_dir(tables)).collect()}
    assert got == {k: v[:4] for k, v in want.items()}
    late_want = {k: v[4] for k, v in want.items()
                 if v[4] is not None and bf.truncate_ms(_late_time(data_dir(tables), k)) < v[4]}
    late_got = {(r["partition"], r["offset"]): _naive(r["prior_max"])
                for r in bank.late_transactions(spark, data_dir(tables)).collect()}
    assert late_got == late_want


_TIMES: dict = {}


def _late_time(tables_dir: str, key: tuple):
    if tables_dir not in _TIMES:
        _TIMES[tables_dir] = {(r["partition"], r["offset"]): bf.transaction(r)[3]
                              for r in bf.records(tables_dir, "bank_transactions")}
    return _TIMES[tables_dir][key]


@pytest.mark.parametrize("tables", TABLES)
def test_bank_balance_incremental_equals_full(spark, tables, scratch):
    full = {r["account"]: tuple(r) for r in bank.bank_balance(spark, data_dir(tables)).collect()}
    store = f"{scratch}/balances"
    got = {r["account"]: tuple(r) for r in
           bank.bank_balance_incremental(spark, data_dir(tables), store_dir=store).collect()}
    assert got == full
    again = {r["account"]: tuple(r) for r in
             bank.bank_balance_incremental(spark, data_dir(tables), store_dir=store).collect()}
    assert again == full


@pytest.mark.parametrize("tables", TABLES)
def test_favourite_colour_and_changelog(spark, tables):
    counts, log = bf.favourite_colour(data_dir(tables))
    got = {r["colour"]: r["count"] for r in colours.favourite_colour(spark, data_dir(tables)).collect()}
    assert got == counts
    got_log = {(r["partition"], r["offset"], r["step"]): (r["colour"], r["count"])
               for r in colours.favourite_colour_changelog(spark, data_dir(tables)).collect()}
    assert got_log == log


def _validate(value):
    v = bf.strict_object(bf.text(value))
    if v is None:
        return "not_json"
    for name, ok in (("name", lambda x: isinstance(x, str)),
                     ("amount", lambda x: isinstance(x, int) and not isinstance(x, bool)
                      and -(2 ** 31) <= x < 2 ** 31),
                     ("time", lambda x: isinstance(x, str))):
        if name not in v:
            return f"missing:{name}"
        if not ok(v[name]):
            return f"wrong_type:{name}"
    return None


@pytest.mark.parametrize("tables", TABLES)
def test_validate_transactions(spark, tables):
    want = {(r["partition"], r["offset"]): _validate(r["value"])
            for r in bf.records(data_dir(tables), "bank_transactions")}
    got = {(r["partition"], r["offset"]): r["reason"]
           for r in bank.validate_transactions(spark, data_dir(tables)).collect()}
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_account_daily_balances(spark, tables):
    per_day: dict = {}
    for r in bf.records(data_dir(tables), "bank_transactions"):
        reason, account, amount, t = bf.transaction(r)
        if reason is None:
            c, n = per_day.get((account, t.date()), (0, 0))
            per_day[(account, t.date())] = (c + 1, n + amount)
    want, running = {}, {}
    for (account, day) in sorted(per_day):
        c, n = per_day[(account, day)]
        running[account] = running.get(account, 0) + n
        want[(account, day)] = (c, n, running[account])
    got = {(r["account"], r["day"]): (r["count"], r["net"], r["closing_balance"])
           for r in bank.account_daily_balances(spark, data_dir(tables)).collect()}
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_colour_changes_per_user(spark, tables):
    want = {}
    for ts, p, o, user, colour in bf.kept_choices(data_dir(tables)):
        n, c, prev = want.get(user, (0, 0, None))
        want[user] = (n + 1, c + (1 if prev is not None and prev != colour else 0), colour)
    got = {r["user"]: (r["choices"], r["changes"], r["colour"])
           for r in colours.colour_changes_per_user(spark, data_dir(tables)).collect()}
    assert got == want
