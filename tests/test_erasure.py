"""Erasing deleted users from the logs. Users and purchases are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from keyedflow.plans import users
from tests.test_fixtures import T0, write_log

COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def at(second):
    return T0 + dt.timedelta(seconds=second)


def test_what_a_deletion_erases(spark, scratch):
    write_log(spark, scratch, "user_profiles", "user-table", [
        {"key": "ann", "value": "A1"}, {"key": "ann", "value": None}, {"key": "ann", "value": "A2"},
        {"key": "ann", "value": None, "timestamp": at(50)}, {"key": "ann", "value": "A3", "timestamp": at(60)},
        {"key": "bob", "value": "B1"}, {"key": None, "value": None}, {"key": "Ann", "value": "other"}])
    write_log(spark, scratch, "user_purchases", "user-purchases", [
        {"key": "ann", "value": "before", "timestamp": at(3)}, {"key": "ann", "value": "same time", "timestamp": at(50)},
        {"key": "ann", "value": "after", "timestamp": at(51)}, {"key": "bob", "value": "tea"}, {"key": None, "value": "cash"}])
    got = {(r["topic"], r["offset"]) for r in users.user_erasure(spark, scratch, f"{scratch}/out").collect()}
    assert got == {("user-table", o) for o in (3, 4, 5, 6, 7)} | {("user-purchases", o) for o in (2, 3, 4)}
