"""URL filters: rules by host and path, and a logistic regression for all other URLs.

Features are hashed character n-grams of the host and of the path. Training takes a
small labelled table as one row of arrays and runs gradient descent in built-in
functions; scoring adds up weights per URL. No step needs Python on executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.columns import evaluate_once

BUCKETS = 4096
NGRAMS = (3, 4, 5)
STEPS, RATE, DECAY = 400, 0.4, 0.001
#: Labelled URLs to train on, at most; the table is held as one row.
MOST_LABELLED = 10_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies between ``://`` and the next ``/``, ``?`` or ``#``, and from there to ``?`` or ``#``.

    A-Z in the host become lower case. Both are empty for a null or without ``://``.
    """
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def features(host: Column, path: Column) -> Column:
    """Buckets from 1 of the distinct n-grams of host and path; bucket 0 is always on."""

    def grams(part: Column, kind: str, n: int) -> Column:
        marked = F.concat(F.lit("^"), part, F.lit("$"))
        last = F.greatest(F.length(marked) - n + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: (
            F.pmod(F.xxhash64(F.lit(kind), F.substring(marked, i, F.lit(n))), F.lit(BUCKETS - 1)) + 1).cast("int"))

    return F.array_distinct(F.concat(
        F.array(F.lit(0)), *(grams(part, kind, n) for part, kind in ((host, "host"), (path, "path")) for n in NGRAMS)))


def log_odds(weights: Column, buckets: Column) -> Column:
    return F.aggregate(buckets, F.lit(0.0), lambda total, i: total + F.get(weights, i))


def train(labelled: DataFrame) -> list[float]:
    """One weight per bucket from (url, blocked), where blocked is true or false.

    Full-batch gradient descent on the mean logistic loss with weight decay, both
    classes weighing the same. Rows without a label are left out; without any row all
    weights are 0. A table of more than MOST_LABELLED rows is refused.
    """
    examples = (labelled.filter("blocked is not null").limit(MOST_LABELLED + 1)
                .select(features(*host_and_path(F.col("url"))).alias("x"), F.col("blocked").cast("double").alias("y")))
    held = examples.groupBy().agg(F.sort_array(F.collect_list(F.struct("y", "x"))).alias("rows"),
                                  F.count("*").alias("n"), F.sum("y").alias("n_blocked"))
    lone = F.when(F.col("n") > MOST_LABELLED, F.raise_error("too many labelled URLs")).otherwise(F.col("rows"))
    size = held.select(lone.alias("rows"), "n", "n_blocked")
    holders = (size.select(F.posexplode("rows").alias("k", "row")).select("k", F.explode("row.x").alias("bucket"))
               .groupBy("bucket").agg(F.collect_list("k").alias("rows"))
               .agg(F.map_from_entries(F.collect_list(F.struct("bucket", "rows"))).alias("by_bucket")))
    none = F.array().cast("array<int>")
    table = evaluate_once(size.join(F.broadcast(holders)).select(
        "rows", F.transform("rows", lambda r: F.when(r["y"] == 1, 0.5 / F.col("n_blocked"))
                            .otherwise(0.5 / (F.col("n") - F.col("n_blocked")))).alias("share"),
        F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)),
                    lambda b: F.coalesce(F.get(F.map_values("by_bucket"), F.array_position(
                        F.map_keys("by_bucket"), b).cast("int") - 1), none)).alias("holders")))

    def step(weights: Column, _: Column) -> Column:
        errors = F.transform("rows", lambda row, k: F.get("share", k) * (
            row["y"] - 1 / (1 + F.exp(-log_odds(weights, row["x"])))))
        return F.get(F.transform(F.array(errors), lambda error: F.transform("holders", lambda rows, b: (
            F.get(weights, b) * (1 - RATE * DECAY)
            + RATE * F.aggregate(rows, F.lit(0.0), lambda total, k: total + F.get(error, k))))), F.lit(0))

    start = F.array_repeat(F.lit(0.0), BUCKETS)
    row = table.select(F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step).alias("weights")).first()
    return row["weights"] if row and row["weights"] else [0.0] * BUCKETS


def judge(pages: DataFrame, rules: Sequence[Rule], weights: list[float], id_column: str = "page_id",
          url_column: str = "url") -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict, blocked_probability.

    The longest rule that fits decides; ``rule`` is its host and path. Where none fits,
    ``rule`` is null and a probability over one half blocks. Without an address both
    parts are empty and are judged as such. Other columns are ignored.
    """
    host, path = host_and_path(F.col(url_column))
    parts = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    fitting = [F.when(rule.fits(F.col("host"), F.col("path")), F.struct(
        F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))]
    odds = log_odds(F.lit(weights), features(F.col("host"), F.col("path")))
    found = F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))
    return (parts.withColumn("found", found).withColumn("blocked_probability", 1 / (1 + F.exp(-odds)))
            .select("page_id", "host", "path", "found.rule", F.coalesce(
                "found.verdict", F.when(F.col("blocked_probability") > 0.5, "block").otherwise("allow")).alias("verdict"),
                "blocked_probability"))
