"""The user changelog as a table, and purchases enriched from it.

The user topic is a changelog: a record with a value sets the user's profile,
a null value (tombstone) deletes the user. Keys are exact bytes; records with
a null key are skipped. All records of one user sit in one log partition, so
the offset orders them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keyedflow.functions.text import utf8
from keyedflow.operators import keyed
from keyedflow.operators.running import RANGE_ROWS, Fold, even_ranges, running_fold
from keyedflow.operators.tables import latest_by_key
from keyedflow.session import job, run_dir
from keyedflow.sources.logs import ENVELOPE, read_records, read_table, write_topic


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_profiles").filter(F.col("key").isNotNull())


def snapshot(profiles: DataFrame) -> DataFrame:
    """Last record per key by offset, tombstoned keys removed.

    Copies of a record are identical, so they cannot change a max-by and need
    no separate de-duplication pass.
    """
    last = latest_by_key(profiles, ["key"], ["offset", "partition"],
                         ["value", "partition", "offset", "timestamp"])
    return last.filter(F.col("value").isNotNull())


@job
def user_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profile per user."""
    snap = snapshot(_profiles(spark, tables_dir))
    return snap.select(utf8("key").alias("user"), utf8("value").alias("profile"),
                       "partition", "offset", "timestamp")


@job
def compact_topic(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compacted user topic: the last record of every key, tombstones kept.

    Written to a topic folder; reading it as a table gives the user snapshot.
    """
    out = out_dir or run_dir(spark, "compact_topic")
    last = latest_by_key(_profiles(spark, tables_dir), ["key"], ["offset", "partition"],
                         ["value", "topic", "partition", "offset", "timestamp"])
    write_topic(last.select(*ENVELOPE, F.lit(0).alias("timestampType")), f"{out}/user-table")
    return spark.read.parquet(f"{out}/user-table").select(*ENVELOPE)


@job
def profile_validity_intervals(spark: SparkSession, tables_dir: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Each profile version with the span it was in force: [valid_from, valid_to)."""
    recs = read_table(spark, tables_dir, "user_profiles").select(
        "key", "value", "partition", "offset", "timestamp").filter(F.col("key").isNotNull())
    folded = running_fold(recs, key=["key"], order=["timestamp", "offset"],
                          bucket=even_ranges(recs, ["timestamp", "offset"], range_rows),
                          folds={"valid_to": Fold("next", F.col("timestamp"))}, distinct=True)
    return folded.select(utf8("key").alias("user"), "partition", "offset",
                         utf8("value").alias("profile"), F.col("timestamp").alias("valid_from"),
                         "valid_to")


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = read_records(spark, tables_dir, "user_purchases", "key", "value", "timestamp")
    return recs.filter(F.col("key").isNotNull() & F.col("value").isNotNull())


def enriched_text(purchase: Column, profile: Column, matched: Column) -> Column:
    """``Purchase=p,UserInfo=[u]`` on a match, ``Purchase=p,UserInfo=null`` otherwise."""
    return F.when(matched, F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=["), profile, F.lit("]"))) \
        .otherwise(F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=null")))


def enrich_left(facts: DataFrame, table: DataFrame) -> DataFrame:
    """Left lookup of each fact's key in the current table.

    The table grows with the number of users, so no broadcast is forced: AQE
    broadcasts it when its measured size is under the threshold and otherwise
    runs a sort-merge join whose skewed partitions (a hot user) it splits.
    """
    t = table.select(F.col("key").alias("_lookup"), F.col("value").alias("_profile"))
    joined = keyed.enrich_left(facts, t, "key", "_lookup")
    matched = F.col("matched")
    return joined.select("partition", "offset", utf8("key").alias("user"), matched,
                         enriched_text(utf8("value"), utf8("_profile"), matched).alias("enriched"))


def write_enrichment(spark: SparkSession, tables_dir: str, out: str) -> tuple[str, str]:
    """Compute the left output once and write both outputs from it."""
    left = enrich_left(purchases(spark, tables_dir), snapshot(_profiles(spark, tables_dir)))
    left.write.mode("overwrite").parquet(f"{out}/left")
    stored = spark.read.parquet(f"{out}/left")
    stored.filter("matched").drop("matched").write.mode("overwrite").parquet(f"{out}/inner")
    return f"{out}/left", f"{out}/inner"


@job
def purchase_enrichment_left(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every purchase with its user's current profile, or ``UserInfo=null``."""
    left, _ = write_enrichment(spark, tables_dir, out_dir or run_dir(spark, "purchase_enrichment"))
    return spark.read.parquet(left)


@job
def purchase_enrichment_inner(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purchases whose user is in the current table, with the profile."""
    _, inner = write_enrichment(spark, tables_dir, out_dir or run_dir(spark, "purchase_enrichment"))
    return spark.read.parquet(inner)


def enrich_as_of(facts: DataFrame, updates: DataFrame, range_rows: int = RANGE_ROWS,
                 distinct: bool = False) -> DataFrame:
    """Each fact with the table row as it stood at the fact's timestamp.

    Facts and table updates are merged into one stream per key ordered by
    (timestamp, side, offset), updates first on equal timestamps; the last
    update before each fact (a tombstone included) decides. The running "last"
    is computed in ranges of even size with a carry, so a hot key is not one task.
    """
    u = updates.select("key", "timestamp", "offset", "partition", F.lit(0).alias("_side"),
                       F.struct(F.col("value").alias("v")).alias("_update"),
                       F.lit(None).cast("binary").alias("_fact"))
    f = facts.select("key", "timestamp", "offset", "partition", F.lit(1).alias("_side"),
                     F.lit(None).cast("struct<v:binary>").alias("_update"),
                     F.col("value").alias("_fact"))
    merged = u.unionByName(f)
    folded = running_fold(merged, key=["key"], order=["timestamp", "_side", "offset"],
                          bucket=even_ranges(merged, ["timestamp", "_side", "offset"], range_rows),
                          folds={"_state": Fold("last", F.col("_update"))}, distinct=distinct)
    out = folded.filter(F.col("_side") == 1)
    profile = F.col("_state")["v"]
    matched = profile.isNotNull()
    return out.select("partition", "offset", utf8("key").alias("user"), matched.alias("matched"),
                      enriched_text(utf8("_fact"), utf8(profile), matched).alias("enriched"))


@job
def purchase_enrichment_as_of(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purchases enriched with the profile in force when they happened.

    Writes the left output and, from the same result, the inner output.
    """
    out = out_dir or run_dir(spark, "purchase_enrichment_as_of")
    cols = ["key", "value", "partition", "offset", "timestamp"]
    updates = read_table(spark, tables_dir, "user_profiles").select(*cols).filter(F.col("key").isNotNull())
    facts = read_table(spark, tables_dir, "user_purchases").select(*cols).filter(
        F.col("key").isNotNull() & F.col("value").isNotNull())
    left = enrich_as_of(facts, updates, distinct=True)
    left.write.mode("overwrite").parquet(f"{out}/left")
    stored = spark.read.parquet(f"{out}/left")
    stored.filter("matched").drop("matched").write.mode("overwrite").parquet(f"{out}/inner")
    return stored


@job
def user_erasure(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both user logs without the personal data of deleted users.

    A user's last deletion erases their earlier profile records, by offset, and the
    purchases made up to its time. The deletion itself stays, so that readers learn of
    it, as does what a user who came back did later. The logs are written anew as
    tables of the output folder, on which the job can run again. Deletions are one row
    per user; a user with very many purchases is a skewed join, which Spark splits.
    """
    out = out_dir or run_dir(spark, "user_erasure")
    profiles, purchases = (read_records(spark, tables_dir, name, "key", "value", "timestamp") for name in ("user_profiles", "user_purchases"))
    deletions = latest_by_key(_profiles(spark, tables_dir).filter("value is null"), ["key"], ["offset"], ["offset", "timestamp"]).select(
        F.col("key").alias("deleted"), F.col("offset").alias("last_offset"), F.col("timestamp").alias("last_time"))
    kept = []
    for name, log, stays in (("user_profiles", profiles, "offset >= last_offset"), ("user_purchases", purchases, "timestamp > last_time")):
        left = log.join(deletions, log["key"] == deletions["deleted"], "left").filter(f"deleted is null or {stays}")
        path = f"{out}/{name}.parquet"
        write_topic(left.select(*ENVELOPE, F.lit(0).alias("timestampType")), path, mode="overwrite")
        kept.append(spark.read.parquet(path).select("topic", "partition", "offset", "timestamp", "key", "value"))
    return kept[0].unionByName(kept[1])


# SQL stating the expected result (DuckDB) for the changelog-to-table jobs above.
_LAST_PROFILE_SQL = """
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS rn
    FROM user_profiles WHERE key IS NOT NULL) WHERE rn = 1)
"""

USER_SNAPSHOT_SQL = "WITH " + _LAST_PROFILE_SQL + """
SELECT decode(key) AS user, decode(value) AS profile, partition, "offset", timestamp
FROM last WHERE value IS NOT NULL
"""

COMPACT_TOPIC_SQL = "WITH " + _LAST_PROFILE_SQL + """
SELECT key, value, topic, partition, "offset", timestamp FROM last
"""

PROFILE_VALIDITY_INTERVALS_SQL = """
WITH recs AS (SELECT DISTINCT key, value, partition, "offset", timestamp FROM user_profiles
              WHERE key IS NOT NULL)
SELECT decode(key) AS user, partition, "offset", decode(value) AS profile, timestamp AS valid_from,
       lead(timestamp) OVER (PARTITION BY key ORDER BY timestamp, "offset") AS valid_to
FROM recs
"""

_ENRICHMENT_SQL = "WITH " + _LAST_PROFILE_SQL + """,
snap AS (SELECT key, value FROM last WHERE value IS NOT NULL),
buys AS (SELECT DISTINCT partition, "offset", key, value FROM user_purchases
         WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT b.partition, b."offset", decode(b.key) AS user, s.key IS NOT NULL AS matched,
       CASE WHEN s.key IS NOT NULL
            THEN 'Purchase=' || decode(b.value) || ',UserInfo=[' || decode(s.value) || ']'
            ELSE 'Purchase=' || decode(b.value) || ',UserInfo=null' END AS enriched
FROM buys b LEFT JOIN snap s ON b.key = s.key
"""

PURCHASE_ENRICHMENT_LEFT_SQL = _ENRICHMENT_SQL

PURCHASE_ENRICHMENT_INNER_SQL = (
    "SELECT partition, \"offset\", user, enriched FROM (" + _ENRICHMENT_SQL + ") WHERE matched")

PURCHASE_ENRICHMENT_AS_OF_SQL = """
WITH ups AS (SELECT DISTINCT key, value, "offset", timestamp FROM user_profiles WHERE key IS NOT NULL),
buys AS (SELECT DISTINCT partition, "offset", key, value, timestamp FROM user_purchases
         WHERE key IS NOT NULL AND value IS NOT NULL),
pick AS (
  SELECT b.partition, b."offset", b.key, b.value,
         (SELECT u.value FROM ups u WHERE u.key = b.key AND u.timestamp <= b.timestamp
          ORDER BY u.timestamp DESC, u."offset" DESC LIMIT 1) AS profile,
         EXISTS (SELECT 1 FROM ups u WHERE u.key = b.key AND u.timestamp <= b.timestamp) AS has_prior
  FROM buys b)
SELECT partition, "offset", decode(key) AS user, (profile IS NOT NULL) AS matched,
       CASE WHEN profile IS NOT NULL
            THEN 'Purchase=' || decode(value) || ',UserInfo=[' || decode(profile) || ']'
            ELSE 'Purchase=' || decode(value) || ',UserInfo=null' END AS enriched
FROM pick
"""

USER_ERASURE_SQL = """
WITH profiles AS (SELECT DISTINCT topic, partition, "offset", timestamp, key, value FROM user_profiles),
buys AS (SELECT DISTINCT topic, partition, "offset", timestamp, key, value FROM user_purchases),
gone AS (SELECT key AS deleted, max("offset") AS last_offset, arg_max(timestamp, "offset") AS last_time
         FROM profiles WHERE key IS NOT NULL AND value IS NULL GROUP BY key)
SELECT p.* FROM profiles p LEFT JOIN gone ON p.key = deleted WHERE deleted IS NULL OR "offset" >= last_offset
UNION ALL
SELECT b.* FROM buys b LEFT JOIN gone ON b.key = deleted WHERE deleted IS NULL OR timestamp > last_time
"""
