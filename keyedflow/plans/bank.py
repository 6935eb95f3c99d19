"""Bank transactions: landing, validation, balances and their changelog.

A transaction record is keyed by account name and carries
``{"name": s, "amount": int, "time": ISO-8601 instant}``. The balance of an
account is the fold of its transactions into a count, a 64-bit sum of amounts
and the latest transaction time (truncated to milliseconds, never before the
epoch), published as the JSON document ``{"count":n,"balance":b,"time":"t"}``.

Records that cannot be read are kept apart with a reason instead of failing
the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from keyedflow.functions.json import json_field, json_has, json_object, json_string, json_type, lenient_long
from keyedflow.functions.records import header_text
from keyedflow.functions.text import utf8
from keyedflow.functions.time import epoch, format_instant_ms, parse_utc_instant, truncate_ms
from keyedflow.operators.columns import evaluate_once
from keyedflow.operators.dedupe import dedupe_by_send_id
from keyedflow.operators.keyed import aggregate_by_key
from keyedflow.operators.schemas import validation_reason
from keyedflow.operators.running import Fold, offset_bucket, running_fold
from keyedflow.session import job, run_dir
from keyedflow.sources.logs import distinct_records, envelope, read_table, spread, write_topic
from keyedflow.sources.tables import committed_versions, merge_by_id

TX_COLUMNS = ["key", "value", "timestamp", "headers"]

# The declared transaction record: every field required.
TRANSACTION_RECORD = [("name", "string"), ("amount", "int"), ("time", "string")]


def transactions(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed view of transaction records, one row per input row.

    Columns: topic, partition, offset, broker_time, account, name, amount, time
    (microseconds), time_ms, tx_id, ``reason`` (null for a valid transaction,
    otherwise the first failing check: null_key, null_value, bad_json,
    no_amount, bad_time) and, for rejects only, key_text and value_text.
    With ``keep``, only those columns (besides the id and reason) are
    computed, so a job does not extract fields it never uses.

    Rows stay narrow: the payload text is kept only where a reject needs it,
    so parsing before the de-duplication shuffle also shrinks that shuffle.
    """
    text = utf8("value")
    staged = log.select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_time"),
        F.col("key").isNull().alias("_no_key"), F.col("value").isNull().alias("_no_value"),
        utf8("key").alias("key_text"), text.alias("value_text"),
        header_text(F.col("headers"), "tx-id").alias("tx_id"),
        json_object(text).alias("_v"))
    v = F.col("_v")
    time_field = json_field(v, "$.time")
    time_text = F.when(json_type(time_field) == "STRING", F.try_variant_get(time_field, "$", "string"))
    typed = staged.select(
        "*",
        json_has(v, "$.amount").alias("_has_amount"),
        lenient_long(v, "$.amount").alias("amount"),
        json_string(v, "$.name").alias("name"),
        parse_utc_instant(time_text).alias("time"))
    reason = (F.when(F.col("_no_key"), "null_key")
              .when(F.col("_no_value"), "null_value")
              .when(v.isNull(), "bad_json")
              .when(~F.col("_has_amount"), "no_amount")
              .when(F.col("time").isNull(), "bad_time"))
    rejected = reason.isNotNull()
    out = typed.select(
        "topic", "partition", "offset", "broker_time", F.col("key_text").alias("account"), "name",
        "amount", "time", truncate_ms(F.col("time")).alias("time_ms"), "tx_id", reason.alias("reason"),
        F.when(rejected, F.col("key_text")).alias("key_text"),
        F.when(rejected, F.col("value_text")).alias("value_text"))
    if keep is not None:
        out = out.select(*dict.fromkeys(["topic", "partition", "offset", *keep, "reason"]))
    return evaluate_once(out)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction log, spread so decoding is parallel even for a one-split table."""
    return spread(read_table(spark, tables_dir, "bank_transactions").select(
        "topic", "partition", "offset", *TX_COLUMNS))


def typed_records(spark: SparkSession, tables_dir: str, *columns: str, valid: bool | None = True,
                  distinct: bool = True, where: Column | None = None) -> DataFrame:
    """Typed transactions with ``columns`` (valid ones, rejects, or all).

    Records are decoded where they are read and only the typed columns cross
    the de-duplication shuffle; copies decode to identical rows. With
    ``distinct=False`` the caller drops copies itself (inside a later shuffle).
    ``where`` chooses records by log columns before any payload is parsed.
    """
    log = _log(spark, tables_dir)
    t = transactions(log if where is None else log.filter(where), keep=list(columns))
    if valid is True:
        t = t.filter(F.col("reason").isNull())
    elif valid is False:
        t = t.filter(F.col("reason").isNotNull())
    keep = list(dict.fromkeys(["topic", "partition", "offset", *columns]))
    return distinct_records(t, *columns) if distinct else t.select(*keep)


def valid_transactions(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return transactions(records, keep).filter(F.col("reason").isNull())


def balance_document(count: Column, balance: Column, time: Column) -> Column:
    """``{"count":n,"balance":b,"time":"t"}``: keys in that order, no spaces."""
    return F.to_json(F.struct(count.cast("bigint").alias("count"), balance.cast("bigint").alias("balance"),
                              format_instant_ms(time).alias("time")))


def fold_balances(valid: DataFrame) -> DataFrame:
    """Per account: count, balance and latest time. Partial aggregation runs
    map-side, so a hot account costs one row per map task in the shuffle."""
    return finish_balances(aggregate_by_key(valid, "account", "amount", "time_ms"))


def finish_balances(agg: DataFrame) -> DataFrame:
    """Clamp time at the epoch and render the balance document."""
    time = F.greatest(F.col("time"), epoch())
    return agg.select("account", "count", "balance", time.alias("time"),
                      balance_document(F.col("count"), F.col("balance"), time).alias("value"))


@job
def bank_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final balance table over every distinct transaction record."""
    return fold_balances(typed_records(spark, tables_dir, "account", "amount", "time_ms"))


@job
def transaction_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record the balance job does not count, with the reason."""
    t = typed_records(spark, tables_dir, "key_text", "value_text", "reason", valid=False)
    return t.select("partition", "offset", F.col("key_text").alias("key"),
                    F.col("value_text").alias("value"), "reason")


def landed_transactions(records: DataFrame) -> DataFrame:
    t = transactions(records).filter(F.col("reason").isNull())
    return t.select("partition", "offset", "broker_time", "account", "name", "amount",
                    "time", "tx_id")


def balance_history(valid: DataFrame, offset_span: int = 1 << 20, distinct: bool = False) -> DataFrame:
    """Count, balance and running max time after each transaction of an account.

    An account lives in one log partition, so (partition, offset) orders its
    transactions; offset ranges split a hot account across tasks.
    """
    folded = running_fold(
        valid.select("partition", "offset", "account", "amount", "time_ms", "broker_time"),
        key=["account"], order=["partition", "offset"],
        bucket=offset_bucket("partition", "offset", offset_span),
        folds={"count": Fold("count"), "balance": Fold("sum", F.col("amount")),
               "max_time": Fold("max", F.col("time_ms"))}, distinct=distinct)
    return folded.select("partition", "offset", "account", "count",
                         F.col("balance").cast("bigint").alias("balance"),
                         F.greatest(F.col("max_time"), epoch()).alias("time"), "broker_time")


@job
def bank_balance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The balance changelog: one row per valid transaction."""
    valid = typed_records(spark, tables_dir, "account", "amount", "time_ms", "broker_time", distinct=False)
    hist = balance_history(valid, distinct=True)
    return hist.select("partition", "offset", "account", "count", "balance", "time")


@job
def late_transactions(spark: SparkSession, tables_dir: str, offset_span: int = 1 << 20) -> DataFrame:
    """Transactions whose time is before one already seen for the account."""
    valid = typed_records(spark, tables_dir, "account", "time_ms", distinct=False)
    folded = running_fold(
        valid.select("partition", "offset", "account", "time_ms"),
        key=["account"], order=["partition", "offset"],
        bucket=offset_bucket("partition", "offset", offset_span),
        folds={"prior_max": Fold("prior_max", F.col("time_ms"))}, distinct=True)
    late = folded.filter(F.col("time_ms") < F.col("prior_max"))
    return late.select(
        "partition", "offset", "account", F.col("time_ms").alias("time"), "prior_max",
        (F.unix_millis(F.col("prior_max")) - F.unix_millis(F.col("time_ms"))).alias("lateness_ms"))


@job
def dedupe_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per send id (the ``tx-id`` header); records without one all stay."""
    log = read_table(spark, tables_dir, "bank_transactions")
    kept = dedupe_by_send_id(log.select("topic", "partition", "offset",
                                        header_text(F.col("headers"), "tx-id").alias("tx_id")),
                             "tx_id")
    return kept.select("partition", "offset", "tx_id")


@job
def bank_balance_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances as an idempotent producer would have stored the log."""
    t = transactions(_log(spark, tables_dir)).select(
        "topic", "partition", "offset", "tx_id", "account", "amount", "time_ms", "reason")
    kept = dedupe_by_send_id(t, "tx_id")
    return fold_balances(kept.filter(F.col("reason").isNull()))


@job
def validate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict check of each payload against {name: string, amount: int, time: string}."""
    recs = _log(spark, tables_dir)
    v = json_object(utf8("value"))
    staged = recs.select("topic", "partition", "offset", v.alias("_v"))
    reason = validation_reason(F.col("_v"), TRANSACTION_RECORD)
    checked = staged.select("topic", "partition", "offset", reason.isNull().alias("valid"), reason.alias("reason"))
    return distinct_records(checked, "valid", "reason").drop("topic")


@job
def transaction_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land valid transactions as a typed table, rejects to a side table.

    Rows are merged by record id, so re-running the landing adds nothing.
    """
    out = out_dir or run_dir(spark, "transaction_landing")
    t = transactions(_log(spark, tables_dir))
    typed = t.filter(F.col("reason").isNull()).select(
        "partition", "offset", "broker_time", "account", "name", "amount", "time", "tx_id")
    rejects = t.filter(F.col("reason").isNotNull()).select(
        "partition", "offset", F.col("key_text").alias("key"), F.col("value_text").alias("value"), "reason")
    merge_by_id(spark, typed, f"{out}/transactions", ["partition", "offset"])
    merge_by_id(spark, rejects, f"{out}/rejects", ["partition", "offset"])
    return spark.read.parquet(f"{out}/transactions")


def slice_balances(valid: DataFrame) -> DataFrame:
    return valid.groupBy("account").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").cast("bigint").alias("balance"),
        F.max("time_ms").alias("time"))


def merge_balance_slice(spark: SparkSession, store_dir: str, valid_slice: DataFrame, slice_id: str) -> bool:
    """Merge one slice of valid transactions into the stored balance table.

    The store keeps committed versions ``v=<n>-<slice>``; a slice already
    merged is skipped, so repeating a run changes nothing. Counts and balances
    add, time is the later of stored and new. Returns whether it merged.
    """
    versions = committed_versions(spark, store_dir)
    if any(name.split("-", 1)[1] == slice_id for _, name in versions):
        return False
    new = slice_balances(valid_slice).alias("n")
    if versions:
        old = spark.read.parquet(f"{store_dir}/{versions[-1][1]}").alias("o")
        merged = old.join(new, F.col("o.account") == F.col("n.account"), "full").select(
            F.coalesce(F.col("o.account"), F.col("n.account")).alias("account"),
            (F.coalesce(F.col("o.count"), F.lit(0)) + F.coalesce(F.col("n.count"), F.lit(0))).alias("count"),
            (F.coalesce(F.col("o.balance"), F.lit(0)) + F.coalesce(F.col("n.balance"), F.lit(0)))
            .cast("bigint").alias("balance"),
            F.greatest(F.col("o.time"), F.col("n.time")).alias("time"))
    else:
        merged = new
    number = versions[-1][0] + 1 if versions else 0
    finish_balances(merged).write.mode("overwrite").parquet(f"{store_dir}/v={number:06d}-{slice_id}")
    return True


def read_balances(spark: SparkSession, store_dir: str) -> DataFrame:
    versions = committed_versions(spark, store_dir)
    if not versions:
        raise FileNotFoundError(f"no committed balance version under {store_dir}")
    return spark.read.parquet(f"{store_dir}/{versions[-1][1]}")


@job
def bank_balance_incremental(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                             cutoff: str = "2026-06-16 00:00:00") -> DataFrame:
    """Balances kept up to date by merging slices: before ``cutoff``, then the rest."""
    store = store_dir or f"{run_dir(spark, 'bank_balance_incremental')}/balances"
    cut = F.lit(cutoff).cast("timestamp")
    for when, name in ((F.col("timestamp") < cut, "before"), (F.col("timestamp") >= cut, "from")):
        valid = typed_records(spark, tables_dir, "account", "amount", "time_ms", where=when)
        merge_balance_slice(spark, store, valid, f"{name}-{cutoff[:10]}")
    return read_balances(spark, store)


@job
def publish_keyed(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  partitions: int = 6, topic: str = "bank-balance-updates") -> DataFrame:
    """Each account's running balance document published as keyed records.

    An account's records all go to partition ``xxhash64(account) mod n`` and get
    dense offsets there in changelog order; numbering is a bucketed running
    count, so no task holds a whole output partition.
    """
    out = out_dir or run_dir(spark, "publish_keyed")
    valid = typed_records(spark, tables_dir, "account", "amount", "time_ms", "broker_time", distinct=False)
    hist = balance_history(valid, distinct=True)
    placed = hist.select(
        "partition", "offset", "account", "broker_time",
        balance_document(F.col("count"), F.col("balance"), F.col("time")).alias("doc"),
        F.pmod(F.xxhash64("account"), F.lit(partitions)).cast("int").alias("out_partition"))
    numbered = running_fold(placed, key=["out_partition"], order=["partition", "offset"],
                            bucket=offset_bucket("partition", "offset"), folds={"_n": Fold("count")})
    rows = numbered.select(*envelope(F.col("account"), F.col("doc"), topic, F.col("out_partition"),
                                     F.col("_n") - 1, F.col("broker_time")))
    write_topic(rows, f"{out}/{topic}")
    return spark.read.parquet(f"{out}/{topic}").select("key", "value", "topic", "partition",
                                                       "offset", "timestamp")


# SQL stating the expected result (DuckDB) for the retry de-duplication: first record per send id.
DEDUPE_RETRIES_SQL = """
WITH recs AS (
  SELECT DISTINCT partition, "offset",
         decode(list_filter(headers, lambda h: h.key = 'tx-id')[1].value) AS tx_id
  FROM bank_transactions),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY partition, "offset") AS rn FROM recs)
SELECT partition, "offset", tx_id FROM ranked WHERE tx_id IS NULL OR rn = 1
"""


@job
def account_daily_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and UTC day of the transaction time: the day's count and net
    amount, and the closing balance (all valid transactions up to that day).

    The day totals are one aggregate (map-side combined, so a hot account is
    no problem); the closing balance is a running sum over an account's days,
    a window whose partitions hold one row per active day.
    """
    valid = typed_records(spark, tables_dir, "account", "amount", "time")
    days = valid.groupBy("account", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").cast("bigint").alias("net"))
    upto = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("account", "day", "count", "net",
                       F.sum("net").over(upto).cast("bigint").alias("closing_balance"))
