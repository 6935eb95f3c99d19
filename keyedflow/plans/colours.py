"""Favourite colours: users per current colour, with retraction on change.

Input lines are ``user,colour``. A line is kept when it has a comma and its
lower-cased second field is exactly one of the allowed colours; nothing is
trimmed. A user's current colour is the colour of their last kept line in
(timestamp, partition, offset) order, so a rejected line leaves the earlier
choice standing. A colour whose users all moved away stays in the table at 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keyedflow.functions.text import delimited_field, utf8
from keyedflow.operators.keyed import regroup_count, retraction_changelog
from keyedflow.operators.running import RANGE_ROWS, Fold, even_ranges, running_fold
from keyedflow.operators.tables import latest_by_key
from keyedflow.session import job
from keyedflow.sources.logs import read_records, read_table

# The colours the application accepts, as written in its allow-list.
ALLOWED_COLOURS = ("green", "blue", "red")

ORDER = ["timestamp", "partition", "offset"]


def parse_choices(records: DataFrame, allowed=ALLOWED_COLOURS) -> DataFrame:
    """user, colour and the rejection ``reason`` (null when the line is kept)."""
    text = utf8("value")
    user = F.lower(delimited_field(text, ",", 0))
    colour = F.lower(delimited_field(text, ",", 1))
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(F.instr(text, ",") == 0, "no_comma")
              .when(~F.coalesce(colour.isin(*allowed), F.lit(False)), "colour_not_allowed"))
    return records.select("partition", "offset", "timestamp", text.alias("line"),
                          user.alias("user"), colour.alias("colour"), reason.alias("reason"))


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept choices, copies included: the latest-by-order and distinct-colour
    steps give the same answer with or without copies, so no de-duplication
    shuffle is spent on them."""
    log = read_table(spark, tables_dir, "colour_choices").select("partition", "offset", "value", "timestamp")
    return parse_choices(log).filter(F.col("reason").isNull()).drop("reason", "line")


def _ranges(spark: SparkSession, tables_dir: str, range_rows: int) -> Column | None:
    return even_ranges(read_table(spark, tables_dir, "colour_choices"), ORDER, range_rows)


def current_colours(kept: DataFrame) -> DataFrame:
    """The user-to-colour table: each user's last kept choice."""
    return latest_by_key(kept, ["user"], ORDER, ["colour", "partition", "offset", "timestamp"])


def count_current(kept: DataFrame) -> DataFrame:
    """Users per current colour; every colour ever kept appears, possibly at 0."""
    return regroup_count(current_colours(kept), "colour", seen=kept)


@job
def favourite_colour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of users per current favourite colour."""
    return count_current(_kept(spark, tables_dir))


@job
def user_colour_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current colour per user with the record that set it."""
    return current_colours(_kept(spark, tables_dir)).select(
        "user", "colour", "partition", "offset", "timestamp")


@job
def colour_choice_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line the colour count drops, with the reason."""
    choices = parse_choices(read_records(spark, tables_dir, "colour_choices", "value", "timestamp"))
    return choices.filter(F.col("reason").isNotNull()).select(
        "partition", "offset", F.col("line").alias("value"), "reason")


def colour_changelog(kept: DataFrame, ranges: Column | None = None, distinct: bool = False) -> DataFrame:
    """Every count update: the old colour's decrement (step 0), then the new
    colour's increment (step 1), for each kept line in order.

    ``ranges`` cuts the lines (see ``even_ranges``), so that neither a user nor a colour is one task."""
    log = retraction_changelog(kept, "user", "colour", ORDER, ranges, distinct=distinct)
    return log.select("partition", "offset", F.col("step").cast("int").alias("step"), "colour", "count")


@job
def favourite_colour_changelog(spark: SparkSession, tables_dir: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """The colour-count update stream with retractions, as a table."""
    return colour_changelog(_kept(spark, tables_dir), _ranges(spark, tables_dir, range_rows), distinct=True)


# SQL stating the expected result (DuckDB): lines the colour count drops. Only
# the allow-list test lower-cases, and no simple/full case-mapping difference
# can turn a colour into one of the allowed ASCII names.
COLOUR_CHOICE_REJECTS_SQL = """
WITH recs AS (SELECT DISTINCT partition, "offset", decode(value) AS line FROM colour_choices)
SELECT partition, "offset", line AS value,
       CASE WHEN line IS NULL THEN 'null_value'
            WHEN strpos(line, ',') = 0 THEN 'no_comma'
            ELSE 'colour_not_allowed' END AS reason
FROM recs
WHERE line IS NULL OR strpos(line, ',') = 0
   OR lower(split_part(line, ',', 2)) NOT IN ('green', 'blue', 'red')
"""


@job
def colour_changes_per_user(spark: SparkSession, tables_dir: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Per user: kept choices, how many of them changed the colour, and the
    current colour. A repeated choice of the same colour is not a change.

    The previous choice per user comes from the running fold over ranges, then a
    plain aggregate per user (map-side combined) counts.
    """
    kept = _kept(spark, tables_dir)
    with_prev = running_fold(kept, key=["user"], order=ORDER, bucket=_ranges(spark, tables_dir, range_rows),
                             folds={"prev": Fold("prior_last", F.col("colour"))}, distinct=True)
    changed = (F.col("prev").isNotNull() & (F.col("prev") != F.col("colour"))).cast("int")
    return with_prev.groupBy("user").agg(
        F.count(F.lit(1)).alias("choices"), F.sum(changed).cast("bigint").alias("changes"),
        F.max_by("colour", F.struct(*ORDER)).alias("colour"))
