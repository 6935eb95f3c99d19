"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last seven bytes ends a chunk wherever it hits a value
that occurs about once per block size. Each chunk gives one character, so an edit
changes only the characters of the chunks it touches. A fingerprint reads
``block size:signature:signature at twice the block size``; two fingerprints are
compared by edit distance where their block sizes agree.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import corpus
from keyedflow.session import job

WINDOW = 7
SIGNATURE_LENGTH = 64
LEAST_BLOCK = 3
#: Repetitive texts can have very many chunks; the last character stands for all from here on.
MOST_CHARACTERS = 2 * SIGNATURE_LENGTH
#: A likeness needs this many signature characters in a row in common.
COMMON_RUN = 5
ALPHABET = np.frombuffer((string.ascii_letters + string.digits + "+/").encode(), np.uint8)
BLOCK_BYTES = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _rolling(raw: np.ndarray) -> np.ndarray:
    """A hash of the WINDOW bytes that end at each byte; fewer at the start."""
    value = raw.astype(np.uint64) + np.uint64(1)
    out, weight = value.copy(), np.uint64(1)
    with np.errstate(over="ignore"):
        for back in range(1, min(WINDOW, len(raw))):
            weight = weight * np.uint64(0x100000001B3)
            out[back:] += value[:-back] * weight
        out *= _MIX
    return out ^ out >> np.uint64(29)


def _signature(raw: np.ndarray, block: int) -> bytes:
    """One character per chunk; work arrays cover BLOCK_BYTES of the text at a time."""
    out, carried = [], np.uint64(0)
    for at in range(0, len(raw), BLOCK_BYTES):
        first = max(0, at - WINDOW + 1)
        rolled = _rolling(raw[first:at + BLOCK_BYTES])[at - first:]
        ends = np.flatnonzero(rolled % np.uint64(block) == block - 1) + 1
        starts = np.concatenate([[0], ends])
        with np.errstate(over="ignore"):
            sums = np.add.reduceat(np.append(rolled, np.uint64(0)), starts)
            sums[0] += carried
        out.append(sums[:-1])
        carried = sums[-1]
    out.append(np.array([carried] if carried else [], np.uint64))
    with np.errstate(over="ignore"):
        chunks = np.concatenate(out)
        if len(chunks) > MOST_CHARACTERS:
            chunks = np.append(chunks[:MOST_CHARACTERS - 1], chunks[MOST_CHARACTERS - 1:].sum())
        return ALPHABET[chunks * _MIX >> np.uint64(58)].tobytes()


def fingerprint(text: bytes) -> str:
    """The fingerprint of a text in UTF-8. Equal texts have equal fingerprints."""
    raw = np.frombuffer(text, np.uint8)
    block = LEAST_BLOCK
    while block * SIGNATURE_LENGTH < len(raw):
        block *= 2
    short = _signature(raw, block)
    while block > LEAST_BLOCK and len(short) < SIGNATURE_LENGTH // 2:
        block //= 2
        short = _signature(raw, block)
    return f"{block}:{short.decode()}:{_signature(raw, 2 * block).decode()}"


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1, by built-in functions alone.

    One less the edit distance of two signatures of one block size, as a share of
    the longer one; 0 if no such pair has COMMON_RUN characters in a row in common.
    Equal fingerprints give 1, a null gives null.
    """
    a, b = ([F.split_part(x, F.lit(":"), F.lit(k)) for k in (1, 2, 3)] for x in (a, b))
    size_a, size_b = a[0].cast("long"), b[0].cast("long")

    def runs(signature: Column) -> Column:
        n = F.length(signature) - COMMON_RUN + 1
        return F.when(n > 0, F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                                         lambda i: F.substring(signature, i, F.lit(COMMON_RUN)))) \
                .otherwise(F.array().cast("array<string>"))

    def score(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(F.arrays_overlap(runs(x), runs(y)), 1 - F.levenshtein(x, y) / longest).otherwise(0.0)

    return (F.when(size_a.isNull() | size_b.isNull(), F.lit(None).cast("double"))
            .when((a[0] == b[0]) & (a[1] == b[1]) & (a[2] == b[2]), 1.0)
            .when(size_a == size_b, F.greatest(score(a[1], b[1]), score(a[2], b[2])))
            .when(size_a == 2 * size_b, score(a[1], b[2]))
            .when(size_b == 2 * size_a, score(a[2], b[1]))
            .otherwise(0.0))


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and fingerprint of every row; a null text counts as empty."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.string())])

    def run(parts):
        return corpus.batches(((doc_id, fingerprint(text)) for part in parts for doc_id, text in
                               zip(part["doc_id"].to_pylist(), part["text"].to_pylist())), schema)

    return corpus.texts(docs, id_column, text_column).mapInArrow(run, "doc_id long, fingerprint string")


def in_order_with_next(texts: DataFrame) -> DataFrame:
    """The rows of (doc_id, text) in partitions sorted by id, each run followed by the next run's first row.

    Columns ``run``, ``after`` and ``doc_id`` give the order. A row with ``after`` is
    the copy of another run's first row; the last run gets the first row of all. Ids
    cut the table into runs of about equal size, so only the few first rows travel
    twice and no task needs the whole order. Rows without an id come first.
    """
    spark = texts.sparkSession
    n_runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    ids = texts.select(order.alias("at"))
    shares = [k / n_runs for k in range(1, n_runs)] or [0.5]
    cuts = ids.agg(F.percentile_approx("at", F.lit(shares), F.lit(10 * n_runs))).first()[0] or [0]
    cut = Bucketizer(splits=[-float("inf"), *sorted({float(c) for c in cuts}), float("inf")],
                     inputCol="at", outputCol="run")
    firsts = {int(r["run"]): r["at"] for r in cut.transform(ids).groupBy("run").agg(F.min("at").alias("at")).collect()}
    runs = sorted(firsts)
    before = {k: runs[i - 1] for i, k in enumerate(runs)}
    first = F.create_map(*(F.lit(x) for k in runs for x in (k, firsts[k]))) if runs else F.lit(None)
    previous = F.create_map(*(F.lit(x) for k in runs for x in (k, before[k]))) if runs else F.lit(None)

    run = F.col("run").cast("int")
    own = F.struct(run.alias("run"), F.lit(False).alias("after"))
    if runs:
        copy = F.struct(previous[run].alias("run"), F.lit(True).alias("after"))
        places = F.when(F.col("at") == first[run], F.array(own, copy)).otherwise(F.array(own))
    else:
        places = F.array(own)
    placed = cut.transform(texts.withColumn("at", order)).select(F.inline(places), "doc_id", "text")
    return placed.repartitionById(n_runs, F.pmod("run", F.lit(n_runs)).cast("int")) \
        .sortWithinPartitions("run", "after", "doc_id", "text")


_EDITED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                     ("next_fingerprint", pa.string())])


def _edited(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        held = None
        for part in parts:
            for run, after, doc_id, raw in zip(*(c.to_pylist() for c in part.columns)):
                text, own = raw.decode("utf-8", "replace"), fingerprint(raw)
                if held and held[0] == run:
                    yield compared(*held[1:], text, own)
                held = None if after else (run, doc_id, text, own)

    def compared(doc_id, text, own, following, following_print):
        half = len(text) // 2
        edited = (text[:len(text) - half] + following[:half]).encode()
        return (doc_id, len(text), hashlib.sha256(edited).hexdigest(), own, fingerprint(edited), following_print)

    return corpus.batches(rows(), _EDITED)


@job
def edit_resistance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well fingerprints survive an edit that replaces the second half of a document.

    The second half of each text gives way to as much of the next document's start.
    Repeated rows follow one another; an empty table gives no rows, other columns are ignored.
    ``near_edited`` is the likeness to the edited text, ``near_next`` to the next one.
    """
    texts = corpus.texts(corpus.table(spark, tables_dir, "documents"))
    rows = in_order_with_next(texts).mapInArrow(
        _edited, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, next_fingerprint string")
    return rows.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
