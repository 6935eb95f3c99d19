"""Repeated lines, found with two Bloom filters before anything is shuffled.

Each task notes the hashes of its lines in a filter for lines seen once; a hash
that is there already goes into the filter for lines seen twice. Merging two tasks
keeps that meaning: what both have seen once, they have seen twice together. Only
lines in the second filter are shuffled, with their text, to count their documents
exactly. The filters hold 16 bits a line up to a fixed size; beyond it more lines
are suspected, which costs shuffle but never changes the result.
"""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import corpus
from keyedflow.session import job

BITS_A_LINE = 16
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 29
SEGMENT_BYTES = 1 << 16


def keys(text: bytes, least_chars: int) -> set[bytes]:
    """What a text's lines are compared by: trimmed of ASCII white space, A-Z in lower case."""
    found = {line.strip().lower() for line in text.split(b"\n")}
    return {key for key in found if _long_enough(key, least_chars)}


def _long_enough(key: bytes, least_chars: int) -> bool:
    return len(key) >= 4 * least_chars or len(key) >= least_chars <= len(key.decode("utf-8", "replace"))


def _bits(found: set[bytes], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two filter positions of each key."""
    from xxhash import xxh3_64_intdigest

    hashes = np.array([*map(xxh3_64_intdigest, found)], np.uint64)
    return hashes % np.uint64(bits), (hashes >> np.uint64(32)) * np.uint64(0x9E3779B1) % np.uint64(bits)


def _mask(positions: np.ndarray) -> np.ndarray:
    return np.uint8(1) << (positions & np.uint64(7)).astype(np.uint8)


def _holds(filter_: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return filter_[positions >> np.uint64(3)] & _mask(positions) > 0


_SEGMENT = pa.schema([("segment", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])


def _note(bits: int, least_chars: int):
    """The two filters of a task, in compressed segments."""

    def run(parts):
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for part in parts:
            for text in part["text"].to_pylist():
                first, second = _bits(keys(text, least_chars), bits)
                seen = _holds(once, first) & _holds(once, second)
                for positions in (first, second):
                    np.bitwise_or.at(twice, positions[seen] >> np.uint64(3), _mask(positions[seen]))
                    np.bitwise_or.at(once, positions >> np.uint64(3), _mask(positions))
        rows = ((at // SEGMENT_BYTES, zlib.compress(once[at:at + SEGMENT_BYTES], 1),
                 zlib.compress(twice[at:at + SEGMENT_BYTES], 1))
                for at in range(0, len(once), SEGMENT_BYTES) if once[at:at + SEGMENT_BYTES].any())
        return corpus.batches(rows, _SEGMENT, lambda row: len(row[1]) + len(row[2]))

    return run


def _merge(parts):
    """What was seen twice over all tasks, from rows sorted by segment."""

    def rows():
        current, once, twice = None, None, None
        for part in parts:
            for segment, *packed in zip(*(c.to_pylist() for c in part.columns)):
                more, again = (np.frombuffer(zlib.decompress(x), np.uint8) for x in packed)
                if segment != current:
                    if current is not None:
                        yield current, b"", zlib.compress(twice, 1)
                    current, once, twice = segment, more.copy(), again.copy()
                else:
                    twice |= again | once & more
                    once |= more
        if current is not None:
            yield current, b"", zlib.compress(twice, 1)

    return corpus.batches(rows(), _SEGMENT, lambda row: len(row[2]))


def seen_twice(texts: DataFrame, least_chars: int) -> bytes:
    """The filter of line keys that occur in at least two rows, of at most MOST_BITS bits."""
    n_lines = texts.agg(F.sum(F.octet_length("text") - F.octet_length(
        F.replace(F.col("text").cast("string"), F.lit("\n"), F.lit(""))) + 1)).first()[0] or 1
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << math.ceil(math.log2(BITS_A_LINE * n_lines))))
    schema = "segment int, once binary, twice binary"
    merged = (texts.select("text").mapInArrow(_note(bits, least_chars), schema)
              .repartition("segment").sortWithinPartitions("segment").mapInArrow(_merge, schema))
    out = np.zeros(bits // 8, np.uint8)
    for row in merged.select("segment", "twice").toLocalIterator():
        at = row["segment"] * SEGMENT_BYTES
        out[at:at + SEGMENT_BYTES] = np.frombuffer(zlib.decompress(row["twice"]), np.uint8)
    return out.tobytes()


_SUSPECT = pa.schema([("doc_id", pa.int64()), ("key", pa.binary())])
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_lines", pa.int64()), ("n_dropped", pa.int64()),
                   ("text", pa.binary())])


def _without(parts):
    """Texts without the lines whose key has one of the row's digests."""

    def row(doc_id, text, digests):
        lines = text.split(b"\n")
        kept = lines if not digests else [
            line for line in lines if hashlib.md5(line.strip().lower()).digest() not in digests]
        return doc_id, len(lines), len(lines) - len(kept), b"\n".join(kept)

    return corpus.batches((row(doc_id, text, set(digests or ())) for part in parts for doc_id, text, digests in
                           zip(*(part[c].to_pylist() for c in ("doc_id", "text", "digests")))),
                          _KEPT, lambda row: len(row[3]))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_lines, n_dropped and the text (binary) that stays.

    A line whose key has ``least_chars`` code points and occurs in ``least_docs`` rows
    (2 or more) stays only in the row with the largest id. A null or empty text is one
    empty line. Each row counts as a document; rows repeated under one id lose the
    same lines, and rows without an id lose none. Other columns are ignored.
    """
    texts = corpus.texts(docs, id_column, text_column)
    shared = texts.sparkSession.sparkContext.broadcast(seen_twice(texts, least_chars))

    def suspects(parts):
        seen = np.frombuffer(shared.value, np.uint8)

        def rows():
            for part in parts:
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    found = [*keys(text, least_chars)]
                    first, second = _bits(found, 8 * len(seen))
                    for i in np.flatnonzero(_holds(seen, first) & _holds(seen, second)):
                        yield doc_id, found[i]

        return corpus.batches(rows(), _SUSPECT, lambda row: len(row[1]))

    suspected = texts.mapInArrow(suspects, "doc_id long, key binary")
    repeated = (suspected.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_id"))
                .filter(F.col("n_docs") >= least_docs).select(F.unhex(F.md5("key")).alias("digest"), "last_id"))
    dropped = (suspected.select("doc_id", F.unhex(F.md5("key")).alias("digest")).join(repeated, "digest")
               .filter("doc_id <> last_id").groupBy("doc_id").agg(F.collect_set("digest").alias("digests")))
    return texts.join(dropped, "doc_id", "left").mapInArrow(
        _without, "doc_id long, n_lines long, n_dropped long, text binary")


@job
def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to later documents, and a hash of the text that stays."""
    kept = drop_repeated_lines(corpus.table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
