"""Alignment of two tokenizers: which ids of one stand for which ids of the other.

Byte offsets where tokens of both end cut a text into groups, and all tokens of a
group are linked. Most groups hold one token of each side, with the same bytes: an
array that gives each A id its B id of equal bytes recognises these, and a vector as
long as the vocabulary counts them in every task. Only the pairs of other groups are
shuffled, once per block of documents, to count the documents that hold them.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import corpus
from keyedflow.llm.byte_bpe import PRE_TOKEN
from keyedflow.session import job

#: Documents with so many A tokens share one list of pairs.
BLOCK_TOKENS = 1 << 20
#: Pairs of ids that are listed at a time, so that a long text without common offsets needs no more memory.
PAIRS_AT_ONCE = 1 << 21


class Tokenizers:
    """Byte-level BPE ranks (A) and a sentencepiece model (B), with the bytes of their ids."""

    def __init__(self, ranks_file: bytes, piece_model: bytes):
        import sentencepiece
        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines()) if a}
        self.a = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.n_b = self.b.get_piece_size()
        self.bytes_b = [self._piece_bytes(i) for i in range(self.n_b)]
        n_a = max(ranks.values()) + 1
        self.length_a, self.same = np.zeros(n_a, np.int64), np.full(n_a, -1)
        self.length_b = np.array([*map(len, self.bytes_b)])
        # Single bytes come first, so that a character's own piece replaces the one for its byte.
        of_bytes = {self.bytes_b[i]: i for i in sorted(range(self.n_b), key=lambda i: not self.b.is_byte(i))}
        for token, i in ranks.items():
            self.length_a[i], self.same[i] = len(token), of_bytes.get(token, -1)
        self.numbers = [f"{i}{mark}" for i in range(max(n_a, self.n_b)) for mark in ",|;"]

    def _piece_bytes(self, i: int) -> bytes:
        if self.b.is_byte(i):
            return bytes([int(self.b.id_to_piece(i)[3:-1], 16)])
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        return self.b.id_to_piece(i).replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both for a space and the text; none if the tokens of one do not spell it."""
        a, b = (np.array(ids, np.int64) for ids in ((self.a.encode_ordinary(f" {text}"), self.b.encode(text)) if text else ((), ())))
        spelt = f" {text}".encode()
        if not text or self.a.decode_bytes(a.tolist()) != spelt or b"".join(map(self.bytes_b.__getitem__, b.tolist())) != spelt:
            return a[:0], b[:0]
        return a, b


@functools.lru_cache(maxsize=1)
def tokenizers(ranks_file: bytes, piece_model: bytes) -> Tokenizers:
    """One for all tasks that a Python worker runs."""
    return Tokenizers(ranks_file, piece_model)


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and the sum of each one's weights."""
    if not len(keys):
        return keys, weights
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(weights[order], first)


def _group_pairs(a, group_a, b, group_b, n_b: int) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct pair of ids in a common group, as a * n_b + b, and its number of links."""
    key_a, times_a = _summed(group_a << 32 | a, np.ones(len(a), np.int64))
    key_b, times_b = _summed(group_b << 32 | b, np.ones(len(b), np.int64))
    first, last = (np.searchsorted(key_b >> 32, key_a >> 32, side) for side in ("left", "right"))
    done, found = np.cumsum(last - first), (np.empty(0, np.int64), np.empty(0, np.int64))
    at = 0
    while at < len(key_a):
        to = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        width = (last - first)[at:to]
        left = np.repeat(np.arange(at, to), width)
        right = np.arange(len(left)) - np.repeat(np.cumsum(width) - width, width) + first[left]
        pairs = (key_a[left] & 0xFFFFFFFF) * n_b + (key_b[right] & 0xFFFFFFFF)
        found = _summed(np.concatenate([found[0], pairs]), np.concatenate([found[1], times_a[left] * times_b[right]]))
        at = to
    return found


class Aligned:
    """The groups of one text, and its links by pair of ids.

    ``same`` holds the A ids linked to their B id of equal bytes, ``pairs`` all other
    pairs; both are distinct, and each has its number of links.
    """

    def __init__(self, coders: Tokenizers, text: str):
        a, b = coders.encode(text)
        self.n_a, self.n_b = len(a), len(b)
        end_a, end_b = np.cumsum(coders.length_a[a]), np.cumsum(coders.length_b[b])
        last_a, last_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        self.n_groups = int(last_a.sum())
        in_a, in_b = np.bincount(group_a, minlength=self.n_groups), np.bincount(group_b, minlength=self.n_groups)
        self.n_links = int((in_a * in_b).sum())
        self.digest = self._digest(coders, a, last_a, in_a, group_a, b, last_b, in_b, group_b) if self.n_groups else ""

        lone = (in_a == 1) & (in_b == 1)
        lone[lone] = coders.same[a[lone[group_a]]] == b[lone[group_b]]
        rest_a, rest_b = ~lone[group_a], ~lone[group_b]
        pairs, times = _group_pairs(a[rest_a], group_a[rest_a], b[rest_b], group_b[rest_b], coders.n_b)
        equal = coders.same[pairs // coders.n_b] == pairs % coders.n_b
        alone = a[~rest_a]
        self.same, self.same_times = _summed(np.concatenate([alone, pairs[equal] // coders.n_b]),
                                             np.concatenate([np.ones(len(alone), np.int64), times[equal]]))
        self.pairs, self.times = pairs[~equal], times[~equal]

    @staticmethod
    def _digest(coders, a, last_a, in_a, group_a, b, last_b, in_b, group_b) -> str:
        """SHA-256 of the groups as text: A ids, a bar and B ids, joined by semicolons."""
        marked = np.empty(len(a) + len(b), np.int64)
        marked[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = 3 * a + last_a
        marked[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = 3 * b + 2 * last_b
        text = "".join(map(coders.numbers.__getitem__, marked.tolist()))
        return hashlib.sha256(text[:-1].encode()).hexdigest()


_LONGS, _INTS = pa.list_(pa.int64()), pa.list_(pa.int32())
#: A row per block of documents. Each document has a number of entries in ``places``, which
#: point into the block's ``pairs``, and in ``same``. A row without a block gives, for each
#: A id, in how many documents of a task it is linked to its B id of equal bytes.
_BLOCK = pa.schema([
    ("block", pa.int64()), ("doc_ids", _LONGS), ("n_a", _LONGS), ("n_b", _LONGS), ("n_groups", _LONGS), ("n_links", _LONGS),
    ("digests", pa.list_(pa.string())), ("n_places", _LONGS), ("places", pa.binary()), ("times", pa.binary()),
    ("n_same", _LONGS), ("same", pa.binary()), ("same_times", pa.binary()), ("pairs", _LONGS), ("holders", _INTS), ("seen", _INTS)])
_BLOCK_DDL = ("block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
              "digests array<string>, n_places array<long>, places binary, times binary, n_same array<long>, same binary, "
              "same_times binary, pairs array<long>, holders array<int>, seen array<int>")


def _block(number: int, docs: list[tuple[int, Aligned]]) -> pa.RecordBatch:
    found = [doc for _, doc in docs]
    joined = {name: np.concatenate([getattr(doc, name) for doc in found]) for name in ("pairs", "times", "same", "same_times")}
    pairs, places = np.unique(joined["pairs"], return_inverse=True)
    row = {"block": number, "doc_ids": [doc_id for doc_id, _ in docs], "digests": [doc.digest for doc in found],
           **{name: [getattr(doc, name) for doc in found] for name in ("n_a", "n_b", "n_groups", "n_links")},
           "n_places": [len(doc.pairs) for doc in found], "places": places.astype("<u4").tobytes(),
           "times": joined["times"].astype("<i8").tobytes(), "n_same": [len(doc.same) for doc in found],
           "same": joined["same"].astype("<u4").tobytes(), "same_times": joined["same_times"].astype("<i8").tobytes(),
           "pairs": pairs, "holders": np.bincount(places, minlength=len(pairs)), "seen": None}
    return pa.RecordBatch.from_arrays([pa.array([row[field.name]], field.type) for field in _BLOCK], schema=_BLOCK)


def _aligned_blocks(texts: DataFrame, ranks_file: bytes, piece_model: bytes) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast((ranks_file, piece_model))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        coders = tokenizers(*shared.value)
        number, held, size, seen = TaskContext.get().partitionId() << 32, [], 0, np.zeros(len(coders.same), np.int32)
        for part in parts:
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                doc = Aligned(coders, text.decode("utf-8", "replace"))
                seen[doc.same] += 1
                held.append((doc_id, doc))
                size += doc.n_a + 1
                if size >= BLOCK_TOKENS:
                    yield _block(number, held)
                    number, held, size = number + 1, [], 0
        if held:
            yield _block(number, held)
        yield pa.RecordBatch.from_arrays([pa.array([seen if field.name == "seen" else None], field.type) for field in _BLOCK],
                                         schema=_BLOCK)

    return corpus.stored(texts.mapInArrow(run, _BLOCK_DDL), "aligned")


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                     ("n_links", pa.int64()), ("n_best", pa.int64()), ("count_sum", pa.int64()), ("groups_sha256", pa.string())])
_RESULT_DDL = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
               "groups_sha256 string")


def _per_document(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over runs of the given sizes."""
    total = np.append(0, np.cumsum(values))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(block, pair, n_docs): in how many documents of all blocks each block's pairs are linked."""
    listed = blocks.filter("block is not null").select("block", F.inline(F.arrays_zip("pairs", "holders")))
    n_docs = F.expr("sum(holders) over (partition by pairs)")
    return listed.select("block", F.col("pairs").alias("pair"), n_docs.alias("n_docs"))


def align(docs: DataFrame, ranks_file: bytes, piece_model: bytes, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    A links' count is the number of rows in which its pair of ids is linked; n_best are
    the links whose count is the highest that their A id has, count_sum adds the counts
    of all links. A text that is null or empty, or that one side's tokens don't spell
    byte for byte, has no tokens: zeros and an empty digest. Repeated rows and rows
    without an id count as documents of their own; other columns are ignored.
    """
    blocks = _aligned_blocks(corpus.texts(docs, id_column, text_column), ranks_file, piece_model)
    n_pieces = tokenizers(ranks_file, piece_model).n_b
    counted = corpus.stored(pair_counts(blocks), "pairs")

    # Both have at most one row per id of the A vocabulary.
    seen = (blocks.filter("block is null").select(F.posexplode("seen").alias("a", "n")).filter("n > 0")
            .groupBy("a").agg(F.sum("n").alias("n")).toPandas())
    highest = counted.groupBy(F.expr(f"pair div {n_pieces}").alias("a")).agg(F.max("n_docs").alias("n")).toPandas()
    same = np.zeros(len(tokenizers(ranks_file, piece_model).same), np.int64)
    same[seen["a"]] = seen["n"]
    best = same.copy()
    best[highest["a"]] = np.maximum(best[highest["a"]], highest["n"])
    known = docs.sparkSession.sparkContext.broadcast((same, best))

    def finish(block: pa.Table) -> pa.Table:
        row = {name: block[name][0].as_py() if block.schema.field(name).type == pa.binary() else block[name].chunk(0).flatten()
               for name in block.column_names if name != "block"}
        same, best = known.value
        ids, n_same, n_places = np.frombuffer(row["same"], "<u4"), row["n_same"].to_numpy(), row["n_places"].to_numpy()
        same_times, times = np.frombuffer(row["same_times"], "<i8"), np.frombuffer(row["times"], "<i8")
        places = np.frombuffer(row["places"], "<u4")
        counts = row["counts"].to_numpy()[places]
        is_best = counts == best[row["pairs"].to_numpy() // n_pieces][places]
        n_best = _per_document(same_times * (same[ids] == best[ids]), n_same) + _per_document(times * is_best, n_places)
        total = _per_document(same_times * same[ids], n_same) + _per_document(times * counts, n_places)
        return pa.Table.from_arrays([row["doc_ids"], row["n_a"], row["n_b"], row["n_groups"], row["n_links"],
                                     pa.array(n_best), pa.array(total), row["digests"]], schema=_RESULT)

    returned = counted.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pair", "n_docs")))["n_docs"].alias("counts"))
    whole = blocks.filter("block is not null").drop("holders", "seen").join(returned, "block", "left").withColumn(
        "counts", F.coalesce("counts", F.array().cast("array<long>")))
    return whole.groupBy("block").applyInArrow(finish, _RESULT_DDL)


@job
def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model match in every document."""
    return align(corpus.table(spark, tables_dir, "documents"), corpus.tokenizer_file("byte_bpe_50k.tiktoken"),
                 corpus.tokenizer_file("piece_bpe_32k.model"))
