"""Byte-level BPE encoding and decoding with a rank queue on bitmaps.

The symbols of a pre-token form a linked list. Each adjacent pair that the
vocabulary can merge lies in the bucket of its merge rank; bitmaps on two levels
mark the ranks in use, so find-first-set gives the next merge in constant time
and a pre-token of n bytes needs about n steps however long it is. Entries that
an earlier merge has changed are recognised and skipped when their turn comes.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keyedflow.llm import corpus
from keyedflow.session import job

#: Splits text into pre-tokens that are encoded one by one.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP_BITS = 8
GROUP_MASK = (1 << GROUP_BITS) - 1
PRE_TOKENS_HELD = 600_000


class RankQueue:
    """List positions in buckets by merge rank; bitmaps on two levels mark the ranks in use."""

    def __init__(self):
        self.groups = 0
        self.ranks: dict[int, int] = {}
        self.positions: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        if (bucket := self.positions.get(rank)) is not None:
            heappush(bucket, position)
            return
        self.positions[rank] = [position]
        group = rank >> GROUP_BITS
        self.ranks[group] = self.ranks.get(group, 0) | 1 << (rank & GROUP_MASK)
        self.groups |= 1 << group

    def pop(self) -> tuple[int, int]:
        """The lowest rank in use and its leftmost position."""
        group = (self.groups & -self.groups).bit_length() - 1
        ranks = self.ranks[group]
        lowest = ranks & -ranks
        rank = group << GROUP_BITS | lowest.bit_length() - 1
        bucket = self.positions[rank]
        position = heappop(bucket)
        if not bucket:
            del self.positions[rank]
            self.ranks[group] = ranks ^ lowest
            if ranks == lowest:
                self.groups ^= 1 << group
        return rank, position


class ByteBpe(dict):
    """Ids of pre-tokens, as little-endian 32-bit integers, under a table of byte-string ranks."""

    def __init__(self, ranks_file: bytes):
        import regex

        self.rank = {base64.b64decode(token): int(rank)
                     for token, rank in map(bytes.split, ranks_file.splitlines()) if token}
        self.token = {rank: token for token, rank in self.rank.items()}
        self.split = regex.compile(PRE_TOKEN).findall

    def __missing__(self, pre_token: str) -> bytes:
        if len(self) >= PRE_TOKENS_HELD:
            self.clear()
        raw = pre_token.encode("utf-8")
        whole = self.rank.get(raw)
        ids = self.merge(raw) if whole is None else [whole]
        found = np.array(ids, "<u4").tobytes()
        if len(raw) <= 64:
            self[pre_token] = found
        return found

    def merge(self, raw: bytes) -> list[int]:
        """The ids left when the pair of lowest rank has been merged until none is left."""
        rank, n = self.rank.get, len(raw)
        end = list(range(1, n + 1))  # of the symbol that starts here; 0 once merged into another
        before = list(range(-1, n - 1))
        queue = RankQueue()
        for i in range(n - 1):
            if (r := rank(raw[i:i + 2])) is not None:
                queue.push(r, i)
        while queue.groups:
            r, i = queue.pop()
            middle = end[i]
            if not middle or middle >= n or raw[i:end[middle]] != self.token[r]:
                continue  # changed since it was queued
            end[i] = after = end[middle]
            end[middle] = 0
            if after < n:
                before[after] = i
                if (r := rank(raw[i:end[after]])) is not None:
                    queue.push(r, i)
            if (left := before[i]) >= 0 and (r := rank(raw[left:after])) is not None:
                queue.push(r, left)
        ids, i = [], 0
        while i < n:
            ids.append(self.rank[raw[i:end[i]]])
            i = end[i]
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=1)
def coder(ranks_file: bytes) -> ByteBpe:
    """One coder for all tasks that a Python worker runs, with the pre-tokens it has met."""
    return ByteBpe(ranks_file)


_CODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])
_DECODED = pa.schema([("doc_id", pa.int64()), ("text", pa.binary())])
_DIGESTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                      ("decoded_sha256", pa.string())])


def _mapped(df: DataFrame, ranks_file: bytes, schema: pa.Schema, ddl: str, row, size_of=None) -> DataFrame:
    """``row(bpe, doc_id, value)`` of every row of two columns."""
    shared = df.sparkSession.sparkContext.broadcast(ranks_file)

    def run(parts):
        bpe = coder(shared.value)
        rows = (row(bpe, doc_id, value) for part in parts
                for doc_id, value in zip(part.column(0).to_pylist(), part.column(1).to_pylist()))
        return corpus.batches(rows, schema, size_of)

    return df.mapInArrow(run, ddl)


def encode(docs: DataFrame, ranks_file: bytes, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """doc_id and ids (binary, little-endian unsigned 32-bit) of every row's whole text.

    Null and empty texts have no ids. Special tokens are ordinary text. Repeated
    rows are encoded each; other columns are ignored.
    """
    return _mapped(corpus.texts(docs, id_column, text_column), ranks_file, _CODED, "doc_id long, ids binary",
                   lambda bpe, doc_id, text: (doc_id, bpe.encode(text.decode("utf-8", "replace"))),
                   lambda row: len(row[1]))


def decode(coded: DataFrame, ranks_file: bytes) -> DataFrame:
    """doc_id and text (binary, UTF-8) of rows as ``encode`` returns them."""
    return _mapped(coded.select("doc_id", "ids"), ranks_file, _DECODED, "doc_id long, text binary",
                   lambda bpe, doc_id, ids: (doc_id, bpe.decode(ids or b"")), lambda row: len(row[1]))


@job
def round_trip_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and hashes of every document's ids and of the text decoded from them."""

    def digests(bpe, doc_id, text):
        ids = bpe.encode(text.decode("utf-8", "replace"))
        return (doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(bpe.decode(ids)).hexdigest())

    return _mapped(corpus.texts(corpus.table(spark, tables_dir, "documents")),
                   corpus.tokenizer_file("byte_bpe_multi_50k.tiktoken"), _DIGESTS,
                   "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digests)
