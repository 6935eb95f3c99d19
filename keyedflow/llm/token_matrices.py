"""Token ids as packed matrices, ready for a training loop to read.

Each scan task tokenizes its documents, cuts those longer than a sequence and
packs the pieces by best fit, longest first: a segment tree over the free room
of open sequences finds the fullest one that still takes a piece. Nothing is
shuffled, and a task holds a bounded number of tokens at a time.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from keyedflow.llm import corpus
from keyedflow.llm.byte_bpe import PRE_TOKEN
from keyedflow.session import job

SEQUENCE_TOKENS = 4096
END_ID = 50256
#: Tokens packed together; the sequences of such a group are nearly all full.
GROUP_TOKENS = 4 << 20


class RoomTree:
    """Open sequences by free room, with a search for the least room that suffices."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.at: dict[int, list[int]] = {}

    def add(self, room: int, sequence: int) -> None:
        self.at.setdefault(room, []).append(sequence)
        node = self.leaves + room
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove the sequence with the least room of at least ``need``: its room and number."""
        node = self.leaves + need
        while not self.used[node]:
            while node & 1:  # a right child: what lies to the right of it is above
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.at[room].pop()
        if not self.at[room]:
            self.used[node] = 0
            while node > 1 and not self.used[node ^ 1]:
                node >>= 1
                self.used[node] = 0
        return room, sequence


def best_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """The indices of the lengths in each sequence, in order."""
    tree, sequences = RoomTree(size), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, k = tree.take(lengths[i]) or (size, len(sequences))
        if k == len(sequences):
            sequences.append([])
        sequences[k].append(i)
        if room > lengths[i]:
            tree.add(room - lengths[i], k)
    return sequences


_MATRIX = pa.schema([
    ("sequence_id", pa.int64()), ("n_tokens", pa.int32()), ("input_ids", pa.binary()),
    ("cu_seqlens", pa.list_(pa.int32())), ("position_ids", pa.binary()),
    ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64()))])
_MATRIX_DDL = ("sequence_id long, n_tokens int, input_ids binary, cu_seqlens array<int>, "
               "position_ids binary, doc_ids array<long>, starts array<long>")


def matrices(docs: DataFrame, ranks_file: bytes, id_column: str = "doc_id", text_column: str = "text",
             size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per sequence of ``size`` tokens.

    ``input_ids`` is a matrix row: ``size`` little-endian unsigned 32-bit ids, padded
    with ``end_id`` after the first ``n_tokens``. ``cu_seqlens`` are the cumulative
    lengths of its segments, from 0; ``position_ids``, in the same format as the ids,
    start at 0 in each segment. ``doc_ids`` and ``starts`` tell which document a
    segment is from and how many of its tokens come before, so a cut document can be
    joined again. Every document ends with ``end_id``; a null or empty text is that
    id alone. Repeated rows and rows without an id are packed each; other columns
    are ignored.
    """
    texts = corpus.texts(docs, id_column, text_column)
    shared = texts.sparkSession.sparkContext.broadcast(ranks_file)

    def run(parts):
        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, shared.value.splitlines())}
        coder = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        ramp, pad = np.arange(size, dtype="<u4"), np.full(size, end_id, "<u4")

        def packed(pieces: list[tuple[int | None, int, np.ndarray]], first: int) -> Iterator[tuple]:
            for k, members in enumerate(best_fit_decreasing([len(p[2]) for p in pieces], size), first):
                own = [pieces[i] for i in members]
                ends = np.cumsum([len(p[2]) for p in own])
                n, left = int(ends[-1]), size - int(ends[-1])
                yield (TaskContext.get().partitionId() << 32 | k, n,
                       np.concatenate([*(p[2] for p in own), pad[:left]]).tobytes(), [0, *ends.tolist()],
                       np.concatenate([*(ramp[:len(p[2])] for p in own), ramp[:left]]).tobytes(),
                       [p[0] for p in own], [p[1] for p in own])

        def rows():
            pieces, held, done = [], 0, 0
            for part in parts:
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = np.array([*coder.encode_ordinary(text.decode("utf-8", "replace")), end_id], "<u4")
                    for at in range(0, len(ids), size):
                        pieces.append((doc_id, at, ids[at:at + size]))
                    held += len(ids)
                    if held >= GROUP_TOKENS:
                        for row in packed(pieces, done):
                            yield row
                            done += 1
                        pieces, held = [], 0
            yield from packed(pieces, done)

        return corpus.batches(rows(), _MATRIX, lambda row: 8 * size)

    return texts.mapInArrow(run, _MATRIX_DDL)


@job
def token_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed id matrices of 4096 tokens a row."""
    return matrices(corpus.table(spark, tables_dir, "documents"), corpus.tokenizer_file("byte_bpe_50k.tiktoken"))
