"""Packing documents into token sequences by the sum-of-squares rule.

Documents are tokenized once, where they are read; only piece lengths are
shuffled. Each group of pieces is packed by itself: a piece goes where the sum
over all gaps of the squared number of open sequences with that gap becomes
smallest. That keeps gaps of every size at hand, so nearly all get filled. The
rule wants lengths in no particular order, so a group is shuffled first.
"""

from __future__ import annotations

import functools
import math
import re
import zlib
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import corpus
from keyedflow.session import job

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces packed together; a group leaves a few sequences partly filled.
GROUP_PIECES = 50_000
WORDS_HELD = 600_000


class WordIds(dict):
    """Token ids, as little-endian 32-bit integers, of strings without blanks.

    The tokenizer drops white space and never joins what it separates, so a text's
    ids are those of its parts. Strings of ASCII letters go straight to the model.
    """

    letters = re.compile("[A-Za-z]+").fullmatch

    def __init__(self, tokenizer: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS_HELD:
            self.clear()
        if self.letters(word):
            found = self.packed(token.id for token in self.model.tokenize(word.lower()))
        elif word[-1:] in (".", ",") and self.letters(word[:-1]):
            found = self[word[:-1]] + self[word[-1]]
        else:
            found = self.packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = found
        return found

    @staticmethod
    def packed(ids: Iterable[int]) -> bytes:
        return np.array([*ids], "<u4").tobytes()

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=1)
def word_ids(tokenizer: bytes) -> WordIds:
    """One for all tasks that a Python worker runs, with the words it has met."""
    return WordIds(tokenizer)


_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids_crc32", pa.int64())])


def token_pieces(texts: DataFrame, tokenizer: bytes, size: int, end_id: int) -> DataFrame:
    """Every document's ids and ``end_id``, cut after each ``size`` tokens."""
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def run(parts):
        words, end = word_ids(shared.value), np.array([end_id], "<u4").tobytes()

        def rows():
            for part in parts:
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = words.of(text.decode("utf-8", "replace")) + end
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        cut = ids[at:at + 4 * size]
                        yield doc_id, piece, at // 4, len(cut) // 4, zlib.crc32(cut)

        return corpus.batches(rows(), _PIECE)

    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and offset of each length, placed in the order given.

    ``twice[g]`` is double the number of open sequences with gap g. Moving one from
    gap g to g - n changes the sum of squares by twice[g - n] - twice[g] + 2, and by
    one less where it closes or opens a sequence; the smallest such gap is taken.
    """
    twice = np.zeros(size + 1, np.int64)
    twice[0] = -1
    open_at: list[list[int]] = [[] for _ in range(size + 1)]
    sequence, offset, n_open = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    unused = np.int64(1) << 40
    for i, n in enumerate(lengths.tolist()):
        here = twice[n:]
        change = np.where(here > 0, twice[:size + 1 - n] - here + 2, unused)
        gap = int(change.argmin()) + n
        if change[gap - n] <= twice[size - n] + 1:
            k = open_at[gap].pop()
            twice[gap] -= 2
        else:
            k, gap, n_open = n_open, size, n_open + 1
        sequence[i], offset[i] = k, size - gap
        if gap > n:
            open_at[gap - n].append(k)
            twice[gap - n] += 2
    return sequence, offset


def pack(docs: DataFrame, tokenizer: bytes, id_column: str = "doc_id", text_column: str = "text",
         size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Only documents longer than ``size`` tokens are cut. A null or empty text is the
    end token alone. Rows repeated under one id, or without an id, are packed as
    documents of their own. Other columns are ignored.
    """
    pieces = corpus.stored(
        token_pieces(corpus.texts(docs, id_column, text_column), tokenizer, size, end_id), "pieces")
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"]).sample(frac=1, random_state=0)
        sequence, group["offset"] = sum_of_squares(group["length"].to_numpy(), size)
        group["sequence_id"] = group["pack"].to_numpy(np.int64) << 32 | sequence
        return group[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    return (pieces.withColumn("pack", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
            .groupBy("pack").applyInPandas(place, "doc_id long, piece int, start long, length long, "
                                                  "ids_crc32 long, sequence_id long, offset long"))


@job
def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies among sequences of 4096 tokens."""
    return pack(corpus.table(spark, tables_dir, "documents"), corpus.tokenizer_file("word_bpe_49k.json"))
