"""Exact duplicates, found by inserting whole texts into radix tries.

Every scan task inserts its texts into a Patricia trie whose terminal nodes hold
the identifier to keep and the number of copies, so a text held by a third of
all rows leaves each task once. When the trie outgrows its budget, its largest
subtree moves on to the shuffle. Tasks after the shuffle hold one range of
(length, content hash) in order and merge equal texts in a trie again, byte by
byte. Documents then look up their owner by length and hash.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import corpus
from keyedflow.session import job

TRIE_BYTES = 64 << 20
NODE_BYTES = 300


class Node:
    __slots__ = ("edge", "children", "owner", "count")

    def __init__(self, edge: bytes, owner: int | None = None, count: int = 0):
        self.edge, self.children, self.owner, self.count = edge, {}, owner, count


class Trie:
    """Byte strings with the identifier to keep and the number of copies of each."""

    def __init__(self, keep=max):
        self.keep, self.root, self.held = keep, Node(b""), Counter()

    def insert(self, key: bytes, owner: int | None, count: int = 1) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = Node(key[at:])
                self.held[key[0]] += len(child.edge) + NODE_BYTES
            shared = _shared_prefix(child.edge, key, at)
            if shared < len(child.edge):
                upper = Node(child.edge[:shared])
                child.edge = child.edge[shared:]
                upper.children[child.edge[0]] = child
                child = node.children[key[at]] = upper
                self.held[key[0]] += NODE_BYTES
            node, at = child, at + shared
        known = [x for x in (node.owner, owner) if x is not None]
        node.owner = self.keep(known) if known else None
        node.count += count

    def size(self) -> int:
        return self.held.total()

    def take_largest(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Remove the largest subtree below the root; its texts, owners and counts."""
        first, _ = self.held.most_common(1)[0]
        del self.held[first]
        yield from _terminals(self.root.children.pop(first))

    def take_all(self) -> Iterator[tuple[bytes, int | None, int]]:
        root, self.root, self.held = self.root, Node(b""), Counter()
        yield from _terminals(root)


def _shared_prefix(edge: bytes, key: bytes, at: int) -> int:
    low, high = 0, min(len(edge), len(key) - at)
    if edge[:high] == key[at:at + high]:
        return high
    while low + 1 < high:  # edge[:low] fits, edge[:high] doesn't
        middle = (low + high) // 2
        if edge[low:middle] == key[at + low:at + middle]:
            low = middle
        else:
            high = middle
    return low


def _terminals(top: Node) -> Iterator[tuple[bytes, int | None, int]]:
    stack = [(b"", top)]
    while stack:
        above, node = stack.pop()
        text = above + node.edge
        if node.count:
            yield text, node.owner, node.count
        stack.extend((text, child) for child in node.children.values())


_PARTIAL = pa.schema([("n_bytes", pa.int64()), ("digest", pa.binary()), ("text", pa.binary()),
                      ("keep_id", pa.int64()), ("group_size", pa.int64())])
_OWNER = pa.schema([_PARTIAL.field(k) for k in ("n_bytes", "digest", "keep_id", "group_size")])


def _combine(keep):
    """One row for each different text of a task, or of what its trie could hold at once."""

    def run(parts):
        def rows():
            trie = Trie(keep)
            for part in parts:
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    trie.insert(text, doc_id)
                    while trie.size() > TRIE_BYTES:
                        yield from map(partial, trie.take_largest())
            yield from map(partial, trie.take_all())

        def partial(found):
            text, owner, count = found
            return len(text), hashlib.sha256(text).digest(), text, owner, count

        return corpus.batches(rows(), _PARTIAL, lambda row: row[0])

    return run


def _merge(keep):
    """Owners from partial rows sorted by (length, hash); a trie lives for one such key."""

    def run(parts):
        def rows():
            trie, key = Trie(keep), None
            for part in parts:
                for n_bytes, digest, text, owner, count in zip(*(c.to_pylist() for c in part.columns)):
                    if key != (n_bytes, digest):
                        yield from ((*key, o, n) for _, o, n in (trie.take_all() if key else ()))
                        key = n_bytes, digest
                    trie.insert(text, owner, count)
            yield from ((*key, o, n) for _, o, n in (trie.take_all() if key else ()))

        return corpus.batches(rows(), _OWNER)

    return run


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     keep: str = "largest") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are. Of equal texts the row with the
    ``largest`` (or ``smallest``) id stays. A null text counts as empty. Rows
    repeated under one id count in group_size and share the verdict; rows without
    an id never take ownership from rows that have one. Other columns are ignored.
    """
    pick = {"largest": max, "smallest": min}[keep]
    texts = corpus.texts(docs, id_column, text_column)
    partial = texts.mapInArrow(
        _combine(pick), "n_bytes long, digest binary, text binary, keep_id long, group_size long")
    owners = (partial.repartition("n_bytes", "digest").sortWithinPartitions("n_bytes", "digest")
              .mapInArrow(_merge(pick), "n_bytes long, digest binary, keep_id long, group_size long"))
    members = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                           F.unhex(F.sha2("text", 256)).alias("digest"))
    return members.join(owners, ["n_bytes", "digest"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


@job
def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays, for every document."""
    return exact_duplicates(corpus.table(spark, tables_dir, "documents"))
