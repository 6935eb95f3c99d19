"""A prefix tree over conversations: which openings they share, and what sharing them saves.

Conversations become sequences of turn hashes, sorted and cut into blocks of bounded
size. In a block, the number of first turns that neighbours share (LCP) goes into a
sparse table for range minima. Every shared prefix then finds how far it reaches to
the left and to the right by binary search of its own, which gives the interval of
its members; sums over the interval are differences of running sums. Prefixes that
reach beyond a block give partial rows, which are added up.
"""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm import corpus

HASH_BYTES = 16
#: Turns in a block, about, where the table is large; smaller tables have a block for each shuffle partition.
BLOCK_TURNS = 1 << 20
#: Ids that a partial row holds of the conversations that end at a prefix.
IDS_IN_ROW = 2000


class Minima:
    """Range minima by a sparse table: row k holds the least of each 2^k values in a row."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 * (half := 1 << len(self.rows) - 1) <= len(values):
            above = self.rows[-1]
            self.rows.append(np.minimum(above[:-half], above[half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        k = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.rows[0].dtype)
        for level in np.unique(k):
            at = k == level
            out[at] = np.minimum(self.rows[level][first[at]], self.rows[level][last[at] + 1 - (1 << level)])
        return out

    def reach(self, at: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How far one can go from ``at`` to the right (step 1) or left (-1) over values of at least ``least``.

        ``at`` is the first value to look at; the result is the first one below ``least``.
        """
        at = at.copy()
        for k in range(len(self.rows) - 1, -1, -1):
            start = at if step > 0 else at - (1 << k) + 1
            inside = (start >= 0) & (start < len(self.rows[k]))
            inside[inside] = self.rows[k][start[inside]] >= least[inside]
            at[inside] += step << k
        return at


def _shared_turns(turns: np.ndarray, starts: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """How many first turns each sequence shares with the one before it."""
    shared = np.zeros(len(starts) - 1, np.int64)
    left = np.arange(len(shared))
    while len(left):
        d = shared[left]
        left = left[(d < depths[left]) & (d < depths[left + 1])]
        d = shared[left]
        left = left[(turns[starts[left] + d] == turns[starts[left + 1] + d]).all(1)]
        shared[left] += 1
    return shared


_NODE = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("node", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
                   ("parent_conv_id", pa.int64()), ("parent", pa.binary()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                   ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends", pa.string())])
_NODE_DDL = ("block long, part int, node binary, conv_id long, depth long, parent_conv_id long, parent binary, n_convs long, "
             "n_children long, n_leaves long, saved_tokens long, ends string")


def _prefix_names(path: bytes, depth: int) -> list[bytes]:
    """What the prefixes of 0 to ``depth`` turns are called in all blocks."""
    names, running = [], hashlib.md5()
    for d in range(depth + 1):
        names.append(running.digest() + d.to_bytes(4, "big"))
        running.update(path[d * HASH_BYTES:(d + 1) * HASH_BYTES])
    return names


def _block_nodes(block: pa.Table) -> pa.Table:
    """The nodes of one block, of rows (block, side, path, conv_id, sizes) with its neighbours' rows at the sides."""
    block = block.sort_by([("side", "ascending"), ("path", "ascending"), ("conv_id", "ascending")])
    side, paths = block["side"].to_numpy(), block["path"].to_pylist()
    turns = np.frombuffer(b"".join(paths), "<u8").reshape(-1, HASH_BYTES // 8)
    depths = np.array([len(path) // HASH_BYTES for path in paths])
    starts = np.append(0, np.cumsum(depths))[:-1]
    shared = _shared_turns(turns, starts, depths)
    # Only the block's own rows from here on; lcp[i] is what row i shares with the row before it, lcp[n] what the next block's does.
    own = np.flatnonzero(side == 0)
    first, n = int(own[0]), len(own)
    lcp = np.concatenate([[shared[first - 1] if first else -1], shared[first:first + n - 1],
                          [shared[first + n - 1] if first + n < len(paths) else -1]])
    paths, depth, ids = paths[first:first + n], depths[first:first + n], block["conv_id"].slice(first, n).to_numpy()
    sizes = np.append(0, np.cumsum(pa.concat_arrays(block["sizes"].chunks).flatten().to_numpy()))
    starts = starts[first:first + n] - starts[first]

    def size(row, turns):
        return sizes[starts[row] + turns] - sizes[starts[row]]

    inner = lcp.copy()
    inner[0] = inner[n] = -1
    minima, least_id = Minima(inner), Minima(ids)

    def extents(row, d):
        """The first and last row that share the first d turns of ``row``."""
        return minima.reach(row, d, -1), minima.reach(row + 1, d, 1) - 1

    # Prefixes that neighbours share, once for each interval of members, and what is a row's alone.
    border = np.arange(1, n)
    left, right = extents(border, inner[border])
    _, once, which = np.unique(left * n + right, return_index=True, return_inverse=True)
    branches = np.bincount(which, depth[border] > inner[border], len(once)).astype(np.int64)
    rows = np.arange(n)
    alone = depth > np.maximum(inner[:-1], inner[1:])
    left, right = np.append(left[once], rows[alone]), np.append(right[once], rows[alone])
    bottom = np.append(inner[border][once], depth[alone])
    branches = np.append(branches, np.zeros(alone.sum(), np.int64))
    top = np.maximum(inner[left], inner[right + 1]) + 1

    # One node for each depth at which the interval is the same.
    count = bottom - top + 1
    d = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(top, count)
    left, right, branches, bottom = (np.repeat(x, count) for x in (left, right, branches, bottom))
    fresh = lcp[left] < d  # not begun in an earlier block
    children = np.where(d == bottom, branches, 0) + ((lcp[left] <= d) & (depth[left] > d))
    leaves = np.append(0, np.cumsum(lcp[1:] < depth))
    total = size(rows, depth)
    totals, added = np.append(0, np.cumsum(total)), np.append(0, np.cumsum(total - size(rows, np.maximum(lcp[:-1], 0))))
    above = size(left, np.maximum(d - 1, 0))
    distinct = total[left] - np.where(fresh, above, size(left, np.maximum(lcp[left], 0))) + added[right + 1] - added[left + 1]
    saved = totals[right + 1] - totals[left] - (right - left + 1) * above - distinct

    parent_left, parent_right = extents(left, d - 1)
    before, after = _prefix_names(paths[0], max(lcp[0], 0)), _prefix_names(paths[-1], max(lcp[n], 0))

    def names(left, right, d):
        """Names of the prefixes that reach beyond the block, None for the others."""
        return [before[k] if a == 0 and k <= lcp[0] else after[k] if b == n - 1 and k <= lcp[n] else None
                for a, b, k in zip(left.tolist(), right.tolist(), d.tolist())]

    node = names(left, right, d)
    parent = [None if k < 0 else name for k, name in zip((d - 1).tolist(), names(parent_left, parent_right, d - 1))]
    has_parent = np.array([name is None for name in parent], bool) & (d > 0)
    parent_id = least_id.between(np.maximum(parent_left, 0), np.minimum(parent_right, n - 1))
    # Conversations that end at a prefix are its first members, in the order of their ids.
    ending = np.where(depth[left] == d, np.minimum(minima.reach(left + 1, d, 1), _ends_of_equal(inner, depth)[left]), left)
    where, part, ends = [], [], []
    for k, (name, a, b) in enumerate(zip(node, left.tolist(), ending.tolist())):
        if name is None:
            where.append(k), part.append(0), ends.append(hashlib.sha256(",".join(map(str, ids[a:b].tolist())).encode()).hexdigest())
        else:
            for p, at in enumerate(range(a, max(b, a + 1), IDS_IN_ROW)):
                where.append(k), part.append(p), ends.append(",".join(map(str, ids[at:min(b, at + IDS_IN_ROW)].tolist())))
    where, again = np.array(where), np.array(part) > 0

    def once_each(values):
        return pa.array(np.where(again, 0, values[where]))

    return pa.Table.from_arrays([
        pa.array(np.full(len(where), block["block"][0].as_py())), pa.array(part, pa.int32()), pa.array([node[k] for k in where], pa.binary()),
        pa.array(least_id.between(left, right)[where]), pa.array(d[where]), pa.array(parent_id[where], mask=~has_parent[where]),
        pa.array([parent[k] for k in where], pa.binary()), once_each(right - left + 1), once_each(children),
        once_each(leaves[right + 1] - leaves[left]), once_each(saved), pa.array(ends)], schema=_NODE)


def _ends_of_equal(lcp: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """For each row the first later row that is not equal to it."""
    n = len(depth)
    same = (lcp[1:n] == depth[:-1]) & (depth[1:] == depth[:-1])
    new = np.append(np.flatnonzero(~same) + 1, n)
    return new[np.searchsorted(new, np.arange(n), "right")]


def _added_up(parts):
    """One row per node from partial rows in the order of node, block and part."""
    rows = itertools.chain.from_iterable(part.to_pylist() for part in parts)

    def nodes():
        for _, partial in itertools.groupby(rows, key=lambda row: row["node"]):
            total, ends, some = next(partial), hashlib.sha256(), False
            for row in itertools.chain([dict(total)], partial):
                if row["ends"]:
                    ends.update(f",{row['ends']}".encode() if some else row["ends"].encode())
                    some = True
                if row is not total and (row["block"], row["part"]) != (total["block"], total["part"]):
                    total["conv_id"] = min(total["conv_id"], row["conv_id"])
                    for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                        total[name] += row[name]
            yield tuple((total | {"ends": ends.hexdigest()})[field.name] for field in _NODE)

    return corpus.batches(nodes(), _NODE)


def _sequences(turns: DataFrame, conversations: DataFrame | None, id_column, turn_column, role_column, text_column) -> DataFrame:
    """(conv_id, path, sizes): the hashes of each conversation's turns in order, joined, and their texts' lengths."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    named = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    told = turns.select(F.col(id_column).cast("long").alias("conv_id"), F.struct(
        F.col(turn_column).alias("turn"), named.alias("hash"), F.length(text).alias("size")).alias("turn"))
    if conversations is not None:
        told = told.unionByName(conversations.select(F.col(id_column).cast("long").alias("conv_id")), allowMissingColumns=True)
    inner = told.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join(F.transform("turns.hash", F.hex), ""))
    return corpus.stored(inner.select("conv_id", path.alias("path"), F.col("turns.size").alias("sizes")), "sequences")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn",
                role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns: conv_id, depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens, ends_sha256.

    ``depth`` turns, from 0 for the root, are shared by ``n_convs`` conversations, the
    least id of which is ``conv_id``; ``parent_conv_id`` is that of the prefix one turn
    shorter. ``n_leaves`` counts the prefixes below that none continues, and
    ``saved_tokens`` the characters of texts that are stored once instead of for each
    conversation; both include the node itself. ``ends_sha256`` is a hash of the ids of
    conversations that end there, ascending and joined by commas.

    Turns are equal if role and text are; a null counts as empty. They follow the turn
    column, nulls first; turns of equal number have a fixed order by their content.
    ``conversations`` adds ids that may have no turns. Rows without an id belong to no
    conversation and are left out. Repeated rows are turns of their own; other columns
    are ignored. A table without conversations gives no rows.
    """
    spark = turns.sparkSession
    paths = _sequences(turns, conversations, id_column, turn_column, role_column, text_column)
    n_turns = paths.agg(F.sum(F.size("sizes") + 1)).first()[0]
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (n_turns or 0) // BLOCK_TURNS)
    placed = corpus.stored(paths.repartitionByRange(ranges, "path", "conv_id").select(
        F.spark_partition_id().cast("long").alias("block"), F.lit(0).alias("side"), "path", "conv_id", "sizes"), "blocks")
    # The blocks' first and last rows, one of each per block, tell the neighbours what is shared across.
    edges = placed.groupBy("block").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("block")
    beside = edges.select("block", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    around = beside.selectExpr("block", "stack(2, -1, before, 1, after) as (side, path)")
    nodes = corpus.stored(placed.unionByName(around.filter("path is not null"), allowMissingColumns=True)
                          .groupBy("block").applyInArrow(_block_nodes, _NODE_DDL), "nodes")

    torn = nodes.filter("node is not null")
    joined = corpus.stored(torn.repartition("node").sortWithinPartitions("node", "block", "part").mapInArrow(_added_up, _NODE_DDL),
                           "joined-nodes")
    named = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("known_id"))
    # A block's nodes find their parents among those of the same block, so a parent of very many is looked up block by block.
    nearby = torn.filter("part = 0").select("block", F.col("node").alias("parent")).join(named, "parent")
    whole = nodes.filter("node is null").join(nearby, ["block", "parent"], "left").unionByName(joined.join(named, "parent", "left"))
    return whole.select("conv_id", "depth", F.coalesce("known_id", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
                        "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256"))
