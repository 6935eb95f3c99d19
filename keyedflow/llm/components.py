"""Connected components of a graph of links, by Spark joins and aggregates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm import corpus

#: Links that a task joins in memory at a time.
BLOCK_LINKS = 1_000_000


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of ``links`` (a, b); a component is its least node.

    Tasks first join the links they hold, block by block, into stars around the
    least nodes. Where a node is then still part of several stars, two shuffled steps
    tie them together: each node links its larger neighbours to the least one it
    knows, then links itself and its smaller neighbours to the least of them. Both
    repeat until every node is in one star. A node's least neighbour is an
    aggregate, so a node with very many links sends few rows.
    """
    edges = _joined(links.filter("a <> b").select(F.col("a").alias("u"), F.col("b").alias("v")))
    while True:
        edges = _joined(edges)
        if _stars(edges):
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v")).distinct()
        edges = corpus.stored(_tied(edges), "links")


def _joined(edges: DataFrame) -> DataFrame:
    return corpus.stored(edges.mapInArrow(_stars_of_blocks, "u long, v long"), "links")


def _stars_of_blocks(parts):
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += part.num_rows
        if n >= BLOCK_LINKS:
            yield _star_links(pa.Table.from_batches(held))
            held, n = [], 0
    if n:
        yield _star_links(pa.Table.from_batches(held))


def _star_links(block: pa.Table) -> pa.RecordBatch:
    """A link from every node to the least one that the block's links lead to."""
    ends = np.concatenate([block["u"].to_numpy(), block["v"].to_numpy()])
    nodes, at = np.unique(ends, return_inverse=True)
    a, b = at[:block.num_rows], at[block.num_rows:]
    least = np.arange(len(nodes))
    while (apart := least[a] != least[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(least, np.maximum(least[a], least[b]), np.minimum(least[a], least[b]))
        while (least[least] != least).any():
            least = least[least]
    outer = least != np.arange(len(nodes))
    return pa.RecordBatch.from_arrays([pa.array(nodes[outer]), pa.array(nodes[least[outer]])], names=["u", "v"])


def _tied(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with v < u, with the neighbours of each node linked to the least of them."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    return (large.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least).distinct())


def _stars(edges: DataFrame) -> bool:
    """Whether every node links to one lesser node, or only has links from greater ones."""
    ends = edges.select("u", "v").union(edges.select("v", "v"))
    return ends.groupBy("u").agg((F.min("v") < F.max("v")).alias("torn")).agg(F.max("torn")).first()[0] is not True
