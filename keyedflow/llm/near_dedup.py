"""Near duplicates by min-max hashing.

Every document gets the least and the greatest value of its shingle hashes under
each permutation, so 60 permutations give a signature of 120 values. Documents
that agree on the five values of some band become candidates. A pair with 85 % of
its shingles in common misses all 24 bands about once in a million times. Lower
thresholds take more bands, so that pairs at the threshold are missed no more often.

Candidates are linked into families over their bands, without listing pairs. Each
family is compared on full shingle sets in blocks of bounded size, which stop as
soon as the members of a block are connected. In a larger family whose members are
still apart, those meet that share a shingle among their least common ones, as all
pairs that are alike enough do. Pages of one template share only common shingles, so
that they don't meet, however many there are.
"""

from __future__ import annotations

import hashlib
import math
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import corpus
from keyedflow.llm.components import components
from keyedflow.session import job

SHINGLE_WORDS = 5
PERCENT = 85
BANDS, BAND_ROWS = 24, 5
PERMUTATIONS = BANDS * BAND_ROWS // 2
#: Signatures so many standard deviations less alike than the threshold need no exact check.
ESTIMATE_DEVIATIONS = 6
BLOCK_MEMBERS, BLOCK_SHINGLES = 512, 2_000_000
#: So many members, on average, are part of every block of a family and tie the blocks together.
SHARED_MEMBERS = 16

_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@cache
def _random(seed: int, count: int) -> np.ndarray:
    """``count`` random odd numbers; a smaller count gives the first of them."""
    return np.random.default_rng(seed).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bands_for(percent: float) -> int:
    """An even number of bands that pairs at ``percent`` miss no more often than pairs at PERCENT miss BANDS."""
    if percent >= PERCENT:
        return BANDS
    missed = [math.log1p(-(share / 100) ** BAND_ROWS) for share in (PERCENT, percent)]
    return 2 * math.ceil(BANDS * missed[0] / missed[1] / 2)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _MIX
    x = (x ^ x >> np.uint64(32)) * _MIX
    return x ^ x >> np.uint64(32)


def shingles(text: bytes) -> np.ndarray:
    """Hashes of the distinct shingles of a text in UTF-8, sorted.

    Words are what ASCII white space separates, with A-Z in lower case. A text of
    fewer than SHINGLE_WORDS words is one shingle; one without words has none.
    """
    from xxhash import xxh3_64_intdigest

    words = np.array([*map(xxh3_64_intdigest, text.lower().split())], np.uint64)
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return words
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = total * _STEP + words[k:k + n]
    return np.unique(_mixed(total))


def signature(hashes: np.ndarray, permutations: int = PERMUTATIONS) -> np.ndarray:
    """The least, then the greatest value of the hashes under each permutation."""
    least, most = np.full(permutations, ~np.uint64(0)), np.zeros(permutations, np.uint64)
    multipliers = _random(2011, permutations)[:, None]
    for at in range(0, len(hashes), 4096):
        permuted = hashes[at:at + 4096] * multipliers
        np.minimum(least, permuted.min(1), out=least)
        np.maximum(most, permuted.max(1), out=most)
    return np.concatenate([least, most])


_SIGNED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()),
                     ("bands", pa.list_(pa.int64()))])


def _sign(n_bands: int):
    def row(doc_id, text):
        hashes = shingles(text)
        rows = signature(hashes, n_bands * BAND_ROWS // 2).reshape(n_bands, BAND_ROWS)
        bands = _mixed((rows * _random(2012, BAND_ROWS)).sum(1, dtype=np.uint64) + _random(2013, n_bands)).view(np.int64)
        return (doc_id, len(hashes), hashlib.blake2b(hashes.tobytes(), digest_size=16).digest(),
                bands if len(hashes) else [])

    return lambda parts: corpus.batches((row(*pair) for part in parts for pair in
                                         zip(part["doc_id"].to_pylist(), part["text"].to_pylist())), _SIGNED)


def _links_within(percent: int):
    """Links that connect the members of a block as far as their shingle sets allow."""

    share = percent / 100
    least = share - ESTIMATE_DEVIATIONS * math.sqrt(share * (1 - share) / (2 * PERMUTATIONS))

    def links(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("doc_id").sort_values("doc_id")
        sets = [shingles(text) for text in block["text"]]
        sizes = np.array([len(s) for s in sets])
        values = np.array([signature(s) for s in sets])
        parts, found = block["component"].to_numpy(np.int64).copy(), []
        ids = block["doc_id"].to_numpy()
        for i in range(1, len(ids)):
            alike = (values[:i] == values[i]).mean(1)
            close = ((alike >= least) & (parts[:i] != parts[i])
                     & (100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i])))
            for j in np.flatnonzero(close)[np.argsort(-alike[close], kind="stable")]:
                if parts[i] == parts[j]:
                    continue
                at = np.searchsorted(sets[j], sets[i])
                shared = np.count_nonzero(sets[j][np.minimum(at, sizes[j] - 1)] == sets[i])
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    found.append((ids[j], ids[i]))
                    parts[parts == parts[i]] = parts[j]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return links


def _compared(texts: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between members (doc_id, component, block) of one block, stored.

    Members grow with the documents, so their texts are always found by a shuffle.
    """
    held = (members.join(texts.hint("merge"), "doc_id").groupBy("block")
            .applyInPandas(_links_within(percent), "a long, b long"))
    return corpus.stored(held, "near")


_LISTED = pa.schema([("family", pa.int64()), ("shingle", pa.int64()), ("doc_id", pa.int64()), ("component", pa.int64()),
                     ("n_shingles", pa.int64())])


def _listed(percent: int | None):
    """Rows of the shingles of each member's text, or with ``percent`` only of its first ones.

    First come those that are not ``common``, then by value. Of two sets with ``percent`` %
    of their union in common, each has so many shingles of the other that they share one of
    the first, whichever are called common.
    """
    def rows(parts):
        for part in parts:
            for member in part.to_pylist():
                found = shingles(member["text"])
                n = len(found)
                if percent is not None:
                    common = np.isin(found, np.array(member["common"] or [], np.int64).view(np.uint64))
                    found = np.concatenate([found[~common], found[common]])[:n + 1 + -percent * n // 100]
                for at in range(0, len(found), 1 << 16):
                    values = found[at:at + (1 << 16)].view(np.int64)
                    same = [np.full(len(values), member[name]) for name in ("family", "doc_id", "component")]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column) for column in (same[0], values, *same[1:], np.full(len(values), n))], schema=_LISTED)

    return rows


def _meetings(texts: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Groups of members (doc_id, component, family, shared) that may hold links between components.

    A group holds the members of a family that share one of their first shingles; groups
    with the same members count once. What the family's shared members have in common
    serves as its common shingles: they set the order only, so any choice gives the same links.
    """
    held = corpus.stored(members.join(texts.hint("merge"), "doc_id"), "apart")
    columns = "family long, shingle long, doc_id long, component long, n_shingles long"
    common = (held.filter("shared").mapInArrow(_listed(None), columns).groupBy("family", "shingle").count().filter("count > 1")
              .groupBy("family").agg(F.collect_list("shingle").alias("common")))
    first = corpus.stored(held.join(common, "family", "left").mapInArrow(_listed(percent), columns), "first-shingles")
    groups = (first.groupBy("family", "shingle")
              .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"),
                   F.bit_xor(F.xxhash64("doc_id")).alias("who"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("too"))
              .filter("least < most").groupBy("family", "n", "who", "too").agg(F.min("shingle").alias("shingle")))
    return (first.join(groups.select("family", "shingle"), ["family", "shingle"])
            .select("doc_id", "component", "n_shingles", F.struct("family", "shingle").alias("family")))


def _blocks(members: str, total: str) -> Column:
    return F.ceil(F.greatest(F.col(members) / BLOCK_MEMBERS, F.col(total) / BLOCK_SHINGLES)).cast("int")


def _main_parts(members: DataFrame) -> DataFrame:
    """Per family in several components: its ``main`` one, and the blocks for all members and for those apart from it."""
    parts = members.groupBy("family", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    largest = F.struct("n", "total", "component")
    return (parts.groupBy("family").agg(F.max(largest).alias("main"), F.sum("n").alias("n"), F.sum("total").alias("total"))
            .filter("n > main.n").withColumn("apart", F.col("n") - F.col("main.n"))
            .withColumn("apart_total", F.col("total") - F.col("main.total"))
            .select("family", F.col("main.component").alias("main"), _blocks("n", "total").alias("blocks"),
                    _blocks("apart", "apart_total").alias("groups")))


def _numbers(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _family_links(texts: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what is near within families (doc_id, n_shingles, family)."""
    sizes = families.groupBy("family").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("total"))
    spread = F.xxhash64("doc_id")
    members = corpus.stored(
        families.join(sizes.withColumn("blocks", _blocks("members", "total")), "family")
        .withColumn("own", F.pmod(spread, F.col("blocks")).cast("int"))
        .withColumn("shared", (F.col("blocks") > 1) & (F.pmod(spread, F.col("members")) < SHARED_MEMBERS)), "members")
    texts = corpus.stored(texts.join(members.select("doc_id").hint("merge"), "doc_id", "left_semi"), "member-texts")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = members.select(
        "doc_id", F.col("doc_id").alias("component"), "family",
        F.explode(F.when(F.col("shared"), every).otherwise(F.array("own"))).alias("part"))
    links = _compared(texts, first.select("doc_id", "component", F.struct("family", "part").alias("block")), percent)

    large = members.filter("blocks > 1")
    if large.isEmpty():
        return links
    parts = components(links).withColumnsRenamed({"node": "doc_id"})
    large = (large.join(parts, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
             .select("doc_id", "component", "family", "n_shingles", "shared"))
    apart = large.join(_main_parts(large).select("family"), "family", "left_semi").drop("n_shingles")
    meeting = corpus.stored(_meetings(texts, apart, percent), "meetings")
    return links.union(_compared(texts, _meeting_blocks(meeting), percent))


def _meeting_blocks(meeting: DataFrame) -> DataFrame:
    """Members of meetings in blocks, so that each one apart from the main component meets all others."""
    meeting = meeting.join(_main_parts(meeting), "family")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    group = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("groups")).cast("int")
    targets = meeting.select("doc_id", "component", "family", own.alias("part"), _numbers("groups").alias("group"))
    apart = (meeting.filter("component <> main and (blocks > 1 or groups > 1)")
             .select("doc_id", "component", "family", _numbers("blocks").alias("part"), group.alias("group")))
    return targets.union(apart).select("doc_id", "component", F.struct("family", "part", "group").alias("block"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Documents are linked when their shingle sets have ``percent`` % of their union in
    common. ``component_id`` is the least id that links lead to, its own included; the
    document of that id is kept. A null, empty or blank text has no shingles and links
    with nothing. Rows repeated under one id share one result. A row without an id
    only joins the documents whose set equals its own. Other columns are ignored.
    Signatures grow as ``percent`` falls: 24 bands at 85 %, 36 at 80 %, some 440 at 50 %.
    """
    texts = corpus.texts(docs, id_column, text_column)
    signed = corpus.stored(texts.mapInArrow(_sign(bands_for(percent)), "doc_id long, n_shingles long, set_id binary, bands array<long>"),
                           "signed")
    sets = (signed.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id")))
    first = signed.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    banded = first.select("doc_id", F.explode("bands").alias("band"))
    crowded = (banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last"))
               .filter("a < last").select("band", "a"))
    candidates = banded.join(crowded, "band").select("a", F.col("doc_id").alias("b"))
    families = components(candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    links = _family_links(texts, families.join(first.select("doc_id", "n_shingles"), "doc_id"), percent)
    merged = sets.join(components(links), F.col("first_id") == F.col("node"), "left").select(
        "set_id", F.coalesce("component", "first_id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "set_id").join(merged, "set_id", "left")
            .select("doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept")))


@job
def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which group of near copies each document belongs to, and whether it stands for the group."""
    return near_duplicates(corpus.table(spark, tables_dir, "documents"))
