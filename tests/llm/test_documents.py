"""Operators on documents against direct computations over small rows built here.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyedflow.llm import (byte_bpe, components, corpus, exact_dedup, fingerprints, line_dedup, near_dedup, packing,
                           token_matrices, toxicity)

SCHEMA = "doc_id long, text string, kept string, component long"
LONG = " ".join(f"word{i % 977}" for i in range(30_000))
SHARED = "This line is part of several documents"
ODD_TEXTS = ["", None, "   ", "\n\n", "one", "Same text here", "Same text here", "same text here", LONG, LONG + " end",
             "é" * 25, f"a\n{SHARED}\nb", f"  {SHARED.upper()}\t\nc", f"{SHARED}\n{SHARED}", "x" * 3000, "don't  stop\x0bnow"]


def frame(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, text, "extra", -1) for i, text in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def near_texts(seed=5, groups=12):
    rng, texts = random.Random(seed), []
    for g in range(groups):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([6, 40, 300]))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 60)):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(5000)}"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("keep, pick", [("largest", max), ("smallest", min)])
def test_exact_duplicates(spark, keep, pick):
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(frame(spark, ODD_TEXTS), keep=keep).collect()}
    assert len(got) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        same = [j for j, other in enumerate(ODD_TEXTS) if (other or "") == (text or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (pick(same), len(same), i == pick(same))
        assert got[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_exact_duplicates_of_rows_without_id_and_empty_table(spark):
    got = exact_dedup.exact_duplicates(frame(spark, ["a", "a", "b"], [None, 4, None])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 1, True), (0, 4, 2, False), (4, 4, 2, True)]
    assert exact_dedup.exact_duplicates(frame(spark, [])).count() == 0


def test_trie_spills_by_subtree_without_losing_copies():
    rng, trie, seen = random.Random(1), exact_dedup.Trie(), {}
    for i in range(2000):
        key = bytes(rng.choice(b"ab") for _ in range(rng.randrange(9)))
        trie.insert(key, i)
        seen.setdefault(key, []).append(i)
        if i == 1000:
            first = [*trie.take_largest()]
    merged = exact_dedup.Trie()
    for key, owner, count in [*first, *trie.take_all()]:
        merged.insert(key, owner, count)
    assert {k: (o, n) for k, o, n in merged.take_all()} == {k: (max(v), len(v)) for k, v in seen.items()}


def near_expected(texts, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        width = min(5, len(words))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set())
    part = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]):
                part = [min(part[i], part[j]) if p in (part[i], part[j]) else p for p in part]
    return [(i, len(s), part[i], part[i] == i) for i, s in enumerate(sets)]


@pytest.mark.parametrize("block", [512, 4])
def test_near_duplicates(spark, monkeypatch, block):
    """The same components, whether families fit into one block or need many."""
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", block)
    monkeypatch.setattr(near_dedup, "SHARED_MEMBERS", 1)
    texts = ODD_TEXTS + near_texts()
    got = near_dedup.near_duplicates(frame(spark, texts))
    assert sorted(map(tuple, got.collect())) == near_expected(texts, 85)


def test_texts_of_one_template_are_sent_in_proportion_to_their_number(spark, monkeypatch):
    """Texts that share most words but are not alike enough, with a near copy of every tenth."""
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", 16)
    monkeypatch.setattr(near_dedup, "SHARED_MEMBERS", 4)
    compared, sent = near_dedup._compared, []
    monkeypatch.setattr(near_dedup, "_compared",
                        lambda texts, members, percent: (sent.append(members.count()), compared(texts, members, percent))[1])
    template = " ".join(f"t{k}" for k in range(120))
    for n in (150, 300):
        own = [" ".join(f"u{i}x{k}" for k in range(50)) for i in range(n)]
        texts = [f"{template} {words}" for words in own] + [f"{template} {words} end" for words in own[::10]]
        got = near_dedup.near_duplicates(frame(spark, texts))
        assert sorted(map(tuple, got.collect())) == near_expected(texts, 85)
    assert len(sent) == 4 and sent[2] + sent[3] < 2.5 * (sent[0] + sent[1]) and sent[3] < 100


@pytest.mark.parametrize("percent", [50, 70, 80, 85, 95])
def test_pairs_at_any_threshold_are_missed_equally_rarely(spark, percent):
    docs = frame(spark, ["one text of some words"])
    signed = docs.select("doc_id", "text").mapInArrow(near_dedup._sign(near_dedup.bands_for(percent)),
                                                      "doc_id long, n_shingles long, set_id binary, bands array<long>")
    bands = signed.first()["bands"]
    assert len(set(bands)) == len(bands) and (1 - (percent / 100) ** near_dedup.BAND_ROWS) ** len(bands) < 1e-6


def test_near_duplicates_of_nothing(spark):
    assert near_dedup.near_duplicates(frame(spark, [])).count() == 0
    assert near_dedup.near_duplicates(frame(spark, [None, ""])).filter("kept and n_shingles = 0").count() == 2


def test_components(spark):
    links = [(1, 2), (2, 3), (3, 9), (9, 8), (8, 7), (20, 21), (21, 20), (5, 5)]
    got = components.components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, got.collect())) == [(1, 1), (2, 1), (3, 1), (7, 1), (8, 1), (9, 1), (20, 20), (21, 20)]


def test_components_of_a_chain_held_by_many_tasks(spark):
    links = [(i, i + 1) for i in range(300)]
    random.Random(3).shuffle(links)
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "256m")  # every stored file becomes a task of its own
    try:
        got = components.components(spark.createDataFrame(links, "a long, b long").repartition(12)).collect()
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(301)]


def lines_expected(texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()
    holders = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == i]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept).encode()


@pytest.mark.parametrize("bits", [1 << 20, 1 << 12])
def test_repeated_lines(spark, monkeypatch, bits):
    """A crowded filter suspects more lines but drops the same ones."""
    monkeypatch.setattr(line_dedup, "LEAST_BITS", bits)
    monkeypatch.setattr(line_dedup, "MOST_BITS", bits)
    monkeypatch.setattr(line_dedup, "SEGMENT_BYTES", 256)
    rng = random.Random(3)
    pool = [f"{'É' * (k % 5)} sentence number {k} of the pool" for k in range(60)] + ["short", ""]
    texts = ODD_TEXTS + ["\n".join(rng.choice(pool) for _ in range(rng.randrange(12))) for _ in range(60)]
    got = line_dedup.drop_repeated_lines(frame(spark, texts)).collect()
    assert sorted((r[0], r[1], r[2], bytes(r[3])) for r in got) == [*lines_expected(texts)]


def test_repeated_lines_of_nothing(spark):
    assert line_dedup.drop_repeated_lines(frame(spark, [])).count() == 0


def test_fingerprints_compare_edits(spark):
    rng = random.Random(2)
    text = " ".join(f"w{rng.randrange(9999)}" for _ in range(900))
    other = " ".join(f"v{rng.randrange(9999)}" for _ in range(900))
    edited = text[:2000] + "an inserted remark" + text[2000:]
    prints = [fingerprints.fingerprint(t.encode()) for t in (text, edited, other, text + text[:1500], "", "a")]
    row = spark.createDataFrame([prints], "a string, b string, c string, d string, e string, f string").select(
        *(fingerprints.likeness(F.col("a"), F.col(c)) for c in "abcdef")).first()
    assert row[0] == 1 and row[1] > 0.8 and row[2] < 0.2 and row[3] > 0.5 and row[4] == row[5] == 0
    empty = spark.createDataFrame([(prints[4], None)], "a string, b string").select(
        fingerprints.likeness(F.col("a"), F.col("a")), fingerprints.likeness(F.col("a"), F.col("b"))).first()
    assert tuple(empty) == (1.0, None)


def test_signature_does_not_depend_on_block_size(monkeypatch):
    raw = np.frombuffer(LONG.encode(), np.uint8)
    whole = fingerprints._signature(raw, 3000)
    monkeypatch.setattr(fingerprints, "BLOCK_BYTES", 5000)
    assert fingerprints._signature(raw, 3000) == whole


def test_fingerprints_of_repetitive_texts_stay_short(spark):
    texts = ["=-" * 500_000, "=-" * 499_000 + "end", "ab" * 500_000, "\n" * 1_000_000]
    prints = [fingerprints.fingerprint(text.encode()) for text in texts]
    assert max(map(len, prints)) < 3 * fingerprints.MOST_CHARACTERS
    row = spark.createDataFrame([prints], "a string, b string, c string, d string")
    started = time.monotonic()
    row.select(*(fingerprints.likeness(F.col("a"), F.col(c)) for c in "abcd")).first()
    assert time.monotonic() - started < 5  # planning included


def test_edit_resistance_of_documents_and_of_an_empty_table(spark, tmp_path):
    texts = ["", None, "same text", "same text", LONG, "é" * 90]
    frame(spark, texts).write.parquet(f"{tmp_path}/some/documents.parquet")
    got = {r.doc_id: r for r in fingerprints.edit_resistance(spark, f"{tmp_path}/some").collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = (text[:len(text) - half] + following[:half]).encode()
        assert got[i].edited_sha256 == hashlib.sha256(edited).hexdigest() and got[i].n_chars == len(text)
        assert got[i].fingerprint == fingerprints.fingerprint(text.encode())
        assert got[i].edited_fingerprint == fingerprints.fingerprint(edited) and 0 <= got[i].near_edited <= 1
    assert got[2].near_next == got[0].near_next == 1
    frame(spark, []).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert fingerprints.edit_resistance(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("ids", [[*range(50)], [7 * i - 100 for i in range(50)], [3]])
def test_each_document_meets_the_next(spark, ids):
    texts = [f"text {i}" for i in ids]
    rows = fingerprints.in_order_with_next(corpus.texts(frame(spark, texts, ids))).mapInArrow(
        fingerprints._edited, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                              "edited_fingerprint string, next_fingerprint string").collect()
    got = {r.doc_id: r.edited_sha256 for r in rows}
    assert len(rows) == len(ids)
    for k, (i, text) in enumerate(zip(ids, texts)):
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[(k + 1) % len(texts)][:half]
        assert got[i] == hashlib.sha256(edited.encode()).hexdigest()


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.ByteBpe(corpus.tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def test_byte_bpe_agrees_with_tiktoken(bpe):
    import tiktoken

    coder = tiktoken.Encoding("same", pat_str=byte_bpe.PRE_TOKEN, mergeable_ranks=bpe.rank, special_tokens={})
    rng = random.Random(4)
    texts = [t for t in ODD_TEXTS if t] + ["aet" * 4000, "".join(map(chr, range(1, 800)))] + [
        "".join(rng.choice("abeht  \n1é'漢") for _ in range(rng.randrange(80))) for _ in range(800)]
    for text in texts:
        ids = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == coder.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_byte_bpe_round_trip_of_a_table(spark):
    ranks = corpus.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    back = byte_bpe.decode(byte_bpe.encode(frame(spark, ODD_TEXTS), ranks), ranks).collect()
    assert {r.doc_id: bytes(r.text) for r in back} == {i: (t or "").encode() for i, t in enumerate(ODD_TEXTS)}


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    tokenizer = corpus.tokenizer_file("word_bpe_49k.json")
    texts = ODD_TEXTS + near_texts() + ["ΟΔΟΣ İx 12.5% (a,b).", "a\xa0b\x1cc d é"]
    rows = packing.pack(frame(spark, texts), tokenizer, size=256).collect()
    coder, sequences = Tokenizer.from_buffer(tokenizer), {}
    for i, text in enumerate(texts):
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in own] == [
            (k, at, len(ids[at:at + 256]), zlib.crc32(ids[at:at + 256].tobytes()))
            for k, at in enumerate(range(0, len(ids), 256))]
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 256 + 2
    assert packing.pack(frame(spark, []), tokenizer).count() == 0


def test_token_matrices_hold_every_document(spark):
    import tiktoken

    file = corpus.tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file.splitlines())}
    coder = tiktoken.Encoding("same", pat_str=byte_bpe.PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
    parts = {}
    for row in token_matrices.matrices(frame(spark, ODD_TEXTS), file, size=512).collect():
        ids, positions = (np.frombuffer(x, "<u4") for x in (row.input_ids, row.position_ids))
        assert len(ids) == len(positions) == 512 and row.cu_seqlens[-1] == row.n_tokens
        for doc_id, start, a, b in zip(row.doc_ids, row.starts, row.cu_seqlens, row.cu_seqlens[1:]):
            parts.setdefault(doc_id, {})[start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == [*range(b - a)]
    for i, text in enumerate(ODD_TEXTS):
        joined = [x for start in sorted(parts[i]) for x in parts[i][start]]
        assert joined == [*coder.encode_ordinary(text or ""), token_matrices.END_ID]


def test_best_fit_takes_the_fullest_sequence():
    packed = token_matrices.best_fit_decreasing([6, 5, 4, 3, 2, 10], 10)
    assert sorted(map(sorted, packed)) == [[0, 2], [1, 3, 4], [5]]


def test_toxicity_learns_misspelt_words(spark):
    """Made-up insults stand for real ones; the tested spellings are never in the training texts."""
    rng = random.Random(6)
    plain = lambda: [f"{rng.choice('bdfgklm')}{rng.choice('aeiou')}{rng.choice('nrst')}{rng.choice('aeiou')}" for _ in range(40)]
    docs, labels = [], []
    for i in range(1600):
        words = plain()
        if i % 4 == 0:
            for _ in range(2):
                words[rng.randrange(40)] = "zwoxel" + rng.choice(["head", "face", "s", "y", "ling", "", "dom", "ed"])
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    model = toxicity.fit(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame(labels + [(9999, 1), (3, None)], "doc_id long, toxic int"))
    toxic = [" ".join(plain()[:38] + ["zwoxelish", "zwoxelton"]) for _ in range(40)]
    clean = [" ".join(plain()) for _ in range(40)]
    got = frame(spark, toxic + clean + ["", None]).select(
        "doc_id", toxicity.scorer(spark, model)(F.col("text")).alias("s")).collect()
    scores = [r.s for r in sorted(got)]
    assert sum(s >= 0.5 for s in scores[:40]) >= 36 and sum(s >= 0.5 for s in scores[40:]) <= 4
    assert scores[80] == scores[81] < 0.5


def test_toxicity_on_documents_held_out(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = toxicity.document_toxicity(spark, folder).filter("held_out").join(
        corpus.table(spark, folder, "labels").select("doc_id", "toxic"), "doc_id")
    found = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert found[1] >= 0.6 and found[0] <= 0.03  # from about 350 toxic examples in four languages


def test_toxicity_without_labels(spark):
    none = toxicity.fit(frame(spark, ["a"]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert none.score("a") == pytest.approx(0)
