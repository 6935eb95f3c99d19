"""Alignment of two tokenizers against a direct computation over token bytes. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from keyedflow.llm import alignment, corpus

TEXTS = ["", None, "One text", "One text", "ababab" * 50, "naïve café – “quoted” 漢字かな 🙂🙂 end", " two  spaces\n\n\tand more ",
         "a▁b has the piece mark", "0x41 <0x41> <s> </s> <|endoftext|> <unk>", "\x00\x01 control", "x" * 5000, "=" * 3001 + "-" * 77,
         "unbelievably internationalisation of tokenizers", "é" * 300, "line\r\nline sep nbsp"]


def more_texts(n=60):
    rng = random.Random(9)
    parts = ["tion", "er", "the ", " ", "an", "É", "über", "漢", "12", ",", "\n", "  ", "qu", "xyz", "Hello", "🙂"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(n)]


def bytes_of_piece(model, i: int) -> bytes:
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


def expected(texts):
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    # The byte-level alphabet: printable bytes are themselves, all others follow from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbol = {chr(b): b for b in printable} | {
        chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    assert set(symbol) == set(ByteLevel.alphabet())
    rows, holders = [], Counter()
    for text in texts:
        groups = []
        if text:
            sides = []
            for ids, spell in ((first.encode(f" {text}", add_special_tokens=False).ids,
                                lambda i: bytes(symbol[c] for c in first.id_to_token(i))),
                               (second.encode(text), lambda i: bytes_of_piece(second, i))):
                end, ends = 0, []
                for i in ids:
                    end += len(spell(i))
                    ends.append((end, i))
                sides.append((b"".join(map(spell, ids)), ends))
            if sides[0][0] == sides[1][0] == f" {text}".encode():
                start = 0
                for cut in sorted({e for e, _ in sides[0][1]} & {e for e, _ in sides[1][1]}):
                    groups.append([[i for e, i in ends if start < e <= cut] for _, ends in sides])
                    start = cut
        links = Counter((a, b) for a_ids, b_ids in groups for a in a_ids for b in b_ids)
        holders.update(links.keys())
        rows.append((groups, links))
    best = {}
    for (a, _), n in holders.items():
        best[a] = max(best.get(a, 0), n)
    for groups, links in rows:
        named = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links.total(),
               sum(n for pair, n in links.items() if holders[pair] == best[pair[0]]),
               sum(n * holders[pair] for pair, n in links.items()), hashlib.sha256(named.encode()).hexdigest() if groups else "")


def files():
    return corpus.tokenizer_file("byte_bpe_50k.tiktoken"), corpus.tokenizer_file("piece_bpe_32k.model")


@pytest.mark.parametrize("block", [1 << 20, 200])
def test_alignment_equals_a_direct_computation(spark, monkeypatch, block):
    """The same, whether all documents share a block or need many."""
    monkeypatch.setattr(alignment, "BLOCK_TOKENS", block)
    texts = TEXTS + more_texts()
    docs = spark.createDataFrame([(i, t, -1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a int, pair string")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align(docs.repartition(3), *files()).collect()}
    assert [got[i] for i in range(len(texts))] == [*expected(texts)]


def test_links_do_not_depend_on_how_many_pairs_are_listed_at_a_time(monkeypatch):
    coders = alignment.tokenizers(*files())

    def links():
        return [[x.tolist() for x in (d.pairs, d.times, d.same, d.same_times)]
                for d in (alignment.Aligned(coders, text or "") for text in TEXTS)]

    whole = links()
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", 3)
    assert links() == whole and any(pairs for pairs, *_ in whole)


def test_alignment_of_rows_without_id_or_text_and_of_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([(None, "same words"), (None, "same words"), (3, None)], "doc_id long, text string")
    rows = sorted(alignment.align(docs, *files()).collect(), key=str)
    assert [r.doc_id for r in rows] == [3, None, None] and rows[1] == rows[2]
    assert tuple(rows[0]) == (3, 0, 0, 0, 0, 0, 0, "") and rows[1].count_sum == 2 * rows[1].n_links
    docs.limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert alignment.document_alignment(spark, scratch).count() == 0
