"""Language identification by known words, with shorter and shorter n-grams for the rest.

A word that the model knows counts with its log frequency in each language. Any other
word is cut into character n-grams, its ends marked; the longest length at which the
model knows some n-gram decides, with the mean over those n-grams. Frequencies are
counted in Spark over a bounded sample of labelled rows.
"""

from __future__ import annotations

import functools
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import corpus
from keyedflow.session import job

#: Labelled rows to count words in, for each language; of a larger table, those with certain hashes of their id.
SAMPLE = 3_000
#: Frequencies that the model keeps of words, and as many of n-grams: the highest ones.
MOST_FREQUENCIES = 150_000
LONGEST_GRAM, LONGEST_WORD = 5, 40
#: What a language without a word or n-gram counts as having seen of it.
UNSEEN = 0.3
UNKNOWN = "und"
WORDS_HELD = 200_000


@functools.cache
def _words():
    import regex

    return regex.compile(r"\p{L}[\p{L}\p{M}]*").findall


def words(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    return _words()((text or "").lower())


def grams(word: str, n: int) -> list[str]:
    marked = f"^{word}$" if n > 1 else word
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Log frequencies per language from (lang, feature, n) counts, and the language of a text."""

    def __init__(self, languages: list[str], known_words: pd.DataFrame, known_grams: pd.DataFrame):
        self.languages = languages  # the one with most rows first
        #: By the length of n-grams, 0 for words: the line of each known one in a table of log frequencies.
        self.lines: dict[int, dict[str, int]] = {}
        self.tables: dict[int, np.ndarray] = {}
        for found in (known_words.assign(size=0), known_grams.assign(size=known_grams["feature"].str.len())):
            for size, counts in found.groupby("size"):
                line, names = pd.factorize(counts["feature"])
                at = pd.Index(languages).get_indexer(counts["lang"])
                seen = np.full((len(names), len(languages)), UNSEEN)
                seen[line, at] = counts["n"]
                self.lines[size] = dict(zip(names, range(len(names))))
                self.tables[size] = np.log(seen / (np.bincount(at, counts["n"], len(languages)) + 1)).astype(np.float32)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("rows", "scores")}

    def word_scores(self, word: str) -> np.ndarray:
        """How well a word fits each language."""
        line = self.lines[0].get(word)
        if line is not None:
            return self.tables[0][line]
        for n in range(LONGEST_GRAM, 0, -1):
            lines = self.lines.get(n, {})
            if known := [lines[gram] for gram in grams(word, n) if gram in lines]:
                return self.tables[n][known].sum(0) / len(known)
        return np.zeros(len(self.languages))

    def _row(self, word: str) -> int:
        if word not in self.rows:
            self.scores[len(self.rows)] = self.word_scores(word)
            self.rows[word] = len(self.rows)
        return self.rows[word]

    def language_of(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability among those known; UNKNOWN and 0 without a letter."""
        found = words(text)
        if not found or not self.languages:
            return UNKNOWN, 0.0
        if not hasattr(self, "rows"):
            self.rows, self.scores = {}, np.empty((WORDS_HELD, len(self.languages)))
        total = np.zeros(len(self.languages))
        for at in range(0, len(found), WORDS_HELD // 2):
            part = found[at:at + WORDS_HELD // 2]
            if len(self.rows) + len(part) > WORDS_HELD:
                self.rows.clear()
            known = self.rows
            total += self.scores[[known[w] if w in known else self._row(w) for w in part]].sum(0)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


_COUNTED = pa.schema([("lang", pa.string()), ("feature", pa.string()), ("n", pa.int64())])


def _count_words(parts):
    def rows():
        counts: dict[str, Counter] = {}
        for part in parts:
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
                counts.setdefault(lang, Counter()).update(words(text))
            if sum(map(len, counts.values())) > WORDS_HELD:
                yield from flushed(counts)
                counts = {}
        yield from flushed(counts)

    def flushed(counts):
        return ((lang, word, n) for lang, found in counts.items() for word, n in found.items())

    return corpus.batches(rows(), _COUNTED, lambda row: len(row[1]))


def fit(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
        sample: int = SAMPLE) -> LanguageModel:
    """A model from the rows of ``labelled`` that have a language.

    Of each language about ``sample`` rows are used, chosen by a hash of their id. What
    comes to the driver are the MOST_FREQUENCIES highest counts of words and of n-grams.
    Without a labelled row the model calls every text UNKNOWN. Null texts have no words;
    repeated rows count each; other columns are ignored.
    """
    rows = labelled.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                           F.col(lang_column).alias("lang")).filter("lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    if not languages:
        none = pd.DataFrame({"lang": [], "feature": [], "n": []}).astype({"feature": str})
        return LanguageModel([], none, none)
    shares = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, sample / sizes[lang]))))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20)
    counted = corpus.stored(
        rows.filter(chosen).select("lang", "text").mapInArrow(_count_words, "lang string, feature string, n long")
        .groupBy("lang", "feature").agg(F.sum("n").alias("n")), "words")

    def pieces(n: int) -> Column:
        marked = F.concat(F.lit("^"), "feature", F.lit("$")) if n > 1 else F.col("feature")
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1)))
        return F.when(F.length(marked) >= n, F.transform(starts, lambda i: F.substring(marked, i, F.lit(n)))) \
                .otherwise(F.array().cast("array<string>"))

    short = counted.filter(F.length("feature") <= LONGEST_WORD)
    in_grams = (short.select("lang", "n", F.explode(F.flatten(F.array(*map(pieces, range(1, LONGEST_GRAM + 1))))).alias("feature"))
                .groupBy("lang", "feature").agg(F.sum("n").alias("n")))

    def highest(counts: DataFrame) -> pd.DataFrame:
        return counts.select("lang", "feature", "n").orderBy(F.desc("n"), "lang", "feature").limit(MOST_FREQUENCIES).toPandas()

    return LanguageModel(languages, highest(short), highest(in_grams))


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> Column:
    """A struct column (lang_pred, score) for the text column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([*map(shared.value.language_of, texts)], columns=["lang_pred", "score"])

    return language(docs[text_column])


@job
def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from a model that has not seen a quarter of them.

    ``held_out`` marks that quarter, on which the accuracy can be measured.
    """
    docs = corpus.table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(docs, model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")
