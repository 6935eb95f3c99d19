"""Toxicity scores from subword embeddings and a linear softmax.

A word is the mean of the vectors of its character n-grams, a text the mean of its
distinct words, and a softmax over two classes gives the score. Words that were
never seen, such as misspelt or inflected insults, share n-grams with words that
were. Embeddings and softmax are trained together, in numpy, on a bounded sample of
labelled texts; scoring runs where the texts are read.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import corpus
from keyedflow.session import job

#: Labelled texts to train on, at most: toxic ones, and clean ones.
SAMPLE = {1: 1500, 0: 4500}
NGRAMS = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 8
#: Texts that training goes through, each as often as that takes.
UPDATES, RATE, SOFTMAX_RATE = 30_000, 300.0, 0.05
#: Words without a vector that count in every mean, so that a few words prove little.
BLANK_WORDS = 30
WORDS_AT_ONCE, WORDS_HELD = 50_000, 500_000
HELD_OUT_FOLDS = 5

_words = re.compile(r"\w+").findall


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of the words, marked at both ends: the index of the word and the bucket of each."""
    marked = [f"<{word}>".encode("utf-8", "replace") for word in words]
    raw = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    sizes = np.array([len(m) for m in marked])
    owner = np.repeat(np.arange(len(marked), dtype=np.int32), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(raw))
    owners, buckets = [], []
    for n in NGRAMS:
        total = np.full(max(0, len(raw) - n + 1), n, np.uint64)
        for k in range(n):
            total = total * np.uint64(0x100000001B3) + raw[k:k + len(total)]
        whole = left[:len(total)] >= n
        owners.append(owner[:len(total)][whole])
        buckets.append((total[whole] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
    return np.concatenate(owners), np.concatenate(buckets)


@dataclass
class Model:
    """What each n-gram bucket adds to the score, in the log-odds of a text's mean, and the constant."""

    weights: np.ndarray
    bias: float
    known: dict[str, float] = field(default_factory=dict)

    def learn_words(self, words: set[str]) -> None:
        if len(self.known) > WORDS_HELD:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        for at in range(0, len(new), WORDS_AT_ONCE):
            part = new[at:at + WORDS_AT_ONCE]
            owner, bucket = subwords(part)
            total = np.bincount(owner, self.weights[bucket], len(part))
            self.known.update(zip(part, (total / np.maximum(1, np.bincount(owner, minlength=len(part)))).tolist()))

    def score(self, text: str | None) -> float:
        """The probability that the text is toxic; 0 for a text without words."""
        words = set(_words((text or "").lower()))
        if not words:
            return 0.0
        if not words <= self.known.keys():
            self.learn_words(words)
        mean = math.fsum(map(self.known.__getitem__, words)) / (len(words) + BLANK_WORDS)
        return 1 / (1 + math.exp(-min(max(mean + self.bias, -500), 500)))


def _bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of a text and the share of each in its mean vector."""
    words = sorted(set(_words((text or "").lower())))
    if not words:
        return np.empty(0, np.int32), np.empty(0)
    owner, bucket = subwords(words)
    share = 1 / np.bincount(owner, minlength=len(words))[owner] / (len(words) + BLANK_WORDS)
    distinct, at = np.unique(bucket, return_inverse=True)
    return distinct, np.bincount(at, share).astype(np.float32)


def train(texts: list[str | None], toxic: list[int]) -> Model:
    """Fit embeddings and softmax text by text, both classes weighing the same.

    Without texts of both classes nothing can be learnt, and every score is that of
    the one class there is, or 0 without any text.
    """
    vectors = np.zeros((1 << BUCKET_BITS, DIMENSIONS))
    n_toxic = sum(toxic)
    if not 0 < n_toxic < len(toxic):
        return Model(vectors[:, 0], 500.0 if n_toxic else -500.0)
    random = np.random.default_rng(7)
    softmax, bias = random.normal(0, DIMENSIONS ** -0.5, DIMENSIONS), 0.0  # toxic less clean
    bags, weight = [*map(_bag, texts)], {1: len(toxic) / n_toxic / 2, 0: len(toxic) / (len(toxic) - n_toxic) / 2}
    rounds = math.ceil(UPDATES / len(bags))
    rate, step = RATE, RATE / (rounds * len(bags))
    for _ in range(rounds):
        for i in random.permutation(len(bags)):
            bucket, share = bags[i]
            mean = share @ vectors[bucket]
            odds = min(max(mean @ softmax + bias, -30), 30)
            error = weight[toxic[i]] * (1 / (1 + math.exp(-odds)) - toxic[i])
            vectors[bucket] -= np.outer(rate * error * share, softmax)
            softmax = softmax - SOFTMAX_RATE * error * mean
            bias -= SOFTMAX_RATE * error
            rate -= step
    return Model((vectors @ softmax).astype(np.float32), float(bias))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in five, by a checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % HELD_OUT_FOLDS == 0


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on (doc_id, text) by (doc_id, toxic), leaving out documents held out for testing.

    Of each class, as many documents as SAMPLE allows are used, those with the least
    hash of their id. Labels other than 0 and 1, and labels without a document, are ignored.
    """
    usable = labels.select(F.col("doc_id").cast("long").alias("labelled"), F.col("toxic").cast("int").alias("toxic")) \
        .filter(F.col("toxic").isin(0, 1) & F.col("labelled").isNotNull() & ~held_out(F.col("labelled")))
    toxic, clean = (usable.filter(F.col("toxic") == kind).orderBy(F.xxhash64("labelled"), "labelled").limit(SAMPLE[kind])
                    for kind in (1, 0))
    texts = docs.select(F.col("doc_id").alias("labelled"), F.col("text"))
    rows = texts.join(F.broadcast(toxic.union(clean)), "labelled").select("labelled", "text", "toxic").collect()
    rows.sort(key=lambda row: (row["labelled"], row["text"] or ""))
    return train([row["text"] for row in rows], [row["toxic"] for row in rows])


def scorer(spark: SparkSession, model: Model):
    """A function from a text column to its score from 0 to 1; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype(float)

    return lambda text: score(F.coalesce(text, F.lit("")))


@job
def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, by a model trained on the labelled ones."""
    docs = corpus.table(spark, tables_dir, "documents")
    model = fit(docs, corpus.table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        scorer(spark, model)(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
