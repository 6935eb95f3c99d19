"""From raw documents to packed training sequences, in stages that each write their result.

``run`` applies the stages to the documents table. Every stage reads what the one
before it kept, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import corpus, exact_dedup, near_dedup, packing, toxicity
from keyedflow.session import job


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` without those that ``verdicts`` (doc_id, kept) rejects; rows without an id stay."""
    rejected = corpus.stored(verdicts.filter("not kept").select(F.col("doc_id").alias("rejected_id")).distinct(), "rejected")
    return docs.join(rejected, docs["doc_id"] == rejected["rejected_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    score = toxicity.scorer(spark, toxicity.fit(docs, corpus.table(spark, tables_dir, "labels")))
    return docs.filter(score(docs["text"]) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the largest id."""
    return _without(docs, exact_dedup.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the least id."""
    return _without(docs, near_dedup.near_duplicates(docs, percent=80))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each remaining document lies among sequences of 4096 tokens."""
    return packing.pack(docs, corpus.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


@job
def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table after all stages."""
    docs = corpus.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = corpus.stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
