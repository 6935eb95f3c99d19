"""The corpus pipeline on a few rows. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_apply_in_order(spark, tmp_path):
    rng = random.Random(8)
    prose = lambda n: [f"{rng.choice('bdfgklm')}{rng.choice('aeiou')}{rng.choice('nrst')}{rng.randrange(90)}" for _ in range(n)]
    docs = []
    for i in range(240):
        words = prose(60)
        if i % 4 == 0:
            words[5:5] = ["zwoxelhead", "zwoxels"]
        docs.append((i, " ".join(words)))
    clean = " ".join(prose(200))
    docs += [(1000, clean), (1001, clean), (1002, clean + " more"), (1003, ""), (None, "a text without an id")]
    tables = str(tmp_path)
    spark.createDataFrame([(*d, "en", "s", 1, "x") for d in docs],
                          "doc_id long, text string, lang string, source string, n_chars long, rejected_id string") \
        .write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(240)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tables}/labels.parquet")

    columns = None
    kept = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = columns or kept.columns
        kept = stage(spark, kept, tables)
        assert kept.columns == columns, name
    ids = {r.doc_id for r in kept.collect()}
    assert len([i for i in range(240) if i % 4 == 0 and i in ids]) <= 6
    assert len([i for i in range(240) if i % 4 and i in ids]) >= 174
    assert ids & {1000, 1001, 1002} == {1001} and {1003, None} <= ids
    packed = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids
