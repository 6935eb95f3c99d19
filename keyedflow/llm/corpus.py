"""Reading text tables and handing them to Python in batches of bounded size."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.session import run_dir

BATCH_BYTES = 8 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name``; Python workers get its rows in small Arrow batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id long, text binary in UTF-8): a null text is empty, other columns stay out."""
    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared checkpoint folder and read back.

    Later steps start from the stored rows, also after executors are lost.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, from ``folder`` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def batches(rows: Iterable[tuple], schema: pa.Schema, size_of=None,
            most_rows: int = 5000) -> Iterator[pa.RecordBatch]:
    """Record batches of the rows, cut at ``most_rows`` or BATCH_BYTES by ``size_of(row)``."""
    held, n_bytes = [], 0
    for row in rows:
        held.append(row)
        n_bytes += size_of(row) if size_of else 0
        if len(held) >= most_rows or n_bytes >= BATCH_BYTES:
            yield _batch(held, schema)
            held, n_bytes = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
