"""Small helpers for tables kept as Parquet folders: listings, commits, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def committed_versions(spark: SparkSession, store_dir: str) -> list[tuple[int, str]]:
    """Committed version folders ``v=<n>-<label>`` of a store, oldest first.

    A version counts only once its write finished (``_SUCCESS`` present), so a
    crash mid-write leaves the previous version current.
    """
    out = []
    for name in list_names(spark, store_dir):
        if name.startswith("v=") and exists(spark, f"{store_dir}/{name}/_SUCCESS"):
            out.append((int(name[2:].split("-", 1)[0]), name))
    return sorted(out)


def stored(df: DataFrame, path: str) -> DataFrame:
    """The rows written to ``path`` and read back: computed once, and of a size that Spark knows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merge_by_id(spark: SparkSession, rows: DataFrame, table_dir: str, id_cols: list[str]) -> int:
    """Append the rows whose id the table does not hold yet; returns rows added.

    Rows sharing an id are copies, so a ``distinct`` stores them once (as a
    hash aggregate), and re-running adds nothing. The number comes from the
    files' own row counts, so the rows are neither cached nor computed twice.
    """
    fresh, held = rows.distinct(), 0
    if exists(spark, f"{table_dir}/_SUCCESS"):
        stored = spark.read.parquet(table_dir)
        fresh, held = fresh.join(stored.select(*id_cols), id_cols, "left_anti"), stored.count()
    fresh.write.mode("append").parquet(table_dir)
    return spark.read.parquet(table_dir).count() - held
