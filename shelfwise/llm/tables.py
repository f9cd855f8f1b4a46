"""Shared helpers of the corpus operators: reading tables, folds and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def fold(key: str, folds: int) -> Column:
    """The fold a row belongs to, by the checksum of its key's text; a missing key falls in that of ''."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def unused(rows: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores in front as it takes to differ from all columns of ``rows``."""
    taken = {c.lower() for c in rows.columns}
    return [next(n for i in range(1, len(taken) + 2) if (n := "_" * i + name) not in taken) for name in names]


#: Groups in which a label's rows are ranked before the final ranking.
SAMPLE_GROUPS = 64


def bounded_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` (key, label) rows of every label, chosen by the hash of the key.

    Rows are ranked inside groups of a label first, so its final ranking reads no more than
    ``SAMPLE_GROUPS * per_label`` rows however frequent the label is.
    """
    group = F.pmod(F.xxhash64(key, F.lit(1)), F.lit(SAMPLE_GROUPS))
    order = (F.xxhash64(key), F.col(key))
    in_group = F.row_number().over(Window.partitionBy(label, "_group").orderBy(*order))
    in_label = F.row_number().over(Window.partitionBy(label).orderBy(*order))
    named = rows.select(key, label, group.alias("_group")).where(F.col(key).isNotNull() & F.col(label).isNotNull())
    leading = named.withColumn("_rank", in_group).where(F.col("_rank") <= per_label)
    return leading.withColumn("_rank", in_label).where(F.col("_rank") <= per_label).drop("_rank", "_group")


#: Hash buckets of keys that may be broadcast: the size bound of ``split_by_keys``.
KEY_BUCKETS = 1 << 19


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may hold one of ``keys`` (a column of the same name), and rows that surely hold none.

    Only bucket numbers of the keys are broadcast, at most ``KEY_BUCKETS``.  A join of the first
    part with ``keys`` then spares the others the shuffle; the more keys, the fewer it spares.
    """
    (name,) = unused(rows, "bucket")
    bucket = F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int").alias(name)
    buckets = F.broadcast(keys.select(bucket).distinct())
    numbered = rows.select("*", bucket)
    return (numbered.join(buckets, name, "left_semi").drop(name), numbered.join(buckets, name, "left_anti").drop(name))
