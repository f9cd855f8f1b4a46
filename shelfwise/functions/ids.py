"""Dense sequence numbers at scale.

A global ``row_number()`` over an unpartitioned window moves every row into one
task.  Instead the rows are range-partitioned on the ordering key, sorted inside
each partition and numbered locally; a tiny table of per-partition counts (one
row per partition, so its size is bounded by the partition count, not the data)
gives each partition its offset.  The result equals the global rank.

The range-partitioned rows are checkpointed before they are used twice (for the
counts and for the numbers): two separate range shuffles could sample different
partition bounds, and the checkpoint also keeps the numbering stable when an
executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import work_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's index in its low 33 bits


def number_rows(df: DataFrame, order_by: list[str], name: str = "n",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ascending order of ``order_by``.

    The ordering key must be unique in ``df`` (number distinct rows).  Nulls sort
    first; strings sort in byte order.
    """
    spark = df.sparkSession
    work_root(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(partitions, *[F.col(c).asc_nulls_first() for c in order_by])
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order_by])
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id()
                    - F.shiftleft(F.col("_part").cast("bigint"), _LOCAL_BITS))
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna({"_offset": 0})
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_part", "_local", "_offset")
    )
