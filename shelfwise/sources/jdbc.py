"""A relational warehouse as source and sink, through Spark's JDBC data source.

Appends write through at most ``max_connections`` parallel connections in
batches; replacing a table asks the database to truncate it, so its definition
(keys, indexes, grants) survives.  Reads push a whole query to the database, or
split a table scan over a numeric column into parallel range reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, query: str | None = None, table: str | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Rows of a query (run in the database) or of a table, optionally read in ranges."""
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def sink_jdbc_append(df: DataFrame, url: str, table: str, max_connections: int = 8, batch_size: int = 1000,
                     properties: dict | None = None) -> None:
    """Append rows, capping the number of concurrent connections without counting rows first."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("numPartitions", max_connections).option("batchsize", batch_size)
     .options(**(properties or {})).mode("append").save())


def sink_jdbc_replace(df: DataFrame, url: str, table: str, max_connections: int = 8, batch_size: int = 1000,
                      properties: dict | None = None) -> None:
    """Replace a table's rows, truncating rather than dropping it.

    ``df`` must not read from the table it replaces; stage it first (write it to
    files and read it back) when it does.
    """
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("numPartitions", max_connections).option("batchsize", batch_size).option("truncate", True)
     .options(**(properties or {})).mode("overwrite").save())
