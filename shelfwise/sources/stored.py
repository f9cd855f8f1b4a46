"""Tables that loads bring up to date in any order.

``StoredRows`` is a set of rows: a load adds those that are not stored yet and writes nothing else, so
loading a day again changes nothing, and a load that stopped half-way is completed by the next.  Rows lie in
one folder per month (or per load day); a load reads only the folders it has rows for.

``StoredDimension`` keeps one row per key, that of the latest load, whatever order the loads come in.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.upsert import BATCH, batch_upsert
from shelfwise.session import work_root

NO_DATE = "none"


def month_of(date: str | Column) -> Column:
    """The folder of a date's month."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(NO_DATE))


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The files below ``path``, or None when nothing was ever stored there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class StoredRows:
    """A stored set of rows, in one folder per value of the column ``folder``.

    With ``like``, rows of the same columns, it can be read before anything is stored.
    """

    def __init__(self, spark: SparkSession, path: str, folder: str = "month", like: DataFrame | None = None):
        self.spark, self.path, self.folder, self.like = spark, path, folder, like

    def read(self) -> DataFrame:
        if self.like is None:
            return self.spark.read.parquet(self.path)
        stored = read_stored(self.spark, self.path, self.like.schema)
        return self.like.limit(0) if stored is None else stored

    def add(self, rows: DataFrame, folders: list | None = None) -> DataFrame:
        """Store the rows that are not stored yet, and return them.

        ``rows`` must be distinct; nulls count as equal.  A caller that knows the folders they lie in saves looking for them.
        """
        work_root(self.spark)
        rows = rows.select(*(c for c in rows.columns if c != self.folder), self.folder)
        stored = read_stored(self.spark, self.path, rows.schema)
        if stored is not None:
            if folders is None:
                rows = rows.checkpoint()
                folders = [r[0] for r in rows.select(self.folder).distinct().collect()]
            rows = rows.subtract(stored.where(F.col(self.folder).isin(folders))).checkpoint()
            if rows.isEmpty():
                return rows
        self._gathered(rows).write.mode("append").partitionBy(self.folder).parquet(self.path)
        return rows if stored is not None else self.spark.read.schema(rows.schema).parquet(self.path)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """The rows dealt to tasks so that each folder gets few files.

        Streams with state run without adaptive execution, which alone follows the hint.  Ranges split a large folder as well.
        """
        if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            return rows.hint("rebalance", self.folder)
        return rows.repartitionByRange(self.folder, *(c for c in rows.columns if c != self.folder))


class StoredDimension:
    """One row per key from the newest load that was accepted.

    A load is the rows of one branch and day.  One that holds two different rows for a key is not applied; when later
    rows of the same load bring such a conflict, its keys fall back to the load before.  The candidate rows of all
    loads are kept for that, and each table row remembers its load.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, values: list[str]):
        self.spark, self.path, self.key, self.values = spark, path, key, values
        self.candidates = StoredRows(spark, f"{path}/candidates", "load_date")
        self.schema = T.StructType([T.StructField(c, T.StringType()) for c in (key, *values, "branch_id")] + [T.StructField("load_date", T.DateType())])

    def version(self) -> int | None:
        versions = read_stored(self.spark, f"{self.path}/versions", T.StructType([T.StructField("version", T.LongType())]))
        return None if versions is None else versions.agg(F.max("version")).first()[0]

    def folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _table(self) -> DataFrame:
        version = self.version()
        stored = None if version is None else read_stored(self.spark, self.folder(version), self.schema)
        return self.spark.createDataFrame([], self.schema) if stored is None else stored

    def read(self) -> DataFrame:
        return self._table().drop("load_date")

    def conflicts(self) -> DataFrame:
        """Keys with different rows in one load, with that load."""
        return batch_upsert(self._history(), self.key, self.values).conflicts

    def _history(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.candidates.path)

    def load(self, candidates: DataFrame) -> int:
        """Apply loads (key, values, branch_id and load_date); returns how many rows of the table changed or went."""
        # Candidates can be a micro-batch, whose files every use would read again.
        rows = candidates.select(self.schema.names).distinct().checkpoint()
        touched = rows.select(*BATCH).distinct().checkpoint()
        days = [r[0] for r in touched.select("load_date").distinct().collect()]
        self.candidates.add(rows, days)
        loads = batch_upsert(self._history().where(F.col("load_date").isin(days)).join(touched, BATCH, "left_semi"), self.key, self.values)
        rejected = loads.conflicts.select(*BATCH).distinct().withColumn("fell", F.lit(True))

        # Each key's row before and after, made in one pass over the table.  At most the loads at hand are rejected, so these are few.
        row = F.struct(*BATCH, *self.values)
        before = self._table().join(F.broadcast(rejected), BATCH, "left").select(F.col(self.key).alias("old_key"), row.alias("old"), "fell")
        loaded = loads.ordered.select(self.key, row.alias("new"))
        standing = F.when(F.col("fell").isNull(), F.col("old"))
        merged = before.join(loaded, F.col("old_key").eqNullSafe(F.col(self.key)), "full_outer").select(
            F.coalesce(self.key, "old_key").alias(self.key), "old", "fell", F.greatest(standing, "new").alias("new")).checkpoint()
        fallen = merged.where("fell").select(self.key)
        if not fallen.isEmpty():
            earlier = batch_upsert(self._history(), self.key, self.values).ordered.join(fallen, self.key, "left_semi").select(self.key, row.alias("earlier"))
            merged = merged.join(earlier, self.key, "left").withColumn("new", F.greatest("new", "earlier")).checkpoint()
        changed = merged.where(~F.col("old").eqNullSafe(F.col("new"))).count()
        if changed or self.version() is None:
            self._store(merged.where(F.col("new").isNotNull()).select(self.key, "new.*"))
        return changed

    def _store(self, rows: DataFrame) -> None:
        """Write a new version completely, then name it as the current one."""
        version = (self.version() or 0) + 1
        rows.select(self.schema.names).write.mode("overwrite").parquet(self.folder(version))
        self.spark.range(version, version + 1).toDF("version").coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
