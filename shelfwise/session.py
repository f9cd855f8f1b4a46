"""Where jobs keep intermediate data.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` and streaming or
landing jobs write folders.  All of that goes under the shared folder the cluster
names in ``spark.checkpoint.dir``.  Only when the session names none (a laptop, a
test) do we set one below the warehouse folder, which is shared storage on a
cluster as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_shelfwise_checkpoints"
    sc.setCheckpointDir(configured)
    # setCheckpointDir adds a unique sub-folder; use the folder Spark really uses.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
