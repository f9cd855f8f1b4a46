"""Dimension upserts: apply landed batches in order, the whole incoming row winning.

A batch is the rows landed for one (branch_id, load_date).  Batches apply in
order of load_date, then branch_id.  A batch that carries two different rows for
one key is rejected as a whole.  The result equals replaying the batches one by
one, but it is computed in one pass:

1. per (batch, key), the smallest and largest candidate row (a partial
   aggregate, so a hot key never lands whole in one task);
2. a batch is rejected when any of its keys has smallest != largest;
3. per key, the candidate of the latest applied batch wins (``max_by``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = ["load_date", "branch_id"]


@dataclass
class UpsertResult:
    ordered: DataFrame     # key, value columns, branch_id and load_date of the winning batch
    conflicts: DataFrame   # load_date, branch_id, key of every conflicting id in a rejected batch

    @property
    def table(self) -> DataFrame:
        return self.ordered.drop("load_date")


def batch_upsert(candidates: DataFrame, key: str, values: list[str]) -> UpsertResult:
    """Replay landed batches of ``candidates``."""
    row = F.struct(*[F.col(v) for v in values])
    per_key = candidates.groupBy(*BATCH, key).agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    conflicts = per_key.where(~F.col("lo").eqNullSafe(F.col("hi"))).select(*BATCH, key)
    rejected = conflicts.select(*BATCH).distinct()
    applied = per_key.join(rejected, BATCH, "left_anti")
    winner = applied.groupBy(key).agg(F.max_by(F.struct("lo", *BATCH), F.struct(*BATCH)).alias("w"))
    return UpsertResult(winner.select(key, *[F.col(f"w.lo.{v}").alias(v) for v in values], "w.branch_id", "w.load_date"), conflicts)


PRODUCT_VALUES = ["label", "description", "type"]
CUSTOMER_VALUES = ["first_name", "last_name"]
