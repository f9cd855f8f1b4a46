"""Association rules: which products make another one likely in the same basket."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES = "antecedent array<string>, consequent string, baskets bigint, confidence double, lift double"


def basket_rules(lines: DataFrame, least: int = 10, share: float = 1 / 200) -> DataFrame:
    """One rule per frequent set of products and product in it: how likely the others make that product.

    A set, of any size, is frequent when ``least`` baskets and this ``share`` of all baskets hold it.  Quantities do not matter.
    """
    baskets = (lines.where(F.col("product_id").isNotNull()).groupBy("invoice_id").agg(F.collect_set("product_id").alias("items"))
               .select("items").persist())
    total = baskets.count()
    if not total:
        baskets.unpersist()
        return lines.sparkSession.createDataFrame([], RULES)
    needed = max(least, math.ceil(round(share * total, 6)))
    # Half a basket below the bound, so that rounding cannot move it.
    frequent = FPGrowth(minSupport=min(1.0, (needed - 0.5) / total)).fit(baskets).freqItemsets.select(F.array_sort("items").alias("items"), "freq").checkpoint()
    baskets.unpersist()
    frequent = frequent.where(F.col("freq") >= needed)
    rules = frequent.where(F.size("items") > 1).select("items", F.col("freq").alias("baskets"), F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "baskets")
    others = frequent.select(F.col("items").alias("antecedent"), F.col("freq").alias("with_others"))
    single = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("alone"))
    confidence = F.col("baskets") / F.col("with_others")
    return rules.join(others, "antecedent").join(single, "consequent").select(
        "antecedent", "consequent", "baskets", confidence.alias("confidence"), (confidence * total / F.col("alone")).alias("lift"))
