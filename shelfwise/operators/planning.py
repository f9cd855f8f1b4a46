"""What to order, move or mark down: stock on hand against the rate at which it sells.

A branch sells the lots of a product earliest expiry first.  How much of each lot goes before it expires
follows from two running values over its lots, so no lot waits for the one before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["branch_id", "product_id"]


def daily_rates(lines: DataFrame, as_of: str, window: int = 28) -> DataFrame:
    """Units a branch sold of a product per day, over the ``window`` days that end with ``as_of``; at least 0."""
    end = F.lit(as_of).cast("date")
    recent = lines.where(F.col("date").between(F.date_sub(end, window - 1), end) & F.col("product_id").isNotNull())
    return recent.groupBy(*PAIR).agg(F.greatest(F.lit(0.0), F.sum("quantity") / window).alias("daily_rate"))


def expected_sales(lots: DataFrame, days: Column | str = "days_to_expiry") -> DataFrame:
    """``lots`` (with ``daily_rate``) and ``sold``, the units of each that sell within its ``days``.

    By the last of a lot's days the lots up to it have sold no more than rate x days units together, and no more than they
    hold.  The total over the lots so far is therefore their stock, less the most by which the stock up to any
    earlier lot exceeded what could be sold in its time.
    """
    order = Window.partitionBy(*PAIR).orderBy("expiry_date", "shipment_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = F.col(days) if isinstance(days, str) else days
    stock = lots.withColumn("_stock", F.sum("qty_remaining").over(so_far))
    total = F.col("_stock") + F.least(F.lit(0.0), F.min(F.col("daily_rate") * days - F.col("_stock")).over(so_far))
    return (stock.withColumn("_total", total)
            .withColumn("sold", F.greatest(F.lit(0.0), F.col("_total") - F.coalesce(F.lag("_total").over(order), F.lit(0.0))))
            .drop("_stock", "_total"))


def rated_lots(lots: DataFrame, rates: DataFrame) -> DataFrame:
    """Lots on hand that were counted, with their product's daily rate."""
    return lots.where(F.col("qty_remaining").isNotNull()).join(rates, PAIR, "left").fillna({"daily_rate": 0.0})


def waste_risk(lots: DataFrame, rates: DataFrame) -> DataFrame:
    """Units of each lot likely sold, and likely left, at its expiry if sales go on at the recent rate."""
    return expected_sales(rated_lots(lots, rates)).select(
        "shipment_id", "branch_id", "product_id", "expiry_date", "days_to_expiry", "qty_remaining", "daily_rate",
        F.round("sold", 3).alias("expected_sold"), F.round(F.col("qty_remaining") - F.col("sold"), 3).alias("expected_waste"))


def reorder_plan(lots: DataFrame, rates: DataFrame, cover: int = 7) -> DataFrame:
    """Units to order per branch and product for the next ``cover`` days, beyond what sellable stock serves."""
    served = expected_sales(rated_lots(lots, rates), F.least("days_to_expiry", F.lit(cover))).groupBy(*PAIR).agg(
        F.sum("qty_remaining").alias("on_hand"), F.sum("sold").alias("usable"))
    demand = F.col("daily_rate") * cover
    return (rates.where(F.col("daily_rate") > 0).join(served, PAIR, "left").fillna({"on_hand": 0, "usable": 0.0})
            .select(*PAIR, F.round("daily_rate", 3).alias("daily_rate"), F.round(demand, 3).alias("demand"), "on_hand",
                    F.round("usable", 3).alias("usable"), F.ceil(F.round(demand - F.col("usable"), 3)).alias("order_units")))


def stock_transfers(risk: DataFrame, orders: DataFrame, cover: int = 7) -> DataFrame:
    """Lots to send to branches that would order their product otherwise: (product, lot, sender, receiver, units).

    Spare units line up by expiry and needed ones by size of the order; a lot serves the branches whose places in the
    line overlap its own.
    """
    spare = risk.where(F.col("days_to_expiry") >= cover).withColumn("units", F.floor("expected_waste")).where(F.col("units") > 0)
    needed = orders.where(F.col("order_units") > 0)

    def lined_up(rows: DataFrame, units: str, end: str, *order: Column | str) -> DataFrame:
        places = Window.partitionBy("product_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.withColumn(end, F.sum(units).over(places))

    spare = lined_up(spare, "units", "spare_end", "expiry_date", "shipment_id").select(
        "product_id", "shipment_id", F.col("branch_id").alias("from_branch"), (F.col("spare_end") - F.col("units")).alias("spare_start"), "spare_end")
    needed = lined_up(needed, "order_units", "need_end", F.desc("order_units"), "branch_id").select(
        "product_id", F.col("branch_id").alias("to_branch"), (F.col("need_end") - F.col("order_units")).alias("need_start"), "need_end")
    shared = F.least("spare_end", "need_end") - F.greatest("spare_start", "need_start")
    return spare.join(needed, "product_id").where(shared > 0).select("product_id", "shipment_id", "from_branch", "to_branch", shared.alias("units"))


def stockouts(shipments: DataFrame, inventory: DataFrame, last_day: str) -> DataFrame:
    """Runs of days, up to ``last_day``, on which a branch had nothing sellable of a product it had received before.

    A lot is sellable from its receipt to the day before it expires while its latest count, or without one the
    received quantity, is above 0.
    """
    end = F.date_add(F.lit(last_day).cast("date"), 1)
    lots = shipments.where(F.col("date").isNotNull()).select(*PAIR, "shipment_id", F.col("date").alias("received"), "expiry_date", "quantity").distinct()
    lot = ["shipment_id", *PAIR, "received", "expiry_date", "quantity"]
    counts = inventory.where(F.col("date").isNotNull() & F.col("quantity").isNotNull()).groupBy("shipment_id", F.col("date").alias("counted")).agg(
        F.min("quantity").alias("units"))
    # The units of a lot change on the day it arrives and on count days; counts before it arrived hold from that day.
    changes = (lots.join(counts, "shipment_id").select(*lot, F.greatest("counted", "received").alias("day"), "counted", "units")
               .unionByName(lots.select(*lot, F.col("received").alias("day"), F.lit(None).cast("date").alias("counted"), F.col("quantity").alias("units")))
               .groupBy(*lot, "day").agg(F.max_by("units", F.coalesce("counted", F.lit("0001-01-01").cast("date"))).alias("units")))
    until = F.least("expiry_date", end, F.lead("day").over(Window.partitionBy(*lot).orderBy("day")))
    sellable = (changes.withColumn("until", until).where((F.col("units") > 0) & F.col("expiry_date").isNotNull() & (F.col("day") < F.col("until")))
                .select(*PAIR, "day", "until"))
    # An empty stretch at the first receipt and one at the end bound the gaps between the sellable ones.
    first = lots.groupBy(*PAIR).agg(F.min("received").alias("day")).where(F.col("day") < end)
    bounds = first.select(*PAIR, "day", F.col("day").alias("until")).unionByName(first.select(*PAIR, end.alias("day"), end.alias("until")))
    before = Window.partitionBy(*PAIR).orderBy("day", "until").rowsBetween(Window.unboundedPreceding, -1)
    gaps = sellable.unionByName(bounds).withColumn("covered", F.max("until").over(before)).where(F.col("covered") < F.col("day"))
    return gaps.select(*PAIR, F.col("covered").alias("first_day"), F.date_sub("day", 1).alias("last_day"), F.datediff("day", "covered").alias("days"))
