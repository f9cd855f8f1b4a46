"""Stock views: latest counts, remaining stock, waste, shelf life and expiry bands.

"Latest count" and "first count after expiry" are top-1-per-lot problems.  They
are written as aggregations of a struct (``max``/``min`` of (date, quantity
key)) rather than windows: the aggregate is combined map-side, so a lot with many
counts never has to sit whole in one task, and the shuffle carries one row per
lot and task instead of every count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import exact_sum, month_start, ratio


def _prefer_smallest_quantity(q: Column) -> list[Column]:
    """Sort keys under which the larger value is the smaller quantity, nulls last."""
    return [q.isNotNull().alias("has_q"), (-q).alias("neg_q")]


def latest_count(inventory: DataFrame, as_of: str | None = None) -> DataFrame:
    """The newest count of each shipment (on or before ``as_of`` if given).

    Ties on the date go to the smallest quantity, nulls last.  Counts with a null
    date are ignored.  Returns shipment_id, date, quantity.
    """
    counts = inventory.where(F.col("date").isNotNull())
    if as_of is not None:
        counts = counts.where(F.col("date") <= F.lit(as_of).cast("date"))
    best = F.max(F.struct(F.col("date"), *_prefer_smallest_quantity(F.col("quantity")),
                          F.col("quantity")))
    return counts.groupBy("shipment_id").agg(best.alias("c")).select(
        "shipment_id", F.col("c.date").alias("date"), F.col("c.quantity").alias("quantity"))


def first_count_after_expiry(shipments: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per shipments row, the earliest count dated on or after its expiry day.

    A range join (equality on the lot plus ``date >= expiry``); a lot has a
    handful of counts, so the join output stays proportional to the counts.
    Ties on the date go to the smallest quantity, nulls last.  Returns the
    shipments columns plus count_date and count_quantity (null when none).
    """
    lots = shipments.select("shipment_id", "expiry_date").where(F.col("expiry_date").isNotNull()).distinct()
    counts = inventory.where(F.col("date").isNotNull()).select(
        F.col("shipment_id").alias("c_id"), F.col("date").alias("c_date"), F.col("quantity").alias("c_q"))
    after = lots.join(counts, (lots["shipment_id"] == counts["c_id"])
                      & (counts["c_date"] >= lots["expiry_date"]))
    first = after.groupBy("shipment_id", "expiry_date").agg(
        F.min(F.struct(F.col("c_date"), (~F.col("c_q").isNotNull()).alias("q_null"), F.col("c_q"))).alias("f"))
    first = first.select("shipment_id", "expiry_date", F.col("f.c_date").alias("count_date"),
                         F.col("f.c_q").alias("count_quantity"))
    return shipments.join(first, ["shipment_id", "expiry_date"], "left")


def remaining_stock(shipments: DataFrame, inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Units left of every shipment at its latest count, empty and expired lots included."""
    latest = latest_count(inventory).select("shipment_id", F.col("quantity").alias("stock_remaining"))
    prods = products.select("product_id", F.col("label").alias("product_label"))
    return (
        shipments.join(latest, "shipment_id")
        .join(prods, "product_id")
        .select("shipment_id", "product_id", "product_label", "stock_remaining", "branch_id")
    )


def stock_waste(shipments: DataFrame, inventory: DataFrame, products: DataFrame,
                prices: DataFrame) -> DataFrame:
    """How much of each lot was still on the shelf at expiry, and the revenue lost.

    No count on or after expiry counts as no waste.  Each matching price row of
    the lot gives a row.
    """
    first = first_count_after_expiry(shipments, inventory)
    prods = products.select("product_id", F.col("label").alias("product_label"),
                            F.col("type").alias("product_type"))
    price = prices.select("product_id", "shipment_id", "selling_price")
    wasted = F.coalesce(F.col("count_quantity"), F.lit(0))
    return (
        first.join(prods, "product_id")
        .join(price, ["product_id", "shipment_id"])
        .select(
            "shipment_id",
            F.col("date").alias("stock_in"),
            "expiry_date",
            "product_id",
            "product_label",
            "product_type",
            F.datediff("expiry_date", "date").alias("shelf_life"),
            F.col("quantity").alias("original_qty"),
            wasted.alias("stock_wasted"),
            ratio(wasted, F.col("quantity")).alias("proportion_wasted"),
            "selling_price",
            (F.col("selling_price") * wasted).alias("revenue_lost"),
            "branch_id",
        )
    )


def waste_by_type_month(waste: DataFrame) -> DataFrame:
    """Units wasted and revenue lost per product type and month of expiry."""
    return (
        waste.groupBy("product_type", month_start("expiry_date").alias("expiry_month"))
        .agg(
            F.count(F.lit(1)).alias("lots"),
            F.sum("original_qty").cast("bigint").alias("received"),
            F.sum("stock_wasted").cast("bigint").alias("wasted"),
            exact_sum("revenue_lost").alias("revenue_lost"),
        )
        .withColumn("share_wasted", ratio(F.col("wasted"), F.col("received")))
    )


def waste_by_branch_month(waste: DataFrame) -> DataFrame:
    """Units wasted and revenue lost per branch and month of expiry, for store managers."""
    return (
        waste.groupBy("branch_id", month_start("expiry_date").alias("expiry_month"))
        .agg(
            F.count(F.lit(1)).alias("lots"),
            F.sum("original_qty").cast("bigint").alias("received"),
            F.sum("stock_wasted").cast("bigint").alias("wasted"),
            exact_sum("revenue_lost").alias("revenue_lost"),
        )
        .withColumn("share_wasted", ratio(F.col("wasted"), F.col("received")))
    )


def avg_shelf_life(shipments: DataFrame, products: DataFrame) -> DataFrame:
    """Mean days from receipt to expiry per product type, one vote per shipment row."""
    return (
        shipments.join(products.select("product_id", "type"), "product_id")
        .groupBy(F.col("type").alias("product_type"))
        .agg(F.avg(F.datediff("expiry_date", "date")).alias("avg_shelf_life"))
    )


def lots_on_hand(shipments: DataFrame, inventory: DataFrame, products: DataFrame, as_of: str) -> DataFrame:
    """Counted lots of known products that have not expired at ``as_of``, with their units and days left."""
    latest = latest_count(inventory, as_of).select("shipment_id", F.col("quantity").alias("qty_remaining"))
    prods = products.select("product_id", F.col("label").alias("product_label"))
    days = F.datediff(F.col("expiry_date"), F.lit(as_of).cast("date"))
    return (
        shipments.join(latest, "shipment_id")
        .join(prods, "product_id")
        .withColumn("days_to_expiry", days)
        .where(F.col("days_to_expiry") >= 0)
        .select("shipment_id", "branch_id", "product_id", "product_label", "expiry_date", "qty_remaining", "days_to_expiry")
    )


def duration_to_expiry(shipments: DataFrame, inventory: DataFrame, products: DataFrame,
                       as_of: str) -> DataFrame:
    """Stock on hand at ``as_of``: days left to expiry and the urgency bands.

    Bands overlap and include their bound: <= 3, <= 7, <= 30 and > 30 days.
    """
    return lots_on_hand(shipments, inventory, products, as_of).drop("branch_id").select(
        "*",
        (F.col("days_to_expiry") <= 3).alias("less_than_3days"),
        (F.col("days_to_expiry") <= 7).alias("less_than_1week"),
        (F.col("days_to_expiry") <= 30).alias("less_than_1month"),
        (F.col("days_to_expiry") > 30).alias("more_than_1month"),
    )


def sellable_inventory(shipments: DataFrame, inventory: DataFrame) -> DataFrame:
    """Lots whose latest count shows units left before their expiry day.

    The latest count is taken first and judged second, so a latest count of 0
    makes the lot unsellable even after an earlier positive count.
    """
    latest = latest_count(inventory).select("shipment_id", F.col("date").alias("count_date"), "quantity")
    lots = shipments.select("shipment_id", "expiry_date")
    return (
        latest.join(lots, "shipment_id")
        .where((F.col("quantity") > 0) & (F.col("count_date") < F.col("expiry_date")))
        .select("shipment_id", "quantity")
    )


def sellable_shipments(shipments: DataFrame, inventory: DataFrame) -> DataFrame:
    """Shipment vertices of the stock graph: sellable lots with expiry and units left."""
    counted = shipments.select("shipment_id", "expiry_date").join(
        inventory.select("shipment_id"), "shipment_id", "left_semi")
    return counted.join(sellable_inventory(shipments, inventory), "shipment_id").select(
        "shipment_id", "expiry_date", "quantity")


def priced_stock(prices: DataFrame, sellable: DataFrame, with_date: bool = False) -> DataFrame:
    """Price rows of sellable lots with the units on hand."""
    cols = ["sid", "product_id", "selling_price", "shipment_id", "quantity"]
    if with_date:
        cols.append("date")
    return prices.join(sellable, "shipment_id").select(*cols)
