"""How branches do: stock that is missing, weather, population, and what markdowns bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import exact_sum, parse_day, ratio
from shelfwise.operators.conform import PERISHABLE_TYPES
from shelfwise.operators.planning import PAIR


def _zero(c: str) -> Column:
    return F.coalesce(c, F.lit(0)).alias(c)


def stock_reconciliation(shipments: DataFrame, inventory: DataFrame, lines: DataFrame) -> DataFrame:
    """Received units per branch and product that were neither sold nor on the shelf at the last count."""
    order = F.struct("date", F.col("quantity").isNotNull(), -F.col("quantity"))
    latest = inventory.groupBy("shipment_id").agg(F.max_by("quantity", order).alias("left"), F.lit(1).alias("counted"))
    stock = shipments.join(latest, "shipment_id", "left").groupBy(*PAIR).agg(
        F.sum("quantity").alias("received"), F.sum("left").alias("on_shelf"), F.count_if(F.col("counted").isNull()).alias("uncounted_lots"))
    sold = lines.where(F.col("product_id").isNotNull()).groupBy(*PAIR).agg(F.sum("quantity").alias("sold"))
    both = stock.join(sold, PAIR, "full").select(*PAIR, _zero("received"), _zero("sold"), _zero("on_shelf"), _zero("uncounted_lots"))
    return both.withColumn("unexplained", F.col("received") - F.col("sold") - F.col("on_shelf"))


def weather_sales_by_day(lines: DataFrame, waste: DataFrame, forecast: DataFrame, locations: DataFrame) -> DataFrame:
    """Sales and waste per branch and day, beside the mean forecast for its city on that day."""
    day = ["branch_id", "day"]
    perishable = F.when(F.col("product_type").isin(*PERISHABLE_TYPES), F.col("quantity"))
    sold = lines.where(F.col("date").isNotNull()).groupBy("branch_id", F.col("date").alias("day")).agg(
        F.sum("quantity").alias("units_sold"), exact_sum("price").alias("revenue"), F.sum(perishable).alias("perishable_units"))
    wasted = (waste.where(F.col("expiry_date").isNotNull()).groupBy("branch_id", F.col("expiry_date").alias("day"))
              .agg(F.sum("stock_wasted").alias("units_wasted")).where(F.col("units_wasted") != 0))
    weather = forecast.groupBy(F.col("city_name").alias("city"), F.col("date").alias("day")).agg(
        F.avg("avg_temp").alias("avg_temp"), F.avg("total_precip").alias("total_precip"), F.avg("total_snow").alias("total_snow"))
    return (sold.join(wasted, day, "full").join(locations.select("branch_id", "city"), "branch_id", "left").join(weather, ["city", "day"], "left")
            .select(*day, "city", "avg_temp", "total_precip", "total_snow", _zero("units_sold"), _zero("revenue"), _zero("perishable_units"),
                    _zero("units_wasted")))


def population_per_branch(invoices: DataFrame, lines: DataFrame, population: DataFrame, locations: DataFrame) -> DataFrame:
    """The census series of each branch's region beside its customers and revenue.

    ``population`` has the series' title.  Series of a region can overlap, so they are never added up.
    """
    customers = invoices.groupBy("branch_id").agg(F.count_distinct("ref_customer").alias("customers"))
    revenue = lines.groupBy("branch_id").agg(exact_sum("price").alias("revenue"))
    branches = locations.select("branch_id", "region").join(customers, "branch_id", "full").join(revenue, "branch_id", "left")
    series = population.select(F.trim("region").alias("place"), "cod", "title", "segment", "for_year", "population_count")
    return branches.join(series, F.trim(branches["region"]) == series["place"], "left").select(
        "branch_id", "region", "cod", "title", "segment", "for_year", "population_count", _zero("customers"), _zero("revenue"))


def markdown_uplift(markdowns: DataFrame, shipments: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales of the n days from a lot's first markdown to its expiry, against the n days before, per product type.

    Sales name no lot, so those of its product in its branch count.  Each period is the difference of two running
    totals, looked up at its ends: lots that share days do not multiply the sale lines.
    """
    first = markdowns.groupBy(F.col("stock_id").alias("shipment_id")).agg(F.min(parse_day("date")).alias("marked"))
    length = F.datediff("expiry_date", "marked") + 1
    lots = (shipments.join(first, "shipment_id").where(length >= 1)
            .select(*PAIR, F.monotonically_increasing_id().alias("lot"), F.explode(F.array(
                F.struct(F.date_sub("marked", length + 1).alias("day"), F.lit(0).alias("end")),
                F.struct(F.date_sub("marked", 1).alias("day"), F.lit(1).alias("end")),
                F.struct(F.col("expiry_date").alias("day"), F.lit(2).alias("end")))).alias("look"))
            .select(*PAIR, "lot", "look.day", "look.end"))
    sold = lines.where(F.col("date").isNotNull() & F.col("product_id").isNotNull()).groupBy(*PAIR, F.col("date").alias("day")).agg(
        F.sum("quantity").alias("units"), F.sum(F.col("price").cast("decimal(28,10)")).alias("revenue"))
    # Sales of a day (no lot) come before the lookups at its end.
    order = Window.partitionBy(*PAIR).orderBy("day", F.col("lot").isNotNull())
    total = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = sold.unionByName(lots, allowMissingColumns=True).select(
        "product_id", "lot", "end", F.coalesce(F.sum("units").over(total), F.lit(0)).alias("units"),
        F.coalesce(F.sum("revenue").over(total), F.lit(0)).alias("revenue")).where(F.col("lot").isNotNull())

    def change(value: str, start: int) -> Column:
        sign = F.when(F.col("end") == start + 1, F.col(value)).when(F.col("end") == start, -F.col(value))
        return F.sum(sign)

    by_product = ends.groupBy("product_id").agg(
        F.count_if(F.col("end") == 0).alias("lots"), change("units", 0).alias("units_before"), change("units", 1).alias("units_after"),
        change("revenue", 0).alias("revenue_before"), change("revenue", 1).alias("revenue_after"))
    return (by_product.join(products.select("product_id", F.col("type").alias("product_type")), "product_id", "left").groupBy("product_type")
            .agg(F.sum("lots").alias("lots"), F.sum("units_before").alias("units_before"), F.sum("units_after").alias("units_after"),
                 F.sum("revenue_before").cast("double").alias("revenue_before"), F.sum("revenue_after").cast("double").alias("revenue_after"))
            .withColumn("uplift", ratio(F.col("units_after"), F.col("units_before")) - 1))


def markdown_audience(lots: DataFrame, markdowns: DataFrame, lines: DataFrame, as_of: str, days: int = 90,
                      nobody: str = "C0000000") -> DataFrame:
    """Customers who recently bought a product that their branch marks down, with the lowest price and the units on offer.

    ``nobody`` is the customer that stands for counter sales.
    """
    end = F.lit(as_of).cast("date")
    offered = lots.join(markdowns.select("product_id", "shipment_id", "new_price"), ["product_id", "shipment_id"]).groupBy(*PAIR).agg(
        F.min("new_price").alias("new_price"), F.coalesce(F.sum("qty_remaining"), F.lit(0)).alias("units_left"))
    bought = (lines.where(F.col("date").between(F.date_sub(end, days - 1), end) & (F.col("customer_id") != nobody))
              .groupBy(*PAIR, "customer_id").agg(F.sum("quantity").alias("units_bought"), F.max(F.when(F.col("quantity") > 0, F.col("date"))).alias("last_bought"))
              .where(F.col("units_bought") > 0))
    return bought.join(offered, PAIR).select(*PAIR, "customer_id", "new_price", "units_left", "units_bought", "last_bought")
