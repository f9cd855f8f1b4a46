"""Dashboard worksheets as queries over the profit, offer, shelf-life, price
schedule and community feeds.

Each function returns the rows a worksheet draws.  Filters on product type and
perishability are optional and off by default.  Averages of proportions are
unweighted means over rows, skipping nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ids import number_rows


def _filtered(profits: DataFrame, types: list[str] | None, perishable: str | None) -> DataFrame:
    if types is not None:
        profits = profits.where(F.col("type").isin(*types))
    if perishable is not None:
        profits = profits.where(F.col("perishable") == perishable)
    return profits


def month_summary(profits: DataFrame, month: int = 12, types: list[str] | None = None,
                  perishable: str | None = None) -> DataFrame:
    """The tiles for one month of the year, summed or averaged over all years and types."""
    rows = _filtered(profits, types, perishable).where(F.month("month") == month)
    uplift = F.when(F.col("profits") != 0,
                    F.try_divide(F.col("total_profits") - F.col("profits"), F.col("profits")))
    return rows.agg(
        F.sum("total_sales").cast("bigint").alias("total_sales"),
        F.sum(F.col("total_rev").cast("decimal(38,10)")).cast("double").alias("total_revenue"),
        F.max(uplift).alias("profit_uplift"),
        F.avg("prop_close_to_expiry").alias("avg_close_to_expiry"),
        F.avg("prop_wasted").alias("avg_waste"),
    )


def expiry_trend(profits: DataFrame, types: list[str] | None = None,
                 perishable: str | None = None) -> DataFrame:
    """Mean close-to-expiry share per month of the year and its change from the month before.

    The change looks back over at most twelve aggregated rows, so the window
    without a partition key stays tiny.
    """
    per_month = _filtered(profits, types, perishable).groupBy(
        F.month("month").alias("month_of_year")).agg(
        F.avg("prop_close_to_expiry").alias("avg_close_to_expiry"))
    prev = F.lag("avg_close_to_expiry").over(Window.orderBy("month_of_year"))
    return per_month.withColumn("change", F.col("avg_close_to_expiry") - prev)


def profit_trend(profits: DataFrame, types: list[str] | None = None,
                 perishable: str | None = None) -> DataFrame:
    """Monthly profit without offer sales against profit including them."""
    return _filtered(profits, types, perishable).groupBy("month").agg(
        F.sum(F.col("profits").cast("decimal(38,10)")).cast("double").alias("profits_without_offers"),
        F.sum(F.col("total_profits").cast("decimal(38,10)")).cast("double").alias("profits_with_offers"),
    )


def stock_movements(profits: DataFrame, types: list[str] | None = None,
                    perishable: str | None = None) -> DataFrame:
    """Average sold, remaining and wasted shares of stock per month of the year."""
    return _filtered(profits, types, perishable).groupBy(
        F.month("month").alias("month_of_year")).agg(
        F.avg("prop_sold").alias("avg_sold"),
        F.avg("prop_remaining").alias("avg_remaining"),
        F.avg("prop_wasted").alias("avg_wasted"),
    )


def min_profit(profits: DataFrame) -> DataFrame:
    """total_profits when profits exceeds it, else profits (null-tolerant, unlike ``least``)."""
    return profits.select(
        "type", "month",
        F.when(F.col("profits") > F.col("total_profits"), F.col("total_profits"))
        .otherwise(F.col("profits")).alias("min_profit"),
    )


def top_offers(offer_feed: DataFrame, k: int | None = 15) -> DataFrame:
    """The k offers with most sale lines; ties by offer text, then offer id.

    ``orderBy().limit(k)`` plans as a per-partition top-k merged once, so only k
    rows per task move; the rank is numbered over those k rows.  Without ``k`` all offers
    are ranked, range by range, so no task sorts them all.
    """
    if k is None:
        ranked = number_rows(offer_feed.withColumn("least", -F.col("sales")), ["least", "offer", "offer_id"], "rank")
        return ranked.select(F.col("rank").cast("int"), "offer_id", "offer", "sales")
    top = offer_feed.orderBy(F.desc("sales"), F.asc("offer"), F.asc("offer_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("sales"), F.asc("offer"), F.asc("offer_id")))
    return top.select(rank.cast("int").alias("rank"), "offer_id", "offer", "sales")


def shelf_life(avg_shelf: DataFrame) -> DataFrame:
    """Shelf-life bars: the mean shelf life summed per type (one row per type)."""
    return avg_shelf.groupBy("product_type").agg(F.sum("avg_shelf_life").alias("shelf_life"))


def price_movements(schedule: DataFrame, product_id: str) -> DataFrame:
    """Summed scheduled price per lot and day to expiry for one product."""
    return (schedule.where(F.col("product_id") == product_id)
            .groupBy("product_id", "shipment_id", "days_to_expiry")
            .agg(F.sum("updated_price").alias("updated_price")))


def price_range(schedule: DataFrame, product_id: str, lo: int = 2, hi: int = 10) -> DataFrame:
    """Highest and lowest scheduled price of one product over days lo..hi inclusive."""
    return (schedule.where((F.col("product_id") == product_id)
                           & F.col("days_to_expiry").between(lo, hi))
            .agg(F.max("updated_price").alias("max_price"), F.min("updated_price").alias("min_price"))
            .select(F.lit(product_id).alias("product_id"), F.lit(lo).alias("from_day"),
                    F.lit(hi).alias("to_day"), "max_price", "min_price"))


def community_modularity(report: DataFrame, named: int = 7) -> DataFrame:
    """Mean and summed modularity per final community.

    The ``named`` largest communities (most products, then smallest id) are
    called A, B, C, ...; the others show their id as text.  The mean is the
    community's modularity; the sum adds it once per product, as the sheet does.
    """
    sizes = report.groupBy("community_id").agg(F.count(F.lit(1)).alias("products"))
    ranked = sizes.orderBy(F.desc("products"), F.asc("community_id")).limit(named)
    letters = ranked.select(
        "community_id",
        F.char(F.lit(64) + F.row_number().over(
            Window.orderBy(F.desc("products"), F.asc("community_id")))).alias("name"))
    return (
        report.join(F.broadcast(letters), "community_id", "left")
        .groupBy("community_id", F.coalesce(F.col("name"), F.col("community_id").cast("string"))
                 .alias("community"))
        .agg(F.avg("modularity").alias("avg_modularity"), F.sum("modularity").alias("sum_modularity"),
             F.count(F.lit(1)).alias("products"))
    )


def community_products(report: DataFrame, community_ids: list[int] | None = None) -> DataFrame:
    """Per chosen community and label (quotes removed): summed first-level id and modularity."""
    rows = report if community_ids is None else report.where(F.col("community_id").isin(*community_ids))
    return rows.groupBy("community_id", F.regexp_replace("label", '"', "").alias("label")).agg(
        F.sum("intermediate_id").alias("sum_intermediate_id"),
        F.sum("intermediate_modularity").alias("sum_intermediate_modularity"),
    )


def community_sizes(report: DataFrame) -> DataFrame:
    """Distinct product labels per final community."""
    return report.groupBy("community_id").agg(F.count_distinct("label").alias("labels"))
