"""Markdown recommendations, offer bundles and the price schedule near expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Price schedule steps: days before expiry and the band of list price allowed at
# that step, as (days_to_expiry, min_pct, max_pct).
SCHEDULE_BANDS = (
    (30, 0.9, 1.0), (28, 0.9, 0.95), (26, 0.87, 0.9), (24, 0.85, 0.9), (22, 0.82, 0.87),
    (20, 0.8, 0.85), (18, 0.75, 0.85), (16, 0.75, 0.8), (14, 0.7, 0.75), (12, 0.55, 0.65),
    (10, 0.3, 0.4), (8, 0.25, 0.3), (6, 0.25, 0.25), (4, 0.15, 0.2), (2, 0.1, 0.15),
)


def markdown_prices(edges: DataFrame, lots: DataFrame, as_of: str,
                    cuts: tuple[int, int, int] = (10, 20, 30), qty_cut: int = 10,
                    exclude_expired: bool = False) -> DataFrame:
    """A marked-down price per stocked lot by days and units left.

    d = days from ``as_of`` to expiry (negative allowed unless ``exclude_expired``), q = units, p = price:

    * d < 10: p/2 when q > 10, p/5×4 when q < 10;
    * 10 < d < 20: p/5×4 when q > 10, p/10×9 when q < 10;
    * 20 < d < 30: p/10×9 when q > 10.

    Strict bounds leave q = 10, d = 10, d = 20 and d >= 30 without a markdown;
    such lots give no row.
    """
    c1, c2, c3 = cuts
    expiry = lots.groupBy("shipment_id").agg(F.min("expiry_date").alias("expiry_date"))
    d = F.datediff(F.col("expiry_date"), F.lit(as_of).cast("date"))
    q, p = F.col("quantity"), F.col("selling_price")
    price = (
        F.when((d < c1) & (q > qty_cut), p / 2)
        .when((d < c1) & (q < qty_cut), p / 5 * 4)
        .when((d > c1) & (d < c2) & (q > qty_cut), p / 5 * 4)
        .when((d > c1) & (d < c2) & (q < qty_cut), p / 10 * 9)
        .when((d > c2) & (d < c3) & (q > qty_cut), p / 10 * 9)
    )
    if exclude_expired:
        expiry = expiry.where(d >= 0)
    return (
        edges.join(expiry, "shipment_id")
        .select("product_id", "shipment_id", price.alias("new_price"), d.alias("days_to_expiry"),
                p.alias("current_price"), q.alias("quantity_left"))
        .where(F.col("new_price").isNotNull())
    )


def offer_recommendations(markdowns: DataFrame, communities: DataFrame) -> DataFrame:
    """Markdown recommendations grouped by first-level product community.

    One row per recommendation, tagged with its community and the bundle's size
    and value, rather than one array per community: a community can be large,
    and the flat form never gathers a whole community into one row or task.
    """
    tagged = markdowns.join(
        communities.select(F.col("id").alias("product_id"), F.col("intermediate_id").alias("community_id")),
        "product_id", "left")
    bundle = tagged.groupBy(F.col("community_id").alias("bundle_id")).agg(
        F.count_distinct("product_id").alias("bundle_products"),
        F.count(F.lit(1)).alias("bundle_lots"),
        F.sum(F.col("new_price") * F.col("quantity_left")).alias("bundle_value"),
    )
    return tagged.join(bundle, F.col("community_id").eqNullSafe(F.col("bundle_id")), "left").select(
        "community_id", "product_id", "shipment_id", "new_price", "days_to_expiry",
        "current_price", "quantity_left", "bundle_products", "bundle_lots", "bundle_value")


def expiry_action_list(duration: DataFrame, markdowns: DataFrame) -> DataFrame:
    """A store's action list: expiry bands with the recommended markdown, if any."""
    md = markdowns.select("product_id", "shipment_id", "new_price")
    return duration.join(md, ["product_id", "shipment_id"], "left").select(
        "shipment_id", "product_id", "product_label", "expiry_date", "qty_remaining", "days_to_expiry",
        "less_than_1week", "new_price")


def price_schedule(shipments: DataFrame, prices: DataFrame, products: DataFrame) -> DataFrame:
    """Each lot's scheduled price at 30, 28, ... 2 days before expiry.

    The list price is the lot's latest price row (then greatest sid, then greatest
    price); the scheduled price is the
    midpoint of the step's band times the list price.  The steps are expanded
    per lot with ``explode`` over a constant array, not with a join.
    """
    list_price = prices.groupBy("shipment_id").agg(
        F.max_by(F.struct("product_id", "selling_price"), F.struct("date", "sid", "selling_price")).alias("p"))
    steps = F.array(*[F.struct(F.lit(dd).alias("days_to_expiry"), F.lit(lo).alias("min_pct"),
                               F.lit(hi).alias("max_pct")) for dd, lo, hi in SCHEDULE_BANDS])
    lots = (shipments.where(F.col("expiry_date").isNotNull()).select("shipment_id", "expiry_date")
            .join(list_price, "shipment_id")
            .select("shipment_id", "expiry_date", F.col("p.product_id").alias("product_id"),
                    F.col("p.selling_price").alias("list_price")))
    labels = products.select("product_id", F.col("label").alias("product"))
    return (
        lots.join(labels, "product_id", "left")
        .select("*", F.explode(steps).alias("s"))
        .select(
            "product_id", "product", "shipment_id", F.col("s.days_to_expiry").alias("days_to_expiry"),
            F.date_sub("expiry_date", F.col("s.days_to_expiry")).alias("schedule_date"),
            F.col("s.min_pct").alias("min_pct"), F.col("s.max_pct").alias("max_pct"), "list_price",
            (F.col("list_price") * (F.col("s.min_pct") + F.col("s.max_pct")) / 2).alias("updated_price"),
        )
    )
