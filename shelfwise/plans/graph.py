"""Graph, community and pricing jobs over the conformed sales, prices and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.ids import number_rows
from shelfwise.operators import dashboard, graph, louvain, pricing, stock
from shelfwise.plans import retail_sql as rs
from shelfwise.plans.retail import Retail

AS_OF = "2024-06-15"


def _basket_counts(r: Retail) -> DataFrame:
    return graph.line_counts(r.sale_lines, r.priced_items, r.product_prices)


def _copurchases(r: Retail) -> DataFrame:
    return graph.pair_weights(_basket_counts(r))


def invoice_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sorted product ids of each invoice, repeats kept."""
    return graph.invoice_baskets(_basket_counts(Retail(spark, source_dir)))


def copurchase_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Co-purchase graph: per product pair, the sum over invoices of both line counts multiplied."""
    return _copurchases(Retail(spark, source_dir))


def undirected_adjacency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both directions of each co-purchase edge with the weighted degree of the source."""
    return graph.undirected_adjacency(copurchase_edges(spark, source_dir))


def category_modularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Modularity of the co-purchase graph with product types as communities."""
    r = Retail(spark, source_dir)
    edges = _copurchases(r).persist()
    membership = r.products.select(F.col("product_id").alias("id"), F.col("type").alias("community"))
    return graph.community_modularity(edges, membership)


def product_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """One graph vertex per known product."""
    return graph.product_vertices(Retail(spark, source_dir).products)


def _priced_stock_with_day(r: Retail) -> DataFrame:
    return stock.priced_stock(r.product_prices, stock.sellable_inventory(r.shipments, r.inventory),
                              with_date=True)


def stock_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """An edge from each product to each sellable lot, with units left and current price."""
    r = Retail(spark, source_dir)
    return graph.stock_edges(_priced_stock_with_day(r), r.products,
                             stock.sellable_shipments(r.shipments, r.inventory))


def _communities(r: Retail, edges: DataFrame) -> DataFrame:
    """id, label, community names and numbers at the final and the first level."""
    vertices = graph.product_vertices(r.products)
    levels = louvain.louvain(vertices.select("id"), edges)
    assigned = louvain.assign_communities(levels)
    finals = number_rows(assigned.select(F.col("community").alias("name")).distinct(), ["name"])
    firsts = number_rows(assigned.select(F.col("intermediate").alias("name")).distinct(), ["name"])
    return (
        assigned.join(vertices.select("id", "label"), "id", "left")
        .join(finals.select(F.col("name").alias("community"), F.col("n").alias("community_id")), "community")
        .join(firsts.select(F.col("name").alias("intermediate"), F.col("n").alias("intermediate_id")),
              "intermediate")
        .select("id", "label", "community", "intermediate", "community_id", "intermediate_id")
    )


def product_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's final and first-level co-purchase community (Louvain)."""
    r = Retail(spark, source_dir)
    return _communities(r, _copurchases(r))


def _report(r: Retail) -> DataFrame:
    edges = _copurchases(r).persist()
    m = graph.total_weight(edges)
    comms = _communities(r, edges)
    final_mod = graph.community_modularity(
        edges, comms.select("id", F.col("community_id").cast("string").alias("community")), m)
    first_mod = graph.community_modularity(
        edges, comms.select("id", F.col("intermediate_id").cast("string").alias("community")), m)
    return (
        comms.join(final_mod.select(F.col("community").cast("bigint").alias("community_id"), "modularity"),
                   "community_id", "left")
        .join(first_mod.select(F.col("community").cast("bigint").alias("intermediate_id"),
                               F.col("modularity").alias("intermediate_modularity")), "intermediate_id", "left")
        .fillna({"modularity": 0.0, "intermediate_modularity": 0.0})
        .select("community_id", "modularity", "intermediate_id", "intermediate_modularity", "id", "label")
    )


def community_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: final and first-level community with each community's modularity."""
    return _report(Retail(spark, source_dir)).orderBy(
        "modularity", "intermediate_modularity", "community_id", F.desc("intermediate_id"), "id")


def dash_community_modularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and summed modularity per community, the largest seven named A-G."""
    return dashboard.community_modularity(_report(Retail(spark, source_dir)))


def dash_community_products(spark: SparkSession, source_dir: str,
                            community_ids: list[int] | None = None) -> DataFrame:
    """Per community and label: summed first-level id and modularity."""
    return dashboard.community_products(_report(Retail(spark, source_dir)), community_ids)


def dash_community_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct product labels per community."""
    return dashboard.community_sizes(_report(Retail(spark, source_dir)))


def _markdowns(r: Retail, as_of: str, exclude_expired: bool = False) -> DataFrame:
    sellable = stock.sellable_shipments(r.shipments, r.inventory)
    edges = graph.stock_edges(_priced_stock_with_day(r), r.products, sellable)
    return pricing.markdown_prices(edges, sellable, as_of, exclude_expired=exclude_expired)


def markdown_prices(spark: SparkSession, source_dir: str, as_of: str = AS_OF, exclude_expired: bool = False) -> DataFrame:
    """A marked-down price for each stocked lot close to expiry."""
    return _markdowns(Retail(spark, source_dir), as_of, exclude_expired)


def offer_recommendations(spark: SparkSession, source_dir: str, as_of: str = AS_OF, exclude_expired: bool = False) -> DataFrame:
    """Markdown recommendations tagged with their first-level community bundle."""
    r = Retail(spark, source_dir)
    comms = _communities(r, _copurchases(r))
    return pricing.offer_recommendations(_markdowns(r, as_of, exclude_expired), comms)


def expiry_action_list(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """A store action list: expiry bands and the recommended markdown."""
    r = Retail(spark, source_dir)
    duration = stock.duration_to_expiry(r.shipments, r.inventory, r.products, as_of)
    return pricing.expiry_action_list(duration, _markdowns(r, as_of))


def feed_price_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled price of each lot at 30, 28, ... 2 days before expiry."""
    r = Retail(spark, source_dir)
    return pricing.price_schedule(r.shipments, r.product_prices, r.products)


def _chosen_product(schedule: DataFrame, product_id: str | None) -> DataFrame:
    """The given product, or by default the one with most scheduled lots (then smallest id)."""
    if product_id is not None:
        return schedule.where(F.col("product_id") == product_id)
    top = (schedule.groupBy("product_id").agg(F.count_distinct("shipment_id").alias("lots"))
           .orderBy(F.desc("lots"), "product_id").limit(1).select("product_id"))
    return schedule.join(top, "product_id", "left_semi")


def dash_price_movements(spark: SparkSession, source_dir: str, product_id: str | None = None) -> DataFrame:
    """Summed scheduled price per lot and day to expiry for one product."""
    schedule = _chosen_product(feed_price_schedule(spark, source_dir), product_id)
    return (schedule.groupBy("product_id", "shipment_id", "days_to_expiry")
            .agg(F.sum("updated_price").alias("updated_price")))


def dash_price_range(spark: SparkSession, source_dir: str, product_id: str | None = None,
                     lo: int = 2, hi: int = 10) -> DataFrame:
    """Highest and lowest scheduled price of one product over days lo..hi."""
    schedule = _chosen_product(feed_price_schedule(spark, source_dir), product_id)
    return (schedule.where(F.col("days_to_expiry").between(lo, hi)).groupBy("product_id")
            .agg(F.max("updated_price").alias("max_price"), F.min("updated_price").alias("min_price"))
            .select("product_id", F.lit(lo).alias("from_day"), F.lit(hi).alias("to_day"),
                    "max_price", "min_price"))


# Reference SQL (DuckDB, delivered tables as views) stating what each job returns.
_GRAPH_CTES = rs.with_ctes(rs.SHIPMENTS_CTE, rs.INVENTORY_CTE, rs.PRICES_CTE, rs.PRODUCTS_CTE,
                           rs.SALES_CTE)
_BASKET = """,
contrib AS (SELECT s.invoice_id, p.product_id FROM sales s JOIN product_prices p ON p.sid = s.item_id),
counts AS (SELECT invoice_id, product_id, count(*) AS n FROM contrib GROUP BY ALL),
edges AS (SELECT a.product_id AS src, b.product_id AS dst, sum(a.n * b.n)::BIGINT AS weight
          FROM counts a JOIN counts b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id
          GROUP BY ALL)"""

INVOICE_BASKETS_SQL = _GRAPH_CTES + _BASKET + """
SELECT invoice_id, list_sort(list(product_id)) AS products FROM contrib GROUP BY invoice_id"""

COPURCHASE_EDGES_SQL = _GRAPH_CTES + _BASKET + " SELECT * FROM edges"

UNDIRECTED_ADJACENCY_SQL = _GRAPH_CTES + _BASKET + """,
both_dirs AS (SELECT src, dst, weight FROM edges UNION ALL SELECT dst, src, weight FROM edges)
SELECT src, dst, weight, (sum(weight) OVER (PARTITION BY src))::BIGINT AS degree FROM both_dirs"""

CATEGORY_MODULARITY_SQL = _GRAPH_CTES + _BASKET + """,
typed AS (
  SELECT e.weight, ps.type AS cs, pd.type AS cd FROM edges e
  LEFT JOIN products ps ON ps.product_id = e.src LEFT JOIN products pd ON pd.product_id = e.dst
),
m AS (SELECT sum(weight) AS m FROM edges),
ends AS (SELECT cs AS c, weight, CASE WHEN cs IS NOT DISTINCT FROM cd THEN weight ELSE 0 END AS inside
         FROM typed
         UNION ALL SELECT cd, weight, 0 FROM typed),
per_c AS (SELECT c, sum(inside)::BIGINT AS inside, sum(weight)::BIGINT AS degree FROM ends GROUP BY c)
SELECT c AS community, inside, degree, inside / m.m - power(degree / (2 * m.m), 2) AS modularity
FROM per_c, m WHERE m.m > 0"""

PRODUCT_VERTICES_SQL = rs.with_ctes(rs.PRODUCTS_CTE) + " SELECT product_id AS id, label, type FROM products"

_SELLABLE = """,
latest AS (SELECT shipment_id, date, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY date DESC, quantity ASC NULLS LAST) AS rn
  FROM inventory WHERE date IS NOT NULL) WHERE rn = 1),
si AS (SELECT l.shipment_id, l.quantity FROM latest l JOIN shipments s ON s.shipment_id = l.shipment_id
       WHERE l.quantity > 0 AND l.date < s.expiry_date),
ss AS (SELECT s.shipment_id, s.expiry_date, si.quantity FROM shipments s JOIN si USING (shipment_id)
       WHERE s.shipment_id IN (SELECT shipment_id FROM inventory)),
ps AS (SELECT p.sid, p.product_id, p.selling_price, p.shipment_id, si.quantity, p.date
       FROM product_prices p JOIN si USING (shipment_id)),
stock_edges AS (
  SELECT product_id, shipment_id, quantity, sid, selling_price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, shipment_id
                                 ORDER BY date DESC, sid DESC, selling_price DESC) AS rn
    FROM ps WHERE product_id IN (SELECT product_id FROM products)
              AND shipment_id IN (SELECT shipment_id FROM ss)) WHERE rn = 1
)"""

STOCK_EDGES_SQL = _GRAPH_CTES + _SELLABLE + " SELECT * FROM stock_edges"

_MARKDOWN = _SELLABLE + """,
md AS (
  SELECT e.product_id, e.shipment_id, e.quantity AS q, e.selling_price AS p,
         datediff('day', DATE '2024-06-15', x.expiry_date)::INTEGER AS d
  FROM stock_edges e JOIN (SELECT shipment_id, min(expiry_date) AS expiry_date FROM ss GROUP BY 1) x
    USING (shipment_id)
),
markdown AS (
  SELECT product_id, shipment_id,
         CASE WHEN d < 10 AND q > 10 THEN p / 2 WHEN d < 10 AND q < 10 THEN p / 5 * 4
              WHEN d > 10 AND d < 20 AND q > 10 THEN p / 5 * 4
              WHEN d > 10 AND d < 20 AND q < 10 THEN p / 10 * 9
              WHEN d > 20 AND d < 30 AND q > 10 THEN p / 10 * 9 END AS new_price,
         d AS days_to_expiry, p AS current_price, q AS quantity_left
  FROM md
)"""
MARKDOWN_PRICES_SQL = _GRAPH_CTES + _MARKDOWN + " SELECT * FROM markdown WHERE new_price IS NOT NULL"

EXPIRY_ACTION_LIST_SQL = _GRAPH_CTES + _MARKDOWN + """,
latest_asof AS (SELECT shipment_id, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY date DESC, quantity ASC NULLS LAST) AS rn
  FROM inventory WHERE date IS NOT NULL AND date <= DATE '2024-06-15') WHERE rn = 1),
dte AS (
  SELECT s.shipment_id, s.product_id, p.label AS product_label, s.expiry_date, l.quantity AS qty_remaining,
         datediff('day', DATE '2024-06-15', s.expiry_date)::INTEGER AS days_to_expiry
  FROM shipments s JOIN latest_asof l USING (shipment_id) JOIN products p ON p.product_id = s.product_id
)
SELECT d.shipment_id, d.product_id, d.product_label, d.expiry_date, d.qty_remaining, d.days_to_expiry,
       d.days_to_expiry <= 7 AS less_than_1week, m.new_price
FROM dte d LEFT JOIN (SELECT * FROM markdown WHERE new_price IS NOT NULL) m
  ON m.product_id = d.product_id AND m.shipment_id = d.shipment_id
WHERE d.days_to_expiry >= 0"""

_SCHEDULE = rs.with_ctes(rs.SHIPMENTS_CTE, rs.PRICES_CTE, rs.PRODUCTS_CTE) + """,
lp AS (SELECT shipment_id, product_id, selling_price AS list_price FROM (
  SELECT *, row_number() OVER (PARTITION BY shipment_id
                               ORDER BY date DESC NULLS LAST, sid DESC NULLS LAST, selling_price DESC NULLS LAST) AS rn
  FROM product_prices) WHERE rn = 1),
steps AS (SELECT * FROM (VALUES (30, 0.9, 1.0), (28, 0.9, 0.95), (26, 0.87, 0.9), (24, 0.85, 0.9),
  (22, 0.82, 0.87), (20, 0.8, 0.85), (18, 0.75, 0.85), (16, 0.75, 0.8), (14, 0.7, 0.75), (12, 0.55, 0.65),
  (10, 0.3, 0.4), (8, 0.25, 0.3), (6, 0.25, 0.25), (4, 0.15, 0.2), (2, 0.1, 0.15)) t(d, lo, hi)),
schedule AS (
  SELECT lp.product_id, p.label AS product, s.shipment_id, st.d AS days_to_expiry,
         (s.expiry_date - st.d::INTEGER) AS schedule_date, st.lo::DOUBLE AS min_pct, st.hi::DOUBLE AS max_pct,
         lp.list_price, lp.list_price * (st.lo::DOUBLE + st.hi::DOUBLE) / 2 AS updated_price
  FROM (SELECT DISTINCT shipment_id, expiry_date FROM shipments WHERE expiry_date IS NOT NULL) s
  JOIN lp USING (shipment_id) LEFT JOIN products p ON p.product_id = lp.product_id, steps st
),
chosen AS (SELECT product_id FROM schedule GROUP BY product_id
           ORDER BY count(DISTINCT shipment_id) DESC, product_id LIMIT 1)"""
FEED_PRICE_SCHEDULE_SQL = _SCHEDULE + " SELECT * FROM schedule"
DASH_PRICE_MOVEMENTS_SQL = _SCHEDULE + """
SELECT product_id, shipment_id, days_to_expiry, sum(updated_price) AS updated_price
FROM schedule WHERE product_id IN (SELECT product_id FROM chosen) GROUP BY ALL"""
DASH_PRICE_RANGE_SQL = _SCHEDULE + """
SELECT product_id, 2 AS from_day, 10 AS to_day, max(updated_price) AS max_price, min(updated_price) AS min_price
FROM schedule WHERE product_id IN (SELECT product_id FROM chosen) AND days_to_expiry BETWEEN 2 AND 10
GROUP BY product_id"""

SQL_CHECKED = [
    "feed_price_schedule", "dash_price_movements", "dash_price_range",
    "invoice_baskets", "copurchase_edges", "undirected_adjacency", "category_modularity",
    "product_vertices", "stock_edges", "markdown_prices", "expiry_action_list",
]
