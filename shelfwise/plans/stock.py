"""Stock jobs: remaining stock, waste, shelf life, sellable lots and expiry bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import stock
from shelfwise.plans import retail_sql as rs
from shelfwise.plans.retail import Retail
from shelfwise.sources.raw import RawTables

AS_OF = "2024-06-15"


def remaining_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units left of every lot at its latest count, empty and expired lots included."""
    r = Retail(spark, source_dir)
    return stock.remaining_stock(r.shipments, r.inventory, r.products)


def stock_waste(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units of each lot still on the shelf at expiry and the revenue they lost."""
    r = Retail(spark, source_dir)
    return stock.stock_waste(r.shipments, r.inventory, r.products, r.product_prices)


def waste_by_type_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Waste rolled up per product type and month of expiry."""
    return stock.waste_by_type_month(stock_waste(spark, source_dir))


def waste_by_branch_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units wasted and revenue lost per branch and month of expiry."""
    return stock.waste_by_branch_month(stock_waste(spark, source_dir))


def avg_shelf_life(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days from receipt to expiry per product type."""
    r = Retail(spark, source_dir)
    return stock.avg_shelf_life(r.shipments, r.products)


def duration_to_expiry(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Stock on hand at ``as_of`` with days to expiry and urgency bands."""
    r = Retail(spark, source_dir)
    return stock.duration_to_expiry(r.shipments, r.inventory, r.products, as_of)


def latest_inventory_as_of(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The newest count of each lot on or before ``as_of``."""
    return stock.latest_count(Retail(spark, source_dir).inventory, as_of)


def sellable_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lots whose latest count shows units left before expiry."""
    r = Retail(spark, source_dir)
    return stock.sellable_inventory(r.shipments, r.inventory)


def sellable_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment vertices of the stock graph: sellable lots with expiry and units."""
    r = Retail(spark, source_dir)
    return stock.sellable_shipments(r.shipments, r.inventory)


def priced_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price rows of sellable lots with the units on hand."""
    r = Retail(spark, source_dir)
    return stock.priced_stock(r.product_prices, stock.sellable_inventory(r.shipments, r.inventory))


def first_post_expiry_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first count of each lot on or after its expiry day, if any."""
    r = Retail(spark, source_dir)
    return stock.first_count_after_expiry(r.shipments, r.inventory).select(
        "shipment_id", "expiry_date", "count_date", F.col("count_quantity").alias("quantity"))


def union_inventory_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed stock count as one (lot, day, units) history, repeats kept."""
    from shelfwise.operators.prepare import union_snapshots
    inv = RawTables(spark, source_dir).erp_inventory
    return union_snapshots(inv)



# Reference SQL (DuckDB, delivered tables as views) stating what each job returns.
_LATEST = """,
latest AS (
  SELECT shipment_id, date, quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id
                                 ORDER BY date DESC, quantity ASC NULLS LAST) AS rn
    FROM inventory WHERE date IS NOT NULL {extra}) WHERE rn = 1
)"""
_STOCK_CTES = rs.with_ctes(rs.SHIPMENTS_CTE, rs.INVENTORY_CTE, rs.PRODUCTS_CTE, rs.PRICES_CTE)

REMAINING_STOCK_SQL = _STOCK_CTES + _LATEST.format(extra="") + """
SELECT s.shipment_id, s.product_id, p.label AS product_label, l.quantity AS stock_remaining, s.branch_id
FROM shipments s JOIN latest l ON l.shipment_id = s.shipment_id JOIN products p ON p.product_id = s.product_id"""

LATEST_INVENTORY_AS_OF_SQL = _STOCK_CTES + _LATEST.format(extra="AND date <= DATE '2024-06-15'") + """
SELECT * FROM latest"""

FIRST_POST_EXPIRY_SNAPSHOT_SQL = _STOCK_CTES + """
SELECT s.shipment_id, s.expiry_date, f.date AS count_date, f.quantity
FROM shipments s LEFT JOIN LATERAL (
  SELECT i.date, i.quantity FROM inventory i
  WHERE i.shipment_id = s.shipment_id AND i.date >= s.expiry_date
  ORDER BY i.date, i.quantity NULLS LAST LIMIT 1) f ON true"""

STOCK_WASTE_SQL = _STOCK_CTES + """,
fpe AS (
  SELECT s.*, f.quantity AS wasted_count
  FROM shipments s LEFT JOIN LATERAL (
    SELECT i.quantity FROM inventory i
    WHERE i.shipment_id = s.shipment_id AND i.date >= s.expiry_date
    ORDER BY i.date, i.quantity NULLS LAST LIMIT 1) f ON true
)
SELECT f.shipment_id, f.date AS stock_in, f.expiry_date, f.product_id, p.label AS product_label,
       p.type AS product_type, datediff('day', f.date, f.expiry_date)::INTEGER AS shelf_life,
       f.quantity AS original_qty, coalesce(f.wasted_count, 0) AS stock_wasted,
       CASE WHEN f.quantity = 0 THEN NULL ELSE coalesce(f.wasted_count, 0) / f.quantity END
         AS proportion_wasted,
       pp.selling_price, pp.selling_price * coalesce(f.wasted_count, 0) AS revenue_lost, f.branch_id
FROM fpe f
JOIN products p ON p.product_id = f.product_id
JOIN product_prices pp ON pp.product_id = f.product_id AND pp.shipment_id = f.shipment_id"""

WASTE_BY_TYPE_MONTH_SQL = "WITH w AS (" + STOCK_WASTE_SQL + """)
SELECT product_type, date_trunc('month', expiry_date)::DATE AS expiry_month, count(*) AS lots,
       sum(original_qty)::BIGINT AS received, sum(stock_wasted)::BIGINT AS wasted,
       sum(revenue_lost) AS revenue_lost,
       CASE WHEN sum(original_qty) = 0 THEN NULL ELSE sum(stock_wasted) / sum(original_qty) END AS share_wasted
FROM w GROUP BY ALL"""

WASTE_BY_BRANCH_MONTH_SQL = "WITH w AS (" + STOCK_WASTE_SQL + """)
SELECT branch_id, date_trunc('month', expiry_date)::DATE AS expiry_month, count(*) AS lots,
       sum(original_qty)::BIGINT AS received, sum(stock_wasted)::BIGINT AS wasted,
       sum(revenue_lost) AS revenue_lost,
       CASE WHEN sum(original_qty) = 0 THEN NULL ELSE sum(stock_wasted) / sum(original_qty) END AS share_wasted
FROM w GROUP BY ALL"""

AVG_SHELF_LIFE_SQL = _STOCK_CTES + """
SELECT p.type AS product_type, avg(datediff('day', s.date, s.expiry_date)) AS avg_shelf_life
FROM shipments s JOIN products p ON p.product_id = s.product_id GROUP BY p.type"""

DURATION_TO_EXPIRY_SQL = _STOCK_CTES + _LATEST.format(extra="AND date <= DATE '2024-06-15'") + """,
dte AS (
  SELECT s.shipment_id, s.product_id, p.label AS product_label, s.expiry_date,
         l.quantity AS qty_remaining,
         datediff('day', DATE '2024-06-15', s.expiry_date)::INTEGER AS days_to_expiry
  FROM shipments s JOIN latest l ON l.shipment_id = s.shipment_id
  JOIN products p ON p.product_id = s.product_id
)
SELECT *, days_to_expiry <= 3 AS less_than_3days, days_to_expiry <= 7 AS less_than_1week,
       days_to_expiry <= 30 AS less_than_1month, days_to_expiry > 30 AS more_than_1month
FROM dte WHERE days_to_expiry >= 0"""

SELLABLE_INVENTORY_SQL = _STOCK_CTES + _LATEST.format(extra="") + """
SELECT l.shipment_id, l.quantity FROM latest l JOIN shipments s ON s.shipment_id = l.shipment_id
WHERE l.quantity > 0 AND l.date < s.expiry_date"""

SELLABLE_SHIPMENTS_SQL = "WITH si AS (" + SELLABLE_INVENTORY_SQL + "), " + rs.SHIPMENTS_CTE.strip() + """,
""" + rs.INVENTORY_CTE.strip() + """
SELECT s.shipment_id, s.expiry_date, si.quantity FROM shipments s JOIN si ON si.shipment_id = s.shipment_id
WHERE s.shipment_id IN (SELECT shipment_id FROM inventory)"""

PRICED_STOCK_SQL = "WITH si AS (" + SELLABLE_INVENTORY_SQL + "), " + rs.PRICES_CTE.strip() + """
SELECT p.sid, p.product_id, p.selling_price, p.shipment_id, si.quantity
FROM product_prices p JOIN si ON si.shipment_id = p.shipment_id"""

UNION_INVENTORY_SNAPSHOTS_SQL = """
SELECT stock_id, try_strptime(date, '%Y-%m-%d')::DATE AS date, qty FROM erp_inventory"""
