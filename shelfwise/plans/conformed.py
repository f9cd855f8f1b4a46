"""Jobs that conform the delivered documents into the retail, weather and census tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import conform, quality
from shelfwise.plans import retail_sql as rs
from shelfwise.plans.retail import Retail
from shelfwise.sources.raw import RawTables


def format_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension after replaying every landed product batch in load order."""
    return Retail(spark, source_dir).products


def format_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension after replaying every landed invoice batch in load order."""
    return Retail(spark, source_dir).customers


def product_batch_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product batches rejected by the upsert, with the ids that conflict."""
    return Retail(spark, source_dir).product_upsert.conflicts


def customer_batch_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice batches whose customer rows conflict, with the ids that conflict."""
    return Retail(spark, source_dir).customer_upsert.conflicts


def format_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inbound lots: one row per distinct stock movement, dates parsed, repeats landed twice counted once."""
    return Retail(spark, source_dir).shipments


def format_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock counts: units left of a lot on a count day, one row per distinct count."""
    return Retail(spark, source_dir).inventory


def format_product_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price rows: selling and cost price of a product for one lot from a price day (sid = day + product)."""
    return Retail(spark, source_dir).product_prices


def format_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice headers: invoice, day, customer and the amount paid as delivered."""
    return Retail(spark, source_dir).transactions


def format_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale rows: every invoice line matched to the price rows landed in the same branch batch."""
    return Retail(spark, source_dir).sales


def format_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offer details with their offer's header columns."""
    return conform.offers_with_details(RawTables(spark, source_dir).erp_offers)


def format_forecast(spark: SparkSession, source_dir: str, numeric_flags: bool = False) -> DataFrame:
    """One weather row per distinct forecast response, from its first forecast day."""
    return conform.forecast(RawTables(spark, source_dir).weather_forecasts, numeric_flags)


def format_population(spark: SparkSession, source_dir: str, tz: str = "Europe/Madrid") -> DataFrame:
    """Population rows from each census series: year, day, region and sex segment."""
    return conform.population(RawTables(spark, source_dir).census_series, tz)


def incremental_extract(spark: SparkSession, source_dir: str, day: str = "2024-03",
                        op: str = "like") -> DataFrame:
    """Invoice documents of one day (or day prefix) for an incremental landing."""
    return conform.incremental_extract(RawTables(spark, source_dir).erp_invoices, "date_creation", day, op)


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values repeated or null in the conformed tables, per table."""
    r = Retail(spark, source_dir)
    raw = r.raw
    return quality.primary_key_violations({
        "products": (conform.product_candidates(raw.erp_products)
                     .select("product_id", "label", "description", "type").distinct(), ["product_id"]),
        "customers": (conform.customer_candidates(raw.erp_invoices)
                      .select("customer_id", "first_name", "last_name").distinct(), ["customer_id"]),
        "shipments": (r.shipments, ["shipment_id"]),
        "inventory": (r.inventory, ["shipment_id", "date"]),
        "product_prices": (r.product_prices, ["sid"]),
        "transactions": (r.transactions, ["invoice_id"]),
        "sales": (r.sales, ["sid"]),
        "offers": (r.offers, ["offer_id"]),
        "offer_details": (r.offer_details, ["offer_id", "item_id"]),
    })


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """References of the conformed tables that point at no parent row."""
    r = Retail(spark, source_dir)
    products = r.raw.erp_products.select("id")
    customers = r.raw.erp_invoices.select("ref_customer")
    shipments, prices = r.shipments, r.product_prices
    return quality.foreign_key_violations([
        ("shipments.product_id", shipments, "product_id", products, "id"),
        ("product_prices.product_id", prices, "product_id", products, "id"),
        ("product_prices.shipment_id", prices, "shipment_id", shipments, "shipment_id"),
        ("transactions.customer_id", r.transactions, "customer_id", customers, "ref_customer"),
        ("sales.item_id", r.sales, "item_id", prices, "sid"),
        ("sales.invoice_id", r.sales, "invoice_id", r.transactions, "invoice_id"),
    ])


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per checked raw column: null or empty values and values that do not parse."""
    return quality.required_column_report(RawTables(spark, source_dir))


# Reference SQL (DuckDB, delivered tables as views) stating what each job returns.
FORMAT_SHIPMENTS_SQL = rs.with_ctes(rs.SHIPMENTS_CTE) + " SELECT * FROM shipments"
FORMAT_INVENTORY_SQL = rs.with_ctes(rs.INVENTORY_CTE) + " SELECT * FROM inventory"
FORMAT_PRODUCT_PRICES_SQL = rs.with_ctes(rs.PRICES_CTE) + " SELECT * FROM product_prices"
FORMAT_TRANSACTIONS_SQL = rs.with_ctes(rs.TRANSACTIONS_CTE) + " SELECT * FROM transactions"
FORMAT_SALES_SQL = rs.with_ctes(rs.SALES_CTE) + " SELECT * FROM sales"
FORMAT_PRODUCTS_SQL = rs.with_ctes(rs.PRODUCTS_CTE) + " SELECT * FROM products"
FORMAT_CUSTOMERS_SQL = rs.with_ctes(rs.CUSTOMERS_CTE) + " SELECT * FROM customers"
FORMAT_OFFERS_SQL = rs.with_ctes(rs.OFFERS_CTE) + """
SELECT offer_id, date, discount_price, original_price, d.item_id AS item_id,
       d.qty::INTEGER AS quantity, branch_id FROM offer_rows"""

FORMAT_FORECAST_SQL = """
WITH f AS (
  SELECT from_json(location, '{"name":"VARCHAR","country":"VARCHAR","region":"VARCHAR","lat":"DOUBLE","lon":"DOUBLE","tz_id":"VARCHAR"}') AS loc,
         from_json(forecast, '{"forecastday":[{"date":"VARCHAR","day":{"maxtemp_c":"DOUBLE","mintemp_c":"DOUBLE","avgtemp_c":"DOUBLE","maxwind_kph":"DOUBLE","totalprecip_mm":"DOUBLE","totalsnow_cm":"DOUBLE","avgvis_km":"DOUBLE","avghumidity":"DOUBLE","uv":"DOUBLE","condition":{"text":"VARCHAR"},"daily_will_it_rain":"BIGINT","daily_will_it_snow":"BIGINT","daily_chance_of_snow":"BIGINT"}}]}').forecastday[1] AS d
  FROM (SELECT DISTINCT * FROM weather_forecasts)
)
SELECT concat_ws('', d.date, loc.name) AS sid, loc.name AS city_name, loc.country AS country,
       loc.region AS region, loc.lat AS latitude, loc.lon AS longitude, loc.tz_id AS time_zone,
       try_strptime(d.date, '%Y-%m-%d')::DATE AS date,
       d.day.maxtemp_c AS max_temp, d.day.mintemp_c AS min_temp, d.day.avgtemp_c AS avg_temp,
       d.day.maxwind_kph AS max_wind, d.day.totalprecip_mm AS total_precip,
       d.day.totalsnow_cm AS total_snow, d.day.avgvis_km AS avg_vis,
       d.day.avghumidity AS avg_humidity,
       coalesce(NOT contains(d.day.daily_will_it_rain::VARCHAR, '0'), true) AS daily_will_it_rain,
       coalesce(NOT contains(d.day.daily_will_it_snow::VARCHAR, '0'), true) AS daily_will_it_snow,
       coalesce(NOT contains(d.day.daily_chance_of_snow::VARCHAR, '0'), true) AS daily_chance_of_snow,
       d.day.uv AS uv, d.day.condition.text AS condition
FROM f"""

FORMAT_POPULATION_SQL = """
WITH s AS (
  SELECT COD, Nombre,
         from_json(Data, '[{"Fecha":"BIGINT","Anyo":"BIGINT","Valor":"DOUBLE"}]')[1] AS o,
         string_split(Nombre, '.') AS tokens
  FROM census_series
), d AS (
  SELECT *, (timezone('Europe/Madrid', to_timestamp(o.Fecha / 1000)))::DATE AS day FROM s
)
SELECT concat_ws('', COD, strftime(day, '%Y-%m-%d')) AS sid, o.Anyo::INTEGER AS for_year, day AS date,
       COD AS cod,
       CASE WHEN contains(Nombre, 'Nacional') THEN 'National' ELSE tokens[2] END AS region,
       CASE WHEN contains(Nombre, 'Total.') THEN 'Total'
            WHEN coalesce(contains(tokens[3], 'Hombres'), false) THEN 'Male'
            WHEN coalesce(contains(tokens[3], 'Mujeres'), false) THEN 'Female'
            ELSE 'Total' END AS segment,
       o.Valor AS population_count
FROM d"""

INCREMENTAL_EXTRACT_SQL = "SELECT * FROM erp_invoices WHERE starts_with(date_creation, '2024-03')"

CHECK_FOREIGN_KEYS_SQL = rs.with_ctes(rs.SHIPMENTS_CTE, rs.PRICES_CTE, rs.TRANSACTIONS_CTE,
                                      rs.SALES_CTE) + """
SELECT 'shipments.product_id' AS reference, product_id AS value, count(*) AS rows FROM shipments
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM erp_products WHERE id IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'product_prices.product_id', product_id, count(*) FROM product_prices
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM erp_products WHERE id IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'product_prices.shipment_id', shipment_id, count(*) FROM product_prices
  WHERE shipment_id IS NOT NULL AND shipment_id NOT IN (SELECT shipment_id FROM shipments WHERE shipment_id IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'transactions.customer_id', customer_id, count(*) FROM transactions
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT ref_customer FROM erp_invoices WHERE ref_customer IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'sales.item_id', item_id, count(*) FROM sales
  WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT sid FROM product_prices WHERE sid IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'sales.invoice_id', invoice_id, count(*) FROM sales
  WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM transactions WHERE invoice_id IS NOT NULL) GROUP BY ALL"""


def _pk_check(table: str, source: str, keys: list[str]) -> str:
    kv = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys)
    anynull = " OR ".join(f"{k} IS NULL" for k in keys)
    return (f"SELECT '{table}' AS table_name, key_value, count(*) AS rows FROM "
            f"(SELECT {kv} AS key_value, ({anynull}) AS has_null FROM {source}) "
            f"GROUP BY key_value HAVING count(*) > 1 OR bool_or(has_null)")


CHECK_PRIMARY_KEYS_SQL = rs.with_ctes(rs.SHIPMENTS_CTE, rs.INVENTORY_CTE, rs.PRICES_CTE,
                                      rs.TRANSACTIONS_CTE, rs.SALES_CTE, rs.OFFERS_CTE) + """,
pk_products AS (SELECT DISTINCT id AS product_id, label, description, type FROM erp_products),
pk_customers AS (SELECT DISTINCT ref_customer AS customer_id, firstname, lastname FROM erp_invoices),
pk_offers AS (SELECT DISTINCT id AS offer_id, try_strptime(date_creation, '%Y-%m-%d')::DATE AS date,
              discount_price, original_price, branch_id FROM erp_offers)
""" + "\nUNION ALL\n".join([
    _pk_check("products", "pk_products", ["product_id"]),
    _pk_check("customers", "pk_customers", ["customer_id"]),
    _pk_check("shipments", "shipments", ["shipment_id"]),
    _pk_check("inventory", "inventory", ["shipment_id", "date"]),
    _pk_check("product_prices", "product_prices", ["sid"]),
    _pk_check("transactions", "transactions", ["invoice_id"]),
    _pk_check("sales", "sales", ["sid"]),
    _pk_check("offers", "pk_offers", ["offer_id"]),
    _pk_check("offer_details", "offer_details", ["offer_id", "item_id"]),
])


def _required(table: str, col: str, expr: str, kind: str) -> str:
    missing = f"{expr} IS NULL" + (f" OR {expr} = ''" if kind in ("string", "date") else "")
    bad = f"{expr} IS NOT NULL AND try_strptime({expr}, '%Y-%m-%d') IS NULL" if kind == "date" else "false"
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) FILTER (WHERE {missing}) AS nulls, "
            f"count(*) FILTER (WHERE {bad}) AS bad_type FROM {table}")


_FIRST_DAY = "json_extract_string(forecast, '$.forecastday[0].date')"
CHECK_REQUIRED_COLUMNS_SQL = "\nUNION ALL\n".join([
    _required("erp_stock", "id", "id", "string"), _required("erp_stock", "product_id", "product_id", "string"),
    _required("erp_stock", "date_creation", "date_creation", "date"), _required("erp_stock", "qty", "qty", "value"),
    _required("erp_stock", "eatby", "eatby", "date"),
    _required("erp_inventory", "stock_id", "stock_id", "string"), _required("erp_inventory", "date", "date", "date"),
    _required("erp_inventory", "qty", "qty", "value"),
    _required("erp_products", "id", "id", "string"),
    _required("erp_products", "date_modification", "date_modification", "date"),
    _required("erp_products", "price", "price", "value"), _required("erp_products", "cost_price", "cost_price", "value"),
    _required("erp_products", "fk_unit", "fk_unit", "string"),
    _required("erp_invoices", "id", "id", "string"), _required("erp_invoices", "date_creation", "date_creation", "date"),
    _required("erp_invoices", "ref_customer", "ref_customer", "string"),
    _required("erp_invoices", "firstname", "firstname", "string"),
    _required("erp_invoices", "lastname", "lastname", "string"),
    _required("erp_invoices", "totalpaid", "totalpaid", "value"),
    _required("weather_forecasts", "forecast.forecastday[0].date", _FIRST_DAY, "date"),
    _required("weather_forecasts", "location.name", "json_extract_string(location, '$.name')", "string"),
    _required("census_series", "COD", "COD", "string"),
])

_CONFLICTS = """
WITH cand AS (SELECT DISTINCT load_date, branch_id, {key} AS {name}, {values} FROM {table})
SELECT load_date, branch_id, {name} FROM cand GROUP BY load_date, branch_id, {name} HAVING count(*) > 1"""
PRODUCT_BATCH_CONFLICTS_SQL = _CONFLICTS.format(key="id", name="product_id", values="label, description, type",
                                                table="erp_products")
CUSTOMER_BATCH_CONFLICTS_SQL = _CONFLICTS.format(key="ref_customer", name="customer_id",
                                                 values="firstname, lastname", table="erp_invoices")

SQL_CHECKED = ["check_required_columns", "product_batch_conflicts", "customer_batch_conflicts"]
