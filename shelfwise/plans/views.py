"""The reports as SQL views over the stored tables, for analysts who query them in later sessions.

Each text takes ``as_of`` (the day stock is judged at), ``window_end`` and ``kpi_as_of`` (the end of the twelve months
of sales, and the day that tells expired lots from others), and the stored parts of ``retail.sales``: its ``lines`` and the
priced ``items`` of their batches.  Lines are filtered by month as well, which leaves out the files of other months, and are
summed up before they meet price rows.
"""

_LATEST = """SELECT shipment_id, max_by(quantity, struct(date, quantity IS NOT NULL, -quantity)) AS quantity
  FROM retail.inventory WHERE {when} GROUP BY shipment_id"""

_WINDOW = """l.month BETWEEN date_format(add_months(DATE '{window_end}', -12), 'yyyy-MM') AND date_format(DATE '{window_end}', 'yyyy-MM')
    AND l.date BETWEEN add_months(DATE '{window_end}', -12) AND DATE '{window_end}'"""

SALES_VIEW = """
SELECT concat_ws('', l.invoice_id, i.item_id) AS sid, l.date, l.invoice_id, i.item_id, l.offer_id, l.sold_price, l.quantity, l.branch_id, l.month
FROM {lines} l JOIN {items} i ON i.branch_id = l.branch_id AND i.load_date = l.load_date AND i.product_id = l.product_id"""

REPORT_VIEWS = {
    "avg_shelf_life": """
SELECT p.type AS product_type, avg(datediff(s.expiry_date, s.date)) AS avg_shelf_life
FROM retail.shipments s JOIN retail.products p ON p.product_id = s.product_id
GROUP BY p.type""",

    "remaining_stock": f"""
WITH latest AS ({_LATEST.format(when="date IS NOT NULL")})
SELECT s.shipment_id, s.product_id, p.label AS product_label, l.quantity AS stock_remaining, s.branch_id
FROM retail.shipments s JOIN latest l ON l.shipment_id = s.shipment_id JOIN retail.products p ON p.product_id = s.product_id""",

    "duration_to_expiry": f"""
WITH latest AS ({_LATEST.format(when="date <= DATE '{as_of}'")})
SELECT s.shipment_id, s.product_id, p.label AS product_label, s.expiry_date, l.quantity AS qty_remaining, d.days_to_expiry,
  d.days_to_expiry <= 3 AS less_than_3days, d.days_to_expiry <= 7 AS less_than_1week,
  d.days_to_expiry <= 30 AS less_than_1month, d.days_to_expiry > 30 AS more_than_1month
FROM retail.shipments s JOIN latest l ON l.shipment_id = s.shipment_id JOIN retail.products p ON p.product_id = s.product_id,
  LATERAL (SELECT datediff(s.expiry_date, DATE '{{as_of}}') AS days_to_expiry) d
WHERE d.days_to_expiry >= 0""",

    "stock_waste": """
WITH after_expiry AS (
  SELECT s.shipment_id, s.expiry_date, min_by(i.quantity, struct(i.date, i.quantity IS NULL, i.quantity)) AS quantity
  FROM (SELECT DISTINCT shipment_id, expiry_date FROM retail.shipments) s
  JOIN retail.inventory i ON i.shipment_id = s.shipment_id AND i.date >= s.expiry_date
  GROUP BY s.shipment_id, s.expiry_date)
SELECT s.shipment_id, s.date AS stock_in, s.expiry_date, s.product_id, p.label AS product_label, p.type AS product_type,
  datediff(s.expiry_date, s.date) AS shelf_life, s.quantity AS original_qty, coalesce(a.quantity, 0) AS stock_wasted,
  try_divide(coalesce(a.quantity, 0), s.quantity) AS proportion_wasted, r.selling_price,
  r.selling_price * coalesce(a.quantity, 0) AS revenue_lost, s.branch_id
FROM retail.shipments s JOIN retail.products p ON p.product_id = s.product_id
JOIN retail.product_prices r ON r.product_id = s.product_id AND r.shipment_id = s.shipment_id
LEFT JOIN after_expiry a ON a.shipment_id = s.shipment_id AND a.expiry_date = s.expiry_date""",

    "kpi": f"""
WITH sold AS (
  SELECT l.branch_id, l.load_date, l.product_id, month(l.date) AS sales_month, l.offer_id = '' AS plain, count(*) AS lines, sum(l.quantity) AS sold,
    sum(CAST(l.sold_price AS DECIMAL(38, 10))) AS revenue, sum(CAST(l.sold_price AS DECIMAL(38, 10))) FILTER (WHERE l.quantity IS NOT NULL) AS paid,
    sum(l.quantity) FILTER (WHERE l.sold_price IS NOT NULL) AS units
  FROM {{lines}} l WHERE {_WINDOW}
  GROUP BY ALL),
per_item AS (
  SELECT i.item_id, s.sales_month, s.plain, sum(s.lines) AS lines, sum(s.sold) AS sold, sum(s.revenue) AS revenue, sum(s.paid) AS paid, sum(s.units) AS units
  FROM sold s JOIN {{items}} i ON i.branch_id = s.branch_id AND i.load_date = s.load_date AND i.product_id = s.product_id
  GROUP BY i.item_id, s.sales_month, s.plain),
priced AS (
  SELECT s.*, p.type AS product_type, r.shipment_id,
    CAST(s.paid AS DECIMAL(37, 10)) - CAST(r.cost_price AS DECIMAL(18, 10)) * CAST(s.units AS DECIMAL(18, 0)) AS profit
  FROM per_item s JOIN retail.product_prices r ON r.sid = s.item_id LEFT JOIN retail.products p ON p.product_id = r.product_id),
per_lot AS (
  SELECT sales_month, product_type, shipment_id, sum(lines) AS lines, sum(sold) AS sold, sum(revenue) AS rev_ttl, sum(revenue) FILTER (WHERE plain) AS revenue,
    sum(profit) AS profits_ttl, sum(profit) FILTER (WHERE plain) AS profits
  FROM priced GROUP BY sales_month, product_type, shipment_id),
money AS (
  SELECT sales_month, product_type, coalesce(CAST(sum(revenue) AS DOUBLE), 0) AS revenue, CAST(sum(rev_ttl) AS DOUBLE) AS rev_ttl,
    sum(lines) AS sales, coalesce(CAST(sum(profits) AS DOUBLE), 0) AS profits, CAST(sum(profits_ttl) AS DOUBLE) AS profits_ttl
  FROM per_lot GROUP BY sales_month, product_type),
flows AS (
  SELECT l.sales_month, l.product_type, try_divide(sum(l.sold), sum(s.quantity)) AS prop_sold,
    try_divide(sum(s.quantity) FILTER (WHERE s.expiry_date <= DATE '{{kpi_as_of}}') - sum(l.sold) FILTER (WHERE s.expiry_date <= DATE '{{kpi_as_of}}'),
               sum(s.quantity) FILTER (WHERE s.expiry_date <= DATE '{{kpi_as_of}}')) AS prop_wasted,
    coalesce(try_divide(sum(s.quantity) FILTER (WHERE s.expiry_date > DATE '{{kpi_as_of}}') - sum(l.sold) FILTER (WHERE s.expiry_date > DATE '{{kpi_as_of}}'),
                        sum(s.quantity) FILTER (WHERE s.expiry_date > DATE '{{kpi_as_of}}')), 0) AS prop_rm,
    coalesce(try_divide(sum(s.quantity) FILTER (WHERE s.expiry_date > add_months(DATE '{{kpi_as_of}}', -1)) - sum(l.sold) FILTER (WHERE s.expiry_date > add_months(DATE '{{kpi_as_of}}', -1)),
                        sum(s.quantity) FILTER (WHERE s.expiry_date > add_months(DATE '{{kpi_as_of}}', -1))), 0) AS prop_close_expiry
  FROM per_lot l LEFT JOIN retail.shipments s ON s.shipment_id = l.shipment_id
  GROUP BY l.sales_month, l.product_type)
SELECT m.sales_month, m.product_type, m.revenue, m.rev_ttl, m.sales, m.sales AS sales_ttl, m.profits, m.profits_ttl,
  if(m.product_type IN ('Bakery', 'Fruits&Vegetables', 'Dairy', 'Meats', 'Instant Foods'), 'True', 'False') AS perishable,
  f.prop_wasted, f.prop_sold, f.prop_rm, f.prop_close_expiry
FROM money m JOIN flows f ON f.sales_month = m.sales_month AND f.product_type <=> m.product_type""",

    "offers_sold": f"""
WITH counted AS (
  SELECT s.offer_id, sum(s.lines * i.items) AS count_sold
  FROM (SELECT l.branch_id, l.load_date, l.product_id, l.offer_id, count(*) AS lines FROM {{lines}} l WHERE l.offer_id <> '' AND {_WINDOW} GROUP BY ALL) s
  JOIN (SELECT branch_id, load_date, product_id, count(*) AS items FROM {{items}} GROUP BY ALL) i
    ON i.branch_id = s.branch_id AND i.load_date = s.load_date AND i.product_id = s.product_id
  GROUP BY s.offer_id)
SELECT c.offer_id, p.label, c.count_sold
FROM counted c LEFT JOIN retail.offer_details d ON d.offer_id = c.offer_id
LEFT JOIN retail.product_prices r ON r.sid = d.item_id LEFT JOIN retail.products p ON p.product_id = r.product_id""",
}
