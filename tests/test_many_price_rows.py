"""A product with very many price rows: sales are counted and summed, never multiplied row by row."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F
from shelfwise.plans import conformed, graph
from shelfwise.sources.raw import RAW_SCHEMAS

PRICES, INVOICES = 20_000, 20
DAY = dt.date(2024, 7, 1)


@pytest.fixture(scope="module")
def source(spark):
    """Made-up sales of two products that have 20,000 price rows of one day each: 16 billion matches of sale and price rows."""
    folder = tempfile.mkdtemp(prefix="prices-")
    lines = json.dumps([{"product_ref": p, "qty": 2, "price": 3.0, "fk_offer": ""} for p in ("P1", "P2")])
    common = {"branch_id": F.lit("B"), "load_date": F.lit(DAY)}
    tables = {
        "erp_invoices": spark.range(INVOICES).select(F.format_string("I%d", "id").alias("id"), F.lit("2024-07-01").alias("date_creation"), F.lit(lines).alias("lines"),
                                                     F.lit("C").alias("ref_customer")),
        "erp_products": spark.range(2 * PRICES).select(F.format_string("P%d", F.col("id") % 2 + 1).alias("id"), F.lit("2024-07-01").alias("date_modification"),
                                                       F.lit(1.0).alias("cost_price"), F.lit("Dairy").alias("type"), F.lit("Milk").alias("label"),
                                                       F.format_string("S%d", "id").alias("fk_unit")),
        "erp_stock": spark.range(1).select(F.lit("S0").alias("id"), F.lit("P1").alias("product_id"), F.lit("2024-07-01").alias("date_creation"), F.lit(5).alias("qty")),
    }
    for name, rows in tables.items():
        rows = rows.withColumns(common)
        columns = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name]]
        rows.select(columns).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_copurchase_weight(spark, source):
    assert [tuple(r) for r in graph.copurchase_edges(spark, source).collect()] == [("P1", "P2", INVOICES * PRICES**4)]


def test_copies_of_invoices_meet_without_their_text(spark, source):
    plan = conformed.format_sales(spark, source)._jdf.queryExecution().executedPlan().toString()
    exchanged = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert exchanged and not any(" lines#" in line for line in exchanged)
