"""Entry points: landing one day, and publishing the tables for SQL."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from shelfwise.plans import graph, runs, stock
from shelfwise.sources.raw import read_raw
from tests.conftest import data_root
from tests.oracle import spark_rows


def _source():
    return os.path.join(data_root(), "sf0.001")


def test_landing_run_lands_one_day_and_reruns_cleanly(spark):
    day = read_raw(spark, _source(), "erp_invoices").agg(F.max("load_date")).first()[0].isoformat()
    root = tempfile.mkdtemp(prefix="landing-day-")
    first = sorted(map(tuple, runs.landing_run(spark, _source(), day, root).collect()))
    again = sorted(map(tuple, runs.landing_run(spark, _source(), day, root).collect()))
    assert first == again and first
    assert {r[2].isoformat() for r in first} == {day}
    expected = read_raw(spark, _source(), "erp_invoices").where(F.col("load_date") == day).count()
    assert sum(r[3] for r in first if r[0] == "invoices") == expected


def test_published_tables_and_views_answer_sql(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS retail")
    spark.range(3).write.mode("overwrite").saveAsTable("retail.someone_elses")
    root = tempfile.mkdtemp(prefix="catalog-")
    runs.publish_catalog(spark, _source(), root)
    listing = runs.publish_catalog(spark, _source(), root)
    assert spark.table("retail.someone_elses").count() == 3
    names = {(r.namespace, r.name) for r in listing.collect()}
    assert ("census", "population_details") in names and ("weather", "forecast") in names
    later = spark.newSession()  # has none of this session's temporary views
    for namespace, name in names:
        assert later.sql(f"SELECT * FROM {namespace}.{name}").count() > 0


def test_stock_graph_takes_loads_one_after_another(spark):
    root = tempfile.mkdtemp(prefix="graph-")
    runs.refresh_stock_graph(spark, _source(), root, F.col("load_date") < "2024-01-01")
    found = {r["element"]: (r["rows"], r["total"]) for r in runs.refresh_stock_graph(spark, _source(), root).collect()}
    again = runs.refresh_stock_graph(spark, _source(), root, F.col("load_date") < "2023-06-01")
    assert found == {r["element"]: (r["rows"], r["total"]) for r in again.collect()}
    jobs = {"Product": graph.product_vertices, "Shipment": stock.sellable_shipments, "in_stock": graph.stock_edges, "purchased_with": graph.copurchase_edges}
    for element, job in jobs.items():
        assert spark_rows(spark.read.parquet(f"{root}/{element}")) == spark_rows(job(spark, _source()))
    assert found["Product"][1] is None and found["purchased_with"][1] > 0
