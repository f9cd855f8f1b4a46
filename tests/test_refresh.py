"""The daily run on stored tables: any order of loads, repeats, conflicts that come later, reports in SQL."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from shelfwise.plans import conformed
from shelfwise.sources.stored import StoredDimension, StoredRows

TABLES = {
    "products": conformed.format_products, "customers": conformed.format_customers, "shipments": conformed.format_shipments,
    "inventory": conformed.format_inventory, "product_prices": conformed.format_product_prices, "transactions": conformed.format_transactions,
    "sales": conformed.format_sales, "offer_details": conformed.format_offers, "forecast": conformed.format_forecast,
    "population_details": conformed.format_population}


def test_a_later_conflict_takes_a_load_back(spark):
    """Made-up loads of one product: the second is accepted, then contradicted by later rows of the same load."""
    store = StoredDimension(spark, tempfile.mkdtemp(prefix="dimension-") + "/d", "product_id", ["label"])

    def load(*rows: tuple) -> dict:
        store.load(spark.createDataFrame([(p, label, branch, dt.date(2024, 1, day)) for p, label, branch, day in rows],
                                         "product_id string, label string, branch_id string, load_date date"))
        return {r["product_id"]: r["label"] for r in store.read().collect()}

    assert load(("a", "new", "B1", 8), ("b", None, "B1", 8)) == {"a": "new", "b": None}
    assert load(("a", "old", "B1", 1), ("b", "old", "B1", 1)) == {"a": "new", "b": None}
    assert load(("a", "new", "B1", 8)) == {"a": "new", "b": None}
    assert load(("a", "other", "B1", 8)) == {"a": "old", "b": "old"}
    assert load(("a", "last", "B2", 8)) == {"a": "last", "b": "old"}
    assert [tuple(r) for r in store.conflicts().collect()] == [(dt.date(2024, 1, 8), "B1", "a")]
    version = store.version()
    load(("a", "last", "B2", 8))
    assert store.version() == version


CANDIDATES = "product_id string, label string, branch_id string, load_date date"


def test_a_load_reads_its_candidates_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([("a", "x", "B1", dt.date(2024, 1, 1)), ("b", "y", "B1", dt.date(2024, 1, 1))], CANDIDATES)
    store = StoredDimension(spark, tempfile.mkdtemp(prefix="dimension-") + "/d", "product_id", ["label"])
    assert [store.load(rows.mapInArrow(counted, CANDIDATES)) for _ in range(2)] == [2, 0]
    assert read.value == 4


def test_a_null_key_is_one_key_and_rows_without_a_branch_are_no_load(spark):
    store = StoredDimension(spark, tempfile.mkdtemp(prefix="dimension-") + "/d", "product_id", ["label"])

    def load(*rows: tuple) -> list:
        store.load(spark.createDataFrame([(*row, dt.date(2024, 1, day)) for *row, day in rows], CANDIDATES))
        return sorted(map(tuple, store.read().collect()), key=str)

    assert load((None, "old", "B1", 1), ("a", "old", "B1", 1), ("b", "x", None, 1)) == [("a", "old", "B1"), (None, "old", "B1")]
    assert load((None, "new", "B1", 2), ("a", None, "B1", 2), ("a", None, "B1", 2)) == [("a", None, "B1"), (None, "new", "B1")]
    assert load(("c", "x", "B1", 2), ("c", "y", "B1", 2)) == [("a", "old", "B1")]


def test_only_new_rows_are_written(spark):
    rows = StoredRows(spark, tempfile.mkdtemp(prefix="rows-") + "/r")
    first = spark.createDataFrame([(1, "x", "2024-01"), (2, None, "2024-02")], "id int, note string, month string")
    assert rows.add(first).count() == 2 and rows.add(first).count() == 0
    more = spark.createDataFrame([(2, None, "2024-02"), (3, "x", "2024-02")], first.schema)
    assert [r["id"] for r in rows.add(more).collect()] == [3]
    assert sorted(r["id"] for r in spark.read.parquet(rows.path).collect()) == [1, 2, 3]


def test_folders_get_few_files_without_adaptive_execution(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = session.range(800).repartition(8).selectExpr("id", "concat('2024-0', 1 + id % 4) AS month")
    stored = StoredRows(session, tempfile.mkdtemp(prefix="rows-") + "/r")
    assert stored.add(rows).count() == 800
    assert len(stored.read().inputFiles()) < 12  # each of eight tasks would write four
