"""Physical plans stay on the JVM and scale out.

No job may use a row-at-a-time Python UDF or a cartesian / nested-loop join, and
a window without a partition key (which runs in one task) may only appear where
its input is bounded by design: twelve months, the top k rows, the seven named
communities, or one row per partition when numbering rows.
"""

from __future__ import annotations

import os

import pytest

from shelfwise.operators.conform import current_lines, sale_lines
from shelfwise.operators.graph import pair_weights

LOUVAIN_JOBS = {"product_communities", "community_report", "dash_community_modularity",
                "dash_community_products", "dash_community_sizes", "offer_recommendations"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _global_windows(plan: str) -> int:
    lines = plan.split("\n")
    found = 0
    for i, line in enumerate(lines):
        if "Window [" in line and any("Exchange SinglePartition" in ln for ln in lines[i + 1:i + 4]):
            found += 1
    return found


def test_an_invoice_is_paired_with_itself_without_a_join(spark):
    counts = spark.createDataFrame([("I1", "A", 1), ("I1", "B", 2)], "invoice_id string, product_id string, n long")
    assert "Join" not in pair_weights(counts)._jdf.queryExecution().optimizedPlan().toString()


def test_invoices_without_lines_have_no_sale_lines(spark):
    texts = ['[{"product_ref":"P1","qty":2,"price":3.0}]', "[]", None, "no lines", "[null]"]
    invoices = spark.createDataFrame([(f"I{i}", "2024-01-01", "B1", None, text) for i, text in enumerate(texts)],
                                     "id string, date_creation string, branch_id string, load_date date, lines string")
    assert sorted((r.invoice_id, r.pos, r.product_id) for r in sale_lines(invoices).collect()) == [("I0", 0, "P1"), ("I4", 0, None)]


def test_the_products_of_an_invoice_are_gathered_once(spark):
    counts = spark.createDataFrame([("I1", "A", 1), ("I1", "B", 2)], "invoice_id string, product_id string, n long")
    plan = pair_weights(counts)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_list") == 1


def test_lines_of_every_day_take_one_read_of_the_invoices(spark, tmp_path):
    """Made-up landings: I1 lands again with two different texts, I2 comes twice, I3 has no load day, one has no id."""
    rows = [("I1", 1, "old"), ("I1", 2, "a"), ("I1", 2, "b"), ("I2", 1, "c"), ("I2", 1, "c"), ("I2", None, "d"), ("I3", None, "e"), (None, 1, "f"), ("I4", 1, None)]
    texts = [(i, f"2024-01-0{day}" if day else None, product and '[{"product_ref":"%s"}]' % product) for i, day, product in rows]
    spark.createDataFrame(texts, "id string, day string, lines string").selectExpr(
        "id", "cast(day AS date) AS load_date", "'B1' AS branch_id", "'2024-01-01' AS date_creation", "'C1' AS ref_customer", "lines").write.parquet(f"{tmp_path}/invoices")
    invoices = spark.read.parquet(f"{tmp_path}/invoices")
    some, every = current_lines(invoices), current_lines(invoices, every_day=True)
    for lines in (some, every):
        assert sorted((r.invoice_id, r.product_id) for r in lines.collect()) == [("I1", "a"), ("I1", "b"), ("I2", "c")]
    assert every._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
