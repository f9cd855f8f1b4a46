"""Reports that take communities or feeds as input, checked on fixed inputs.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from shelfwise.operators import dashboard, graph, pricing


def test_product_vertices_upsert_keeps_one_vertex_per_id(spark):
    stored = spark.createDataFrame([("P1", "Old Milk", "Dairy"), ("P2", "Bread", "Bakery")],
                                   "id string, label string, type string")
    products = spark.createDataFrame([("P1", "Milk", None, "Dairy", "B1"), ("P3", "Ham", None, "Meats", "B1")],
                                     "product_id string, label string, description string, type string, "
                                     "branch_id string")
    once = graph.product_vertices(products, stored)
    twice = graph.product_vertices(products, once)
    want = [("P1", "Milk", "Dairy"), ("P2", "Bread", "Bakery"), ("P3", "Ham", "Meats")]
    assert sorted(map(tuple, once.collect())) == want == sorted(map(tuple, twice.collect()))


def test_edge_batches_add_up_and_create_missing_edges(spark):
    stored = spark.createDataFrame([("A", "B", 3), ("A", "C", 1)], "src string, dst string, weight bigint")
    delta = spark.createDataFrame([("A", "B", 2), ("B", "C", 4)], "src string, dst string, weight bigint")
    got = sorted(map(tuple, graph.accumulate_edges(stored, delta).collect()))
    assert got == [("A", "B", 5), ("A", "C", 1), ("B", "C", 4)]


def test_offer_bundles_follow_first_level_communities(spark):
    markdowns = spark.createDataFrame(
        [("P1", "S1", 5.0, 3, 10.0, 11), ("P2", "S2", 8.0, 15, 10.0, 9), ("P3", "S3", 1.0, 2, 2.0, 20),
         ("P9", "S9", 4.0, 1, 8.0, 30)],
        "product_id string, shipment_id string, new_price double, days_to_expiry int, current_price double, "
        "quantity_left int")
    communities = spark.createDataFrame([("P1", 1, 1), ("P2", 1, 1), ("P3", 1, 2)],
                                        "id string, community_id bigint, intermediate_id bigint")
    rows = {r.product_id: r for r in pricing.offer_recommendations(markdowns, communities).collect()}
    assert rows["P1"].community_id == rows["P2"].community_id == 1 and rows["P3"].community_id == 2
    assert (rows["P1"].bundle_products, rows["P1"].bundle_lots, rows["P1"].bundle_value) == (2, 2, 127.0)
    assert (rows["P3"].bundle_products, rows["P3"].bundle_value) == (1, 20.0)
    assert rows["P9"].community_id is None and rows["P9"].bundle_value == 120.0


def _report(spark):
    rows = [(c, m, i, im, f"P{n}", f'"Label {n}"')
            for n, (c, m, i, im) in enumerate([(1, 0.2, 10, 0.1), (1, 0.2, 11, 0.05), (1, 0.2, 10, 0.1),
                                               (2, 0.05, 12, 0.05), (3, 0.01, 13, 0.01)])]
    return spark.createDataFrame(rows, "community_id bigint, modularity double, intermediate_id bigint, "
                                       "intermediate_modularity double, id string, label string")


def test_community_sheets(spark):
    report = _report(spark)
    mods = {r.community_id: r for r in dashboard.community_modularity(report, named=2).collect()}
    assert (mods[1].community, mods[2].community, mods[3].community) == ("A", "B", "3")
    assert abs(mods[1].avg_modularity - 0.2) < 1e-12 and abs(mods[1].sum_modularity - 0.6) < 1e-12
    products = {(r.community_id, r.label): r for r in dashboard.community_products(report, [1]).collect()}
    assert set(products) == {(1, "Label 0"), (1, "Label 1"), (1, "Label 2")}
    assert products[(1, "Label 1")].sum_intermediate_id == 11
    sizes = {r.community_id: r.labels for r in dashboard.community_sizes(report).collect()}
    assert sizes == {1: 3, 2: 1, 3: 1}


def test_month_tiles_are_one_row_of_nulls_when_no_month_matches(spark):
    feed = spark.createDataFrame(
        [("Dairy", dt.date(2024, 5, 1), 10, 100.0, 20.0, 25.0, 0.5, 0.2, "True")],
        "type string, month date, total_sales bigint, total_rev double, profits double, total_profits double, "
        "prop_close_to_expiry double, prop_wasted double, perishable string")
    (row,) = dashboard.month_summary(feed, month=12).collect()
    assert all(v is None for v in row)
    (may,) = dashboard.month_summary(feed, month=5).collect()
    assert (may.total_sales, may.total_revenue, may.profit_uplift) == (10, 100.0, 0.25)


def test_all_offers_get_the_rank_that_the_top_ones_have(spark):
    feed = spark.createDataFrame([(f"OF{i:02d}", f"Bundle {i % 3}", i % 4) for i in range(25)], "offer_id string, offer string, sales bigint")
    rows = sorted(map(tuple, dashboard.top_offers(feed, None).collect()))
    assert [r[0] for r in rows] == list(range(1, 26))
    assert rows[:15] == sorted(map(tuple, dashboard.top_offers(feed, 15).collect()))
