"""Hand-worked cases for the operators, on small rows built here.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
import tempfile

import pytest

from shelfwise.functions.columns import zero_digit_flag
from shelfwise.functions.ids import number_rows
from shelfwise.operators import conform, graph, pricing, stock, upsert
from shelfwise.plans import weather as weather_plans
from shelfwise.sources.raw import RAW_SCHEMAS
from shelfwise.sources.stored import StoredDimension

D = dt.date


def _shipments(spark, rows):
    return spark.createDataFrame(rows, "shipment_id string, date date, product_id string, quantity int, "
                                       "expiry_date date, branch_id string")


def _inventory(spark, rows):
    return spark.createDataFrame(rows, "shipment_id string, date date, quantity int, branch_id string")


def _products(spark, rows):
    return spark.createDataFrame(rows, "product_id string, label string, description string, type string, "
                                       "branch_id string")


def _prices(spark, rows):
    return spark.createDataFrame(rows, "sid string, date date, product_id string, selling_price double, "
                                       "cost_price double, shipment_id string, branch_id string")


def test_waste_counts_the_first_count_on_or_after_expiry(spark):
    ships = _shipments(spark, [("S1", D(2024, 1, 1), "P1", 100, D(2024, 1, 10), "B"),
                               ("S2", D(2024, 1, 1), "P1", 100, D(2024, 1, 10), "B"),
                               ("S3", D(2024, 1, 1), "P1", 100, D(2024, 1, 10), "B")])
    inv = _inventory(spark, [("S1", D(2024, 1, 8), 60, "B"), ("S1", D(2024, 1, 10), 40, "B"),
                             ("S1", D(2024, 1, 15), 30, "B"), ("S2", D(2024, 1, 8), 60, "B")])
    prods = _products(spark, [("P1", "Milk", None, "Dairy", "B")])
    prices = _prices(spark, [("s1", D(2024, 1, 1), "P1", 2.0, 1.0, "S1", "B"),
                             ("s2", D(2024, 1, 1), "P1", 2.0, 1.0, "S2", "B"),
                             ("s3", D(2024, 1, 1), "P1", 2.0, 1.0, "S3", "B"),
                             ("s3b", D(2024, 1, 2), "P1", 3.0, 1.0, "S3", "B")])
    rows = {(r.shipment_id, r.selling_price): r for r in stock.stock_waste(ships, inv, prods, prices).collect()}
    s1 = rows[("S1", 2.0)]
    assert (s1.stock_wasted, s1.proportion_wasted, s1.revenue_lost, s1.shelf_life) == (40, 0.4, 80.0, 9)
    assert rows[("S2", 2.0)].stock_wasted == 0
    assert rows[("S3", 2.0)].stock_wasted == 0 and rows[("S3", 3.0)].stock_wasted == 0


def test_expiry_bands_overlap_and_include_their_bounds(spark):
    days = [-1, 0, 3, 7, 30, 31]
    as_of = D(2024, 6, 15)
    ships = _shipments(spark, [(f"S{d}", D(2024, 1, 1), "P1", 10, as_of + dt.timedelta(days=d), "B") for d in days])
    inv = _inventory(spark, [(f"S{d}", D(2024, 6, 1), 5, "B") for d in days])
    prods = _products(spark, [("P1", "Milk", None, "Dairy", "B")])
    out = {r.days_to_expiry: r for r in stock.duration_to_expiry(ships, inv, prods, "2024-06-15").collect()}
    assert -1 not in out
    flags = {d: (r.less_than_3days, r.less_than_1week, r.less_than_1month, r.more_than_1month)
             for d, r in out.items()}
    assert flags[0] == flags[3] == (True, True, True, False)
    assert flags[7] == (False, True, True, False)
    assert flags[30] == (False, False, True, False)
    assert flags[31] == (False, False, False, True)


def test_sellable_judges_the_latest_count_only(spark):
    ships = _shipments(spark, [("S1", D(2024, 1, 1), "P1", 10, D(2024, 2, 1), "B"),
                               ("S2", D(2024, 1, 1), "P1", 10, D(2024, 2, 1), "B"),
                               ("S3", D(2024, 1, 1), "P1", 10, D(2024, 2, 1), "B")])
    inv = _inventory(spark, [("S1", D(2024, 1, 5), 8, "B"), ("S1", D(2024, 1, 12), 0, "B"),
                             ("S2", D(2024, 2, 1), 4, "B"),
                             ("S3", D(2024, 1, 20), 3, "B"), ("S3", D(2024, 1, 20), None, "B")])
    sellable = {r.shipment_id: r.quantity for r in stock.sellable_inventory(ships, inv).collect()}
    assert sellable == {"S3": 3}
    prods = _products(spark, [("P1", "Milk", None, "Dairy", "B")])
    remaining = {r.shipment_id: r.stock_remaining for r in stock.remaining_stock(ships, inv, prods).collect()}
    assert remaining == {"S1": 0, "S2": 4, "S3": 3}


def test_upsert_whole_row_wins_and_conflicting_batches_are_rejected(spark):
    cand = spark.createDataFrame([
        ("A", "a", "x", "T", "B1", D(2024, 1, 1)), ("B", "b", "y", "T", "B1", D(2024, 1, 1)),
        ("B", "b", None, "T", "B2", D(2024, 1, 8)), ("C", "c", "z", "T", "B2", D(2024, 1, 8)),
        # a later batch with two different rows for one id is not applied at all
        ("A", "a2", "x", "T", "B1", D(2024, 1, 15)), ("A", "a3", "x", "T", "B1", D(2024, 1, 15)),
        ("D", "d", "w", "T", "B1", D(2024, 1, 15)),
    ], "product_id string, label string, description string, type string, branch_id string, load_date date")
    result = upsert.batch_upsert(cand, "product_id", upsert.PRODUCT_VALUES)
    table = {r.product_id: (r.label, r.description, r.branch_id) for r in result.table.collect()}
    assert table == {"A": ("a", "x", "B1"), "B": ("b", None, "B2"), "C": ("c", "z", "B2")}
    assert [tuple(r) for r in result.conflicts.collect()] == [(D(2024, 1, 15), "B1", "A")]
    stored = StoredDimension(spark, tempfile.mkdtemp(prefix="upsert-") + "/products", "product_id", upsert.PRODUCT_VALUES)
    for _ in range(2):  # applying the same batches to the stored table again changes nothing
        stored.load(cand)
        assert sorted(map(tuple, stored.read().collect())) == sorted(map(tuple, result.table.collect()))


def _invoices(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["erp_invoices"])


def _raw_products(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["erp_products"])


def test_sales_drop_unpriced_lines_and_empty_invoices(spark):
    line = ('{"ref":"I1","product_ref":"%s","qty":2,"subprice":1.5,"price":3,"fk_offer":%s}')
    lines = "[" + ",".join([line % ("P1", "null"), line % ("P1", '""'), line % ("P9", '"OF1"')]) + "]"
    day = D(2024, 1, 1)
    invoices = _invoices(spark, [
        ("I1", "2024-01-01", "Ann Lee", "C1", "Ann", "Lee", 9.0, lines, "B", day),
        ("I1", "2024-01-01", "Ann Lee", "C1", "Ann", "Lee", 9.0, lines, "B", day),  # an exact repeat
        ("I2", "2024-01-01", "Kai", "C2", "Kai", None, 0.0, "[]", "B", day),
        ("I3", "2024-01-01", "Kai", "C2", "Kai", None, None, None, "B", day)])
    products = _raw_products(spark, [("P1", "P1", "2023-01-01", "2023-12-30", 1.5, 1.0, "Dairy", None, "Milk",
                                      "S1", "B", day)])
    rows = conform.sales(invoices, products).collect()
    assert len(rows) == 2  # two equal lines of one invoice both count
    assert {r.offer_id for r in rows} == {""} and {r.item_id for r in rows} == {"2023-12-30P1"}
    assert rows[0].sid == "I12023-12-30P1" and rows[0].sold_price == 3.0 and rows[0].quantity == 2


def test_copurchase_weights_multiply_line_counts(spark):
    contrib = spark.createDataFrame(
        [("I1", "A"), ("I1", "A"), ("I1", "B"), ("I2", "A"), ("I2", "B"), ("I2", "C"), ("I3", "D")],
        "invoice_id string, product_id string")
    edges = {(r.src, r.dst): r.weight for r in graph.pair_weights(graph.basket_counts(contrib)).collect()}
    assert edges == {("A", "B"): 3, ("A", "C"): 1, ("B", "C"): 1}


def test_large_baskets_are_split_without_changing_weights(spark):
    rng = random.Random(7)
    rows = [("BIG", f"P{rng.randrange(300):03d}") for _ in range(500)]
    rows += [(f"I{i}", f"P{rng.randrange(300):03d}") for i in range(40) for _ in range(rng.randrange(1, 6))]
    contrib = spark.createDataFrame(rows, "invoice_id string, product_id string")
    got = {(r.src, r.dst): r.weight for r in graph.pair_weights(graph.basket_counts(contrib)).collect()}
    counts: dict = {}
    for inv, p in rows:
        counts.setdefault(inv, {}).setdefault(p, 0)
        counts[inv][p] += 1
    want: dict = {}
    for basket in counts.values():
        for a, b in itertools.combinations(sorted(basket), 2):
            want[(a, b)] = want.get((a, b), 0) + basket[a] * basket[b]
    assert got == want


def test_markdown_rules_and_their_gaps(spark):
    cases = [(9, 11, 5.0), (9, 9, 8.0), (15, 11, 8.0), (15, 9, 9.0), (25, 11, 9.0), (-5, 11, 5.0),
             (25, 9, None), (10, 11, None), (20, 11, None), (30, 11, None), (5, 10, None)]
    as_of = D(2024, 6, 15)
    edges = spark.createDataFrame([("P1", f"S{i}", q, f"s{i}", 10.0) for i, (_, q, _) in enumerate(cases)],
                                  "product_id string, shipment_id string, quantity int, sid string, "
                                  "selling_price double")
    lots = spark.createDataFrame([(f"S{i}", as_of + dt.timedelta(days=d), q) for i, (d, q, _) in enumerate(cases)],
                                 "shipment_id string, expiry_date date, quantity int")
    got = {r.shipment_id: r.new_price for r in pricing.markdown_prices(edges, lots, "2024-06-15").collect()}
    want = {f"S{i}": p for i, (_, _, p) in enumerate(cases) if p is not None}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    fresh = pricing.markdown_prices(edges, lots, "2024-06-15", exclude_expired=True)
    assert {r.shipment_id for r in fresh.collect()} == want.keys() - {"S5"}  # S5 expired five days before


def test_weather_flags_follow_the_text_rule(spark):
    df = spark.createDataFrame([(0,), (5,), (10,), (100,), (None,)], "v bigint")
    assert [r[0] for r in df.select(zero_digit_flag("v")).collect()] == [False, True, False, False, True]


def test_population_region_segment_and_local_day(spark):
    titles = ["Edad. Girona. Mujeres. X", "Total. Girona. Hombres. X", "Edad. Total Nacional. Hombres. X"]
    data = '[{"Fecha":1514761200000,"Anyo":2018,"Valor":5}]'
    raw = spark.createDataFrame([(f"C{i}", t, data, D(2024, 1, 1)) for i, t in enumerate(titles)],
                                RAW_SCHEMAS["census_series"])
    out = {r.cod: r for r in conform.population(raw).collect()}
    assert [(out[f"C{i}"].region, out[f"C{i}"].segment) for i in range(3)] == [
        (" Girona", "Female"), (" Girona", "Total"), ("National", "Male")]
    assert out["C0"].date == D(2018, 1, 1) and out["C0"].sid == "C02018-01-01"
    assert conform.population(raw, tz="UTC").collect()[0].date == D(2017, 12, 31)


def test_dense_numbers_equal_the_global_rank(spark):
    keys = [f"k{random.Random(3).random():.6f}{i}" for i in range(2000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(13)
    got = {r.k: r.n for r in number_rows(df, ["k"], partitions=7).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_category_modularity_of_two_triangles(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("a", "c", 1), ("b", "c", 1), ("d", "e", 1), ("d", "f", 1),
                                   ("e", "f", 1), ("c", "d", 1)], "src string, dst string, weight bigint")
    members = spark.createDataFrame([(v, "L" if v in "abc" else "R") for v in "abcdef"],
                                    "id string, community string")
    rows = graph.community_modularity(edges, members).collect()
    assert sorted((r.community, r.inside, r.degree) for r in rows) == [("L", 3, 7), ("R", 3, 7)]
    assert all(abs(r.modularity - (3 / 7 - 1 / 4)) < 1e-12 for r in rows)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_backfilled_documents_bear_the_target_day_in_any_time_zone(spark, sf0001, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = weather_plans.backfill_forecast_documents(spark, sf0001, "2024-07-01", "2024-07-02").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    day, current = json.loads(row["forecast"])["forecastday"][0], json.loads(row["current"])
    assert day["date"] == str(row["load_date"]) and day["date_epoch"] == (row["load_date"] - dt.date(1970, 1, 1)).days * 86_400
    assert current["last_updated"].startswith(day["date"])
    assert {"time": current["last_updated"], "time_epoch": current["last_updated_epoch"]}.items() <= day["hour"][int(current["last_updated"][11:13])].items()
