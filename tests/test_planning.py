"""Planning and branch jobs against their reference SQL, and on small hand-worked cases."""

from __future__ import annotations

import datetime as dt
import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import baskets, planning

AS_OF = dt.date(2024, 6, 15)


def on_hand(spark, *lots: tuple):
    """Made-up lots of product p: (id, branch, units, days left)."""
    return spark.createDataFrame([(i, b, "p", AS_OF + dt.timedelta(days=d), units, d) for i, b, units, d in lots],
                                 "shipment_id string, branch_id string, product_id string, expiry_date date, qty_remaining int, days_to_expiry int")


def rate(spark, **rates: float):
    return spark.createDataFrame([(b, "p", r) for b, r in rates.items()], "branch_id string, product_id string, daily_rate double")


def test_lots_sell_in_the_order_they_expire(spark):
    risk = planning.waste_risk(on_hand(spark, ("a", "B1", 10, 3), ("b", "B1", 10, 8), ("c", "B2", 5, 4)), rate(spark, B1=2.0))
    assert {r["shipment_id"]: (r["expected_sold"], r["expected_waste"]) for r in risk.collect()} == {"a": (6, 4), "b": (10, 0), "c": (0, 5)}


def test_orders_count_only_stock_that_sells_in_time(spark):
    one = planning.reorder_plan(on_hand(spark, ("a", "B1", 10, 3)), rate(spark, B1=2.0, B3=0.1)).collect()
    assert {r["branch_id"]: (r["usable"], r["order_units"]) for r in one} == {"B1": (6, 8), "B3": (0, 1)}
    both = planning.reorder_plan(on_hand(spark, ("a", "B1", 10, 3), ("b", "B1", 10, 8)), rate(spark, B1=2.0)).first()
    assert (both["on_hand"], both["usable"], both["order_units"]) == (20, 14, 0)


def test_spare_units_go_to_the_largest_orders_first(spark):
    risk = on_hand(spark, ("a", "B3", 5, 8), ("b", "B4", 10, 9)).withColumn("expected_waste", F.col("qty_remaining") + 0.5)
    orders = spark.createDataFrame([("B2", "p", 8), ("B1", "p", 4)], "branch_id string, product_id string, order_units bigint")
    assert sorted(tuple(r)[1:] for r in planning.stock_transfers(risk, orders).collect()) == [("a", "B3", "B2", 5), ("b", "B4", "B1", 4), ("b", "B4", "B2", 3)]


def test_rules_cover_sets_of_every_size(spark):
    """Made-up baskets; every set is counted by hand, so to speak."""
    rows = [set("abc")] * 6 + [set("ab")] * 3 + [set("cd")] * 2 + [set("a")] * 4
    lines = spark.createDataFrame([(str(i), p) for i, items in enumerate(rows) for p in [*items, *items, None]], "invoice_id string, product_id string")
    count = {s: sum(set(s) <= r for r in rows) for n in (1, 2, 3) for s in combinations("abcd", n)}
    want = {(tuple(x for x in s if x != p), p, n, round(n / count[tuple(x for x in s if x != p)], 9), round(n / count[tuple(x for x in s if x != p)] * len(rows) / count[(p,)], 9))
            for s, n in count.items() if len(s) > 1 and n >= 3 for p in s}
    got = baskets.basket_rules(lines, least=3).collect()
    assert {(tuple(r[0]), r[1], r[2], round(r[3], 9), round(r[4], 9)) for r in got} == want and len(got) == len(want) == 9
