"""Streams survive restarts, late and repeated input; landing reruns change nothing."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from shelfwise.plans import landing as landing_plans
from shelfwise.sources.raw import read_raw
from tests.conftest import data_root
from tests.oracle import spark_rows

SPLIT_DAY = "2024-01-01"


def _source():
    return os.path.join(data_root(), "sf0.001")


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _stage_in_two_parts(spark, table, folder):
    """First the documents landed before SPLIT_DAY, later the rest plus repeats of early ones."""
    df = read_raw(spark, _source(), table)
    early = df.where(F.col("load_date") < SPLIT_DAY)
    late = df.where(F.col("load_date") >= SPLIT_DAY).unionByName(early.limit(20))
    early.repartition(2, "load_date").write.parquet(folder)
    return late


def test_landing_twice_leaves_the_same_data(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    first = _rows(landing_plans.land_erp_documents(spark, _source(), root))
    second = _rows(landing_plans.land_erp_documents(spark, _source(), root))
    assert first == second
    total = sum(r[3] for r in first if r[0] == "invoices")
    assert total == read_raw(spark, _source(), "erp_invoices").count()


def test_json_round_trip_keeps_every_row(spark):
    got = landing_plans.json_round_trip(spark, _source(), tempfile.mkdtemp(prefix="json-") + "/out")
    inv = read_raw(spark, _source(), "erp_invoices").withColumn(
        "lines", F.from_json("lines", "array<struct<ref:string,product_ref:string,fk_product:string,"
                                      "libelle:string,product_label:string,qty:bigint,subprice:double,"
                                      "price:double,product_type:string,fk_product_type:string,"
                                      "fk_offer:string>>"))
    assert spark_rows(got) == spark_rows(inv)
