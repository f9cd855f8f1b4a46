"""Sources: paged, offset and keyed web APIs, indented JSON and hand-made CSV.

The services below are made up for the tests: plain functions answering from
small in-memory record lists.
"""

from __future__ import annotations

import json
import os
import tempfile

from shelfwise.sources import api

RECORDS = [{"id": f"R{i:03d}", "qty": i, "price": i / 4, "lines": [{"k": i}] if i % 2 else []}
           for i in range(2345)]


def paged_fetch(model, filters, page, limit):
    pages = -(-len(RECORDS) // limit)
    return {"data": RECORDS[page * limit:(page + 1) * limit], "pagination": {"page_count": pages}}


def test_paged_source_reads_every_page_in_parallel(spark):
    fmt = api.register(spark, api.paged_source(paged_fetch, "test_paged"))
    df = (spark.read.format(fmt).option("model", "things").option("limit", "500")
          .option("schema", "id string, qty bigint, price double, lines string").load())
    assert df.rdd.getNumPartitions() == 5
    rows = sorted(df.collect())
    assert len(rows) == len(RECORDS)
    assert rows[3].id == "R003" and rows[3].lines == '[{"k":3}]' and rows[2].lines == "[]"


def test_paged_source_takes_a_bare_list_as_one_page(spark):
    def fetch(model, filters, page, limit):
        return RECORDS[:7]
    fmt = api.register(spark, api.paged_source(fetch, "test_bare"))
    df = spark.read.format(fmt).option("model", "m").option("schema", "id string, qty bigint").load()
    assert df.count() == 7


def offset_count(model, domain):
    return sum(1 for r in RECORDS if _match(r, domain))


def offset_fetch(model, domain, fields, limit, offset):
    rows = [r for r in RECORDS if _match(r, domain)][offset:offset + limit]
    return [{f: r[f] for f in fields} for r in rows]


def _match(rec, domain):
    ops = {"=": lambda a, b: a == b, ">=": lambda a, b: a >= b, ">": lambda a, b: a > b,
           "<": lambda a, b: a < b, "<=": lambda a, b: a <= b}
    return all(ops[op](rec[f], v) for f, op, v in domain)


def test_offset_source_pushes_filters_and_reads_by_offset(spark):
    fmt = api.register(spark, api.offset_source(offset_count, offset_fetch, "test_offset"), pushdown=True)
    df = (spark.read.format(fmt).option("model", "m").option("limit", "100")
          .option("schema", "id string, qty bigint").load().where("qty >= 2000"))
    assert df.rdd.getNumPartitions() == 4  # 345 matching records, pushed before counting
    assert df.count() == 345
    empty = (spark.read.format(fmt).option("model", "m").option("schema", "id string, qty bigint").load()
             .where("qty > 999999"))
    assert empty.count() == 0


def test_keyed_source_calls_once_per_key(spark):
    def fetch(key, options):
        return [{"city": key, "days": int(options["days"]), "doc": {"name": key}}]
    fmt = api.register(spark, api.keyed_source(fetch, "test_keyed"))
    df = (spark.read.format(fmt).option("keys", json.dumps(["A", "B", "C"])).option("days", "2")
          .option("schema", "city string, days bigint, doc string").load())
    assert sorted(tuple(r) for r in df.collect()) == [
        ("A", 2, '{"name":"A"}'), ("B", 2, '{"name":"B"}'), ("C", 2, '{"name":"C"}')]
