"""Web API sources as partitioned Spark data sources (Python Data Source API).

Each source is built around a ``fetch`` function supplied by the caller (the
HTTP or XML-RPC client of a deployment).  Spark plans one input partition per
page, offset, city or census table and the executors call ``fetch`` in
parallel, so a large extract is spread over the cluster instead of being looped
on one machine.  A failed call raises and fails the task, which Spark retries;
nothing is silently dropped.

Records are returned as JSON-like dicts; fields of the declared schema that are
strings but arrive as nested values (lists, dicts) are kept as JSON text, the
shape the landing zone stores.

* ``paged_source`` -- page 0 answers ``{data, pagination: {page_count}}`` (or a
  bare list, taken as the only page); pages 1.. are read in parallel.
* ``offset_source`` -- a count call, then one read per offset; equality and
  range filters are pushed to the service as (field, operator, value) triples
  and the chosen fields are requested explicitly.
* ``keyed_source`` -- one call per key (a city of a weather service, a table of
  a statistics service); each call may return one document or a list.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


def _to_row(record: dict, schema: T.StructType) -> tuple:
    out = []
    for field in schema.fields:
        value = record.get(field.name)
        if value is not None and isinstance(field.dataType, T.StringType) and isinstance(value, (dict, list)):
            value = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        out.append(_coerce(value, field.dataType))
    return tuple(out)


def _coerce(value: Any, dtype: T.DataType) -> Any:
    if value is None:
        return None
    if isinstance(dtype, T.DateType) and isinstance(value, str):
        import datetime as dt
        return dt.date.fromisoformat(value)
    if isinstance(dtype, T.DoubleType):
        return float(value)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(value)
    if isinstance(dtype, T.StringType) and not isinstance(value, str):
        return str(value)
    return value


class _Page(InputPartition):
    def __init__(self, page: int, records: list | None = None):
        super().__init__(page)
        self.page = page
        self.records = records


def _checked(answer: Any) -> Any:
    """The answer, unless the service reports an error: then the read fails."""
    if isinstance(answer, dict) and answer.get("error"):
        raise RuntimeError(f"the service answered with an error: {answer['error']}")
    return answer


class _PagedReader(DataSourceReader):
    def __init__(self, fetch, options: dict, schema: T.StructType):
        self.fetch, self.options, self.schema = fetch, options, schema
        self.model = options["model"]
        self.filters = options.get("filters", "")
        self.limit = int(options.get("limit", "1000"))

    def partitions(self) -> Sequence[InputPartition]:
        first = _checked(self.fetch(self.model, self.filters, 0, self.limit))
        if isinstance(first, list):
            return [_Page(0, first)]
        pages = int((first.get("pagination") or {}).get("page_count", 1) or 1)
        return [_Page(0, first.get("data") or [])] + [_Page(p) for p in range(1, pages)]

    def read(self, partition: _Page) -> Iterator[tuple]:
        records = partition.records
        if records is None:
            answer = _checked(self.fetch(self.model, self.filters, partition.page, self.limit))
            records = answer if isinstance(answer, list) else (answer.get("data") or [])
        for r in records:
            yield _to_row(r, self.schema)


def paged_source(fetch: Callable[[str, str, int, int], Any], name: str = "paged_api") -> type[DataSource]:
    """A data source class reading ``model`` page by page with ``fetch(model, filters, page, limit)``."""

    class PagedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return self.options["schema"]

        def reader(self, schema: T.StructType) -> DataSourceReader:
            return _PagedReader(fetch, self.options, schema)

    return PagedSource


class _Offset(InputPartition):
    def __init__(self, offset: int):
        super().__init__(offset)
        self.offset = offset


_PUSHABLE = {"EqualTo": "=", "GreaterThan": ">", "GreaterThanOrEqual": ">=", "LessThan": "<",
             "LessThanOrEqual": "<="}


class _OffsetReader(DataSourceReader):
    def __init__(self, count, fetch, options: dict, schema: T.StructType):
        self.count, self.fetch, self.schema = count, fetch, schema
        self.model = options["model"]
        self.limit = int(options.get("limit", "1000"))
        self.domain = json.loads(options.get("domain", "[]"))
        self.fields = [f.name for f in schema.fields]

    def pushFilters(self, filters):
        for f in filters:
            op = _PUSHABLE.get(type(f).__name__)
            if op is None or len(f.attribute) != 1:
                yield f
                continue
            self.domain.append([f.attribute[0], op, f.value])

    def partitions(self) -> Sequence[InputPartition]:
        total = int(self.count(self.model, self.domain))
        return [_Offset(o) for o in range(0, total, self.limit)]

    def read(self, partition: _Offset | None) -> Iterator[tuple]:
        if partition is None:  # no records matched: Spark still asks one empty partition
            return
        for r in self.fetch(self.model, self.domain, self.fields, self.limit, partition.offset):
            yield _to_row(r, self.schema)


def offset_source(count: Callable[[str, list], int],
                  fetch: Callable[[str, list, list, int, int], list],
                  name: str = "offset_api") -> type[DataSource]:
    """A data source reading ``model`` by record count and offsets, with filters pushed down.

    ``count(model, domain)`` gives the number of matching records and
    ``fetch(model, domain, fields, limit, offset)`` one slice of them.  A count of
    0 reads nothing.  Register it with
    ``spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")`` to let
    Spark push filters.
    """

    class OffsetSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return self.options["schema"]

        def reader(self, schema: T.StructType) -> DataSourceReader:
            return _OffsetReader(count, fetch, self.options, schema)

    return OffsetSource


class _Key(InputPartition):
    def __init__(self, key: str):
        super().__init__(key)
        self.key = key


class _KeyedReader(DataSourceReader):
    def __init__(self, fetch, options: dict, schema: T.StructType):
        self.fetch, self.options, self.schema = fetch, options, schema
        self.keys = json.loads(options["keys"])

    def partitions(self) -> Sequence[InputPartition]:
        return [_Key(k) for k in self.keys]

    def read(self, partition: _Key | None) -> Iterator[tuple]:
        if partition is None:
            return
        answer = self.fetch(partition.key, self.options)
        for r in (answer if isinstance(answer, list) else [answer]):
            yield _to_row(r, self.schema)


def keyed_source(fetch: Callable[[str, dict], Any], name: str = "keyed_api") -> type[DataSource]:
    """A data source calling ``fetch(key, options)`` once per key, in parallel by key.

    Options: ``keys`` (a JSON list) and ``schema``; every other option reaches
    ``fetch`` (for example the days of a forecast or a census date range).
    """

    class KeyedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return self.options["schema"]

        def reader(self, schema: T.StructType) -> DataSourceReader:
            return _KeyedReader(fetch, self.options, schema)

    return KeyedSource


def ship_by_value(*modules) -> None:
    """Send these modules' code with the tasks, so workers need not have them installed."""
    from pyspark import cloudpickle
    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def register(spark: SparkSession, source: type[DataSource], pushdown: bool = False) -> str:
    """Register a source class with the session and return its format name."""
    ship_by_value(sys.modules[__name__])
    if pushdown:
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(source)
    return source.name()


# Fields of the second ERP's report models, as the extracts request them.
STOCK_REPORT_FIELDS = [
    "company_id", "display_name", "categ_id", "creation_date", "cycle_time", "date_done", "delay",
    "is_backorder", "is_late", "partner_id", "picking_id", "product_id", "product_qty",
    "scheduled_date", "stock_value",
]
INVOICE_REPORT_FIELDS = [
    "company_id", "country_id", "account_id", "invoice_date", "invoice_user_id", "product_id",
    "product_categ_id", "quantity", "price_subtotal", "price_total", "partner_id",
]


def extract_report(df, state: str, fields: list[str]):
    """Report rows in one workflow state, with the chosen fields."""
    from pyspark.sql import functions as F
    return df.where(F.col("state") == state).select(*fields)
