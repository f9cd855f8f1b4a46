"""The conformed retail tables, built from one folder of delivered ERP tables.

``Retail`` builds each conformed table lazily from the raw documents, so a job
that needs shipments and counts reads only the stock and inventory tables and
Catalyst prunes every unused column at the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import conform
from shelfwise.operators.upsert import CUSTOMER_VALUES, PRODUCT_VALUES, batch_upsert
from shelfwise.sources.raw import RawTables


class Retail:
    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.raw = RawTables(spark, source_dir)

    @cached_property
    def product_upsert(self):
        return batch_upsert(conform.product_candidates(self.raw.erp_products), "product_id",
                            PRODUCT_VALUES)

    @cached_property
    def customer_upsert(self):
        return batch_upsert(conform.customer_candidates(self.raw.erp_invoices), "customer_id",
                            CUSTOMER_VALUES)

    @property
    def products(self) -> DataFrame:
        return self.product_upsert.table

    @property
    def customers(self) -> DataFrame:
        return self.customer_upsert.table

    @property
    def shipments(self) -> DataFrame:
        return conform.shipments(self.raw.erp_stock)

    @property
    def inventory(self) -> DataFrame:
        return conform.inventory(self.raw.erp_inventory)

    @property
    def product_prices(self) -> DataFrame:
        return conform.product_prices(self.raw.erp_products)

    @property
    def transactions(self) -> DataFrame:
        return conform.transactions(self.raw.erp_invoices)

    @property
    def sales(self) -> DataFrame:
        return conform.sales(self.raw.erp_invoices, self.raw.erp_products)

    def sales_until(self, last_day: str, months: int = 12) -> DataFrame:
        """Sales of the months up to a day.

        Days arrive as text that sorts by date, so the range also reaches the scan of the invoices.
        """
        return conform.sales(self._invoices_until(last_day, months), self.raw.erp_products)

    def _invoices_until(self, last_day: str, months: int) -> DataFrame:
        last = F.lit(last_day).cast("date")
        return self.raw.erp_invoices.where(F.col("date_creation").between(F.add_months(last, -months).cast("string"), last.cast("string")))

    @property
    def sale_lines(self) -> DataFrame:
        return conform.sale_lines(self.raw.erp_invoices)

    def sale_lines_until(self, last_day: str, months: int = 12) -> DataFrame:
        """Sale lines of the months up to a day."""
        return conform.sale_lines(self._invoices_until(last_day, months))

    @property
    def priced_items(self) -> DataFrame:
        return conform.priced_items(self.raw.erp_products)

    @property
    def offers(self) -> DataFrame:
        return conform.offers(self.raw.erp_offers)

    @property
    def offer_details(self) -> DataFrame:
        return conform.offer_details(self.raw.erp_offers)
