"""Declared schemas of the delivered tables and a reader that uses them.

Reading with a declared schema skips inference, keeps the column types stable
from one delivery to the next and still lets Parquet prune columns and push
filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, DT = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "erp_invoices": _schema(
        ("id", S), ("date_creation", S), ("name", S), ("ref_customer", S), ("firstname", S),
        ("lastname", S), ("totalpaid", D), ("lines", S), ("branch_id", S), ("load_date", DT)),
    "erp_products": _schema(
        ("id", S), ("ref", S), ("date_creation", S), ("date_modification", S), ("price", D),
        ("cost_price", D), ("type", S), ("description", S), ("label", S), ("fk_unit", S),
        ("branch_id", S), ("load_date", DT)),
    "erp_stock": _schema(
        ("id", S), ("ref", S), ("date_creation", S), ("eatby", S), ("price", D), ("qty", L),
        ("type", S), ("label", S), ("product_id", S), ("status", S), ("branch_id", S),
        ("load_date", DT)),
    "erp_inventory": _schema(
        ("stock_id", S), ("date", S), ("qty", L), ("branch_id", S), ("load_date", DT)),
    "erp_offers": _schema(
        ("id", S), ("date_creation", S), ("discount_price", D), ("original_price", D),
        ("details", S), ("branch_id", S), ("load_date", DT)),
    "erp_markdowns": _schema(
        ("stock_id", S), ("date", S), ("old_price", D), ("new_price", D), ("branch_id", S), ("load_date", DT)),
    "weather_forecasts": _schema(("location", S), ("forecast", S), ("load_date", DT)),
    "weather_history": _schema(
        ("location", S), ("date", S), ("date_epoch", L), ("day", S), ("astro", S), ("hour", S)),
    "census_series": _schema(("COD", S), ("Nombre", S), ("Data", S), ("load_date", DT)),
    "order_lines": _schema(
        ("Order_Date", DT), ("Customer_Name", S), ("Product_Name", S), ("Quantity", I)),
    "grocery_items": _schema(("Member_number", L), ("Date", S), ("itemDescription", S)),
    "category_map": _schema(("product", S), ("product_id", S), ("type", S)),
    "price_bands": _schema(("type", S), ("min", D), ("max", D)),
    "branch_locations": _schema(("branch_id", S), ("city", S), ("region", S)),
}

# The ERP models as the landing zone names them, and the table each comes from.
ERP_MODELS: dict[str, str] = {
    "invoices": "erp_invoices",
    "products": "erp_products",
    "stockmovements": "erp_stock",
    "inventory": "erp_inventory",
    "offers": "erp_offers",
}
PUBLIC_MODELS: dict[str, str] = {"forecast": "weather_forecasts", "population": "census_series"}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One delivered table, read with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))


class RawTables:
    """Lazy access to the delivered tables of one folder: ``raw.erp_stock``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return read_raw(self.spark, self.source_dir, name)
