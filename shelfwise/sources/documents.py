"""Nested document schemas and their parsers.

ERP, weather and census documents arrive as JSON text.  Each schema is declared
once here and parsed with ``from_json``, which runs inside whole-stage codegen and
needs no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVOICE_LINE = (
    "struct<ref:string,product_ref:string,fk_product:string,libelle:string,product_label:string,"
    "qty:bigint,subprice:double,price:double,product_type:string,fk_product_type:string,"
    "fk_offer:string>"
)
INVOICE_LINES = f"array<{INVOICE_LINE}>"
# The line fields a sale row needs; parsing only these skips building the others.
SALE_LINES = "array<struct<product_ref:string,qty:bigint,price:double,fk_offer:string>>"
CURRENT_LINES = "array<struct<product_ref:string,qty:bigint,price:double,product_type:string>>"
INVOICE_LINE_TYPE = T.StructType([
    T.StructField(name, dtype, True) for name, dtype in [
        ("ref", T.StringType()), ("product_ref", T.StringType()), ("fk_product", T.StringType()),
        ("libelle", T.StringType()), ("product_label", T.StringType()), ("qty", T.LongType()),
        ("subprice", T.DoubleType()), ("price", T.DoubleType()), ("product_type", T.StringType()),
        ("fk_product_type", T.StringType()), ("fk_offer", T.StringType())]])
INVOICE_LINES_TYPE = T.ArrayType(INVOICE_LINE_TYPE, True)

OFFER_DETAILS = "array<struct<item_id:string,qty:bigint>>"

LOCATION = "struct<name:string,country:string,region:string,lat:double,lon:double,tz_id:string>"

CONDITION = "struct<text:string>"
HISTORY_DAY = (
    "struct<maxtemp_c:double,mintemp_c:double,avgtemp_c:double,maxwind_kph:double,"
    "totalprecip_mm:double,totalsnow_cm:double,avgvis_km:double,avghumidity:double,uv:double,"
    f"condition:{CONDITION}>"
)
FORECAST_DAY = (
    "struct<maxtemp_c:double,mintemp_c:double,avgtemp_c:double,maxwind_kph:double,"
    "totalprecip_mm:double,totalsnow_cm:double,avgvis_km:double,avghumidity:double,uv:double,"
    f"condition:{CONDITION},daily_will_it_rain:bigint,daily_will_it_snow:bigint,"
    "daily_chance_of_snow:bigint>"
)
FORECAST = f"struct<forecastday:array<struct<date:string,day:{FORECAST_DAY}>>>"

ASTRO = "struct<sunrise:string,sunset:string,is_moon_up:bigint,is_sun_up:bigint>"
HOUR = (
    "struct<time:string,time_epoch:bigint,windchill_c:double,windchill_f:double,"
    "heatindex_c:double,heatindex_f:double,dewpoint_c:double,dewpoint_f:double,"
    "will_it_rain:bigint,chance_of_rain:bigint,will_it_snow:bigint,chance_of_snow:bigint>"
)
HOURS = f"array<{HOUR}>"

CENSUS_DATA = "array<struct<Fecha:bigint,Anyo:bigint,Valor:double>>"


def parse(col: str | Column, schema: str) -> Column:
    """Parse JSON text with a declared schema; malformed text gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, schema, {"mode": "PERMISSIVE"})
