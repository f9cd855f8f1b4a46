"""Conform landed ERP, weather and census documents into the retail tables.

Every mapper is a projection over the raw rows plus a ``distinct`` where a
document can land twice; the ERP mappers keep ``branch_id`` so that later jobs
can filter or co-partition on it.  Dates arrive as text and are parsed
explicitly; unparsable text becomes null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import concat_key, parse_day, zero_digit_flag
from shelfwise.sources import documents as docs

PERISHABLE_TYPES = ("Bakery", "Fruits&Vegetables", "Dairy", "Meats", "Instant Foods")


def shipments(stock: DataFrame) -> DataFrame:
    """One inbound lot per distinct stock movement."""
    return (
        stock.select("id", "date_creation", "product_id", "qty", "eatby", "branch_id").distinct()
        .select(
            F.col("id").alias("shipment_id"),
            parse_day("date_creation").alias("date"),
            "product_id",
            F.col("qty").cast("int").alias("quantity"),
            parse_day("eatby").alias("expiry_date"),
            "branch_id",
        )
    )


def inventory(counts: DataFrame) -> DataFrame:
    """Units left of a lot on a count day; late and repeated landings count once."""
    return (
        counts.select("stock_id", "date", "qty", "branch_id").distinct()
        .select(
            F.col("stock_id").alias("shipment_id"),
            parse_day("date").alias("date"),
            F.col("qty").cast("int").alias("quantity"),
            "branch_id",
        )
    )


def product_prices(products: DataFrame) -> DataFrame:
    """Selling and cost price of a product for one lot from a price day.

    ``sid`` is the price day immediately followed by the product id; it can
    repeat across branches and lots, and all such rows are kept.
    """
    return (
        products.select("date_modification", "id", "price", "cost_price", "fk_unit", "branch_id")
        .distinct()
        .select(
            concat_key("date_modification", "id").alias("sid"),
            parse_day("date_modification").alias("date"),
            F.col("id").alias("product_id"),
            F.col("price").alias("selling_price"),
            "cost_price",
            F.col("fk_unit").alias("shipment_id"),
            "branch_id",
        )
    )


def transactions(invoices: DataFrame) -> DataFrame:
    """Invoice headers; the paid amount is taken as delivered."""
    return (
        invoices.select("id", "date_creation", "ref_customer", "totalpaid", "branch_id").distinct()
        .select(
            F.col("id").alias("invoice_id"),
            parse_day("date_creation").alias("date"),
            F.col("ref_customer").alias("customer_id"),
            F.col("totalpaid").alias("total_paid"),
            "branch_id",
        )
    )


def invoice_lines(invoices: DataFrame, schema: str = docs.INVOICE_LINES) -> DataFrame:
    """One row per line of each distinct invoice document, with its position.

    Null or empty ``lines`` give no row.  ``pos`` tells two identical lines of one
    invoice apart.  ``schema`` may name fewer line fields when fewer are needed.
    """
    # Copies are told by a hash of the text and the fields that are read, which take far less room than the text itself.
    documents = invoices.select("id", "date_creation", "branch_id", "load_date", F.xxhash64("lines").alias("text"), docs.parse("lines", schema).alias("parsed"))
    # Spark looks for empty arrays before it explodes them, for which it would parse every text again. The outer form does not.
    return (documents.distinct().select("id", "date_creation", "branch_id", "load_date", F.posexplode_outer("parsed").alias("pos", "line"))
            .where(F.col("pos").isNotNull()))


def current_lines(invoices: DataFrame, every_day: bool = False) -> DataFrame:
    """The lines of every invoice as it landed last: one row per line, with its invoice's branch, day and customer.

    Copies of an invoice count once, and the lines are shuffled once.  Callers that keep the lines of only some days let Spark
    drop the others before that.  With ``every_day`` nothing can be dropped: the invoices are then read once, parsed before
    they are shuffled, and their newest landing is found by rank.
    """
    header, parsed = ["id", "load_date", "branch_id", "date_creation", "ref_customer"], docs.parse("lines", docs.CURRENT_LINES)
    if every_day:
        landing = F.rank().over(Window.partitionBy("id").orderBy(F.desc("load_date")))
        # As in ``invoice_lines``, a hash stands for the text.
        landed = invoices.dropna(subset=["id", "load_date"]).select(*header, F.xxhash64("lines").alias("text"), parsed.alias("parsed"))
        rows, parsed = landed.withColumn("landing", landing).where("landing = 1").distinct(), F.col("parsed")
    else:
        newest = invoices.groupBy("id").agg(F.max("load_date").alias("load_date"))
        rows = invoices.select(*header, "lines").join(newest, ["id", "load_date"]).distinct()
    return rows.select(
        F.col("id").alias("invoice_id"), "branch_id", parse_day("date_creation").alias("date"), F.col("ref_customer").alias("customer_id"),
        F.explode(parsed).alias("line"),
    ).select("invoice_id", "branch_id", "date", "customer_id", F.col("line.product_ref").alias("product_id"),
             F.col("line.product_type").alias("product_type"), F.col("line.qty").alias("quantity"), F.col("line.price").alias("price"))


def batch_price_rows(products: DataFrame) -> DataFrame:
    """The distinct price rows of each landed (branch, day) batch."""
    return products.select(
        "date_modification", "id", "price", "cost_price", "fk_unit", "branch_id", "load_date"
    ).distinct()


def sales_from_lines(lines: DataFrame, prices: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Match invoice lines to the price rows landed in the same branch batch.

    A line joins every price row of its (branch_id, load_date) batch whose product
    id equals the line's ``product_ref``; unmatched lines drop out.
    """
    priced = prices.select(
        "date_modification", F.col("id").alias("price_product_id"), "fk_unit",
        F.col("branch_id").alias("price_branch_id"), F.col("load_date").alias("price_load_date"))
    joined = lines.join(
        priced,
        (F.col("branch_id") == F.col("price_branch_id"))
        & (F.col("load_date") == F.col("price_load_date"))
        & (F.col("line.product_ref") == F.col("price_product_id")),
    )
    item_id = concat_key("date_modification", "price_product_id")
    out = [
        concat_key(F.col("id"), item_id).alias("sid"),
        parse_day("date_creation").alias("date"),
        F.col("id").alias("invoice_id"),
        item_id.alias("item_id"),
        F.when(F.col("line.fk_offer").isNull() | (F.col("line.fk_offer") == ""), F.lit(""))
        .otherwise(F.col("line.fk_offer")).alias("offer_id"),
        F.col("line.price").alias("sold_price"),
        F.col("line.qty").cast("int").alias("quantity"),
        "branch_id",
    ]
    if keep_keys:
        out += ["load_date", "pos", "fk_unit"]
    return joined.select(*out)


def sales(invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Sale rows: invoice lines matched to their batch's price rows."""
    return sales_from_lines(invoice_lines(invoices, docs.SALE_LINES), batch_price_rows(products))


#: What a sale line and the price rows that it matches have in common: both landed in one batch and name one product.
BATCH_PRODUCT = ["branch_id", "load_date", "product_id"]


def sale_lines(invoices: DataFrame) -> DataFrame:
    """The lines of each distinct invoice document, before they meet their price rows; ``pos`` tells equal lines apart."""
    return invoice_lines(invoices, docs.SALE_LINES).select(
        F.col("id").alias("invoice_id"), parse_day("date_creation").alias("date"), F.col("line.product_ref").alias("product_id"),
        F.coalesce("line.fk_offer", F.lit("")).alias("offer_id"), F.col("line.price").alias("sold_price"),
        F.col("line.qty").cast("int").alias("quantity"), "branch_id", "load_date", "pos")


def priced_items(products: DataFrame) -> DataFrame:
    """The distinct price rows of each landed batch with the key that sale rows know them by."""
    return batch_price_rows(products).select(
        F.col("id").alias("product_id"), concat_key("date_modification", "id").alias("item_id"), parse_day("date_modification").alias("date"),
        "date_modification", "price", "cost_price", "fk_unit", "branch_id", "load_date")


def matched_sales(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Sale rows: each of the ``sale_lines`` with every one of the ``priced_items`` of its batch and product."""
    return lines.join(items.select(*BATCH_PRODUCT, "item_id"), BATCH_PRODUCT).select(
        concat_key("invoice_id", "item_id").alias("sid"), "date", "invoice_id", "item_id", "offer_id", "sold_price", "quantity", "branch_id")


def count_sales(lines: DataFrame, items: DataFrame) -> int:
    """How many rows ``matched_sales`` has, counted without making them."""
    sold, priced = (rows.groupBy(*BATCH_PRODUCT).agg(F.count("*").alias(name)) for rows, name in ((lines, "lines"), (items, "items")))
    return sold.join(priced, BATCH_PRODUCT).agg(F.coalesce(F.sum(F.col("lines") * F.col("items")), F.lit(0))).first()[0]


def offers(raw_offers: DataFrame) -> DataFrame:
    """One row per offer, with or without details."""
    return raw_offers.select(
        F.col("id").alias("offer_id"),
        parse_day("date_creation").alias("date"),
        "discount_price", "original_price", "branch_id",
    ).distinct()


def offers_with_details(raw_offers: DataFrame) -> DataFrame:
    """One row per detail element: which price row an offer bundles and how many."""
    return (
        raw_offers.distinct()
        .select("*", F.explode(docs.parse("details", docs.OFFER_DETAILS)).alias("d"))
        .select(
            F.col("id").alias("offer_id"),
            parse_day("date_creation").alias("date"),
            "discount_price", "original_price",
            F.col("d.item_id").alias("item_id"),
            F.col("d.qty").cast("int").alias("quantity"),
            "branch_id",
        )
    )


def offer_details(raw_offers: DataFrame) -> DataFrame:
    """Offer details: which price row (item_id) an offer bundles and how many units."""
    return offers_with_details(raw_offers).select("offer_id", "item_id", "quantity", "branch_id")


def product_candidates(products: DataFrame) -> DataFrame:
    """Product rows of each landed batch, the input of the product upsert.

    Repeats need no ``distinct``: the upsert aggregates per (batch, id) anyway.
    """
    return products.select(
        F.col("id").alias("product_id"), "label", "description", "type", "branch_id", "load_date"
    )


def customer_candidates(invoices: DataFrame) -> DataFrame:
    """Customer rows of each landed invoice batch, the input of the customer upsert."""
    return invoices.select(
        F.col("ref_customer").alias("customer_id"),
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        "branch_id", "load_date",
    )


FORECAST_COLUMNS = [
    "sid", "city_name", "country", "region", "latitude", "longitude", "time_zone", "date",
    "max_temp", "min_temp", "avg_temp", "max_wind", "total_precip", "total_snow", "avg_vis",
    "avg_humidity", "daily_will_it_rain", "daily_will_it_snow", "daily_chance_of_snow", "uv",
    "condition",
]


def forecast(raw: DataFrame, numeric_flags: bool = False, keep: list[str] | tuple = ()) -> DataFrame:
    """Flatten each forecast response to one weather row from its first forecast day.

    Later days are ignored; an empty ``forecastday`` leaves the day fields null.
    The three flags follow the feed's text rule (see ``zero_digit_flag``);
    ``numeric_flags=True`` uses ``value > 0`` instead.  ``keep`` names raw
    columns to carry along in front (for example the response key).
    """
    loc = docs.parse("location", docs.LOCATION)
    first = F.get(docs.parse("forecast", docs.FORECAST).getField("forecastday"), 0)
    flag = (lambda c: c > 0) if numeric_flags else zero_digit_flag
    flat = raw.distinct().select(*keep, loc.alias("loc"), first.alias("d"))
    day = F.col("d.day")
    return flat.select(
        *keep,
        concat_key(F.col("d.date"), F.col("loc.name")).alias("sid"),
        F.col("loc.name").alias("city_name"),
        F.col("loc.country").alias("country"),
        F.col("loc.region").alias("region"),
        F.col("loc.lat").alias("latitude"),
        F.col("loc.lon").alias("longitude"),
        F.col("loc.tz_id").alias("time_zone"),
        parse_day(F.col("d.date")).alias("date"),
        day.maxtemp_c.alias("max_temp"),
        day.mintemp_c.alias("min_temp"),
        day.avgtemp_c.alias("avg_temp"),
        day.maxwind_kph.alias("max_wind"),
        day.totalprecip_mm.alias("total_precip"),
        day.totalsnow_cm.alias("total_snow"),
        day.avgvis_km.alias("avg_vis"),
        day.avghumidity.alias("avg_humidity"),
        flag(day.daily_will_it_rain).alias("daily_will_it_rain"),
        flag(day.daily_will_it_snow).alias("daily_will_it_snow"),
        flag(day.daily_chance_of_snow).alias("daily_chance_of_snow"),
        day.uv.alias("uv"),
        day.condition.text.alias("condition"),
    )


def local_day_of_epoch_ms(epoch_ms, tz: str):
    """The calendar day in ``tz`` of an instant given in epoch milliseconds.

    Computed on wall-clock values, so the result does not depend on the
    session time zone.
    """
    utc_wall = F.timestamp_add("MILLISECOND", epoch_ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall).cast("date")


def population(raw: DataFrame, tz: str = "Europe/Madrid", keep: list[str] | tuple = ()) -> DataFrame:
    """Census series to population rows from each series' first observation.

    Region and sex segment are read from the dotted series title.  ``keep`` names raw columns to carry along in front.
    """
    first = F.get(docs.parse("Data", docs.CENSUS_DATA), 0)
    tokens = F.split(F.col("Nombre"), r"\.")
    token1, token2 = F.get(tokens, 1), F.get(tokens, 2)
    region = F.when(F.col("Nombre").contains("Nacional"), F.lit("National")).otherwise(token1)
    segment = (
        F.when(F.col("Nombre").contains("Total."), F.lit("Total"))
        .when(F.coalesce(token2.contains("Hombres"), F.lit(False)), F.lit("Male"))
        .when(F.coalesce(token2.contains("Mujeres"), F.lit(False)), F.lit("Female"))
        .otherwise(F.lit("Total"))
    )
    rows = raw.select("*", first.alias("o"))
    day = local_day_of_epoch_ms(F.col("o.Fecha"), tz)
    return rows.select(
        *keep,
        concat_key(F.col("COD"), F.date_format(day, "yyyy-MM-dd")).alias("sid"),
        F.col("o.Anyo").cast("int").alias("for_year"),
        day.alias("date"),
        F.col("COD").alias("cod"),
        region.alias("region"),
        segment.alias("segment"),
        F.col("o.Valor").alias("population_count"),
    )


def incremental_extract(df: DataFrame, field: str, day: str, op: str = "like") -> DataFrame:
    """Documents of one day, or of a day prefix with ``op='like'``.

    Other operators compare the field with ``day`` as text.  Null never matches.
    Written as a plain predicate so Parquet can push it down.
    """
    c = F.col(field)
    preds = {
        "like": c.startswith(day), "=": c == day, "<": c < day, "<=": c <= day,
        ">": c > day, ">=": c >= day,
    }
    if op not in preds:
        raise ValueError(f"unsupported operator {op!r}")
    return df.where(c.isNotNull() & preds[op])
