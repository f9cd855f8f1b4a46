"""Entry points: landing a day, conforming landed batches, rebuilding the reports.

Each run writes its outputs under a root folder and returns a manifest of what
it wrote, read back from the written data.  Every write adds or replaces only what
the run produces, so running again after a stop gives the same data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import graph, kpi, louvain, pricing, stock
from shelfwise.plans.refresh import Store, delivered, load_tables, publish
from shelfwise.session import new_run_dir
from shelfwise.sources import landing
from shelfwise.sources.raw import ERP_MODELS, PUBLIC_MODELS, RAW_SCHEMAS, read_raw


def landing_run(spark: SparkSession, source_dir: str, day: str | None = None,
                root: str | None = None) -> DataFrame:
    """Land every enabled source (five ERP models, forecasts, census) for one load day.

    Without ``day`` every delivered day is landed.  Returns rows per (model,
    branch_id, load_date) as landed; public sources have a null branch.
    """
    root = root or new_run_dir(spark, "landing")

    def pick(df: DataFrame) -> DataFrame:
        return df if day is None else df.where(F.col("load_date") == F.lit(day).cast("date"))

    landing.land_models({m: pick(read_raw(spark, source_dir, t)) for m, t in ERP_MODELS.items()}, root)
    landing.land_models({m: pick(read_raw(spark, source_dir, t)) for m, t in PUBLIC_MODELS.items()}, root,
                        landing.PUBLIC_PARTITIONS)
    erp = landing.landed_counts(spark, root, ERP_MODELS)
    public = landing.landed_counts(spark, root, PUBLIC_MODELS, landing.PUBLIC_PARTITIONS).select(
        "model", F.lit(None).cast("string").alias("branch_id"), "load_date", "rows")
    return pick(erp.unionByName(public))


def format_landed(spark: SparkSession, landing_root: str, store_root: str, day: str | None = None,
                  branch_id: str | None = None) -> DataFrame:
    """Conform landed batches (one branch and day, or all of them) into the stored retail tables.

    Tables are written parents first, and only rows not stored yet are added, so a run that stopped can be
    repeated.  Returns (table, rows_added) per table; for the two dimensions, the rows that changed.
    """
    docs = {model: landing.scan_landing(spark, landing_root, model, RAW_SCHEMAS[table], day, branch_id) for model, table in ERP_MODELS.items()}
    return spark.createDataFrame(list(load_tables(Store(spark, store_root), docs).items()), "table string, rows_added bigint")


def format_batch_run(spark: SparkSession, source_dir: str, day: str | None = None, branch_id: str | None = None,
                     landing_root: str | None = None, store_root: str | None = None) -> DataFrame:
    """Land the delivered ERP documents of the chosen batches (default: all), then conform them.

    Name the same two folders in every run to keep one landing zone and one set of tables up to date.
    """
    landing_root = landing_root or new_run_dir(spark, "landing")
    docs = {model: read_raw(spark, source_dir, table) for model, table in ERP_MODELS.items()}
    if day is not None:
        docs = {model: rows.where(F.col("load_date") == F.lit(day).cast("date")) for model, rows in docs.items()}
    if branch_id is not None:
        docs = {model: rows.where(F.col("branch_id") == branch_id) for model, rows in docs.items()}
    landing.land_models(docs, landing_root)
    return format_landed(spark, landing_root, store_root or new_run_dir(spark, "retail"), day, branch_id)


def refresh_stock_graph(spark: SparkSession, source_dir: str, graph_root: str | None = None, loads: Column | None = None) -> DataFrame:
    """Bring a stored product graph up to date with further loads, all delivered ones by default.

    ``loads`` is a condition on ``load_date``.  Lots and the edges to them are replaced by the currently sellable ones; products and
    co-purchase edges stay, and a relabelled product keeps one vertex.  Running a load again changes nothing.
    Returns per element its rows and the sum of units or weights.
    """
    root = graph_root or new_run_dir(spark, "graph")
    store = Store(spark, f"{root}/tables")
    load_tables(store, {m: rows for m, rows in delivered(spark, source_dir, loads).items() if m in ERP_MODELS})
    sellable = stock.sellable_shipments(store.shipments, store.inventory)
    priced = stock.priced_stock(store.product_prices, stock.sellable_inventory(store.shipments, store.inventory), with_date=True)
    parts = {
        "Product": (graph.product_vertices(store.products), None),
        "Shipment": (sellable, "quantity"),
        "in_stock": (graph.stock_edges(priced, store.products, sellable), "quantity"),
        "purchased_with": (graph.pair_weights(graph.line_counts(store.sale_lines, store.priced_items, store.product_prices)), "weight"),
    }
    counts = []
    for element, (rows, amount) in parts.items():
        rows.write.mode("overwrite").parquet(f"{root}/{element}")
        total = F.coalesce(F.sum(amount), F.lit(0)).cast("bigint") if amount else F.lit(None).cast("bigint")
        counts.append((element, *spark.read.schema(rows.schema).parquet(f"{root}/{element}").agg(F.count("*"), total).first()))
    return spark.createDataFrame(counts, "element string, rows bigint, total bigint")


def exploitation_run(spark: SparkSession, source_dir: str, out_root: str | None = None, store_root: str | None = None,
                     as_of: str = "2024-06-15", window_end: str = "2024-12-31", kpi_as_of: str = "2024-09-30") -> DataFrame:
    """Rebuild the graph, communities, views and markdowns from the stored tables in one run.

    ``store_root`` names the tables that ``format_batch_run`` or ``daily_refresh`` keep; without it the delivered
    documents are conformed into new ones first.  Stock graph tables (shipment vertices, stock edges) are replaced,
    co-purchase edges are recomputed from all sales.  Returns (output, rows) for every table written.
    """
    out_root = out_root or new_run_dir(spark, "exploitation")
    if store_root is None:
        store_root = new_run_dir(spark, "retail")
        load_tables(Store(spark, store_root), {m: read_raw(spark, source_dir, t) for m, t in ERP_MODELS.items()})
    r = Store(spark, store_root)
    shipments, counts, products, prices = r.shipments, r.inventory, r.products, r.product_prices
    sellable = stock.sellable_shipments(shipments, counts)
    priced = stock.priced_stock(prices, stock.sellable_inventory(shipments, counts), with_date=True)
    edges = graph.pair_weights(graph.line_counts(r.sale_lines, r.priced_items, prices))
    outputs: dict[str, DataFrame] = {
        "product_vertices": graph.product_vertices(products),
        "shipment_vertices": sellable,
        "stock_edges": graph.stock_edges(priced, products, sellable),
        "copurchase_edges": edges,
        "avg_shelf_life": stock.avg_shelf_life(shipments, products),
        "remaining_stock": stock.remaining_stock(shipments, counts, products),
        "stock_waste": stock.stock_waste(shipments, counts, products, prices),
        "duration_to_expiry": stock.duration_to_expiry(shipments, counts, products, as_of),
        "kpi": kpi.kpi_of_lots(kpi.line_lots(r.sale_lines, r.priced_items, prices, products, window_end), shipments, kpi_as_of),
        "offers_sold": kpi.offers_sold(r.sale_lines, r.priced_items, r.offer_details, prices, products, window_end),
    }
    manifest = []
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out_root}/{name}")
    stored = {name: spark.read.parquet(f"{out_root}/{name}") for name in outputs}
    levels = louvain.louvain(stored["product_vertices"].select("id"), stored["copurchase_edges"])
    communities = louvain.assign_communities(levels).withColumnRenamed("intermediate", "intermediate_id")
    communities.write.mode("overwrite").parquet(f"{out_root}/communities")
    stored["communities"] = spark.read.parquet(f"{out_root}/communities")
    markdowns = pricing.markdown_prices(stored["stock_edges"], stored["shipment_vertices"], as_of)
    markdowns.write.mode("overwrite").parquet(f"{out_root}/markdown_prices")
    stored["markdown_prices"] = spark.read.parquet(f"{out_root}/markdown_prices")
    pricing.offer_recommendations(stored["markdown_prices"], stored["communities"]).write.mode(
        "overwrite").parquet(f"{out_root}/offer_recommendations")
    stored["offer_recommendations"] = spark.read.parquet(f"{out_root}/offer_recommendations")
    for name, df in stored.items():
        manifest.append((name, df.count()))
    return spark.createDataFrame(manifest, "output string, rows bigint")


def publish_catalog(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Conform all delivered documents into stored tables and publish them with the six reports for SQL.

    Tables go to ``retail``, ``census`` and ``weather``, created if missing, the reports to ``retail``; only these names
    are replaced.  The catalog keeps the definitions, so later sessions can query them if it lasts.
    Returns (namespace, name, kind) of each.
    """
    store = Store(spark, store_root or new_run_dir(spark, "retail"))
    load_tables(store, delivered(spark, source_dir))
    return spark.createDataFrame(publish(store), "namespace string, name string, kind string")
