"""The product graph: vertices, stock edges, co-purchase edges and modularity.

Vertices and edges are plain DataFrames.  The co-purchase graph weights a pair
of products by the sum over invoices of the product of their line counts.  An
invoice of ordinary size is one row that is paired with itself.  Large invoices are
paired part by part, so even an invoice holding a large share of all lines spreads
its pairs over many tasks.  The per-pair weights are combined map-side before the
final shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.conform import BATCH_PRODUCT

# Products of an invoice that one row pairs with all others of it.
PAIR_CHUNK = 64


def basket_products(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """(invoice_id, product_id) per sale row and matching price row, repeats kept."""
    return sales.select("invoice_id", "item_id").join(
        prices.select(F.col("sid").alias("item_id"), "product_id"), "item_id").select(
        "invoice_id", "product_id")


def line_counts(lines: DataFrame, items: DataFrame, prices: DataFrame) -> DataFrame:
    """Occurrences n of each product on each invoice, from sale lines and the price rows of their batches.

    A line counts once for every pair of a price row of its batch and a price row with the same sid.  These pairs are
    counted per batch and product, so that lines meet one number and are never multiplied.
    """
    times = prices.groupBy(F.col("sid").alias("item_id"), F.col("product_id").alias("product")).agg(F.count("*").alias("times"))
    matches = (items.groupBy(*BATCH_PRODUCT, "item_id").agg(F.count("*").alias("items")).join(times, "item_id")
               .groupBy(*BATCH_PRODUCT, "product").agg(F.sum(F.col("items") * F.col("times")).alias("n")))
    # Whole invoices meet in one task, so that whatever reads them per invoice moves them no further.
    return (lines.select("invoice_id", *BATCH_PRODUCT).join(matches, BATCH_PRODUCT).select("invoice_id", "product", "n").repartition("invoice_id")
            .groupBy("invoice_id", F.col("product").alias("product_id")).agg(F.sum("n").alias("n")))


def invoice_baskets(counts: DataFrame) -> DataFrame:
    """The sorted product ids of each invoice, each as often as it occurs."""
    runs = F.transform(F.sort_array("counts"), lambda c: F.array_repeat(c["product_id"], c["n"].cast("int")))
    return counts.groupBy("invoice_id").agg(F.collect_list(F.struct("product_id", "n")).alias("counts")).select(
        "invoice_id", F.flatten(runs).alias("products"))


def basket_counts(contributions: DataFrame) -> DataFrame:
    """Occurrences n of each product on each invoice."""
    return contributions.groupBy("invoice_id", "product_id").agg(F.count(F.lit(1)).alias("n"))


def pair_weights(counts: DataFrame) -> DataFrame:
    """Σ over invoices of n_src × n_dst for each pair src < dst.

    Each invoice is gathered once and dealt to the tasks, copied for every ``PAIR_CHUNK`` of its products.  Each copy pairs its own
    part with the whole invoice, so a large invoice is spread over many tasks and most invoices are one row.
    """
    baskets = counts.groupBy("invoice_id").agg(F.collect_list(F.struct("product_id", "n")).alias("items")).where(F.size("items") > 1)
    dealt = (baskets.select("invoice_id", "items", F.explode(F.sequence(F.lit(1), F.size("items"), F.lit(PAIR_CHUNK))).alias("start"))
             .repartition("invoice_id", "start"))
    pairs = (dealt.select("items", F.explode(F.slice("items", F.col("start"), F.lit(PAIR_CHUNK))).alias("a"))
             .select("a", F.explode("items").alias("b")))
    return pairs.where(F.col("a.product_id") < F.col("b.product_id")).groupBy(F.col("a.product_id").alias("src"), F.col("b.product_id").alias("dst")).agg(
        F.sum(F.col("a.n") * F.col("b.n")).cast("bigint").alias("weight"))


def copurchase_edges(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Weighted undirected co-purchase graph, recomputed from all sales."""
    return pair_weights(basket_counts(basket_products(sales, prices)))


def summed_edges(changes: DataFrame) -> DataFrame:
    """One row per edge from any number of changes to its weight; edges that come to 0 are gone."""
    return changes.groupBy("src", "dst").agg(F.sum("weight").cast("bigint").alias("weight")).where(F.col("weight") != 0)


def accumulate_edges(existing: DataFrame, delta: DataFrame) -> DataFrame:
    """Add a batch's pair weights to stored edges, creating the missing ones."""
    return summed_edges(existing.select("src", "dst", "weight").unionByName(delta.select("src", "dst", "weight")))


def undirected_adjacency(edges: DataFrame) -> DataFrame:
    """Both directions of each edge, with the weighted degree of the row's source."""
    both = edges.select("src", "dst", "weight").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    degree = both.groupBy("src").agg(F.sum("weight").cast("bigint").alias("degree"))
    return both.join(degree, "src").select("src", "dst", "weight", "degree")


def total_weight(edges: DataFrame) -> int:
    """m, the total edge weight: one scalar brought to the driver."""
    row = edges.agg(F.sum("weight").alias("m")).first()
    return int(row["m"] or 0)


def community_modularity(edges: DataFrame, membership: DataFrame, m: int | None = None) -> DataFrame:
    """Per community: inside weight, degree and its modularity term.

    ``membership`` maps ``id`` to ``community`` (null allowed; vertices without a
    row fall in the null community).  modularity = inside/m − (degree/2m)².
    No rows when m = 0.
    """
    if m is None:
        m = total_weight(edges)
    spark = edges.sparkSession
    if m == 0:
        return spark.createDataFrame([], "community string, inside bigint, degree bigint, modularity double")
    ms = membership.select("id", "community")
    ends = (edges.select("src", "dst", "weight")
            .join(ms.select(F.col("id").alias("src"), F.col("community").alias("c_src")), "src", "left")
            .join(ms.select(F.col("id").alias("dst"), F.col("community").alias("c_dst")), "dst", "left"))
    inside = F.when(F.col("c_src").eqNullSafe(F.col("c_dst")), F.col("weight")).otherwise(F.lit(0))
    per_end = ends.select(
        F.explode(F.array(
            F.struct(F.col("c_src").alias("community"), F.col("weight").alias("w"), inside.alias("inside")),
            F.struct(F.col("c_dst").alias("community"), F.col("weight").alias("w"),
                     F.lit(0).cast("bigint").alias("inside")),
        )).alias("e")).select("e.*")
    per_c = per_end.groupBy("community").agg(
        F.sum("inside").cast("bigint").alias("inside"), F.sum("w").cast("bigint").alias("degree"))
    mm = float(m)
    return per_c.withColumn(
        "modularity",
        F.col("inside") / F.lit(mm) - F.pow(F.col("degree") / F.lit(2.0 * mm), 2))


def product_vertices(products: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One vertex per product id with its current label and type (upserted by id)."""
    v = products.select(F.col("product_id").alias("id"), "label", "type")
    if existing is None:
        return v
    return v.unionByName(existing.select("id", "label", "type").join(v.select("id"), "id", "left_anti"))


def stock_edges(priced: DataFrame, products: DataFrame, sellable: DataFrame) -> DataFrame:
    """An edge from each product to each sellable lot, with units left and current price.

    Among several price rows of one (product, lot), the row with the latest price
    day wins, then the greatest sid, then the greatest price.
    """
    rows = (priced.join(products.select("product_id"), "product_id", "left_semi")
            .join(sellable.select("shipment_id"), "shipment_id", "left_semi"))
    best = F.max_by(F.struct("quantity", "sid", "selling_price"),
                    F.struct("date", "sid", "selling_price"))
    return rows.groupBy("product_id", "shipment_id").agg(best.alias("b")).select(
        "product_id", "shipment_id", F.col("b.quantity").alias("quantity"), F.col("b.sid").alias("sid"),
        F.col("b.selling_price").alias("selling_price"))
