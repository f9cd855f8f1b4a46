"""Landing jobs: delivered documents to partitioned Parquet, and JSON exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import new_run_dir
from shelfwise.sources import documents as docs
from shelfwise.sources import files, landing
from shelfwise.sources.raw import ERP_MODELS, PUBLIC_MODELS, RAW_SCHEMAS, read_raw


def land_erp_documents(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land the five ERP models under ``root`` partitioned by branch and load day.

    Returns the rows landed per (model, branch_id, load_date), read back from the
    landed data sets.  Landing the same input again replaces the same partitions.
    """
    root = root or new_run_dir(spark, "landing")
    landing.land_models({m: read_raw(spark, source_dir, t) for m, t in ERP_MODELS.items()}, root)
    return landing.landed_counts(spark, root, ERP_MODELS)


def land_public_sources(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land forecast and census documents partitioned by load day; rows per (model, load_date)."""
    root = root or new_run_dir(spark, "landing")
    landing.land_models({m: read_raw(spark, source_dir, t) for m, t in PUBLIC_MODELS.items()}, root,
                        landing.PUBLIC_PARTITIONS)
    return landing.landed_counts(spark, root, PUBLIC_MODELS, landing.PUBLIC_PARTITIONS)


INVOICE_DOCUMENT = T.StructType(
    [f if f.name != "lines" else T.StructField("lines", docs.INVOICE_LINES_TYPE, True)
     for f in RAW_SCHEMAS["erp_invoices"].fields])


def json_round_trip(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Export invoice documents as JSON Lines (lines as a nested array) and read them back.

    The read uses the declared invoice document schema, so nothing is inferred and
    a malformed line fails the job.
    """
    path = path or new_run_dir(spark, "invoice-json")
    invoices = read_raw(spark, source_dir, "erp_invoices").withColumn(
        "lines", docs.parse("lines", docs.INVOICE_LINES))
    files.write_json_lines(invoices, path)
    return files.read_json_lines(spark, path, INVOICE_DOCUMENT)


def landed_snapshot(spark: SparkSession, root: str, model: str, load_date: str,
                    branch_id: str | None = None) -> DataFrame:
    """One day's snapshot of a landed ERP model (partition-pruned read)."""
    table = {**ERP_MODELS, **PUBLIC_MODELS}[model]
    return landing.scan_landing(spark, root, model, RAW_SCHEMAS[table], load_date, branch_id)


def load_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct load days of the invoice deliveries, newest first."""
    return (read_raw(spark, source_dir, "erp_invoices").select("load_date").distinct()
            .orderBy(F.desc("load_date")))
