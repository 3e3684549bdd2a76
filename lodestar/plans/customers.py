"""Customer segments: customers with similar buying behavior, and those unlike any other."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import distance
from lodestar.operators.retail import purchases
from lodestar.plans import kcenter
from lodestar.session import scratch_path, store
from lodestar.sources.tables import invoice_lines

FEATURES = ["days_since", "n_invoices", "n_products"]


@dataclass
class CustomerSegments:
    """Every customer's segment, and where the table of centers was written."""

    customers: DataFrame
    centers_path: str


def buying_behavior(lines: DataFrame) -> DataFrame:
    """``customer_id, days_since, n_invoices, n_products`` of every customer with a purchase.

    Days run from the customer's last purchase to the latest purchase of anyone, by UTC date.
    """
    # Repeated lines of an invoice are removed before the counting.
    day = F.floor(F.unix_seconds("invoice_ts") / 86_400).alias("day")
    bought = purchases(lines).select("customer_id", "invoice_no", "product_id", day)
    per_invoice = bought.groupBy("customer_id", "invoice_no").agg(F.max("day").alias("day"))
    invoices = per_invoice.groupBy("customer_id").agg(
        F.max("day").alias("last_day"), F.count("*").alias("n_invoices")
    )
    products = (
        bought.select("customer_id", "product_id").distinct()
        .groupBy("customer_id").agg(F.count("*").alias("n_products"))
    )
    found = store(invoices.join(products, "customer_id"), "buying-behavior")
    latest = found.agg(F.max("last_day")).scalar()
    return found.select(
        "customer_id", (latest - F.col("last_day")).cast("int").alias("days_since"), "n_invoices", "n_products"
    )


def run_customer_segments(
    lines: DataFrame, k: int = 6, z: int = 20, buckets: int = 4, output: str | None = None
) -> CustomerSegments:
    """Cluster customers by their unscaled behavior, with up to z outliers.

    Writes ``segment, customer_id``, the three features and ``n_customers`` of every center
    as Parquet at ``output`` and returns every customer's segment, which is the rank of the
    nearest center.  The z customers farthest from their centers are marked as outliers.
    """
    spark = lines.sparkSession
    behavior = store(buying_behavior(lines), "customers")
    coords = F.array(*[F.col(c).cast("double") for c in FEATURES])
    points = behavior.select(F.col("customer_id").alias("id"), coords.alias("coords"))
    centers = store(kcenter.kcenter_outliers(points, [], k, z, buckets, len(FEATURES)), "segment-centers")
    assigned = distance.nearest_center(points, centers, [], k, len(FEATURES))
    labeled = store(distance.label_outliers(assigned, [], z), "customer-segments")
    sizes = labeled.groupBy("center_rank").agg(F.count("*").alias("n_customers"))
    path = output or scratch_path(spark, "segments")
    (
        centers.join(sizes, centers["rank"] == sizes["center_rank"], "left")
        .join(behavior, F.col("id") == F.col("customer_id"))
        .select(
            F.col("rank").alias("segment"), "customer_id", *FEATURES,
            F.coalesce("n_customers", F.lit(0)).alias("n_customers"),
        )
        .write.mode("errorifexists").parquet(path)
    )
    segment = labeled.select(
        F.col("id").alias("customer_id"), F.col("center_rank").alias("segment"), "distance", "is_outlier"
    )
    customers = behavior.join(segment, "customer_id")
    return CustomerSegments(
        customers.select("customer_id", *FEATURES, "segment", "distance", "is_outlier"), path
    )


def customer_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's buying behavior, segment and whether they are an outlier."""
    return run_customer_segments(invoice_lines(spark, folder)).customers
