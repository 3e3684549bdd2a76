"""Returned products: cancellations matched to the same customer's earlier purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.times import utc_day


def customer_returns(lines: DataFrame) -> DataFrame:
    """``product_id, customer_id, sold, returned, unmatched``: units of each customer and product.

    A cancellation takes back what the customer holds at that time; the rest is unmatched.
    At equal times purchases come first, and rows equal in every column count once.

    The unmatched units are how far the running sum of all quantities ever falls below 0.
    That lowest point is found within each day first, so one customer's very many lines of
    a product are spread over tasks, and only one row a day is put in order afterwards.
    """
    pair = ["product_id", "customer_id"]
    moved = (
        lines.where("customer_id is not null and quantity <> 0")
        .distinct()
        .select(*pair, "invoice_ts", utc_day("invoice_ts").alias("day"), F.col("quantity").cast("long").alias("units"))
    )
    within = Window.partitionBy(*pair, "day").orderBy("invoice_ts", F.col("units") < 0)
    days = (
        moved.withColumn("held", F.sum("units").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*pair, "day")
        .agg(
            F.sum("units").alias("units"),
            F.sum(F.greatest("units", F.lit(0))).alias("sold"),
            F.min("held").alias("lowest"),
        )
    )
    across = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    before = F.sum("units").over(across) - F.col("units")
    totals = (
        days.withColumn("lowest", before + F.col("lowest"))
        .groupBy(*pair)
        .agg(
            F.sum("sold").alias("sold"),
            F.sum(F.col("sold") - F.col("units")).alias("cancelled"),
            F.greatest(-F.min("lowest"), F.lit(0)).alias("unmatched"),
        )
    )
    returned = (F.col("cancelled") - F.col("unmatched")).alias("returned")
    return totals.select(*pair, "sold", returned, "unmatched")


def product_returns(lines: DataFrame) -> DataFrame:
    """Units sold, returned and kept of every product that a known customer bought or cancelled.

    ``buyers`` are the customers with a purchase and ``keepers`` those who still hold units.
    ``return_rate`` is null for a product that was never sold.
    """
    found = customer_returns(lines).groupBy("product_id").agg(
        F.sum("sold").alias("units_sold"),
        F.sum("returned").alias("units_returned"),
        F.sum("unmatched").alias("units_unmatched"),
        F.count_if(F.col("sold") > 0).alias("buyers"),
        F.count_if(F.col("sold") > F.col("returned")).alias("keepers"),
    )
    sold = F.nullif("units_sold", F.lit(0))
    return found.withColumn("return_rate", F.col("units_returned") / sold)
