"""How buying changes over time: popularity of recent days, and customers who come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.times import utc_day
from lodestar.operators.ordering import top_n_per_group
from lodestar.operators.retail import purchases
from lodestar.session import store


def recent_popularity(lines: DataFrame, days: int = 30) -> DataFrame:
    """``day, product_id, popularity``: distinct buyers within the ``days`` days up to each date.

    Days and products without a buyer have no row.  A purchase makes its customer a buyer
    from its date until the window leaves it or the same customer buys again, so each
    purchase is counted as one arrival and one departure, not once per day.
    """
    bought = purchases(lines).select("product_id", "customer_id", utc_day("invoice_ts").alias("day")).distinct()
    again = F.lead("day").over(Window.partitionBy("product_id", "customer_id").orderBy("day"))
    spells = bought.withColumn("until", F.least(F.date_add("day", days), again))
    arrival = F.struct("day", F.lit(1).alias("n"))
    departure = F.struct(F.col("until").alias("day"), F.lit(-1).alias("n"))
    changes = (
        spells.select("product_id", F.explode(F.array(arrival, departure)).alias("c"))
        .groupBy("product_id", F.col("c.day").alias("day"))
        .agg(F.sum("c.n").alias("n"))
    )
    in_order = Window.partitionBy("product_id").orderBy("day")
    last = bought.agg(F.max("day")).scalar()
    return (
        changes.select(
            "product_id",
            "day",
            F.sum("n").over(in_order).alias("popularity"),
            F.date_sub(F.lead("day").over(in_order), 1).alias("to"),
        )
        .where((F.col("popularity") > 0) & (F.col("day") <= last))
        .withColumn("to", F.least("to", last))
        .select(F.explode(F.sequence("day", "to")).alias("day"), "product_id", "popularity")
    )


def popularity_trend(lines: DataFrame, h: int = 10, days: int = 30, earlier: int = 7) -> DataFrame:
    """``day, rank, product_id, popularity, previous_rank``: each day's ``h`` most popular products.

    ``previous_rank`` is the rank ``earlier`` days before among all products, null without one.
    It is the number of products ahead at that time, counted for the listed products only,
    so no task ranks all products of a day.
    """
    daily = store(recent_popularity(lines, days), "recent-popularity")
    best = [F.col("popularity").desc(), F.col("product_id").asc()]
    top = store(top_n_per_group(daily, ["day"], best, h), "popular-products")
    listed = top.select(F.date_sub("day", earlier).alias("day"), "product_id")
    before = store(daily.join(listed, ["day", "product_id"]), "earlier-popularity")
    other = daily.select("day", F.col("product_id").alias("other"), F.col("popularity").alias("others"))
    not_behind = (F.col("others") > F.col("popularity")) | (
        (F.col("others") == F.col("popularity")) & (F.col("other") <= F.col("product_id"))
    )
    previous = (
        other.join(before, "day")
        .where(not_behind)
        .groupBy(F.date_add("day", earlier).alias("day"), "product_id")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return top.join(previous, ["day", "product_id"], "left").select(
        "day", "rank", "product_id", "popularity", "previous_rank"
    )


def customer_retention(lines: DataFrame) -> DataFrame:
    """``cohort, months_since, cohort_size, n_active, retention``.

    A cohort is the customers whose first purchase lies in the same month.  There is one row
    for every month in which at least one of them buys.
    """
    month = F.trunc(utc_day("invoice_ts"), "month").alias("month")
    active = purchases(lines).select("customer_id", month).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    counts = (
        active.withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("n_active"))
    )
    # In its first month every customer of a cohort is active.
    size = F.first("n_active").over(Window.partitionBy("cohort").orderBy("month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_size",
        "n_active",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"),
    )
