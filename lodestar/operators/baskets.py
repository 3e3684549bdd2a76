"""Products bought together: which products share baskets, and how much more than by chance.

A basket with n products holds n (n - 1) / 2 pairs.  They are not moved one by one: each
product of a basket is sent once, with the list of its partners there, and pairs are made
where they are counted.  Their number is known from the baskets' sizes, so they are counted
in as many tasks as keep each one's memory small.

Two kinds of rows could hold up a task.  A wholesale order with thousands of products is cut
into parts that are listed in different tasks.  A product that is in most baskets is listed
as a partner of the rarer ones, so its pairs are counted where theirs are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.ordering import top_n_per_group
from lodestar.operators.retail import filter_purchases
from lodestar.session import store

#: Products of one basket that stay together.
PART_PRODUCTS = 500
#: Pairs that one task counts, on average; some products have more than others.
TASK_PAIRS = 1_500_000
#: A product is frequent with more than one in this many of all rows, so no more than this many are.
FREQUENT_PRODUCTS = 10_000


def baskets(lines: DataFrame) -> DataFrame:
    """``invoice_no, product_id``: the distinct products bought on each invoice."""
    return filter_purchases(lines).select("invoice_no", "product_id").distinct()


def basket_pairs(held: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """``product_id, partner_id``: two products of one basket, once for every basket that they share.

    The partner is the more frequent of the two; products that are not frequent go by their ids.
    """
    held = held.where("invoice_no is not null and product_id is not null")
    sizes = store(held.groupBy("invoice_no").agg(F.count("*").alias("_n")), "basket-sizes")
    parts = F.ceil(F.col("_n") / part_products).cast("int").alias("_parts")
    crowded = store(sizes.select("invoice_no", parts).where("_parts > 1"), "large-baskets")
    rows, pairs = sizes.agg(F.sum("_n"), F.sum(F.col("_n") * (F.col("_n") - 1) / 2)).first()
    tasks = int((pairs or 0) // TASK_PAIRS) + 1
    counts = held.groupBy("product_id").agg(F.count("*").alias("_frequency"))
    frequent = counts.where(F.col("_frequency") > (rows or 0) / FREQUENT_PRODUCTS)
    every_part = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)).alias("_part")
    by_frequency = F.sort_array(F.collect_list(F.struct(F.coalesce("_frequency", F.lit(0)), "product_id")))
    listed = (
        held.join(F.broadcast(frequent), "product_id", "left")
        .join(crowded, "invoice_no", "left")
        .select("invoice_no", every_part, "_frequency", "product_id")
        .repartition(tasks, "invoice_no", "_part")
        .groupBy("invoice_no", "_part")
        .agg(by_frequency["product_id"].alias("_products"))
    )
    size = F.size("_products")
    own = F.col("_i") % F.ceil(size / part_products) == F.col("_part")
    partners = F.slice("_products", F.col("_i") + 2, size)
    return (
        listed.select("_part", "_products", F.posexplode("_products").alias("_i", "product_id"))
        .where(own & (F.col("_i") < size - 1))
        .select("product_id", partners.alias("_partners"))
        .repartition(tasks, "product_id")
        .select("product_id", F.explode("_partners").alias("partner_id"))
    )


def bought_together(lines: DataFrame, h: int = 10, part_products: int = PART_PRODUCTS) -> DataFrame:
    """``product_id, rank, partner_id, n_both, n_baskets, confidence, lift``.

    Each product's first ``h`` partners by shared baskets, then by partner_id.  Confidence
    is the share of the product's baskets that hold the partner too; lift divides it by the
    share of all baskets that hold the partner.
    """
    held = store(baskets(lines), "baskets")
    once = basket_pairs(held, part_products).groupBy("product_id", "partner_id").agg(F.count("*").alias("n_both"))
    # Turned around where they are counted, so each task ranks only the pairs that it counted.
    one, other = F.col("product_id"), F.col("partner_id")
    ways = F.array(
        F.struct(one.alias("product_id"), other.alias("partner_id")),
        F.struct(other.alias("product_id"), one.alias("partner_id")),
    )
    both_ways = once.select(F.inline(ways), "n_both")
    top = top_n_per_group(both_ways, ["product_id"], [F.col("n_both").desc(), F.col("partner_id").asc()], h)
    sizes = held.groupBy("product_id").agg(F.count("*").alias("n_baskets"))
    partners = sizes.select(F.col("product_id").alias("partner_id"), F.col("n_baskets").alias("_n_partner"))
    total = held.agg(F.count_distinct("invoice_no")).scalar()
    confidence = F.col("n_both") / F.col("n_baskets")
    return top.join(sizes, "product_id").join(partners, "partner_id").select(
        "product_id",
        "rank",
        "partner_id",
        "n_both",
        "n_baskets",
        confidence.alias("confidence"),
        (confidence / (F.col("_n_partner") / total)).alias("lift"),
    )
