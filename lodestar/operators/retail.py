"""Product popularity: distinct buyers per product.

All operators take a typed invoice frame with at least ``product_id``,
``customer_id``, ``quantity`` and ``country`` (the schema
of parsed invoice feeds in :mod:`lodestar.sources.feeds`).

A *purchase* is a line with ``quantity > 0`` and a known customer.  A
product's *popularity* is its number of distinct buyers among purchases.
The distinct step shuffles on the (product, customer) pair, so a product
that holds a large share of all lines is still spread over many tasks, and
Spark combines duplicates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.ordering import top_n, top_n_per_group, with_global_position

ALL_COUNTRIES = "all"


def count_rows(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Lines whose quantity is strictly positive; returns do not cancel purchases."""
    return lines.where(F.col("quantity") > 0)


def filter_country(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Lines of one country by exact, case- and space-sensitive match.

    ``'all'`` turns the filter off (null countries are then kept); otherwise a
    null country never matches.  The choice is made while building the plan,
    so the literal reaches the Parquet scan as a pushed filter.
    """
    if country == ALL_COUNTRIES:
        return lines
    return lines.where(F.col("country") == F.lit(country))


def project_product_customer(lines: DataFrame) -> DataFrame:
    """The product and customer keys of every line, duplicates kept."""
    return lines.select("product_id", "customer_id")


def purchases(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Purchase lines (positive quantity, known customer) of one country or all."""
    return filter_country(filter_purchases(lines), country).where(
        F.col("customer_id").isNotNull()
    )


def product_customer_pairs(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Distinct (product_id, customer_id) pairs among purchases."""
    return project_product_customer(purchases(lines, country)).distinct()


def count_pairs(pairs: DataFrame) -> DataFrame:
    """One row: the number of distinct pairs."""
    return count_rows(pairs, "n_pairs")


def popularity_from_pairs(pairs: DataFrame, keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Distinct-buyer count per key from a frame of distinct pairs."""
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("popularity"))


def product_popularity(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """``product_id, popularity``: distinct buyers per product among purchases."""
    return popularity_from_pairs(product_customer_pairs(lines, country))


def popularity_by_country(lines: DataFrame) -> DataFrame:
    """``country, product_id, popularity`` per exact country; null country left out."""
    triples = (
        purchases(lines)
        .where(F.col("country").isNotNull())
        .select("country", "product_id", "customer_id")
        .distinct()
    )
    return popularity_from_pairs(triples, ("country", "product_id"))


def approx_product_popularity(
    lines: DataFrame, country: str = ALL_COUNTRIES, lg_k: int = 14
) -> DataFrame:
    """Estimated distinct buyers per product in one pass (HyperLogLog sketches).

    No distinct shuffle of pairs: each task keeps one sketch per product and
    the sketches merge after a shuffle on product_id.  A sketch of 2**14
    registers has a standard error below 1%, and it keeps few buyers exactly,
    so that rare products are not off by a hash collision.
    """
    return (
        purchases(lines, country)
        .groupBy("product_id")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k))
            .cast("double")
            .alias("popularity_estimate")
        )
    )


def _popularity_order():
    return [F.col("popularity").desc(), F.col("product_id").asc()]


def top_products(pop: DataFrame, h: int) -> DataFrame:
    """``rank, product_id, popularity`` for the h most popular products.

    Ties on popularity go to the smaller product_id in code-point order
    (``'10'`` before ``'9'``); ties at the cut are not extended.
    """
    return top_n(pop, _popularity_order(), h).select("rank", "product_id", "popularity")


def top_products_by_country(pop_by_country: DataFrame, h: int) -> DataFrame:
    """``country, rank, product_id, popularity``: the top h of each country."""
    return top_n_per_group(pop_by_country, ["country"], _popularity_order(), h).select(
        "country", "rank", "product_id", "popularity"
    )


def popularity_listing(pop: DataFrame) -> DataFrame:
    """``position, product_id, popularity`` in code-point order of product_id."""
    return with_global_position(pop, [F.col("product_id").asc()]).select(
        "position", "product_id", "popularity"
    )


def report_lines(pop: DataFrame, h: int) -> DataFrame:
    """``position, line``: the printable popularity report.

    With h > 0, one line ``Product X, with popularity N`` per top product.
    With h = 0, one line ``Product : X Popularity : N; `` per product in
    product_id order.  h < 0 is an error.
    """
    if h < 0:
        raise ValueError("h must be non-negative")
    if h > 0:
        ranked = top_products(pop, h)
        return ranked.select(
            F.col("rank").alias("position"),
            F.format_string("Product %s, with popularity %d", "product_id", "popularity").alias("line"),
        )
    listed = popularity_listing(pop)
    return listed.select(
        "position",
        F.format_string("Product : %s Popularity : %d; ", "product_id", "popularity").alias("line"),
    )


def write_report(lines: DataFrame, path: str) -> None:
    """Write report lines as a text folder, in position order across part files."""
    lines.orderBy("position").select("line").write.mode("overwrite").text(path)
