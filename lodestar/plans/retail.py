"""Product popularity queries over the ``invoice_lines`` table.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.  The ``*_SQL`` constants state the same results in plain
SQL over tables named as in the folder; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import baskets, retail, returns, trends
from lodestar.session import scratch_path
from lodestar.sources.tables import invoice_lines

_PURCHASES = "quantity > 0 AND customer_id IS NOT NULL"


def count_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Number of invoice lines before any filter."""
    return retail.count_rows(invoice_lines(spark, folder))


COUNT_TRANSACTIONS_SQL = "SELECT count(*) AS n_rows FROM invoice_lines"


def filter_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines with a strictly positive quantity, all columns."""
    return retail.filter_purchases(invoice_lines(spark, folder))


FILTER_PURCHASES_SQL = "SELECT * FROM invoice_lines WHERE quantity > 0"


def filter_country(spark: SparkSession, folder: str, country: str = "Germany") -> DataFrame:
    """Invoice lines of one exact country ('all' keeps every line)."""
    return retail.filter_country(invoice_lines(spark, folder), country)


FILTER_COUNTRY_SQL = "SELECT * FROM invoice_lines WHERE country = 'Germany'"


def project_product_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Product and customer of every invoice line, duplicates kept."""
    return retail.project_product_customer(invoice_lines(spark, folder))


PROJECT_PRODUCT_CUSTOMER_SQL = "SELECT product_id, customer_id FROM invoice_lines"


def product_customer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product-customer pairs among purchases."""
    return retail.product_customer_pairs(invoice_lines(spark, folder))


PRODUCT_CUSTOMER_PAIRS_SQL = f"""
SELECT DISTINCT product_id, customer_id FROM invoice_lines WHERE {_PURCHASES}
"""


def count_product_customer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct product-customer pairs among purchases."""
    return retail.count_pairs(retail.product_customer_pairs(invoice_lines(spark, folder)))


COUNT_PRODUCT_CUSTOMER_PAIRS_SQL = f"""
SELECT count(*) AS n_pairs FROM
  (SELECT DISTINCT product_id, customer_id FROM invoice_lines WHERE {_PURCHASES})
"""


def product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per product over all countries."""
    return retail.product_popularity(invoice_lines(spark, folder))


PRODUCT_POPULARITY_SQL = f"""
SELECT product_id, count(DISTINCT customer_id) AS popularity
FROM invoice_lines WHERE {_PURCHASES} GROUP BY product_id
"""


def product_popularity_in_country(
    spark: SparkSession, folder: str, country: str = "United_Kingdom"
) -> DataFrame:
    """Distinct buyers per product among purchases made in one exact country."""
    return retail.product_popularity(invoice_lines(spark, folder), country)


PRODUCT_POPULARITY_IN_COUNTRY_SQL = f"""
SELECT product_id, count(DISTINCT customer_id) AS popularity
FROM invoice_lines WHERE {_PURCHASES} AND country = 'United_Kingdom' GROUP BY product_id
"""


def popularity_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per (country, product); null country left out."""
    return retail.popularity_by_country(invoice_lines(spark, folder))


POPULARITY_BY_COUNTRY_SQL = f"""
SELECT country, product_id, count(DISTINCT customer_id) AS popularity
FROM invoice_lines WHERE {_PURCHASES} AND country IS NOT NULL
GROUP BY country, product_id
"""


def top_products(spark: SparkSession, folder: str, h: int = 10) -> DataFrame:
    """The h products with the most distinct buyers, ranked from 1."""
    return retail.top_products(retail.product_popularity(invoice_lines(spark, folder)), h)


TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id) AS INTEGER) AS rank,
       product_id, popularity
FROM (SELECT product_id, count(DISTINCT customer_id) AS popularity
      FROM invoice_lines WHERE {_PURCHASES} GROUP BY product_id)
ORDER BY popularity DESC, product_id LIMIT 10
"""


def popularity_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every product with its popularity, numbered in product_id order."""
    return retail.popularity_listing(retail.product_popularity(invoice_lines(spark, folder)))


POPULARITY_LISTING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS position,
       product_id, popularity
FROM (SELECT product_id, count(DISTINCT customer_id) AS popularity
      FROM invoice_lines WHERE {_PURCHASES} GROUP BY product_id)
"""


def popularity_report_lines(
    spark: SparkSession, folder: str, h: int = 10, output: str | None = None
) -> DataFrame:
    """The popularity report as numbered text lines, also written as a text folder."""
    lines = retail.report_lines(retail.product_popularity(invoice_lines(spark, folder)), h)
    retail.write_report(lines, output or scratch_path(spark, "popularity-report"))
    return lines


POPULARITY_REPORT_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id) AS INTEGER) AS position,
       'Product ' || product_id || ', with popularity ' || CAST(popularity AS VARCHAR) AS line
FROM (SELECT product_id, count(DISTINCT customer_id) AS popularity
      FROM invoice_lines WHERE {_PURCHASES} GROUP BY product_id)
ORDER BY popularity DESC, product_id LIMIT 10
"""


def top_products_by_country(spark: SparkSession, folder: str, h: int = 5) -> DataFrame:
    """For each exact country, its h products with the most distinct buyers."""
    return retail.top_products_by_country(
        retail.popularity_by_country(invoice_lines(spark, folder)), h
    )


TOP_PRODUCTS_BY_COUNTRY_SQL = f"""
SELECT country, rank, product_id, popularity FROM (
  SELECT country, product_id, popularity,
         CAST(row_number() OVER (PARTITION BY country ORDER BY popularity DESC, product_id)
              AS INTEGER) AS rank
  FROM (SELECT country, product_id, count(DISTINCT customer_id) AS popularity
        FROM invoice_lines WHERE {_PURCHASES} AND country IS NOT NULL
        GROUP BY country, product_id))
WHERE rank <= 5
"""


def approx_product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per product in one pass with small memory."""
    return retail.approx_product_popularity(invoice_lines(spark, folder))


def products_bought_together(spark: SparkSession, folder: str, h: int = 10) -> DataFrame:
    """For every product, the h products most often bought on the same invoice."""
    return baskets.bought_together(invoice_lines(spark, folder), h)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT invoice_no, product_id FROM invoice_lines WHERE quantity > 0),
sizes AS (SELECT product_id, count(*) AS n_baskets FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS partner_id, count(*) AS n_both
  FROM held a JOIN held b ON a.invoice_no = b.invoice_no AND a.product_id <> b.product_id
  GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (
    PARTITION BY product_id ORDER BY n_both DESC, partner_id) AS INTEGER) AS rank
  FROM pairs QUALIFY rank <= 10)
SELECT r.product_id, rank, partner_id, n_both, s.n_baskets, n_both / s.n_baskets AS confidence,
       n_both / s.n_baskets / (p.n_baskets / (SELECT count(DISTINCT invoice_no) FROM held)) AS lift
FROM ranked r JOIN sizes s ON s.product_id = r.product_id JOIN sizes p ON p.product_id = partner_id
"""


def product_returns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units of every product that customers bought, gave back and kept."""
    return returns.product_returns(invoice_lines(spark, folder))


PRODUCT_RETURNS_JOB_SQL = """
WITH moved AS (
  SELECT product_id, customer_id, invoice_ts, CAST(quantity AS BIGINT) AS units
  FROM (SELECT DISTINCT * FROM invoice_lines) WHERE customer_id IS NOT NULL AND quantity <> 0),
running AS (
  SELECT *, sum(units) OVER (PARTITION BY product_id, customer_id ORDER BY invoice_ts, units < 0
                             ROWS UNBOUNDED PRECEDING) AS held FROM moved),
pairs AS (
  SELECT product_id, customer_id, sum(greatest(units, 0)) AS sold, -sum(least(units, 0)) AS cancelled,
         greatest(-min(held), 0) AS unmatched
  FROM running GROUP BY ALL)
SELECT product_id, CAST(sum(sold) AS BIGINT) AS units_sold,
       CAST(sum(cancelled - unmatched) AS BIGINT) AS units_returned,
       CAST(sum(unmatched) AS BIGINT) AS units_unmatched,
       count(*) FILTER (sold > 0) AS buyers, count(*) FILTER (sold > cancelled - unmatched) AS keepers,
       CAST(sum(cancelled - unmatched) AS DOUBLE) / nullif(sum(sold), 0) AS return_rate
FROM pairs GROUP BY product_id
"""


def popularity_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's ten most popular products of the last 30 days, with their rank a week earlier."""
    return trends.popularity_trend(invoice_lines(spark, folder))


POPULARITY_TREND_JOB_SQL = f"""
WITH bought AS (
  SELECT DISTINCT product_id, customer_id, CAST(invoice_ts AS DATE) AS bought_on
  FROM invoice_lines WHERE {_PURCHASES}),
days AS (
  SELECT CAST(unnest(generate_series(min(bought_on), max(bought_on), INTERVAL 1 DAY)) AS DATE) AS day FROM bought),
popular AS (
  SELECT day, product_id, count(DISTINCT customer_id) AS popularity
  FROM days JOIN bought ON bought_on BETWEEN day - 29 AND day GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY popularity DESC, product_id) AS INTEGER) AS rank
  FROM popular)
SELECT r.day, r.rank, r.product_id, r.popularity, e.rank AS previous_rank
FROM ranked r LEFT JOIN ranked e ON e.product_id = r.product_id AND e.day = r.day - 7
WHERE r.rank <= 10
"""


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each month's new customers that buys again in every later month."""
    return trends.customer_retention(invoice_lines(spark, folder))


CUSTOMER_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month
  FROM invoice_lines WHERE {_PURCHASES}),
firsts AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, cohort_size,
       count(*) AS n_active, count(*) / cohort_size AS retention
FROM active JOIN firsts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
"""
