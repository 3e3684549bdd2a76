import datetime as dt
import random

import pytest

from lodestar.operators import returns, trends
from lodestar.plans import retail as q
from tests.helpers import check_against_sql

SCHEMA = "invoice_no string, product_id string, quantity int, invoice_ts timestamp, customer_id bigint, country string"


@pytest.mark.parametrize(
    "query,sql",
    [
        (q.product_returns_job, q.PRODUCT_RETURNS_JOB_SQL),
        (q.popularity_trend_job, q.POPULARITY_TREND_JOB_SQL),
        (q.customer_retention, q.CUSTOMER_RETENTION_SQL),
    ],
)
def test_queries_equal_their_sql(spark, data_dir, query, sql):
    for size in ("sf0.001", "sf0.01"):
        check_against_sql(query(spark, f"{data_dir}/{size}"), f"{data_dir}/{size}", sql)


def invoices(spark, seed):
    """Invented lines with ties in time, repeated rows, unknown customers and quantity 0."""
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 30, 22)
    rows = [
        (str(i), rng.choice("abc"), rng.randint(-6, 5), start + dt.timedelta(hours=6 * rng.randint(0, 200)),
         rng.choice([1, 2, 3, None]), "x")
        for i in range(400)
    ]
    return rows, spark.createDataFrame(rows + rows[:50], SCHEMA)


def test_returns_equal_following_every_line(spark):
    rows, lines = invoices(spark, 1)
    held, expected = {}, {}
    for _, product, quantity, _, customer, _ in sorted(rows, key=lambda r: (r[3], r[2] < 0)):
        if customer is None or quantity == 0:
            continue
        sums, pair = expected.setdefault(product, [0, 0, 0]), (product, customer)
        back = min(-quantity, held.get(pair, 0)) if quantity < 0 else 0
        held[pair] = held.get(pair, 0) + (quantity if quantity > 0 else -back)
        sums[0] += max(quantity, 0)
        sums[1] += back
        sums[2] += max(-quantity, 0) - back
    found = returns.product_returns(lines).collect()
    assert {r.product_id: [r.units_sold, r.units_returned, r.units_unmatched] for r in found} == expected
    for r in found:
        assert r.keepers == sum(n > 0 for (p, _), n in held.items() if p == r.product_id)


def test_a_product_only_cancelled_has_no_return_rate(spark):
    lines = spark.createDataFrame([("C1", "a", -3, dt.datetime(2024, 1, 1), 1, "x")], SCHEMA)
    assert [tuple(r) for r in returns.product_returns(lines).collect()] == [("a", 0, 0, 3, 0, 0, None)]


def test_recent_popularity_equals_counting_every_window(spark):
    rows, lines = invoices(spark, 2)
    bought = {(r[1], r[4], r[3].date()) for r in rows if r[2] > 0 and r[4] is not None}
    day, last = min(b[2] for b in bought), max(b[2] for b in bought)
    expected = {}
    while day <= last:
        for product in "abc":
            buyers = {c for p, c, on in bought if p == product and 0 <= (day - on).days < 4}
            if buyers:
                expected[day, product] = len(buyers)
        day += dt.timedelta(days=1)
    found = trends.recent_popularity(lines, 4).collect()
    assert len(found) == len(expected)
    assert {(r.day, r.product_id): r.popularity for r in found} == expected


def test_tables_without_purchases(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for job in (returns.product_returns, trends.popularity_trend, trends.customer_retention):
        assert job(empty).count() == 0
