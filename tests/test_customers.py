import datetime as dt

import pytest

from lodestar.operators import distance
from lodestar.plans import customers as q
from lodestar.sources.tables import invoice_lines
from tests import bruteforce as bf


def behavior(rows):
    """``customer_id: [days since the last purchase, invoices, products]``."""
    bought = [r for r in rows if r.quantity > 0 and r.customer_id is not None]
    latest = max(r.invoice_ts.date() for r in bought)
    found = {}
    for customer in sorted({r.customer_id for r in bought}):
        mine = [r for r in bought if r.customer_id == customer]
        days = (latest - max(r.invoice_ts.date() for r in mine)).days
        found[customer] = [days, len({r.invoice_no for r in mine}), len({r.product_id for r in mine})]
    return found


def fit(points, k, z, buckets):
    """Centers of the weighted coreset, from the definitions."""
    coreset, weights = [], []
    for bucket in range(buckets):
        members = [p for c, p in points.items() if c % buckets == bucket]
        picks = bf.farthest_first(members, k + z + 1)
        coreset += [members[i] for i in picks]
        weights += bf.weights(members, picks)
    return [coreset[i] for i in bf.greedy_cover(coreset, weights, k, z, 2)[0]]


@pytest.mark.parametrize("k,z", [(6, 20), (3, 2)])
def test_segments_equal_the_definitions(spark, data_dir, tmp_path, k, z):
    lines = invoice_lines(spark, f"{data_dir}/sf0.001")
    run = q.run_customer_segments(lines, k, z, 4, f"{tmp_path}/centers")
    found = {r.customer_id: r for r in run.customers.collect()}
    points = behavior(lines.collect())
    centers = fit(points, k, z, 4)
    assert set(found) == set(points)
    for customer, point in points.items():
        row, away = found[customer], [bf.dist(point, c) for c in centers]
        assert [row.days_since, row.n_invoices, row.n_products] == point
        assert (row.segment, row.distance) == (away.index(min(away)), min(away))
    farthest = sorted(found.values(), key=lambda r: (-r.distance, r.customer_id))[:z]
    assert {c for c, r in found.items() if r.is_outlier} == {r.customer_id for r in farthest}
    written = sorted(spark.read.parquet(run.centers_path).collect())
    assert [[r.days_since, r.n_invoices, r.n_products] for r in written] == centers
    assert [r.n_customers for r in written] == [
        sum(r.segment == i for r in found.values()) for i in range(len(centers))
    ]


def test_days_are_utc_dates_and_repeated_lines_change_nothing(spark):
    late, early = dt.datetime(2024, 5, 2, 23, 59), dt.datetime(2024, 5, 1, 0, 1)
    rows = [("i1", "a", 1, early, 1), ("i1", "a", 1, early, 1), ("i1", "b", 2, early, 1), ("i2", "a", 1, late, 2),
            ("i3", "c", -1, late, 1), ("i4", "c", 1, late, None)]
    lines = spark.createDataFrame(
        rows, "invoice_no string, product_id string, quantity int, invoice_ts timestamp, customer_id bigint"
    )
    assert sorted(map(tuple, q.buying_behavior(lines).collect())) == [(1, 1, 1, 2), (2, 0, 1, 1)]


def test_equal_ids_in_two_groups_get_their_own_flags(spark):
    rows = [("a", 1, 9.0), ("a", 2, 1.0), ("b", 1, 1.0), ("b", 2, 9.0)]
    assigned = spark.createDataFrame(rows, "g string, id bigint, distance double")
    found = distance.label_outliers(assigned, ["g"], 1).where("is_outlier").select("g", "id").collect()
    assert sorted(map(tuple, found)) == [("a", 1), ("b", 2)]
