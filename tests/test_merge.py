import datetime as dt

from lodestar.plans import merge
from lodestar.session import scratch_path
from tests.helpers import assert_same_rows, check_against_sql


def _lines(spark, rows):
    schema = (
        "invoice_no string, product_id string, description string, quantity int, "
        "invoice_ts timestamp, unit_price double, customer_id bigint, country string, "
        "ingest_ts timestamp"
    )
    full = [("1", p, None, q, None, 1.0, c, "X", dt.datetime(2024, 1, d, 12)) for p, c, q, d in rows]
    return spark.createDataFrame(full, schema)


ROWS = [("A", 1, 1, 1), ("A", 1, 2, 2), ("A", 2, 1, 3), ("B", 1, 1, 2), ("B", 1, -1, 3),
        ("C", None, 4, 1), ("C", 3, 0, 1), ("C", 3, 5, 4), ("A", 3, 1, 4)]


def _table(df):
    return sorted((r.product_id, r.popularity, r.last_day) for r in df.collect())


def test_day_by_day_equals_bulk_and_reruns_are_harmless(spark):
    lines = _lines(spark, ROWS)
    one = scratch_path(spark, "merge-test")
    daily = _table(merge.merge_arrivals(spark, lines, one, 1))
    bulk = _table(merge.merge_arrivals(spark, lines, scratch_path(spark, "merge-test"), 10))
    assert daily == bulk == [
        ("A", 3, dt.date(2024, 1, 4)),
        ("B", 1, dt.date(2024, 1, 2)),
        ("C", 1, dt.date(2024, 1, 4)),
    ]
    merge.merge_days(spark, lines, one, [dt.date(2024, 1, 2)])
    merge.merge_days(spark, lines, one, [dt.date(2024, 1, 4)])
    assert _table(merge.current_popularity(spark, one)) == daily


def test_matches_sql(spark, sf001):
    check_against_sql(
        merge.popularity_incremental_merge(spark, sf001), sf001, merge.POPULARITY_INCREMENTAL_MERGE_SQL
    )


def test_daily_merges_match_monthly(spark, sf001):
    from lodestar.sources.tables import invoice_lines

    lines = invoice_lines(spark, sf001).where("ingest_ts < '2024-02-10'")
    a = merge.merge_arrivals(spark, lines, scratch_path(spark, "merge-test"), 1)
    b = merge.merge_arrivals(spark, lines, scratch_path(spark, "merge-test"), 31)
    assert_same_rows(a.toPandas(), b.toPandas())


def test_shuffled_anti_join_gives_the_same_store(spark, monkeypatch):
    lines = _lines(spark, ROWS)
    broadcast = _table(merge.merge_arrivals(spark, lines, scratch_path(spark, "merge-test"), 1))
    monkeypatch.setattr(merge, "BROADCAST_PAIRS", 0)
    shuffled = _table(merge.merge_arrivals(spark, lines, scratch_path(spark, "merge-test"), 1))
    assert shuffled == broadcast


def test_many_arriving_pairs_do_not_pass_the_driver(spark, monkeypatch):
    sent = []
    broadcast = merge.F.broadcast
    monkeypatch.setattr(merge.F, "broadcast", lambda df: sent.append(df.count()) or broadcast(df))
    day = dt.date(2024, 1, 1)
    arrivals = spark.range(60_000).selectExpr("'A' AS product_id", "id AS customer_id", "date'2024-01-01' AS day")
    store = scratch_path(spark, "merge-test")
    merge._merge_arrivals(spark, arrivals, store, [day])
    assert _table(merge.current_popularity(spark, store)) == [("A", 60_000, day)]
    assert sum(sent) == 0
