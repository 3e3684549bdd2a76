import pytest

from lodestar.plans import feeds as q
from lodestar.sources import feeds
from lodestar.sources.tables import invoice_feed
from tests.helpers import assert_same_rows, check_against_sql

SQL_CHECKED = [
    (q.invoice_feed_ingest, q.INVOICE_FEED_INGEST_SQL),
    (q.invoice_feed_quarantine, q.INVOICE_FEED_QUARANTINE_SQL),
    (q.point_feed_ingest, q.POINT_FEED_INGEST_SQL),
    (q.point_feed_quarantine, q.POINT_FEED_QUARANTINE_SQL),
    (q.popularity_report_job, q.POPULARITY_REPORT_JOB_SQL),
    (q.popularity_report_listing_job, q.POPULARITY_REPORT_LISTING_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CHECKED, ids=[f.__name__ for f, _ in SQL_CHECKED])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, query, sql, scale):
    folder = f"{data_dir}/{scale}"
    check_against_sql(query(spark, folder), folder, sql)


def _feed(spark, values):
    return spark.createDataFrame(
        [("f", i + 1, v) for i, v in enumerate(values)], "file_name string, line_no int, value string"
    )


GOOD = "5100000,21918,GOLD TULIP TRAY,4,2024-01-01 09:30:00,2.77,20000,United_Kingdom"


def test_invoice_rules_in_order(spark):
    values = [
        GOOD,
        GOOD + "\r",
        "",
        "\r",
        "5100000,21918,\"GOLD, TRAY\",4,2024-01-01 09:30:00,2.77,20000,United_Kingdom",
        "5100003,17762M,RED CHERRY WASHBAG,3,2024",
        "5100000,21918,GOLD TULIP TRAY, 4,2024-01-01 09:30:00,2.77,20000,United_Kingdom",
        "5100000,21918,GOLD TULIP TRAY,3.0,2024-01-01 09:30:00,2.77,20000,United_Kingdom",
        "5100000,21918,GOLD TULIP TRAY,+-2,2024-01-01 09:30:00,2.77,20000,United_Kingdom",
        "5100000,21918,GOLD TULIP TRAY,99999999999,2024-01-01 09:30:00,2.77,20000,UK",
        "5100000,21918,GOLD TULIP TRAY,4,2024-01-01 09:30:00,abc,20000,United_Kingdom",
        "5100000,21918,GOLD TULIP TRAY,4,2024-01-01 09:30:00,2.77,x1,United_Kingdom",
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country",
        "5100000,21918,GOLD TULIP TRAY,4,24/01-13 17:07:00,2.77,20000,United_Kingdom",
        "5100000,21918,GOLD TULIP TRAY,4,2024-02-30 17:07:00,2.77,20000,United_Kingdom",
        "C5100037,92611,,-1,2024-02-13 11:41:00,6.13,,",
        GOOD + "\r\r",
    ]
    got = {r.line_no: r.reason for r in feeds.classify_invoice_lines(_feed(spark, values)).collect()}
    assert [got[i + 1] for i in range(len(values))] == [
        None, None, "blank", "blank", "field_count", "field_count", "bad_number", "bad_number",
        "bad_number", "bad_number", "bad_number", "bad_number", "bad_number", "bad_time",
        "bad_time", None, None,
    ]


def test_invoice_fields_are_typed_and_kept_as_written(spark):
    values = ["C5100037,92611,,-1,2024-02-13 11:41:00,6.13,,", GOOD + "\r", GOOD + "\r\r"]
    rows = feeds.accepted_invoice_lines(feeds.classify_invoice_lines(_feed(spark, values)))
    rows = {r.line_no: r for r in rows.collect()}
    r = rows[1]
    assert (r.invoice_no, r.description, r.quantity, r.customer_id, r.country) == (
        "C5100037", None, -1, None, None)
    assert str(r.invoice_ts) == "2024-02-13 11:41:00"
    assert rows[2].country == "United_Kingdom"
    assert rows[3].country == "United_Kingdom\r"


def test_point_rules_in_order(spark):
    values = ["45.0373, 7.6562", "44.9722,7.6289,", "nan,7.7438", "", "   ", "45.0676,7.5744\r",
              "lat,lon", "4.07e1,7.7803", "45,0523,7.7366", "1e400,1", "-.5,+3.", "inf,1"]
    got = {r.line_no: (r.reason, r.coords) for r in
           feeds.classify_point_lines(_feed(spark, values)).collect()}
    assert [got[i + 1][0] for i in range(len(values))] == [
        None, "field_count", "bad_number", "blank", "blank", None, "bad_number", None,
        "field_count", "bad_number", None, "bad_number",
    ]
    assert got[1][1] == [45.0373, 7.6562]
    assert got[8][1] == [40.7, 7.7803]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_and_quarantine_partition_the_feed(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    accepted = q.invoice_feed_ingest(spark, folder)
    rejected = q.invoice_feed_quarantine(spark, folder)
    total = spark.read.parquet(f"{folder}/invoice_feed.parquet").count()
    assert accepted.count() + rejected.count() == total
    assert accepted.join(rejected, ["file_name", "line_no"]).count() == 0
    points = q.point_feed_ingest(spark, folder)
    bad = q.point_feed_quarantine(spark, folder)
    assert points.count() + bad.count() == spark.read.parquet(f"{folder}/point_feed.parquet").count()


def test_report_job_matches_popularity_of_ingested_rows(spark, sf001):
    job = q.run_popularity_report(spark, invoice_feed(spark, sf001), h=10, partitions=4)
    assert job.n_lines == spark.read.parquet(f"{sf001}/invoice_feed.parquet").count()
    accepted = q.invoice_feed_ingest(spark, sf001)
    from lodestar.operators import retail

    expected = retail.top_products(retail.product_popularity(accepted), 10)
    assert_same_rows(job.report.toPandas(), expected.toPandas())
    assert job.n_pairs == retail.product_customer_pairs(accepted).count()
    lines = spark.read.text(job.report_path).collect()
    assert lines[0].value.startswith("Product ")


def test_report_job_rejects_negative_h(spark, sf001):
    with pytest.raises(ValueError):
        q.run_popularity_report(spark, invoice_feed(spark, sf001), h=-1)
