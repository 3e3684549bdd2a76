import datetime as dt

from lodestar.session import scratch_path
from lodestar.streaming import jobs
from lodestar.streaming.batches import compact_totals, latest_by_key, write_batch


def _land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def _line(product, customer, qty, day):
    ts = dt.datetime(2024, 1, day, 9)
    return ("1", product, "X", qty, ts, 1.0, customer, "C", ts)


def test_popularity_stream_survives_restart_and_resent_rows(spark):
    landing = scratch_path(spark, "landing")
    out = scratch_path(spark, "popularity")
    ck = scratch_path(spark, "ck")
    _land(spark, [_line("A", 1, 1, 1), _line("A", 2, 1, 1), _line("B", 1, -1, 1)],
          jobs.INVOICE_LINE_SCHEMA, landing)
    _land(spark, [_line("A", 1, 3, 2), _line("B", None, 2, 2)], jobs.INVOICE_LINE_SCHEMA, landing)
    jobs.popularity_stream(jobs.landing_stream(spark, landing, jobs.INVOICE_LINE_SCHEMA), out, ck)
    first = sorted(map(tuple, jobs.popularity_table(spark, out).collect()))
    assert first == [("A", 2)]
    # A re-sent line and a line that arrives late for day 1.
    _land(spark, [_line("A", 1, 1, 1), _line("B", 3, 1, 1), _line("A", 3, 2, 1)],
          jobs.INVOICE_LINE_SCHEMA, landing)
    jobs.popularity_stream(jobs.landing_stream(spark, landing, jobs.INVOICE_LINE_SCHEMA), out, ck)
    assert sorted(map(tuple, jobs.popularity_table(spark, out).collect())) == [("A", 3), ("B", 1)]


def test_word_count_stream_matches_batch_rules(spark):
    landing = scratch_path(spark, "landing")
    out = scratch_path(spark, "words")
    ck = scratch_path(spark, "ck")
    _land(spark, [(1, "c", "a b"), (2, "c", " a  b  ")], jobs.CORPUS_SCHEMA, landing)
    jobs.word_count_stream(jobs.landing_stream(spark, landing, jobs.CORPUS_SCHEMA), out, ck)
    _land(spark, [(3, "c", ""), (4, "c", "   "), (5, "c", "a")], jobs.CORPUS_SCHEMA, landing)
    jobs.word_count_stream(jobs.landing_stream(spark, landing, jobs.CORPUS_SCHEMA), out, ck)
    got = sorted(map(tuple, jobs.word_count_table(spark, out).collect()))
    assert got == [("", 3), ("a", 3), ("b", 2)]


def test_replayed_batch_replaces_its_own_output(spark):
    out = scratch_path(spark, "log")
    write_batch(spark.createDataFrame([("w", 1)], "word string, n bigint"), out, 0)
    write_batch(spark.createDataFrame([("w", 2), ("v", 1)], "word string, n bigint"), out, 1)
    write_batch(spark.createDataFrame([("w", 2), ("v", 1)], "word string, n bigint"), out, 1)
    got = sorted(map(tuple, latest_by_key(spark, out, jobs.WORD_COUNT_SCHEMA, ["word"]).collect()))
    assert got == [("v", 1), ("w", 2)]


def test_compaction_keeps_the_totals(spark):
    out = scratch_path(spark, "log")
    schema = "word string, n bigint"

    def table():
        return sorted(map(tuple, latest_by_key(spark, out, jobs.WORD_COUNT_SCHEMA, ["word"]).collect()))

    assert compact_totals(spark, out, jobs.WORD_COUNT_SCHEMA, ["word"]) is None
    write_batch(spark.createDataFrame([("w", 1), ("u", 4)], schema), out, 0)
    write_batch(spark.createDataFrame([("w", 2), ("v", 1)], schema), out, 1)
    assert compact_totals(spark, out, jobs.WORD_COUNT_SCHEMA, ["word"]) == 1
    assert table() == [("u", 4), ("v", 1), ("w", 2)]
    # A replay of a compacted batch rewrites the same rows and changes nothing.
    write_batch(spark.createDataFrame([("w", 2), ("v", 1)], schema), out, 1)
    write_batch(spark.createDataFrame([("v", 5), ("x", 1)], schema), out, 2)
    assert table() == [("u", 4), ("v", 5), ("w", 2), ("x", 1)]
    assert compact_totals(spark, out, jobs.WORD_COUNT_SCHEMA, ["word"]) == 2
    assert compact_totals(spark, out, jobs.WORD_COUNT_SCHEMA, ["word"]) == 2
    assert table() == [("u", 4), ("v", 5), ("w", 2), ("x", 1)]


def test_popularity_stream_compacted_between_runs(spark):
    landing = scratch_path(spark, "landing")
    out = scratch_path(spark, "popularity")
    ck = scratch_path(spark, "ck")
    _land(spark, [_line("A", 1, 1, 1), _line("B", 2, 1, 1)], jobs.INVOICE_LINE_SCHEMA, landing)
    jobs.popularity_stream(jobs.landing_stream(spark, landing, jobs.INVOICE_LINE_SCHEMA), out, ck)
    assert jobs.compact_popularity(spark, out) is not None
    _land(spark, [_line("A", 2, 1, 2), _line("A", 1, 1, 2)], jobs.INVOICE_LINE_SCHEMA, landing)
    jobs.popularity_stream(jobs.landing_stream(spark, landing, jobs.INVOICE_LINE_SCHEMA), out, ck)
    assert sorted(map(tuple, jobs.popularity_table(spark, out).collect())) == [("A", 2), ("B", 1)]
    jobs.compact_popularity(spark, out)
    assert sorted(map(tuple, jobs.popularity_table(spark, out).collect())) == [("A", 2), ("B", 1)]


def test_invoice_stream_sets_rejected_lines_aside(spark):
    landing = scratch_path(spark, "landing")
    acc, quar, ck = (scratch_path(spark, n) for n in ("acc", "quar", "ck"))
    good = "5100000,21918,GOLD TULIP TRAY,4,2024-01-01 09:30:00,2.77,20000,United_Kingdom"
    _land(spark, [("f", 1, good), ("f", 2, ""), ("f", 3, good + "\r")], jobs.FEED_SCHEMA, landing)
    jobs.invoice_feed_stream_ingest(jobs.landing_stream(spark, landing, jobs.FEED_SCHEMA), acc, quar, ck)
    _land(spark, [("g", 1, "a,b")], jobs.FEED_SCHEMA, landing)
    jobs.invoice_feed_stream_ingest(jobs.landing_stream(spark, landing, jobs.FEED_SCHEMA), acc, quar, ck)
    assert sorted((r.file_name, r.line_no) for r in jobs.ingested_invoices(spark, acc).collect()) == [
        ("f", 1), ("f", 3)]
    rejected = spark.read.parquet(quar).collect()
    assert sorted((r.file_name, r.reason) for r in rejected) == [("f", "blank"), ("g", "field_count")]


def test_pickup_stream_assigns_and_sets_aside(spark):
    landing = scratch_path(spark, "landing")
    out, aside, ck = (scratch_path(spark, n) for n in ("out", "aside", "ck"))
    ts = dt.datetime(2024, 1, 1)
    rows = [(10, ts, 0.0, 0.0, "B", ts), (11, ts, 1.0, 1.0, "B", ts), (12, ts, None, 1.0, "B", ts),
            (13, ts, 0.5, 0.5, "B", ts)]
    _land(spark, rows, jobs.PICKUP_SCHEMA, landing)
    centers = [(0, 10, [0.0, 0.0]), (1, 11, [1.0, 1.0])]
    jobs.pickup_assignment_stream(jobs.landing_stream(spark, landing, jobs.PICKUP_SCHEMA),
                                  centers, out, aside, ck)
    got = sorted((r.pickup_id, r.center_id) for r in jobs.pickup_assignments(spark, out).collect())
    assert got == [(10, 10), (11, 11), (13, 10)]
    assert [r.pickup_id for r in spark.read.parquet(aside).collect()] == [12]
