from datetime import datetime, timedelta

from lodestar.llm.warc import resolve_revisits

T0 = datetime(2024, 1, 1)
SCHEMA = "record_id long, type string, url string, date timestamp, headers map<string,string>, payload string"


def test_revisits_take_the_latest_earlier_response(spark):
    def at(hours):
        return T0 + timedelta(hours=hours)

    rows = [
        (1, "response", "http://Site.example:80/a#x", at(0), {"ETag": "1", "Age": "1", "Content-Length": "9"}, "old"),
        (2, "response", "http://site.example/a", at(5), {"etag": "2"}, "new"),
        (3, "revisit", "http://site.example/a", at(4), {"ETAG": "1", "Age": "7", "Content-Length": "0"}, None),
        (4, "revisit", "http://site.example/a", at(5.2), {"etag": "2"}, None),
        (5, "revisit", "http://site.example/a", at(99), {"etag": "1"}, None),
        (6, "revisit", "http://site.example/a", at(0), {"etag": "1"}, None),
        (7, "revisit", None, None, None, None),
        (8, "revisit", "http://site.example/a", at(99), None, None),
    ]
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: (r.outcome, r.response_id, r.payload) for i, r in found.items()} == {
        3: ("resolved", 1, "old"),
        4: ("resolved", 2, "new"),
        5: ("changed", 2, None),
        6: ("missing", None, None),
        7: ("missing", None, None),
        8: ("changed", 2, None),
    }
    assert found[3].headers == {"etag": "1", "age": "7", "content-length": "9"}
