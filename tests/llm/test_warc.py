import hashlib
import re
from datetime import datetime, timedelta, timezone

from orderflow.llm import warc
from orderflow.session import new_work_dir

# Made-up pages; some payloads hold the words that begin a record.
FAKE = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
PAGES = [
    (1, "http://a.example/ x\r\ny", "<p>" + "long " * 300),
    (2, None, "<p>" + "long " * 300),
    (3, "http://b.example/", None),
    (4, "u", ""),
    (5, "u", FAKE),
    (6, "u", "x" + FAKE * 3 + "WARC/1.0\r\n"),
    (7, "u", "WARC/1.0\r\n\r\n\r\n"),
    (8, "u", "short"),
    (9, "u", "short"),
    (10, "u", "é🙂" * 400),
    (11, "u", "é🙂" * 400 + FAKE),
    (12, "u", "é🙂" * 400 + FAKE),
    (12, "u", "é🙂" * 400 + FAKE),
]


def round_trip(spark, pages):
    path = new_work_dir(spark, "warc")
    warc.write_archives(warc.with_originals(pages), path)
    return warc.read_archives(spark, path)


def test_every_payload_comes_back(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload_digest string")
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (split, "700"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = sorted(tuple(r) for r in round_trip(spark, pages.coalesce(1)).selectExpr("int(page_id)", "record_type", "int(refers_to)", "payload_bytes", "payload_digest").collect())
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        originals = {1: 2, 11: 12}
        expected = []
        for page_id, _, html in PAGES:
            payload = (html or "").encode()
            original = originals.get(page_id)
            expected.append((page_id, "revisit" if original else "response", original, len(payload), hashlib.sha1(payload).hexdigest()))
        assert rows == expected


def test_no_pages(spark):
    assert round_trip(spark, spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_dates_are_in_utc_and_revisits_name_their_profile(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    path = new_work_dir(spark, "warc")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        warc.write_archives(warc.with_originals(spark.createDataFrame(PAGES[:3], "page_id long, url string, html string")), path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    text = "\n".join(r[0] for r in spark.read.text(path).collect())
    dates = [datetime.strptime(d, "%Y-%m-%dT%H:%M:%SZ") for d in re.findall(r"WARC-Date: (\S+)", text)]
    assert len(dates) == 3
    assert all(abs(datetime.now(timezone.utc).replace(tzinfo=None) - d) < timedelta(minutes=10) for d in dates)
    assert text.count("WARC-Type: revisit") == text.count("WARC-Profile: " + warc.SAME_PAYLOAD) == 1
