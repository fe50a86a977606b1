"""Archives written and read back."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from cellgraph.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, offset string"
LONG = "<p>é\r\n\r\n" + "x" * 1200
PAGES = [
    (1, "http://a.example/1", LONG), (2, "http://a.example/2", LONG), (9, "http://b.example/ 9", LONG),
    (3, None, "short"), (4, "", "short"), (5, "http://c.example", None), (6, "http://c.example", ""),
    (None, "http://d.example", LONG), (1, "http://a.example/other", "another page of the same id"), (7, "http://e.example", "z" * 3_000_000),
]


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def test_round_trip(spark):
    rows = {(r.record_id, r.url): r for r in warc.read_archives(warc.write_archives(pages(spark, PAGES))).collect()}
    assert len(rows) == len(PAGES)
    for page_id, url, html in PAGES:
        row, payload = rows[page_id, None if url is None else url.replace(" ", "%20")], (html or "").encode()
        revisit = html == LONG and page_id in (1, 2)
        assert row.record_type == ("revisit" if revisit else "response")
        assert row.refers_to == (9 if revisit else None)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.payload == (None if revisit else html or "")


def test_large_ids_stay_exact(spark):
    rows = [(2**60 + 1, "a", LONG), (2**60 + 3, "b", LONG), (2**60 + 5, "c", "short"), (None, "d", None)]
    found = warc.read_archives(warc.write_archives(pages(spark, rows).coalesce(1))).collect()
    assert {(r.record_id, r.refers_to) for r in found} == {(2**60 + 1, 2**60 + 3), (2**60 + 3, None), (2**60 + 5, None), (None, None)}


def test_selected_records_and_empty_table(spark):
    index = warc.write_archives(pages(spark, PAGES))
    assert [r.record_id for r in warc.read_archives(index.where("record_id = 7")).collect()] == [7]
    assert warc.read_archives(index.where(F.lit(False))).collect() == []
    assert warc.write_archives(pages(spark, [])).collect() == []
