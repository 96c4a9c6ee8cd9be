"""URL filter, WARC archives and vector links against plain Python."""

import hashlib

import numpy as np

from talkreach.llm.url_reputation import judged_urls
from talkreach.llm.warc import captures, parse_records, read_records, write_archives


def test_rules_and_hosts(spark):
    urls = ["http://Shop.COM/x", "https://example.com/en/1?q#f", "https://www.example.com/en/1", "http://a.net/fr/", "http://a.net/en/",
            None, "no scheme", "http://bad.org/1", "http://com", "http://x.example.com/de/é#a?b"]
    pages = spark.createDataFrame([(k, u, 1) for k, u in enumerate(urls)], "page_id long, url string, n long")
    more = spark.range(100, 160).selectExpr("id AS page_id", "if(id < 130, 'http://bad.org/', 'http://good.org/') AS url", "1L AS n")
    outcomes = more.selectExpr("page_id", "url like '%bad%' AS bad")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged_urls(pages.unionByName(more), outcomes).collect()}
    assert [got[k] for k in range(10)] == [
        ("shop.com", "/x", "com/", "allow"), ("example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.net", "/fr/", "net/fr/", "block"), ("a.net", "/en/", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("bad.org", "/1", None, "block"), ("com", "", None, "allow"),
        ("x.example.com", "/de/é", "com/", "allow")]
    assert got[140] == ("good.org", "/", None, "allow") and len(got) == 70
    assert judged_urls(pages.limit(0), outcomes.limit(0)).collect() == []


def test_archives_are_an_exact_round_trip(spark, scratch_dir):
    long = "é" * 60 + "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    html = [long, "short", long, "short", None, "", "x" * 300_000, long]
    pages = spark.createDataFrame([(10 - k, f"http://h/{k} a\n", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    write_archives(pages.unionByName(pages.limit(2)), scratch_dir + "/warc")
    got = {int(r.metadata.fields["page"]): r for r in captures(read_records(spark, scratch_dir + "/warc")).collect()}
    assert len(got) == len(html)
    for k, text in enumerate(html):
        data, r = (text or "").encode(), got[10 - k].response
        first = 3 if text == long and 10 - k != 3 else None
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", f"urn:capture:{first}:response") if first else ("response", None))
        assert first or bytes(r.payload) == data
        assert got[10 - k].request.uri == f"http://h/{k}%20a%0A" and got[10 - k].n_requests == got[10 - k].n_metadata == 1


def test_a_record_cut_off_ends_a_file():
    whole = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <a>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [r["payload"] for r in parse_records(whole + whole[:-5])] == [b"abc"]
    assert list(parse_records(b"")) == []
