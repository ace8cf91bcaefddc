"""URL verdicts against a direct reading of the rules."""

import re

from levylens.llm import urls

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es"), ("block", "net", "/es"), ("block", "twice.org", "/a"), ("allow", "twice.org", "/a"), ("block", None, "/")]
URLS = [
    None, "", "no scheme example.com/en/", "http://example.com/en/1", "https://WWW.Example.com/en/1?q=/fr/", "http://a.b.www.example.com/en/",
    "http://badexample.com/en/1", "http://example.com", "http://example.com/EN/1", "http://example.com?x=://z.net/es/", "http://x.net/estate#a",
    "http://x.net/e", "ftp://net/es", "http://com/", "://com/\nx", "http://twice.org/ab/c", "http://x.community/", "http://" + "a." * 3000 + "com/" + "b/" * 3000,
    "http://É.com/x", "http://example.com:80/en/", "http://.com/", "http://example.com./en/",
]


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), v == "block", h + p, v) for v, h, p in RULES
            if h is not None and ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_verdicts_match_a_direct_reading(spark):
    pages = spark.createDataFrame([*enumerate(URLS), (3, URLS[3]), (None, URLS[4])], "page_id long, url string")
    got = urls.url_verdicts(pages, urls.url_rules(spark, RULES)).collect()
    assert len(got) == len(URLS) + 2
    for r in got:
        assert tuple(r[1:]) == expected(URLS[4 if r.page_id is None else r.page_id])


def test_no_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = urls.url_rules(spark, RULES).limit(0)
    assert urls.url_verdicts(pages, none, "block").first().verdict == "block"
    assert urls.url_verdicts(pages.limit(0), none).count() == 0
