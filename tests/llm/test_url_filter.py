from devicetrends.llm.url_filter import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), (None, "/", "block")]
URLS = [
    "http://EXAMPLE.com/en/a?x", "https://m.example.com/en/", "https://www.example.com/en/b", "a.www.example.com/en/", "ftp://a.net/es/1#t",
    "http://net/es/", "http://notnet/es/", "http://xexample.com/en/", "http://example.com", "http://example.com?/en/", "http://example.com/en", None, "",
    "://", "http:///en/", "http://a.org/?u=http://net/es/", "x\ny://net/es/\nz", "http://" + "a." * 3000 + "net/es/", "http://.com/", "http://ÄÖ.com/",
]


def plain_verdict(url):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_verdicts_equal_trying_every_rule(spark):
    pages = spark.createDataFrame([(i, u, "old", "old") for i, u in enumerate(URLS + URLS)], "page_id long, url string, host string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge_urls(pages, rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule.replace("/", "/", 1) if r.rule else None, r.verdict) for r in found} == {
        i: plain_verdict(u) for i, u in enumerate(URLS + URLS)
    }
    assert len(found) == 2 * len(URLS)


def test_no_pages_and_no_rules(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.net/es/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert judge_urls(pages, rules.limit(0), default="block").first().verdict == "block"
