"""Address verdicts against a plain reading of the rules."""

from __future__ import annotations

from tablesmith.llm.url_filter import HOST_RULES, SOFT_TERMS, STRICT_TERMS, judge_urls, page_url_verdicts

# Made-up addresses.
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "no scheme casino": ("", "", None, "allow"),
    "http://A.Example.ORG/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
    "http://example.org/ES/1": ("example.org", "/ES/1", "org/", "allow"),
    "http://example.org/en/12?x": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://casino.example.org/": ("casino.example.org", "/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://casino.org": ("casino.org", "", None, "block"),
    "https://x.com/fr/porn": ("x.com", "/fr/porn", "com/fr/", "allow"),
    "https://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
    "https://www.cheap-pills.net/#a": ("www.cheap-pills.net", "/", None, "block"),
    "https://casinos.net/pornography": ("casinos.net", "/pornography", None, "allow"),
    "https://free.net/free/free": ("free.net", "/free/free", None, "allow"),
    "https://free.net/WIN": ("free.net", "/WIN", None, "block"),
    "https://x.example.net/find?q=porn": ("x.example.net", "/find", None, "block"),
    "https://x.example.net?q=free#WIN": ("x.example.net", "", None, "block"),
    "a://b://c\nd/e\nf?g": ("b:", "//c\nd/e\nf", None, "allow"),
}


def test_cases(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(CASES)] + [(None, "http://a.net", "x")] * 2, "page_id long, url string, host string")
    rows = judge_urls(pages).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows if r.page_id is not None} == dict(enumerate(CASES.values()))
    assert len(rows) == len(CASES) + 2
    assert judge_urls(pages.limit(0)).count() == 0


def test_all_pages(spark, odd):
    words = lambda text: "".join(c if c.isalnum() else " " for c in text)
    for r in page_url_verdicts(spark, odd).collect():
        fits = [k for k in HOST_RULES if f".{r.host}".endswith("." + k.split("/")[0]) and r.path.startswith(k[k.index("/") :])]
        assert r.rule == max(fits, key=len, default=None)
        text = f" {words((r.host + r.path).lower())} "
        hits = [sum(f" {words(t)} " in text for t in group) for group in (STRICT_TERMS, SOFT_TERMS)]
        if r.rule is None:
            assert r.verdict == ("block" if hits[0] or hits[1] > 1 else "allow")
