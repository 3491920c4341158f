"""Rules and learnt verdicts on addresses made up for the test."""

from __future__ import annotations

from tripcast.llm import urls

CASES = {
    None: ("", "", None),
    "": ("", "", None),
    "no scheme.net/": ("", "", None),
    "http://A.Net/x?y#z": ("a.net", "/x", "net/"),
    "http://net/": ("net", "/", "net/"),
    "http://xnet/": ("xnet", "/", None),
    "http://a.net": ("a.net", "", None),
    "http://a.net?q=/": ("a.net", "", None),
    "https://w.example.net/en/1://2": ("w.example.net", "/en/1://2", "example.net/en/"),
    "https://example.net/en": ("example.net", "/en", "net/"),
    "https://xexample.net/en/": ("xexample.net", "/en/", "net/"),
    "https://example.com/de/é#?": ("example.com", "/de/é", "example.com/de/"),
    "ftp://É.ORG/fr/": ("É.org", "/fr/", "org/fr/"),
    "https://other.example.com/en/": ("other.example.com", "/en/", None),
}
VERDICTS = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "h", 5) for i, u in enumerate(CASES)] * 3, "page_id int, url string, host string, n int")
    out = urls.judge_urls(pages, "page_id").collect()
    assert len(out) == 3 * len(CASES)
    expected = list(CASES.values())
    for r in out:
        assert (r.host, r.path, r.rule) == expected[r.page_id]
        assert r.verdict == VERDICTS[r.rule] if r.rule else r.verdict in ("allow", "block")
    assert urls.judge_urls(pages.limit(0), "page_id").count() == 0


def test_trees_learn_from_ruled_addresses(spark):
    """Blocked addresses are long and full of digits; addresses without a rule follow suit."""
    bad, good = "http://a{0}{0}.{1}/x/{0}{0}?a={0}&b=1", "http://words.{1}/fr/tale"
    rows = [(i, (bad if i % 2 else good).format(1000 + i, "net" if i % 2 else "org")) for i in range(300)]
    rows += [(1000, bad.format(7777, "com")), (1001, good.format(0, "com"))]
    out = {r.page_id: r.verdict for r in urls.judge_urls(spark.createDataFrame(rows, "page_id int, url string"), "page_id").collect()}
    assert (out[1000], out[1001]) == ("block", "allow")
