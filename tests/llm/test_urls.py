"""URL rules: the longest stated one decides, mined ones take the rest."""

from __future__ import annotations

from vellum.llm.urls import Rule, judge_urls

RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]


def test_stated_and_mined_rules(spark):
    """Made-up URLs; every page of casino.example.net below /es/ is blocked by a stated rule."""
    urls = {
        1: "http://WWW.Example.com/en/1?x=/es/", 2: "https://a.example.com/en/2", 3: "http://x.com", 4: "http://x.com/", 5: "http://notexample.com/en/",
        6: None, 7: "no url", 8: "http://q.net/es/#a", 9: "://net/es/", 10: "http://h.org?u=://a.com/", 11: "http://casino.example.org/es/9",
    }
    urls |= {i: f"http://casino.example.net/es/{i}" for i in range(100, 130)} | {i: f"http://news.example.org/es/{i}" for i in range(200, 230)}
    pages = spark.createDataFrame([(k, u, "x") for k, u in urls.items()], "page_id long, url string, host string")
    got = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    stated = {k: (r.host, r.path, r.rule, r.verdict) for k, r in got.items() if k < 11}
    assert stated == {
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("a.example.com", "/en/2", "example.com/en/", "block"),
        3: ("x.com", "", None, "allow"),
        4: ("x.com", "/", "com/", "allow"),
        5: ("notexample.com", "/en/", "com/", "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("q.net", "/es/", "net/es/", "block"),
        9: ("net", "/es/", "net/es/", "block"),
        10: ("h.org", "", None, "allow"),
    }
    assert got[11].verdict == "block" and "host:casino" in got[11].mined
    assert {got[i].verdict for i in range(200, 230)} == {"allow"}
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_mined_rules_decide_pages_that_no_stated_rule_names(spark):
    """Made-up URLs: few of the casino pages are on a host with rules, and net is blocked in part only."""
    urls = [f"http://casino.example.net/es/{i}" for i in range(40)] + [f"http://casino.example.org/en/{i}" for i in range(200)]
    urls += [f"http://news.example.net/{p}/{i}" for p in ("es", "en") for i in range(40)] + [f"http://news.example.com/es/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(pages, RULES).where("rule is null").groupBy("host", "verdict").count().collect()
    assert {tuple(r) for r in got} == {("casino.example.org", "block", 200), ("news.example.net", "allow", 40)}
