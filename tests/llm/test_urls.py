"""URL rules by hand-worked cases, and the classifier on what rules can't decide."""

from __future__ import annotations

from devpulse.llm.urls import Rule, filter_urls
from tests.llm.cases import table

RULES = [Rule("allow", "com"), Rule("block", "bad.com", "/x/"), Rule("allow", "www.bad.com", "/x/"), Rule("block", "net", "/ads/")]


def test_longest_rule_wins(spark):
    cases = {
        "http://a.com/": ("a.com", "/", "com/", "allow"),
        "http://A.Bad.COM/x/Y?q#f": ("a.bad.com", "/x/Y", "bad.com/x/", "block"),
        "https://www.bad.com/x/": ("www.bad.com", "/x/", "www.bad.com/x/", "allow"),
        "http://notbad.com/x/": ("notbad.com", "/x/", "com/", "allow"),
        "http://s.net/ads/1": ("s.net", "/ads/1", "net/ads/", "block"),
        "http://s.net?u=http://b.com/": ("s.net", "", None, None),
        "http://a.com": ("a.com", "", None, None),
        "no scheme": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = table(spark, list(enumerate(cases)) + [(0, "http://a.com/")], "page_id", "url")
    found = filter_urls(pages, RULES).collect()
    assert len(found) == len(cases) + 1
    for r in found:
        host, path, rule, verdict = list(cases.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_trees_learn_from_ruled_urls(spark):
    spam = [(i, f"http://s{i}.net/ads/{i * 7919}?a={i}&b={i}&c={i}") for i in range(60)]
    good = [(100 + i, f"http://site{'abc'[i % 3]}.com/about") for i in range(60)]
    new = [(900, "http://t5.org/x/77731?a=5&b=5&c=5"), (901, "http://siteb.org/about")]
    found = {r.page_id: r.verdict for r in filter_urls(table(spark, spam + good + new, "page_id", "url"), RULES).collect()}
    assert (found[900], found[901]) == ("block", "allow")


def test_empty_table_and_no_rules(spark):
    assert filter_urls(table(spark, [], "page_id", "url"), RULES).count() == 0
    assert filter_urls(table(spark, [(1, "http://a.b/")], "page_id", "url"), []).first().verdict == "allow"
