"""Judged addresses against plain Python, with a small web made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest

from paddock.llm import host_trust
from paddock.llm.host_trust import Rule

RULES = [Rule("good.org/", "allow"), Rule("bad.com/", "block"), Rule("bad.com/fine/", "allow"), Rule("bad.com/evil/", "block"), Rule("com/x", "allow"), Rule("com/y", "block")]
SCHEMA = "page_id long, url string, html string, host string, trust string"


def link(*urls):
    return "".join(f"<a class=x HREF = '{url}'>there</a>" for url in urls)


WEB = [
    ("http://good.org/1", link("//friend.net/a", "https://friend.net/b", "http://mixed.net")), ("http://good.org/2", link("http://FRIEND.net:80/", "/local", "#top")),
    ("https://shady.net/", link("http://bad.com/1", "http://friend.net")), ("https://mixed.net/?q=://bad.com/", link("http://bad.com/1", "http://friend.net/2")),
    ("http://BAD.com/evil/1?fine", None), ("http://bad.com/fine/2", ""), ("http://www.bad.com", link("http://other.bad.com/")), ("http://friend.net/a#b", "<a href='"),
    ("http://lonely.info/x", link("http://lonely.info/y")), ("ftp://com/x/1", None), ("no address", link("http://bad.com")), ("", None), (None, None), ("http://shady.net/a", None),
    *[(f"http://bad.com/evil/{i}", None) for i in range(5)],
]


def test_rules_and_addresses(spark):
    rows = [(i, url, html, "x", None) for i, (url, html) in enumerate(WEB)] + [(0, *WEB[0], None, None)]
    got = host_trust.judge(spark.createDataFrame(rows, SCHEMA), RULES).collect()
    assert len(got) == len(rows)
    by_id = {r["page_id"]: r for r in got}
    for i, (url, _) in enumerate(WEB):
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fit = [r for r in RULES for h, p in [r.where.split("/", 1)] if f".{host}".endswith(f".{h}") and path.startswith(f"/{p}")]
        rule = max(fit, key=lambda r: (len(r.where), r.verdict == "block"), default=None)
        assert (by_id[i]["host"], by_id[i]["path"], by_id[i]["rule"]) == (host, path, rule and rule.where)
        assert rule is None or by_id[i]["verdict"] == rule.verdict
    verdicts = {r["host"]: r["verdict"] for r in got if r["rule"] is None}
    assert verdicts == {"shady.net": "block", "mixed.net": "block", "www.bad.com": "block", "friend.net": "allow", "lonely.info": "allow", "": "allow"}
    assert host_trust.judge(spark.createDataFrame([], SCHEMA), RULES).collect() == []


def test_hosts_are_linked_with_parents(spark):
    pages = spark.createDataFrame([("a.b.c.org", link("http://x.org/1", "http://x.org/2")), ("a.b.c.org", link("http://x.org")), ("10.0.0.1", ""), ("x.org", None)], "host string, html string")
    got = {(r["src"], r["dst"]): r["weight"] for r in host_trust.host_links(pages).collect()}
    assert got == {("a.b.c.org", "x.org"): 2, ("a.b.c.org", "b.c.org"): 1, ("b.c.org", "a.b.c.org"): 1, ("b.c.org", "c.org"): 1, ("c.org", "b.c.org"): 1}


@pytest.mark.parametrize("at_once", [3, 10_000])
def test_propagation_equals_a_linear_system(spark, monkeypatch, at_once):
    monkeypatch.setattr(host_trust, "LINKS_AT_ONCE", at_once)
    draw = np.random.default_rng(2)
    links = Counter((int(a), int(b)) for a, b in draw.integers(0, 30, (120, 2)) if a != b) + Counter({(0, b): 2 for b in range(1, 30)})
    seeds = {h: (int(h % 3 == 0) * h, int(h % 4 == 0) * 5) for h in range(12)}
    weights = np.zeros((30, 30))
    for (a, b), n in links.items():
        weights[a, b] = n
    wanted = []
    for matrix, start in ((weights, 0), (weights.T, 1)):
        share = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        wanted.append(np.linalg.solve(np.eye(30) - 0.7 * share.T, [seeds.get(h, (0, 0))[start] for h in range(30)]))
    got = host_trust.propagate(spark.createDataFrame([(f"h{h}", *s) for h, s in seeds.items()], "host string, trust long, distrust long"),
                               spark.createDataFrame([(f"h{a}", f"h{b}", n) for (a, b), n in links.items()], "src string, dst string, weight long"), left=1e-6).collect()
    found = {r["host"]: (r["trust"], r["distrust"]) for r in got}
    assert np.allclose([found.get(f"h{h}", (0, 0)) for h in range(30)], np.transpose(wanted), atol=1e-3)
