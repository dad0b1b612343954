"""Rules against plain Python, and templates learned from them. All urls are made up."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

from farebox.llm import url_templates

URLS = [None, "", "no host", "http://A.Example.ORG/es/1?x#y", "https://example.org/en/12", "x://org/", "http://org",
        "http://notexample.org/es/", "HTTP://b.com/fr/2", "http://b.com/de/3#/fr/", "http://b.com?/de/", "://", "a://É.COM/de/",
        "http://a.net/en/http://b.com/de/", "http://b.com\n/de/x", "http://example.org/en/2"]


def expected(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), match[1]) if match else ""
    path = match[2] if match else ""
    fits = [(len(rule), rule, verdict) for rule, verdict in url_templates.RULES
            for site, start in [rule.split("/", 1)]
            if (host == site or host.endswith("." + site)) and path.startswith("/" + start)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_rules_equal_plain_python(spark):
    pages = spark.createDataFrame([(i, u, "x", i, "s") for i, u in enumerate(URLS * 2)],
                                  "page_id long, url string, rule string, rejected int, share string")
    rows = url_templates.filter_urls(pages).collect()
    assert all((r.rejected, r.share) == (r.page_id, "s") for r in rows)
    assert len(rows) == len(pages.collect())
    for r in rows:
        host, path, rule, verdict = expected(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule), r.url
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")
    assert url_templates.filter_urls(pages.limit(0)).count() == 0


def test_a_branch_of_blocked_urls_blocks_its_other_urls(spark):
    rules = [("a.com/shop/x", "block"), ("a.com/news/", "allow"), ("b.com/", "allow")]
    urls = ([f"http://a.com/shop/x{i}" for i in range(60)] + [f"http://a.com/shop/{i}" for i in range(3)]
            + [f"http://a.com/news/{i}" for i in range(60)] + [f"http://b.com/{i}" for i in range(60)]
            + ["http://a.com/other", "http://c.com/shop/1"])
    rows = url_templates.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    verdicts = {r.url: r.verdict for r in rows if r.rule is None}
    assert verdicts == {"http://a.com/shop/0": "block", "http://a.com/shop/1": "block", "http://a.com/shop/2": "block",
                        "http://a.com/other": "allow", "http://c.com/shop/1": "allow"}


def plain_shares(leaves, node, depth, share):
    """Blocked share per template, by descending the tree node by node."""
    bad, labelled = sum(leaves[t][2] for t in node), sum(leaves[t][1] for t in node)
    if abs(bad - labelled * share) > url_templates.DIFFERENT * math.sqrt(labelled * share * (1 - share)):
        share = (bad + url_templates.SMOOTHING * share) / (labelled + url_templates.SMOOTHING)
    if not 0 < bad < labelled or all(len(t[1]) < depth for t in node):
        return dict.fromkeys(node, share)
    segments = {t[1][depth] for t in node if len(t[1]) > depth}
    varied = len(segments) >= url_templates.MANY and sum(leaves[t][0] for t in node) < url_templates.RARE * len(segments)
    children = defaultdict(list)
    for t in node:
        children["" if len(t[1]) <= depth else "*" if varied else t[1][depth]].append(t)
    return {t: s for child in children.values() for t, s in plain_shares(leaves, child, depth + 1, share).items()}


def test_tree_equals_plain_python_at_any_depth(spark):
    draw = random.Random(3)
    rows = []
    for _ in range(4000):
        path = [draw.choice("aaaab") for _ in range(draw.randrange(7))]
        if draw.random() < 0.2:
            path[1:2] = ["".join(draw.choices("cdefgh", k=6))]
        blocked = draw.choice([None, path[4:5] == ["a"] or draw.random() < 0.03])
        rows.append((draw.choice(["x.com", "y.com", ""]), path, blocked))
    leaves = defaultdict(lambda: [0, 0, 0])
    for host, path, blocked in rows:
        leaf = leaves[host, tuple(path)]
        leaf[0] += 1
        leaf[1] += blocked is not None
        leaf[2] += bool(blocked)
    start = (sum(x[2] for x in leaves.values()) + 1) / (sum(x[1] for x in leaves.values()) + 2)
    want = {}
    for host in {t[0] for t in leaves}:
        want |= plain_shares(leaves, [t for t in leaves if t[0] == host], 0, start)
    found = url_templates.judge_templates(spark.createDataFrame(rows, "host string, template array<string>, blocked boolean")).collect()
    assert len(found) == len(want)
    got = {(r.host, tuple(r.template)): r.share for r in found}
    assert all(math.isclose(got[t], share) for t, share in want.items())
    assert {r.rejected for r in found} == {True, False}
