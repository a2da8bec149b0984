"""Url templates and verdicts against a plain tree, on made-up urls and labels."""

import collections
import math
import random
import time

from feedline.llm import url_filter

MANY, SHARE = 20, 0.02


def plain_templates(paths: dict[int, tuple[str, ...]]) -> dict[int, str]:
    """Template of each path (host first), level by level."""
    found = {}

    def grow(node, pages):
        children = collections.defaultdict(list)
        for page, rest in pages:
            if rest:
                children[rest[0]].append((page, rest[1:]))
            else:
                found[page] = "/".join(node)
        total, merged = sum(map(len, children.values())), collections.defaultdict(list)
        for name, below in children.items():
            kept = len(children) <= MANY or len(below) >= SHARE * total
            merged[name if kept else "*"] += below
        for name, below in merged.items():
            grow((*node, name), below)

    for host in {p[0] for p in paths.values()}:
        grow((host,), [(page, p[1:]) for page, p in paths.items() if p[0] == host])
    return found


def open_last(template: str) -> str:
    """The template with its last fixed segment open."""
    host, *path = template.split("/")
    at = next((i for i in reversed(range(len(path))) if path[i] != "*"), None)
    return template if at is None else "/".join([host, *path[:at], "*", *path[at + 1:]])


def test_templates_and_verdicts(spark):
    r = random.Random(8)
    paths, good = {}, {}
    for page in range(1500):
        host = r.choice(["a.test", "b.test"])
        part = r.choice(["news", "shop", "spam", "wiki"])
        tail = r.choice([(), (f"p{page}",), ("deep", "er", "still", r.choice("xyz"), f"p{r.randrange(60)}")])
        paths[page] = (host, part, *tail)
        if r.random() < 0.6:
            good[page] = r.random() < {"news": 0.9, "shop": 0.85, "spam": 0.1, "wiki": 0.95}[part]
    urls = spark.createDataFrame([(i, f"http://{p[0]}/{'/'.join(p[1:])}?q") for i, p in paths.items()], "page_id bigint, url string")
    labels = spark.createDataFrame(list(good.items()), "page_id bigint, good boolean")
    got = {row["page_id"]: row for row in url_filter.judge_urls(urls, labels, rules=()).collect()}

    templates = plain_templates(paths)
    labelled = collections.defaultdict(list)
    for page, label in good.items():
        labelled[templates[page]].append(label)
    siblings = collections.defaultdict(set)
    for template in set(templates.values()):
        siblings[open_last(template)].add(template)
    usual = sum(good.values()) / len(good)
    for name, branches in siblings.items():
        everything = [x for b in branches for x in labelled[b]]
        share = sum(everything) / len(everything) if everything else 0
        alike = {b for b in branches if not labelled[b] or abs(sum(labelled[b]) / len(labelled[b]) - share) <= 1.96 * math.sqrt(
            share * (1 - share) / len(labelled[b]))}
        for b in branches:
            judged = [x for other in (alike if b in alike else {b}) for x in labelled[other]]
            purity = (sum(judged) + 10 * usual) / (len(judged) + 10)
            for page in (p for p, t in templates.items() if t == b):
                assert math.isclose(got[page]["purity"], purity), (b, name)
                assert got[page]["template"] == (name if b in alike else b)
                assert got[page]["verdict"] == ("block" if purity < 0.5 else "allow")
    assert {"allow", "block"} == {row["verdict"] for row in got.values()}


def test_a_good_branch_is_not_judged_by_bad_ones(spark):
    kinds = [("fine", 100, True), ("also", 100, True), ("bad", 400, False)]
    pages = [(f"https://s.test/{name}", good) for name, n, good in kinds for _ in range(n)]
    urls = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(pages)], "page_id bigint, url string")
    labels = spark.createDataFrame([(i, good) for i, (_, good) in enumerate(pages)], "page_id bigint, good boolean")
    found = url_filter.judge_urls(urls, labels, rules=()).select("template", "verdict").distinct().collect()
    assert {r["template"]: r["verdict"] for r in found} == {"s.test/fine": "allow", "s.test/also": "allow", "s.test/bad": "block"}


def test_long_paths_and_odd_urls(spark):
    long = "/".join(f"s{i}" for i in range(2000))
    rows = [(1, f"http://a.test/{long}/x"), (2, f"http://a.test/{long}/y"), (3, None), (4, "no scheme"), (5, "http://B.test"), (5, "http://B.test"),
            (None, "http://b.test/fr/1")]
    start = time.monotonic()
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string"), spark.createDataFrame(
        [], "page_id bigint, good boolean")).collect()
    assert time.monotonic() - start < 60
    assert sorted((r["page_id"] or 0, r["host"], r["verdict"]) for r in found) == [
        (0, "b.test", "allow"), (1, "a.test", "allow"), (2, "a.test", "allow"), (3, "", "allow"), (4, "", "allow"), (5, "b.test", "allow"), (5, "b.test", "allow")]
