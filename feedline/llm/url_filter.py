"""URL filter: explicit rules first, then the purity of each site's path templates.

Each host's paths form a tree of segments.  Where a node has many different
children, those with a small share of its pages become one wildcard.  Sibling
branches that differ in their last fixed segment are merged where their share of
good labelled pages doesn't differ significantly.  A template is rejected if
its smoothed share of good pages is too low.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.session import written

#: (rule, verdict): a host and its subdomains, with the start of the path.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

ANY = "*"


def url_parts(url) -> tuple:
    """Host (A-Z in lower case) and path of a url column; both empty for a null or a url without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def rule_of(host, path, rules: tuple = RULES):
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def path_templates(pages: DataFrame, many: int = 20, least_share: float = 0.02) -> DataFrame:
    """``pages`` (page_id, host, path) with the column template.

    A node with more than ``many`` different children turns those with less
    than ``least_share`` of its pages into a wildcard.  Segments that all pages of
    a node share are passed in one step, so the steps are as many as the places
    where paths part, however long the paths are.
    """
    rows = written(pages.select("page_id", "host", "path", F.col("host").alias("node"), F.filter(
        F.split("path", "/"), lambda s: s != "").alias("rest")), "url-segments")
    ended = []
    while True:
        # What the first and the last of a node's paths share, all paths between them share.
        shared = rows.groupBy("node").agg(F.min("rest").alias("low"), F.max("rest").alias("high")).select("node", F.when(
            F.col("low") == F.col("high"), F.size("low")).otherwise(F.array_position(F.zip_with(
                "low", "high", lambda a, b: a.eqNullSafe(b)), False) - 1).cast("int").alias("steps"))
        moved = written(rows.join(shared, "node").select(
            "page_id", "host", "path", F.concat_ws("/", "node", F.slice("rest", 1, F.col("steps"))).alias("node"),
            F.slice("rest", F.col("steps") + 1, F.size("rest")).alias("rest")), "url-shared-segments")
        ended.append(moved.where(F.size("rest") == 0))
        here = moved.where(F.size("rest") > 0).withColumn("segment", F.get("rest", F.lit(0)))
        if here.isEmpty():
            break
        children = here.groupBy("node", "segment").agg(F.count(F.lit(1)).alias("n"))
        nodes = children.groupBy("node").agg(F.sum("n").alias("pages"), F.count(F.lit(1)).alias("kinds"))
        fixed = children.join(nodes, "node").where(
            (F.col("kinds") <= many) | (F.col("n") >= least_share * F.col("pages"))).select(
            "node", "segment", F.lit(True).alias("fixed"))
        rows = written(here.join(fixed, ["node", "segment"], "left").select(
            "page_id", "host", "path", F.concat_ws("/", "node", F.when(F.col("fixed"), F.col("segment")).otherwise(ANY)).alias("node"),
            F.slice("rest", 2, F.size("rest")).alias("rest")), "url-nodes")
    return reduce(DataFrame.unionByName, ended).select("page_id", "host", "path", F.col("node").alias("template"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: tuple = RULES, least_purity: float = 0.5,
               smoothing: float = 10.0, significance: float = 1.96) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, template, purity.

    ``pages`` has page_id and url, ``labels`` has page_id and good (boolean) for
    some of them.  The longest fitting rule decides; other pages follow their
    template, whose purity is drawn to that of all labelled pages by
    ``smoothing`` imaginary pages.  Without any label everything else is allowed.
    Urls without a host share one template.  Repeated pages give a row each.
    """
    host, path = url_parts(F.col("url"))
    templates = path_templates(pages.select("page_id", host.alias("host"), path.alias("path")))
    # The same template with its last fixed segment open stands for all siblings.
    merged = F.regexp_replace("template", r"/[^/*]+((?:/\*+)*)$", r"/*$1")
    templates = templates.withColumn("siblings", merged)
    good = labels.where(F.col("page_id").isNotNull() & F.col("good").isNotNull()).groupBy("page_id").agg(
        F.min(F.col("good").cast("int")).alias("good"))
    branches = written(templates.join(good, "page_id", "left").groupBy("siblings", "template").agg(
        F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")), "url-branches")
    groups = branches.groupBy("siblings").agg(F.sum("n").alias("all_n"), F.sum("good").alias("all_good"))
    overall = branches.agg(F.coalesce(F.try_divide(F.sum("good"), F.sum("n")), F.lit(1.0)).alias("usual"))

    own, shared = F.try_divide("good", "n"), F.try_divide("all_good", "all_n")
    spread = F.sqrt(F.try_divide(shared * (1 - shared), F.col("n")))
    alike = F.coalesce(F.abs(own - shared) <= significance * spread, F.lit(True))
    # Branches alike are judged together, each other one by itself.
    placed = branches.join(groups, "siblings").select(
        F.col("template").alias("branch"), F.when(alike, F.col("siblings")).otherwise(F.col("template")).alias("merged"),
        alike.alias("alike"), "n", "good")
    sums = placed.groupBy("merged", "alike").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    purity = placed.drop("n", "good").join(sums, ["merged", "alike"]).crossJoin(F.broadcast(overall)).select(
        "branch", "merged", ((F.col("good") + smoothing * F.col("usual")) / (F.col("n") + smoothing)).alias("purity"))

    verdict = F.when(F.col("purity") < least_purity, "block").otherwise("allow")
    for rule, said in rules:
        verdict = F.when(F.col("rule") == rule, said).otherwise(verdict)
    judged = templates.join(purity, templates["template"] == purity["branch"]).withColumn(
        "rule", rule_of(F.col("host"), F.col("path"), rules))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"),
                         F.col("merged").alias("template"), "purity")
