"""Judge web hosts by whom they link to and who links to them, and urls by rules and hosts.

Trust starts at hosts that rules allow and follows links forward: whom a trusted host links to earns
trust. Distrust starts at hosts that rules block and follows links backward: who links to a blocked host
earns distrust. Both are personalised PageRank over host edges, computed in one table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelane.settings import checkpointed

DAMPING = 0.85
#: After this many steps less than 4 % of any score is still on its way.
STEPS = 20


def url_host(url: Column | str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Host edges ``(source, target)`` from the absolute links of pages."""
    links = F.regexp_extract_all(html_col, F.lit(r"""(?i)\shref\s*=\s*["']?(https?://[^"'\s>]+)"""), F.lit(1))
    found = pages.select(url_host(url_col).alias("source"), F.explode(links).alias("link"))
    return found.select("source", url_host("link").alias("target"))


def propagate(edges: DataFrame, seeds: DataFrame, steps: int = STEPS) -> DataFrame:
    """``(host, trust, distrust)`` for every host that a walk from a seed reaches.

    ``edges`` has ``source`` and ``target`` and may repeat; an edge counts once, and edges within a host
    don't count. ``seeds`` has ``host``, ``good`` and ``bad``, the non-negative weights where trust and
    distrust start; a column of zeros starts nothing. Scores of a kind sum to its seeds' weights at most, so
    trust and distrust compare by how many hosts stand behind them.
    """
    edges = edges.where("source <> target and source <> '' and target <> ''").distinct()
    kinds = (
        edges.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to")),
        edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to")),
    )
    walks = reduce(DataFrame.unionByName, kinds)
    degree = walks.groupBy("kind", "host").agg(F.count("*").alias("degree"))
    walks = checkpointed(walks.join(degree, ["kind", "host"]))
    kind = F.explode(F.map_from_arrays(F.array(F.lit("trust"), F.lit("distrust")), F.array("good", "bad"))).alias("kind", "weight")
    start = seeds.select("host", kind).where("weight > 0")
    start = checkpointed(start.withColumnRenamed("weight", "start"))
    scores = start.withColumnRenamed("start", "score")
    restart = start.select("kind", "host", ((1 - DAMPING) * F.col("start")).alias("score"))
    for _ in range(steps):
        moved = scores.join(walks, ["kind", "host"]).select("kind", F.col("to").alias("host"), (DAMPING * F.col("score") / F.col("degree")).alias("score"))
        scores = checkpointed(moved.unionByName(restart).groupBy("kind", "host").agg(F.sum("score").alias("score")))
    by_kind = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")]
    return scores.groupBy("host").agg(*by_kind)


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", margin: float = 1.0) -> DataFrame:
    """Allow or block every url, by the longest rule that fits or else by its host's standing.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block), no null. A rule fits its host and all
    subdomains if the url's path starts with the rule's. Urls that rules decide make their hosts seeds, each
    weighted by its share of decided urls. Another url is blocked if its host's distrust exceeds ``margin``
    times its trust; hosts that no seed reaches are allowed. ``links`` are host edges (``source``, ``target``).

    Returns one row per page: ``id_col``, ``host``, ``path``, ``rule`` (host and path, or null), ``verdict``,
    ``trust`` and ``distrust``. A null url, or one without ``://``, has an empty host and path and is allowed.
    """
    urls = pages.select(F.col(id_col).alias("id"), url_host(url_col).alias("host"), url_path(url_col).alias("path"))
    hosts = urls.groupBy("host").agg(F.count("*").alias("pages"))
    labels = F.split("host", r"\.")
    depth = F.explode(F.sequence(F.lit(1), F.size(labels)))
    parents = hosts.select("host", labels.alias("labels"), depth.alias("at")).select(
        "host", F.array_join(F.expr("slice(labels, at, size(labels))"), ".").alias("parent")
    )
    fitting = parents.join(rules.select(F.col("host").alias("parent"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")), "parent")
    rule = F.struct(
        (-F.length("parent") - F.length("rule_path")).alias("order"), F.concat("parent", "rule_path").alias("rule"), "rule_path", "rule_verdict"
    )
    by_host = fitting.groupBy("host").agg(F.array_sort(F.collect_set(rule)).alias("rules"))
    first = F.try_element_at(F.filter("rules", lambda r: F.col("path").startswith(r["rule_path"])), F.lit(1))
    ruled = urls.join(by_host, "host", "left").withColumn("first", first).select("id", "host", "path", "first.rule", "first.rule_verdict")

    share = [F.avg((F.coalesce("rule_verdict", F.lit("")) == v).cast("double")).alias(n) for v, n in (("allow", "good"), ("block", "bad"))]
    seeds = checkpointed(ruled.groupBy("host").agg(*share).where("host <> ''"))
    standing = propagate(links, seeds)
    blocked = F.coalesce(F.col("distrust") > margin * F.col("trust"), F.lit(False))
    verdict = F.coalesce("rule_verdict", F.when(blocked, "block").otherwise("allow"))
    return ruled.join(standing, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("trust", "distrust")]
    )
