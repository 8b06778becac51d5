"""Allowing and blocking pages by rules and, where none fits, by the company their hosts keep.

Hosts form a graph: pages link to other hosts, and a subdomain and its parent site, if both have pages, stand for each other.  Trust
starts at hosts whose pages a rule allows and flows along links (personalised PageRank).  Distrust starts at hosts
with blocked pages and flows against them, to hosts that link there.  A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slipwatch.session import checkpoint_root

#: Host, start of the path, and verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
DAMPING = 0.85
STEPS = 8


def judge_pages(pages: DataFrame, rules=RULES, least_trust: float = 0.0) -> DataFrame:
    """A verdict on each page.

    Returns one row per row of ``pages``: ``page_id``, ``host`` and ``path`` of its url (empty if null or without ``://``), the
    longest ``rule`` that fits (null if none), the ``verdict`` (``allow`` or ``block``: the rule's, else the host's) and the host's
    ``trust`` (less its distrust).  A host that nothing is known of has trust 0; it is blocked below ``least_trust``.
    """
    pages = pages.select("page_id", *_host_and_path("url"), "html")
    rule = _rule(rules)
    known = pages.select("page_id", "host", "path", rule.alias("rule"))
    ranks = host_trust(pages.select("host", rule["verdict"].alias("verdict"), "html")).withColumnRenamed("host", "at")
    return known.join(ranks, F.col("host") == F.col("at"), "left").select(
        "page_id", "host", "path", F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", F.when(F.coalesce("trust", F.lit(0.0)) < least_trust, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"))


def host_trust(pages: DataFrame) -> DataFrame:
    """``host`` and ``trust`` less distrust, from pages with ``host``, ``verdict`` (of a rule, or null) and ``html``."""
    checkpoint_root(pages.sparkSession)
    pattern = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(pattern), F.lit(1))).alias("to"))
    links = links.select("host", F.lower("to").alias("to"))
    hosts = pages.groupBy("host").agg(
        F.count("*").alias("pages"), *[F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in ("allow", "block")])
    hosts = hosts.where("host != ''").checkpoint()
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    family = hosts.select("host", parent.alias("to")).join(hosts.select(F.col("host").alias("to")), "to").select("host", "to")
    edges = links.union(family).union(family.select("to", "host")).where("host != to").groupBy("host", "to").agg(F.count("*").alias("n"))
    # Both walks share one table: trust goes along an edge, distrust against it.
    walks = edges.select(F.lit("allow").alias("kind"), F.col("host").alias("from"), "to", "n").union(
        edges.select(F.lit("block"), "to", "host", "n"))
    out = walks.groupBy("kind", "from").agg(F.sum("n").alias("all"))
    walks = walks.join(out, ["kind", "from"]).select("kind", F.col("from").alias("host"), "to", F.expr("n / all").alias("part")).checkpoint()
    seeds = hosts.select("host", F.expr("stack(2, 'allow', allow / pages, 'block', block / pages) as (kind, seed)")).where("seed > 0")
    ranks = seeds.withColumnRenamed("seed", "rank")
    for step in range(STEPS):
        moved = ranks.join(walks, ["kind", "host"]).select("kind", F.col("to").alias("host"), F.expr(f"rank * part * {DAMPING}").alias("rank"))
        ranks = moved.union(seeds.select("kind", "host", F.col("seed") * (1 - DAMPING))).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % 4 == 3:
            ranks = ranks.checkpoint()
    return ranks.groupBy("host").agg(F.sum(F.when(F.col("kind") == "allow", F.col("rank")).otherwise(-F.col("rank"))).alias("trust"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on every page in ``pages``."""
    return judge_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def _host_and_path(url: str) -> list[Column]:
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return [F.translate(host, upper, upper.lower()).alias("host"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path")]


def _rule(rules) -> Column:
    """The longest rule whose host is the page's or above it, and whose path starts the page's."""
    fits = [
        F.when(((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path),
               F.struct(F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")))
        for host, path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fits, F.lit(None).cast("struct<name:string,verdict:string>"))
