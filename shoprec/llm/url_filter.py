"""Judging urls by rules, and hosts without a rule by the hosts they are linked with.

Pages that a rule allows or blocks make their hosts seeds.  Trust follows links: a
personalised PageRank that starts from allowed seeds.  Distrust follows links backwards,
from blocked hosts to those that link to them.  A host is blocked where distrust outweighs
trust by a threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.llm.decontamination import LOWER, UPPER
from shoprec.llm.storage import stored

# Scores are final once a step moves none by more than the tolerance.
DAMPING, TOLERANCE = 0.85, 1e-4
# A host is blocked once its distrust exceeds its trust as if over half of its pages were blocked.
BLOCKED_PAGES = 0.5
LINK = r"""(?i)\s(?:href|src|action)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'<>\s]++)"""


@dataclass(frozen=True)
class Rule:
    """A host, which stands for its subdomains too, with a path that starts with ``/``."""

    verdict: str
    target: str

    @property
    def host(self) -> str:
        return self.target.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.target.partition("/")[2]


RULES = (Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/"))


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z in lower case; empty without ``://`` or for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """(target, verdict) of the longest rule that fits, or null."""
    choice = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.target)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        choice = F.when(fits, F.struct(F.lit(rule.target).alias("target"), F.lit(rule.verdict).alias("verdict"))).otherwise(choice)
    return choice


def host_links(pages: DataFrame) -> DataFrame:
    """(host, to, share): the part of a host's links to other hosts that lead to each of them."""
    linked = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))))
    links = pages.where(F.col("host") != "").select("host", linked.alias("to")).withColumn("to", F.translate("to", UPPER, LOWER)).where("to != host")
    return links.groupBy("host", "to").agg(F.count("*").alias("links"))


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(kind, host, score): PageRank of each kind over its own links, restarting at its seeds.

    links: (kind, host, to, share), seeds: (kind, host, seed).  What reaches a host without
    links ends there.  All that a step moves is at most DAMPING times what the one before did,
    so the steps come to an end on any graph.
    """
    start = stored(seeds.withColumn("score", F.col("seed") * (1 - DAMPING)), "seeds")
    scores = start.select("kind", "host", "score")
    while True:
        passed = scores.join(links, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score"))
        after = start.select("kind", "host", "score").union(passed).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        after = after.join(scores.withColumnRenamed("score", "was"), ["kind", "host"], "left")
        after = after.withColumn("moved", F.abs(F.col("score") - F.coalesce("was", F.lit(0.0)))).drop("was").checkpoint()
        scores = after.drop("moved")
        if (after.agg(F.max("moved").alias("moved")).first()["moved"] or 0) <= TOLERANCE:
            return scores


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, host, path, rule, verdict, and its host's trust and distrust.

    Pages without a rule get their host's verdict.  Hosts that no link connects with a seed,
    and pages whose url is null or has no host, are allowed.
    """
    url = F.col(url_col)
    pages = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"), F.col(html_col).alias("html"))
    links = host_links(pages)
    pages = pages.select("id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"))
    both = links.withColumn("kind", F.lit("allow")).unionByName(
        links.select(F.col("to").alias("host"), F.col("host").alias("to"), "links", F.lit("block").alias("kind"))
    )
    outgoing = both.groupBy("kind", "host").agg(F.sum("links").alias("all_links"))
    shares = stored(both.join(outgoing, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("all_links")).alias("share")), "links")

    # A host is a seed in so far as rules decide over its pages.
    ruled = pages.where(F.col("host") != "").groupBy("host").agg(
        F.count("*").alias("pages"), *(F.count_if(F.col("rule.verdict") == k).alias(k) for k in ("allow", "block"))
    )
    weights = ruled.select("host", F.explode(F.create_map(*(x for k in ("allow", "block") for x in (F.lit(k), F.col(k) / F.col("pages"))))).alias("kind", "seed")).where("seed > 0")
    scores = propagate(shares, weights)
    hosts = scores.groupBy("host").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "allow", F.col("score"))), F.lit(0.0)).alias("trust"),
        F.coalesce(F.sum(F.when(F.col("kind") == "block", F.col("score"))), F.lit(0.0)).alias("distrust"),
    )
    blocked = F.col("distrust") - F.col("trust") > BLOCKED_PAGES * (1 - DAMPING)
    return pages.join(hosts, "host", "left").select(
        F.col("id").alias(id_col), "host", "path",
        F.col("rule.target").alias("rule"),
        F.coalesce("rule.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        "trust", "distrust",
    )
