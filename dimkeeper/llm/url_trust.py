"""Allow or block URLs by rules, and hosts without a rule by the company they keep.

Links between hosts carry trust and distrust: pages that trusted hosts link to are likely good,
and hosts that link to blocked ones are likely bad. The measure is personalised PageRank. A surfer
starts at a host, follows its links and now and then returns to it; distrust is the time spent on
blocked hosts. For trust the surfer goes back along the links, and trusted hosts count. As every host is
the start of its own walk, a score doesn't shrink when many others link to the same blocked host.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.operators.common import broadcast_if_small

from .components import keep

#: ``(verdict, rule)``; a rule is a host with its subdomains, then the start of a path.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))

DAMPING = 0.85
#: Scores are summed step by step until none moves by more than this, which leaves them within 0.01.
TOLERANCE = 1e-3
#: Hosts with more than this share of their pages under one verdict of the rules pass it on.
SEED_SHARE = 0.5
#: A host is blocked from this much distrust on, if that is also more than its trust. One link in
#: eight to fully blocked hosts is enough.
LEAST_DISTRUST = 0.1

_LINK = r"""(?i)<a\b[^>]*?\bhref\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """Host of a URL, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of a URL without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``ruled``, the longest fitting rule and its verdict, both null without one.

    ``urls`` has ``host`` and ``path``; ``rules`` has ``verdict`` and ``rule``. Rules are looked up once
    per host, by the host and each domain above it, so they may be a list of millions.
    """
    rules = rules.select("verdict", "rule", F.substring_index("rule", "/", 1).alias("domain"),
                         F.expr("substring(rule, instr(rule, '/'))").alias("start"))
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    hosts = urls.select("host").where("host <> ''").distinct().select("host", F.explode(domains).alias("domain"))
    fitting = hosts.join(rules, "domain").groupBy("host").agg(
        F.collect_list(F.struct(F.length("rule").alias("n"), "rule", "verdict", "start")).alias("_rules"))
    found = urls.join(broadcast_if_small(fitting), "host", "left")
    longest = F.array_max(F.filter("_rules", lambda r: F.startswith(F.col("path"), r["start"])))
    return (found.withColumn("_rule", longest).withColumns({"rule": F.col("_rule.rule"), "ruled": F.col("_rule.verdict")})
            .drop("_rules", "_rule"))


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, weight)``: links from the pages of one host to another host."""
    linked = F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))
    links = pages.select(host_of(F.col("url")).alias("source"), linked.alias("link"))
    target = host_of(F.when(F.startswith("link", F.lit("//")), F.concat(F.lit("http:"), "link")).otherwise(F.col("link")))
    links = links.select("source", target.alias("target")).where("source <> '' and target <> '' and source <> target")
    return links.groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(host, score)``: personalised PageRank of ``seeds`` ``(host, score)``, as seen from each host.

    A surfer who starts at the host follows links by their weight, with probability DAMPING at each
    step, and otherwise returns to the start, as at a host without links. The score is the time spent on
    seeds, each counted by its own score, in units of the time that the start itself gets by
    returns. One sum over the links gives this for all hosts at once. Hosts that lead to no seed are left out.
    """
    totals = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = keep(links.join(totals, "source").select("source", "target", (F.col("weight") / F.col("total")).alias("share")))
    seeds = keep(seeds.select("host", "score"))
    if shares.isEmpty() or seeds.isEmpty():
        return seeds
    now, moved = seeds, 1.0
    while moved > TOLERANCE:
        ahead = now.join(shares, F.col("host") == F.col("target")).select(
            F.col("source").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score"))
        after = keep(seeds.unionByName(ahead).groupBy("host").agg(F.sum("score").alias("score")))
        moved = (after.join(now.withColumnRenamed("score", "before"), "host", "left")
                 .agg(F.max(F.abs(F.col("score") - F.coalesce("before", F.lit(0.0))))).first()[0])
        now = after
    return now


def judge_hosts(ruled: DataFrame, links: DataFrame) -> DataFrame:
    """``(host, trust, distrust, host_verdict)`` from the shares of a host's pages that rules allow or block."""
    share = lambda verdict: F.avg(F.when(F.col("ruled") == verdict, 1.0).otherwise(0.0))
    hosts = keep(ruled.where("host <> ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")))
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    trust = spread(back, hosts.where(F.col("allowed") > SEED_SHARE).select("host", F.col("allowed").alias("score")))
    distrust = spread(links, hosts.where(F.col("blocked") > SEED_SHARE).select("host", F.col("blocked").alias("score")))
    scored = (hosts.select("host").join(trust.withColumnRenamed("score", "trust"), "host", "left")
              .join(distrust.withColumnRenamed("score", "distrust"), "host", "left").fillna(0.0, ["trust", "distrust"]))
    bad = (F.col("distrust") >= LEAST_DISTRUST) & (F.col("distrust") > F.col("trust"))
    return scored.withColumn("host_verdict", F.when(bad, "block").otherwise("allow"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, trust, distrust)`` for every page.

    The longest fitting rule decides; without one, the verdict on the host does. A URL that is
    null or has no ``://`` has neither and is allowed.
    """
    spark = pages.sparkSession
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    table = spark.createDataFrame([tuple(r) for r in rules], "verdict string, rule string")
    ruled = apply_rules(urls, table)
    hosts = judge_hosts(ruled, keep(host_links(pages)))
    judged = ruled.join(broadcast_if_small(hosts), "host", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", "host_verdict", F.lit("allow")).alias("verdict"),
                         "trust", "distrust")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
