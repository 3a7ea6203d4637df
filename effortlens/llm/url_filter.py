"""URL filtering that follows redirects and canonical links.

A block list names hosts and paths, but the same page is reached under other
addresses too.  Addresses linked by redirects and canonical links form a
component; a decision on one of them holds for those that no rule names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from effortlens.llm.components import connected_components
from effortlens.llm.frames import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that follow visitors and don't change the page.
TRACKING = r"^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host and the start of a path, such as ``example.com/ads/``."""
    verdict: str
    pattern: str


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def address(url: Column) -> Column:
    """What a URL names, apart from scheme, tracking parameters, fragment and a closing slash; null without a host."""
    host = host_of(url)
    parameters = F.filter(F.split(F.regexp_extract(url, PARTS, 3), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    query = F.when(F.size(parameters) > 0, F.concat(F.lit("?"), F.array_join(parameters, "&"))).otherwise("")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), r"/+$", ""), query))


def longest_rule(rules: list[Rule]) -> tuple[Column, Column]:
    """Pattern and verdict of the longest rule that fits columns ``host`` and ``path``; null if none does.

    A rule fits its host and all subdomains.  At equal length "allow" wins.
    The rules become part of the plan: use lists of up to some thousands.
    """
    pattern = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.verdict == "allow")):
        host, slash, path = rule.pattern.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        pattern = F.when(fits, rule.pattern).otherwise(pattern)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return pattern, verdict


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per page ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` ("allow" or "block").

    ``pages`` has ``page_id``, ``url`` and ``html``; canonical links and
    refresh redirects are read from the whole ``html``.  The longest fitting
    rule decides.  A page without one is blocked if an address in its component
    is blocked by a rule and none is allowed by a rule, whether or not the
    address is among the pages.  Links relative to the
    host are completed; other relative links are ignored.  A null URL, or one
    without ``://``, has an empty host and path, no aliases and is allowed.
    Repeated rows are judged alike; other input columns are ignored.
    """
    url = F.col("url")
    pattern, ruled = longest_rule(rules)
    targets = F.array(*[F.replace(F.regexp_extract("html", link, 1), F.lit("&amp;"), F.lit("&")) for link in (CANONICAL, REFRESH)])
    origin = F.concat(F.lit("https://"), F.col("host"))
    seen = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("address"),
                        targets.alias("targets"))
    seen = stored(seen.select("page_id", "host", "path", "address", pattern.alias("rule"), ruled.alias("ruled"),
                              F.transform("targets", lambda t: F.when(t.startswith("/") & ~t.startswith("//"), F.concat(origin, t))
                                          .when(t.startswith("//"), F.concat(F.lit("https:"), t)).otherwise(t)).alias("targets")),
                  "urls")
    target = F.col("target")
    targets = seen.select(F.col("address").alias("a"), F.explode("targets").alias("target"))
    links = targets.select("a", address(target).alias("b"))
    aliases = stored(connected_components(links), "aliases").withColumnRenamed("node", "address")

    # Rules look at the path as the link gives it, with its closing slash.
    linked = (targets.select(address(target).alias("address"), host_of(target).alias("host"), path_of(target).alias("path"))
              .withColumn("path", F.when(F.col("path") == "", "/").otherwise(F.col("path")))
              .where("address is not null").select("address", ruled.alias("ruled")))
    decisions = (seen.select("address", "ruled").unionAll(linked).where("ruled is not null").groupBy("address").agg(F.min("ruled").alias("ruled"))
                 .join(aliases, "address", "left").withColumn("component", F.coalesce("component", "address"))
                 .groupBy("component").agg(F.min("ruled").alias("inherited")))  # "allow" sorts before "block"
    inherited = (decisions.join(aliases, "component", "left")
                 .select(F.coalesce("address", "component").alias("address"), "inherited"))
    inherited = stored(inherited, "inherited")
    return seen.join(inherited, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "inherited", F.lit("allow")).alias("verdict"))
