"""Judging urls by host and path rules, and by trust that flows along links.

Hosts with allowed pages are trusted seeds and hosts with blocked pages are
distrusted seeds. Trust flows along links (personalised PageRank). Distrust is
what a walk from the host itself finds: who links mostly to blocked hosts is
suspect, however many others do the same. A host with clearly more distrust than
trust is blocked where no rule speaks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import settle

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (rule, verdict); a rule is a host and the start of a path.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Share of a host's weight that it passes on.
DAMPING = 0.85
#: After so many steps less than 5 % of the weight is still under way.
STEPS = 20
#: A host is blocked when its distrust exceeds its trust by as much as a host
#: gets of itself when half of its pages are blocked by rule.
THRESHOLD = 0.5
#: Steps between two written tables, which keep plans short.
STEPS_A_TABLE = 5


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null; of equal rules, the blocking one."""
    fits = F.lit(None).cast("struct<rule: string, rule_verdict: string>")
    for rule, verdict in sorted(set(rules), key=lambda r: (len(r[0]), r[1] == "block")):
        owner, slash, start = rule.partition("/")
        on_host = (host == owner) | host.endswith("." + owner)
        fits = F.when(on_host & path.startswith(slash + start),
                      F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("rule_verdict"))).otherwise(fits)
    return fits


def host_links(pages: DataFrame) -> DataFrame:
    """(src, dst, links): how often pages of one host link to another host.

    ``pages`` has host and html. A link counts if it names a host (``//host``
    or ``scheme://host``); links within a host say nothing about it.
    """
    link = r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^\s"'<>]+)"""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(link), 1))
    named = pages.where("host != ''").select(F.col("host").alias("src"), F.explode(targets).alias("url"))
    absolute = F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url"))
    return named.select("src", host_of(absolute).alias("dst")).where("dst != '' and dst != src").groupBy("src", "dst").agg(
        F.count("*").alias("links"))


def spread_trust(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, steps: int = STEPS) -> DataFrame:
    """(kind, host, weight): personalised PageRank of both kinds of seeds, in one walk.

    ``seeds`` has kind (trust or distrust), host and weight. A host shares its
    trust out among the hosts it links to. Distrust goes back to every linking
    host by the share of that host's own links, so it does not thin out with the
    number of linking hosts. Weight that reaches a host without links ends there,
    which scales the ranks but keeps their order.
    """
    totals = links.groupBy("src").agg(F.sum("links").alias("total"))
    shares = links.join(totals, "src").select("src", "dst", (F.col("links") / F.col("total") * damping).alias("share"))
    ways = F.array(F.struct(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("dst")),
                   F.struct(F.lit("distrust").alias("kind"), F.col("dst").alias("host"), F.col("src").alias("dst")))
    edges = settle(shares.select(F.inline(ways), "share"), "host-links")
    start = seeds.select("kind", "host", (F.col("weight") * (1 - damping)).alias("weight"))
    ranks = start
    for step in range(1, steps + 1) if not edges.isEmpty() else ():
        moved = ranks.join(edges, ["kind", "host"]).select("kind", F.col("dst").alias("host"), (F.col("weight") * F.col("share")).alias("weight"))
        ranks = moved.unionByName(start).groupBy("kind", "host").agg(F.sum("weight").alias("weight"))
        if step % STEPS_A_TABLE == 0:
            ranks = settle(ranks, "host-ranks")
    return ranks


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, threshold: float = THRESHOLD) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every row of ``pages``.

    The longest rule that fits a url decides; without one, the host's trust
    does. A url without ``://`` has no host: no rule fits it and it is allowed.
    Null html has no links; repeated pages are judged and counted each.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    located = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = located.select("page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("match"))
    counts = ruled.where("host != ''").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("match.rule_verdict") == "allow").alias("trust"),
        F.count_if(F.col("match.rule_verdict") == "block").alias("distrust"))
    hosts = settle(counts, "ruled-hosts")
    seeds = hosts.select(F.explode(F.create_map(F.lit("trust"), F.col("trust"), F.lit("distrust"), F.col("distrust"))).alias("kind", "n"), "host", "pages")
    ranks = spread_trust(seeds.where("n > 0").select("kind", "host", (F.col("n") / F.col("pages")).alias("weight")), host_links(located))
    own = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("weight"))), F.lit(0.0)) / (1 - DAMPING)
    judged = ranks.groupBy("host").agg(own("trust").alias("trust"), own("distrust").alias("distrust"))
    by_host = F.when(F.col("distrust") - F.col("trust") > threshold, "block").otherwise("allow")
    return ruled.join(judged, "host", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce(F.col("match.rule_verdict"), by_host).alias("verdict"), "trust", "distrust")
