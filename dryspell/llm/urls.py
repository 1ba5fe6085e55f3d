"""URL filters: explicit rules, and trust and distrust that spread over the links between hosts."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dryspell.llm.common import join_counted
from dryspell.sources.storage import reliable_checkpoint

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def _lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return _lower(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def first_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of the (verdict, host, path) rules that fits, as a struct of rule and verdict; else null.

    A rule fits its host and all subdomains where the path starts with the
    rule's. Of two equally long ones, that with the longer host goes first.
    """
    ranked = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r))
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for v, h, p in ranked]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links between different hosts, from the absolute links of every page: host, target, share.

    share is the part of the host's links that go to the target's host.
    """
    links = (pages.select(url_host(F.col("url")).alias("host"),
                          F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))).alias("t"))
             .select("host", _lower(F.col("t")).alias("target")).where("host <> target and host <> ''"))
    return links.groupBy("host", "target").count()


def spread(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 12) -> DataFrame:
    """Personalised PageRank: each round a host passes ``damping`` of its score on along its links.

    ``edges``: host, target, part (of the host's score that goes to the target);
    ``seeds``: host, score from 0 to 1. Scores aren't normed by the number of
    hosts, so a threshold means the same for any input. Lineage is cut each
    round. Returns host, score.
    """
    base = seeds.select("host", (F.col("score") * (1 - damping)).alias("score"))
    scores = base
    if edges.isEmpty():
        return scores
    for _ in range(rounds):
        passed = edges.join(scores, "host").select(F.col("target").alias("host"), (F.col("score") * F.col("part") * damping).alias("score"))
        scores = reliable_checkpoint(base.unionByName(passed).groupBy("host").agg(F.sum("score").alias("score")))
    return scores


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], damping: float = 0.85,
               threshold: float = 0.5) -> DataFrame:
    """Allow or block every page by the longest rule that fits, or else by its host's standing.

    The part of a host's pages that rules allow seeds trust, the part they
    block seeds distrust. Trust follows links forwards; distrust follows them
    backwards, to those who link to blocked hosts: each takes it on by the part
    of its own links that go there, however many others do so too. A host is blocked where
    distrust exceeds trust by ``threshold`` times what a wholly blocked host
    starts with. Returns page_id, host, path, rule, verdict, trust, distrust
    for each row of ``pages``. Null urls have an empty host and path and are
    allowed; null html has no links.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "hit", first_rule(F.col("host"), F.col("path"), rules))
    def part(verdict: str) -> Column:
        return F.avg(F.col("hit.verdict").eqNullSafe(verdict).cast("double"))

    seeds = reliable_checkpoint(judged.where("host <> ''").groupBy("host").agg(part("allow").alias("allow"), part("block").alias("block")))
    links = reliable_checkpoint(host_links(pages))
    out = links.groupBy("host").agg(F.sum("count").alias("links"))
    edges = reliable_checkpoint(links.join(out, "host").select("host", "target", (F.col("count") / F.col("links")).alias("part")))
    trust = spread(edges, seeds.select("host", F.col("allow").alias("score")).where("score > 0"), damping)
    back = edges.select(F.col("target").alias("host"), F.col("host").alias("target"), "part")
    distrust = spread(back, seeds.select("host", F.col("block").alias("score")).where("score > 0"), damping)
    standing = reliable_checkpoint(
        trust.withColumnRenamed("score", "trust").join(distrust.withColumnRenamed("score", "distrust"), "host", "full")
        .na.fill(0.0, ["trust", "distrust"]))
    joined = join_counted(judged, standing, "host").na.fill(0.0, ["trust", "distrust"])
    blocked = F.col("distrust") - F.col("trust") > threshold * (1 - damping)
    return joined.select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"),
        F.coalesce("hit.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
