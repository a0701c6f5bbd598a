"""URL verdicts from host rules and, where no rule speaks, from trust that spreads along links.

Trust starts at hosts that a rule allows and follows links (personalised PageRank). Distrust starts at
blocked hosts and follows links backwards, since who links to a bad host is suspect: it is the mean distrust
of the other hosts that a host links to, damped, and so does not depend on how many hosts do the same. A host
whose distrust exceeds its trust by the threshold is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_dir

# (verdict, host and path): applies to the host and its subdomains where the URL's path starts with the rule's.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
DAMPING = 0.85
MOST_ROUNDS, SETTLED = 30, 1e-6
BLOCK_AT = 0.5
LINKS = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://`` and for NULL."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, else NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source``, ``target`` and ``links`` between the hosts of pages and of what they link to; a relative link stays on its host."""
    found = pages.select(url_host(F.col(url)).alias("source"), F.explode(F.regexp_extract_all(F.col(html), F.lit(LINKS), F.lit(1))).alias("link"))
    absolute = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), F.col("link"))).otherwise(F.col("link"))
    target = F.when(absolute.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), url_host(absolute)).otherwise(F.col("source"))
    return found.select("source", target.alias("target")).filter("source != '' and target != ''").groupBy("source", "target").agg(F.count("*").alias("links"))


def host_seeds(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url") -> DataFrame:
    """``host``, ``trusted`` and ``blocked``: the share of a host's pages that an allow or a block rule covers."""
    rows = pages.select(url_host(F.col(url)).alias("host"), matching_rule(url_host(F.col(url)), url_path(F.col(url)), rules)["verdict"].alias("v"))
    share = lambda verdict: F.avg((F.coalesce("v", F.lit("")) == verdict).cast("double"))
    return rows.filter("host != ''").groupBy("host").agg(share("allow").alias("trusted"), share("block").alias("blocked"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust``, spread in the same rounds until they settle.

    A host divides its trust among its links. Its distrust is 0 to 1: the blocked share of its pages, and for
    the rest the damped mean over its links to other hosts.
    Every round is written to the shared folder, so a lost executor costs one round and plans stay short.
    """
    spark, path = links.sparkSession, run_dir(links.sparkSession, "host_ranks")
    both = lambda kind, a, b: links.select(F.lit(kind).alias("kind"), F.col(a).alias("host"), F.col(b).alias("to"), "source", "links")
    edges = both("trust", "source", "target").unionByName(both("distrust", "target", "source").filter("host != to"))
    out = edges.groupBy("kind", "source").agg(F.sum("links").alias("all_links"))
    edges.join(out, ["kind", "source"]).select("kind", "host", "to", (F.col("links") / F.col("all_links")).alias("part")).write.parquet(f"{path}/edges")
    edges = spark.read.parquet(f"{path}/edges")
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trusted", F.lit("distrust"), "blocked")).alias("kind", "seed")).filter("seed > 0")
    start.select("kind", "host", "seed", F.col("seed").alias("rank")).write.parquet(f"{path}/0")
    ranked = F.when(F.col("kind") == "trust", (1 - DAMPING) * F.col("seed") + F.col("rank")).otherwise(F.col("seed") + (1 - F.col("seed")) * F.col("rank"))
    for n in range(MOST_ROUNDS):
        now = spark.read.parquet(f"{path}/{n}")
        moved = edges.join(now, ["kind", "host"]).select("kind", F.col("to").alias("host"), F.lit(0.0).alias("seed"), (DAMPING * F.col("part") * F.col("rank")).alias("rank"), F.lit(0.0).alias("was"))
        kept = now.select("kind", "host", "seed", F.lit(0.0).alias("rank"), F.col("rank").alias("was"))
        moved.unionByName(kept).groupBy("kind", "host").agg(*[F.sum(c).alias(c) for c in ("seed", "rank", "was")]).withColumn("rank", ranked).write.parquet(f"{path}/{n + 1}")
        change, total = spark.read.parquet(f"{path}/{n + 1}").agg(F.sum(F.abs(F.col("rank") - F.col("was"))), F.sum("rank")).first()
        if not total or change <= SETTLED * total:
            break
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0))
    return spark.read.parquet(f"{path}/{n + 1}").groupBy("host").agg(of("trust").alias("trust"), of("distrust").alias("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url: str = "url", html: str = "html", block_at: float = BLOCK_AT) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    A URL without a host is allowed, as nothing speaks against it. Every row is kept, repeats included.
    """
    ranks = spread(host_links(pages, url, html), host_seeds(pages, rules, url))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "trust", "distrust")]
    judged = pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")).withColumn("_found", matching_rule(F.col("host"), F.col("path"), rules))
    spread_verdict = F.when(F.coalesce("distrust", F.lit(0.0)) - F.coalesce("trust", F.lit(0.0)) > block_at, "block").otherwise("allow")
    return (judged.join(ranks, "host", "left").withColumn("rule", F.col("_found")["rule"])
            .withColumn("verdict", F.coalesce(F.col("_found")["verdict"], spread_verdict)).drop("_found"))


def run_page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
