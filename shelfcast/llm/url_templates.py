"""URL filter: host rules, and a tree of path templates judged by labelled pages.

Below each host the path segments form a tree.  A segment with too few labelled pages to judge
becomes a wildcard; one whose labelled pages look like those of its siblings is merged with them.  The templates that remain are rejected when their smoothed share
of bad pages is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import reliable_checkpoint

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """The path with its first slash, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict.  A rule ``example.com/en/`` fits the host, its subdomains and paths that start with ``/en/``."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, rules[rule]).otherwise(verdict)
    return name, verdict


def _spread_join(paths: DataFrame, facts: DataFrame, keys: list[str], how: str = "inner", parts: int = 16) -> DataFrame:
    """Joins ``paths`` with the few rows of ``facts``, the paths of each key spread over ``parts`` tasks, since one host may hold a third of them."""
    copies = facts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    spread = paths.withColumn("_part", F.pmod(F.hash("path"), F.lit(parts)))
    return spread.join(copies, [*keys, "_part"], how).drop("_part")


def path_templates(paths: DataFrame, least: int = 10, z: float = 2.0) -> DataFrame:
    """Templates of ``paths`` (``host``, ``path``, ``pages``, ``labelled``, ``bad``): adds ``template``.

    A branch is split by its next segment as long as it has more than ``least`` labelled pages, good
    and bad ones.  There a segment stays literal if it has at least ``least`` labelled pages and its
    rate of bad pages differs from its siblings' by ``z`` standard errors.  Others with as many
    become ``+`` and those with fewer ``*``.  Below the last split, one segment is ``*`` and more are ``**``.
    """
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    level, done, i = paths.withColumn("template", F.lit("")), None, 0
    while True:
        rows = level.withColumn("segment", F.get(segments, F.lit(i)))
        child = rows.where("segment is not null").groupBy("host", "template", "segment").agg(*(F.sum(c).alias(c) for c in ("labelled", "bad")))
        parent = child.groupBy("host", "template").agg(*(F.sum(c).alias(f"all_{c}") for c in ("labelled", "bad")))
        parent = parent.where((F.col("all_labelled") > least) & (F.col("all_bad") > 0) & (F.col("all_bad") < F.col("all_labelled")))
        rest, rate = F.col("all_labelled") - F.col("labelled"), F.col("all_bad") / F.col("all_labelled")
        gap = F.abs(F.try_divide("bad", "labelled") - F.try_divide(F.col("all_bad") - F.col("bad"), rest))
        error = F.sqrt(rate * (1 - rate) * (1 / F.col("labelled") + 1 / rest))
        apart = F.when((F.col("labelled") > 0) & (rest > 0), gap > z * error).otherwise(False)
        judged = child.where(F.col("labelled") >= least).join(parent, ["host", "template"])
        names = judged.select("host", "template", "segment", F.when(apart, F.col("segment")).otherwise("+").alias("name"))
        named = _spread_join(rows, parent.select("host", "template", F.lit(True).alias("split")), ["host", "template"], "left")
        named = _spread_join(named, names, ["host", "template", "segment"], "left")
        split = F.col("split").isNotNull() & F.col("segment").isNotNull()
        left = F.size(segments) - i
        step = F.when(split, F.concat(F.lit("/"), F.coalesce("name", F.lit("*")))).when(left > 1, "/**").when(left == 1, "/*").otherwise("")
        level = reliable_checkpoint(named.select(*paths.columns, F.concat("template", step).alias("template"), split.alias("split")))
        ended = level.where("not split").drop("split")
        done = ended if done is None else done.unionByName(ended)
        level, i = level.where("split").drop("split"), i + 1
        if level.isEmpty():
            return done


def filter_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url",
                weight: float = 10.0, reject: float = 0.5) -> DataFrame:
    """Judges every url: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``purity``.

    ``labels`` (``url``, ``bad`` 0 or 1) are labelled pages.  A rule decides where one fits; elsewhere
    a url is blocked if its template's share of bad pages, smoothed by ``weight`` pages of the host's
    rate and that by as many of the overall rate, is at least ``reject``.  Urls that are null or lack
    ``://`` have an empty host and path and form a template of their own; labels that are null or of
    other urls are ignored; repeated pages are each judged and counted.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    split = lambda df: df.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    marks = split(labels.where("bad in (0, 1)")).groupBy("host", "path").agg(F.count("*").alias("labelled"), F.sum("bad").alias("bad"))
    rows = split(rows).drop("url")
    paths = rows.groupBy("host", "path").agg(F.count("*").alias("pages")).join(marks, ["host", "path"], "left").fillna(0, ["labelled", "bad"])
    found = path_templates(paths)
    overall = found.agg(((F.sum("bad") + 1) / (F.sum("labelled") + 2)).alias("rate")).first()["rate"] or 0.5
    sums = lambda df, *keys: df.groupBy(*keys).agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    smoothed = lambda prior: (F.col("bad") + weight * prior) / (F.col("labelled") + weight)
    # a host has few templates, however many pages, so joins by host start from those
    templates = sums(found, "host", "template")
    hosts = sums(templates, "host").select("host", smoothed(F.lit(overall)).alias("host_rate"))
    judged = templates.join(hosts, "host").select("host", "template", smoothed(F.col("host_rate")).alias("purity"))
    named = _spread_join(found.select("host", "path", "template"), judged, ["host", "template"])
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("purity") >= reject, "block").otherwise("allow")
    return rows.join(named, ["host", "path"], "left").select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "template", "purity")
