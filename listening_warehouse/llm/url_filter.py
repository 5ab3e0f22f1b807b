"""Block and allow decisions for web pages, shared by their aliases.

Rules name a host and a path prefix; the longest that fits an address decides. An address without
a rule takes the decision of its aliases: addresses joined by redirects and canonical links form
a connected component, in which an allowed address outweighs blocked ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written
from .components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def address(url: Column) -> Column:
    """What follows the first ``://`` without the fragment, the host's A-Z lower-cased; null for
    a url without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^#]*)", 1)
    host = F.regexp_extract(rest, r"^[^/?]*", 0)
    return F.when(F.contains(url, F.lit("://")),
                  F.concat(F.translate(host, _UPPER, _LOWER), F.substr(rest, F.char_length(host) + F.lit(1))))


def host_of(place: Column) -> Column:
    return F.coalesce(F.regexp_extract(place, r"^[^/?]*", 0), F.lit(""))


def path_of(place: Column) -> Column:
    return F.coalesce(F.regexp_extract(place, r"^[^/?]*([^?]*)", 1), F.lit(""))


def _without_dots(place: Column) -> Column:
    """An address whose ``.`` and ``..`` steps are taken."""
    def step(taken: Column, part: Column) -> Column:
        up = F.slice(taken, 1, F.greatest(F.size(taken) - 1, F.lit(1)))  # the host stays
        return F.when(part == "..", up).when(part == ".", taken).otherwise(F.concat(taken, F.array(part)))
    path = F.regexp_extract(place, r"^[^?]*", 0)
    query = F.substr(place, F.char_length(path) + F.lit(1))
    taken = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step)
    return F.concat(F.array_join(taken, "/"), query)


def alias_links(pages: DataFrame) -> DataFrame:
    """(src, dst) addresses joined by a page's canonical link or its redirect. Targets are absolute or
    relative to the page's scheme, host, path or folder; other schemes, such as ``mailto:``, are left out."""
    html = pages.where(F.col("html").rlike(r"(?i)canonical|http-equiv")).select(address(F.col("url")).alias("src"), "url", "html")
    canonical = r"""(?i)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)"""
    refresh = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)"""
    found = html.select("src", "url", F.explode(F.concat(
        F.regexp_extract_all("html", F.lit(canonical), 1), F.regexp_extract_all("html", F.lit(refresh), 1))).alias("target"))
    host, page = host_of(F.col("src")), F.concat(host_of(F.col("src")), path_of(F.col("src")))
    folder = F.when(page == host, F.concat(host, F.lit("/"))).otherwise(F.regexp_extract(page, "^.*/", 0))
    near = F.when(F.startswith("target", F.lit("/")), F.concat(host, "target")) \
        .when(F.col("target").rlike("^[?#]"), F.concat(page, "target")).otherwise(F.concat(folder, "target"))
    target = F.when(F.col("target").rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("target")) \
        .when(F.startswith("target", F.lit("//")), F.concat(F.lit("http:"), "target")) \
        .when(~F.col("target").rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.concat(F.lit("http://"), _without_dots(near)))
    return found.select("src", address(target).alias("dst")).where(F.col("dst").isNotNull())


def match_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """(place, rule, verdict) for each distinct ``place`` that a rule fits. ``rules`` has host, path
    and verdict."""
    labels = F.split(host_of(F.col("place")), r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = places.select("place", F.explode(hosts).alias("host")).join(rules, "host") \
        .where(F.startswith(path_of(F.col("place")), F.col("path")))
    rule = F.concat("host", "path")
    return fitting.groupBy("place").agg(F.max(F.struct(F.char_length(rule).alias("n"), rule.alias("rule"), "verdict")).alias("best")) \
        .select("place", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, html).

    ``rules`` has host, path and verdict ("allow" or "block"); of rules of equal length the larger
    text wins. ``links`` (src, dst urls) adds known redirects, such as a crawler's log. Pages that
    neither a rule nor an alias decides are allowed. Urls that are null or lack ``://`` have an
    empty host and path and are allowed. Other columns are ignored.
    """
    own = pages.select("page_id", address(F.col("url")).alias("place"))
    edges = alias_links(pages)
    if links is not None:
        edges = edges.unionByName(links.select(address(F.col("src")).alias("src"), address(F.col("dst")).alias("dst")))
    edges = written(edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()), "alias-links")
    places = own.select("place").unionByName(edges.select(F.col("dst").alias("place"))) \
        .unionByName(edges.select(F.col("src").alias("place"))).where(F.col("place").isNotNull()).distinct()
    ruled = written(match_rules(places, rules), "ruled")
    aliases = connected_components(edges).withColumnRenamed("node", "place")
    decided = aliases.join(ruled, "place").groupBy("root").agg(F.min("verdict").alias("shared"))  # allow sorts first
    shared = aliases.join(decided, "root").select("place", "shared")
    return own.join(ruled, "place", "left").join(shared, "place", "left").select(
        "page_id", host_of(F.col("place")).alias("host"), path_of(F.col("place")).alias("path"), "rule",
        F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict"))
