"""URL filter rules, and block decisions that follow redirects and canonical links.

A rule names a host (with all its subdomains) and a path prefix. Pages without a rule of their own take the decision
of their aliases: addresses connected with theirs by redirects, canonical links, or by differing only in parts that do
not name another page (scheme, ``www.`` or ``m.``, fragment, tracking parameters, trailing slash). Everything is built
from DataFrame functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdbook.llm.tables import join_stored, stored
from herdbook.operators.graph import connected_components

REDIRECT = (r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\bcontent\s*=\s*["']?[^"'>]*?\burl\s*=\s*"""
            r"""["']?([^"'>\s]+)""")
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?["'\s]href\s*=\s*["']?([^"'>\s]+)"""
BASE = r"""(?is)<base\b[^>]*?["'\s]href\s*=\s*["']?([^"'>\s]+)"""


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host, its subdomains, and all paths that start with ``path`` (which starts with a slash)."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty if there is none."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """The address without the parts that do not name another page; null without a host."""
    host = F.regexp_replace(host_of(url), "^(www|m)\\.(?=[^.]+\\.[^.])", "")
    query = F.regexp_replace(F.regexp_extract(url, "://[^?#]*\\?([^#]*)", 1), "(^|&)(utm_[^=&]*|ref|fbclid|gclid)(=[^&]*)?(?=&|$)", "")
    query = F.btrim(query, F.lit("&"))
    path = F.regexp_replace(path_of(url), "/+$", "")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits as ``struct(name, verdict)``, or null. Each rule is one branch of the expression."""
    branches = [F.when(((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
                       F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")))
                for r in sorted(rules, key=lambda r: len(r.name), reverse=True)]
    return F.coalesce(*branches, F.lit(None).cast("struct<name:string,verdict:string>"))


def resolved(target: Column, base: Column) -> Column:
    """The address that ``target`` names on a page at ``base``, without ``.`` and ``..`` as steps of a relative path."""
    origin = F.regexp_extract(base, "^[^/?#]*://[^/?#]*", 0)
    path = F.regexp_extract(target, "^[^?#]*", 0)
    rest = F.regexp_extract(target, "^[^?#]*(.*)$", 1)
    folder = F.regexp_extract(path_of(base), "^(.*/)", 1)
    full = F.when(F.startswith(path, F.lit("/")), path).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path))
    steps = F.split(F.regexp_replace(full, "/\\.{1,2}$", "$0/"), "/")
    kept = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step: F.when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(step == ".", done).otherwise(
        F.concat(done, F.array(step))))
    query = F.when(F.startswith(target, F.lit("?")), "").otherwise(F.regexp_extract(base, "^[^?#]*(\\?[^#]*)", 1))
    return (F.when(F.rlike(target, F.lit("^[A-Za-z][A-Za-z0-9+.-]*:")), target)
            .when(F.startswith(target, F.lit("//")), F.concat(F.lit("http:"), target))
            .when(path == "", F.concat(origin, path_of(base), query, rest))
            .otherwise(F.concat(origin, F.lit("/"), F.array_join(kept, "/"), rest)))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Redirect and canonical links that pages declare: ``(url, target)``, with relative targets completed."""
    page = F.coalesce(F.col(html), F.lit(""))
    lower = F.lower(page)
    targets = F.array(F.when(lower.contains("http-equiv"), F.regexp_extract(page, REDIRECT, 1)),
                      F.when(lower.contains("canonical"), F.regexp_extract(page, CANONICAL, 1)))
    base = F.when(lower.contains("<base"), F.regexp_extract(page, BASE, 1)).otherwise("")
    links = pages.select(F.col(url).alias("url"), base.alias("base"), F.explode(targets).alias("target")).where("target <> ''")
    links = links.withColumn("base", F.when(F.col("base") == "", F.col("url")).otherwise(resolved(F.col("base"), F.col("url"))))
    return links.select("url", resolved(F.col("target"), F.col("base")).alias("target"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], links: DataFrame | None = None, key: str = "page_id",
               url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: ``key``, ``host``, ``path``, ``rule`` and ``verdict``.

    A page's own rule decides. Otherwise, if a rule allows any of its aliases the page is allowed; else, if a rule
    blocks any, it is blocked; else it is allowed. ``links(url, target)`` defaults to what the pages declare. Pages
    without a usable url have no rule and no aliases, and are allowed.
    """
    links = page_links(pages, url, html) if links is None else links
    links = stored(links.select("url", "target").where("url is not null and target is not null").distinct(), "links")
    edges = links.select(address_of(F.col("url")).alias("a"), address_of(F.col("target")).alias("b"))
    groups = connected_components(edges.dropna()).select(F.col("node").alias("address"), F.col("component").alias("alias_group"))
    groups = stored(groups, "alias-groups")

    judged = pages.select(F.col(key).alias("key"), F.col(url).alias("url")).withColumns(
        {"host": host_of(F.col("url")), "path": path_of(F.col("url")), "address": address_of(F.col("url"))})
    judged = judged.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    judged = join_stored(judged, groups, "address", "left").withColumn(
        "alias_group", F.coalesce("alias_group", "address"))

    named = links.select(F.explode(F.array("url", "target")).alias("url")).distinct().withColumns(
        {"own": matching_rule(host_of(F.col("url")), path_of(F.col("url")), rules), "address": address_of(F.col("url"))})
    named = join_stored(named, groups, "address", "left")
    ruled = judged.select("alias_group", "own").unionByName(named.select("alias_group", "own")).where("own is not null")
    blocked = stored(ruled.groupBy("alias_group").agg(F.max(F.col("own.verdict") == "allow").alias("any_allowed"))
                     .where("not any_allowed").select("alias_group", F.lit(True).alias("alias_blocked")), "blocked-groups")
    return join_stored(judged, blocked, "alias_group", "left").select(
        F.col("key").alias(key), "host", "path", F.col("own.name").alias("rule"),
        F.coalesce("own.verdict", F.when(F.col("alias_blocked"), "block"), F.lit("allow")).alias("verdict"))
