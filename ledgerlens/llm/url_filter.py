"""Allow and block rules for page addresses, carried along redirects and canonical links.

Explicit rules decide first: a rule names a host, with its subdomains, and the
start of a path, and the longest one that fits wins.  Addresses that redirect
to each other, or name the same canonical address, are one page under several
names.  An address without a rule of its own is allowed when an alias is
allowed by a rule, else blocked when an alias is blocked, else allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components

#: (verdict, rule) pairs; a rule is a host and the start of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null or an address without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, ADDRESS, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def rule_of(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.  Of two as long, the longer host wins."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: (len(r[1]), r[1].index("/"))):
        site, slash, start = text.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``a, b``: each page's address with the canonical and the redirect address that its markup names."""
    targets = F.array(F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, REFRESH, 1))
    return (pages.select(F.col(url).alias("a"), F.explode(targets).alias("b"))
            .where((F.col("b") != "") & F.col("a").isNotNull()))


def judge(pages: DataFrame, links: DataFrame, id: str = "page_id", url: str = "url", rules=RULES) -> DataFrame:
    """``id, host, path, rule, verdict`` for each row of ``pages``, given alias ``links`` between addresses."""
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(id), F.col(url).alias("_url"), host.alias("host"), path.alias("path"))
    rule, said = rule_of(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumns({"rule": rule, "_said": said})

    known = connected_components(links)
    host, path = host_and_path(F.col("node"))
    alias = known.withColumn("_said", rule_of(host, path, rules)[1])
    # "allow" sorts before "block", so the least verdict of a component is the one that counts.
    carried = alias.groupBy("component").agg(F.min("_said").alias("_carried")).where("_carried = 'block'")
    blocked = known.join(carried, "component").select(F.col("node").alias("_url"), "_carried")
    return ruled.join(blocked, "_url", "left").select(
        id, "host", "path", "rule", F.coalesce("_said", "_carried", F.lit("allow")).alias("verdict"))
