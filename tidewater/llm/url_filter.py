"""URL filtering by host and path rules, with decisions that follow redirects and canonical links.

Rules decide the pages that they fit. A page without a rule takes over the decision of its aliases: pages
whose addresses differ only in scheme, ``www.``, closing slash, fragment or tracking parameters, and pages
joined to it by chains of redirects and canonical links, found as connected components. A block spreads to
all aliases unless one of them is allowed explicitly. Other pages are allowed.

The rules are a policy list kept in the query plan, so they number in the hundreds, not millions.

Defined results for odd input: a url that is null or has no ``://`` has an empty host and path, fits no
rule, has no aliases and is allowed; null html has no links; repeated rows are judged alike.
"""

from __future__ import annotations

from html import unescape
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.graph import components
from tidewater.llm.tables import read_table, stored


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Attributes of a tag may stand in any order, so the tag is cut out first and its target second.
_CANONICAL = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_BASE = r"(?i)<base\b[^>]*\bhref\b[^>]*>"
_HREF = r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_TARGET = r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)"
_TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|gclid|fbclid)=[^&]*&?"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def address_key(url: Column) -> Column:
    """One key for all spellings of an address; null without a host."""
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(url, _ADDRESS, 3), _TRACKING, ""), "[?&]$", "")
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/$", ""), query))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def resolved(url: str | None, base: str | None, target: str | None) -> str | None:
    """Absolute address of a link as it stands in the html of the page at ``url``; null without a target."""
    if not target:
        return None
    try:
        return urljoin(urljoin(url or "", unescape(base or "")), unescape(target))
    except ValueError:  # no address, such as an open bracket in the host
        return None


def _links(html: Column, url: Column) -> Column:
    """Absolute addresses that a page's canonical link and redirect point at."""
    @F.arrow_udf("array<string>")
    def resolve(urls: pa.Array, bases: pa.Array, canonical: pa.Array, refresh: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (urls, bases, canonical, refresh)), strict=True)
        return pa.array([[resolved(page, base, target) for target in targets] for page, base, *targets in rows],
                        pa.list_(pa.string()))

    return resolve(url, *(F.regexp_extract(F.regexp_extract(html, tag, 0), target, 1)
                          for tag, target in ((_BASE, _HREF), (_CANONICAL, _HREF), (_REFRESH, _TARGET))))


def judge(pages: DataFrame, rules: list[Rule], page_id: str = "page_id", url: str = "url",
          html: str = "html") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page."""
    address, source = F.col(url), F.col(html)
    links = F.array_compact(F.transform(_links(source, address), address_key))
    seen = stored(pages.select(F.col(page_id).alias("page_id"), host_of(address).alias("host"),
                               path_of(address).alias("path"), address_key(address).alias("key"), links.alias("links"))
                  .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)), "pages")
    aliases = components(seen.select(F.col("key").alias("a"), F.explode("links").alias("b")))
    decided = (seen.where("found IS NOT NULL").groupBy("key")
               .agg(F.bool_or(F.col("found.verdict") == "allow").alias("allowed"),
                    F.bool_or(F.col("found.verdict") == "block").alias("blocked"))
               .join(aliases, F.col("key") == F.col("node"), "left")
               .groupBy(F.coalesce("component", "key").alias("component"))
               .agg(F.bool_or("allowed").alias("allowed"), F.bool_or("blocked").alias("blocked"))
               .where("blocked AND NOT allowed").select("component"))
    # The addresses that take over a block: members of a blocked component, and the address itself.
    blocked = stored(decided.join(aliases, "component", "left").select(
        F.explode(F.array_compact(F.array("component", "node"))).alias("key")).distinct(), "blocked")
    inherited = F.when(F.col("taken").isNotNull(), "block").otherwise("allow")
    return (seen.join(blocked.select("key", F.lit(True).alias("taken")), "key", "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce(F.col("found.verdict"), inherited).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each row of ``pages`` may be used."""
    return judge(read_table(spark, data_dir, "pages"), RULES)
