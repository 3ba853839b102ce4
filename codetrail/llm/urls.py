"""URL filtering with rules for hosts and paths, and decisions that follow aliases.

A page is judged by the longest rule that fits its address.  Pages without a
rule take the decision of their aliases: addresses that redirect to each other
or name each other as canonical form one component, and a block of any member
holds for all of them unless a rule allows a member explicitly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.entities import html5
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrail.llm.components import components
from codetrail.llm.texts import read_corpus, written

#: (host, start of the path, verdict)
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
# In attributes a name without semicolon is no entity before "=", a letter or a digit.
_ENTITY = re.compile(r"&(?:#(?:[0-9]+|[xX][0-9a-fA-F]+);?|([A-Za-z][A-Za-z0-9]*(?:;|(?![A-Za-z0-9=]))))")
_ABSOLUTE = re.compile(r"[A-Za-z][A-Za-z0-9+.\-]*://")


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """A url in the form in which addresses are compared: without fragment, scheme
    and host in lower case, and ``/`` for an empty path."""
    bare = F.regexp_replace(url, r"(?s)#.*$", "")
    site = F.regexp_extract(bare, r"(?s)^([^/?]*://[^/?]*)", 1)
    rest = F.substring(bare, F.length(site) + 1, F.length(bare))
    return F.concat(_lower(site), F.when((site != "") & ~rest.startswith("/"), "/").otherwise(""), rest)


def resolved(url: str | None, target: str) -> str | None:
    """The absolute url that an attribute of a page names; None if it names no address."""
    target = _ENTITY.sub(lambda m: html5.get(m[1], m[0]) if m[1] else unescape(m[0]), target).strip()
    try:
        target = target if _ABSOLUTE.match(target) else urljoin(url or "", target)
    except ValueError:  # such as a broken IPv6 host
        return None
    return target if _ABSOLUTE.match(target) else None


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = map(resolved, batch.column(0).to_pylist(), batch.column(1).to_pylist())
        yield pa.record_batch([batch.column(0), pa.array(found, pa.string())], names=["a", "b"])


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule for this host (or a domain above it) and path, as struct(rule, verdict)."""
    by_length = sorted(rules, key=lambda r: len(r[0] + r[1]), reverse=True)
    return F.coalesce(*(F.when(((host == name) | host.endswith("." + name)) & path.startswith(start),
                               F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
                        for name, start, verdict in by_length))


def alias_links(pages: DataFrame) -> DataFrame:
    """Links a - b between addresses, from columns url and html: canonical links and redirects.

    Entities in the markup are decoded, and relative targets are resolved
    against the page's url.
    """
    named = pages.select("url", F.explode(F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))).alias("to"))
    return (named.filter("to != ''").mapInArrow(_resolve, "a string, b string")
            .select(address(F.col("a")).alias("a"), address(F.col("b")).alias("b")).filter("a is not null and b is not null and a != b"))


def url_verdicts(pages: DataFrame, links: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=RULES) -> DataFrame:
    """Judge every page; ``links`` (a, b) are pairs of addresses that are aliases.

    One row per input row: page_id, host, path, rule (null if none fits) and
    verdict.  A null url, or one without ``://``, has an empty host and path
    and is allowed.  Linked addresses need not be pages.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    judged = pages.select("id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                          address(F.col("url")).alias("address")).withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    groups = written(components(links.select(address(F.col("a")).alias("a"), address(F.col("b")).alias("b"))), "aliases")
    # a member's own rule speaks for its aliases, whether it is a page or not
    votes = groups.withColumn("verdict", fitting_rule(host(F.col("v")), path(F.col("v")), rules)["verdict"])
    decided = votes.groupBy("root").agg(F.max(F.col("verdict") == "allow").alias("allow"), F.max(F.col("verdict") == "block").alias("block"))
    blocked = groups.join(decided.filter("block and not allow"), "root").select(F.col("v").alias("address"), F.lit("block").alias("inherited"))
    return (judged.join(blocked, "address", "left")
            .select(F.col("id").alias(id_col), "host", "path", F.col("fits.rule").alias("rule"),
                    F.coalesce("fits.verdict", "inherited", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for all pages of a folder, with aliases from their own markup."""
    pages = read_corpus(spark, folder, "pages")
    return url_verdicts(pages, alias_links(pages))
