"""URL filters: allow and block rules on hosts and paths, carried over to aliases.

Pages that redirect to each other or name the same canonical address are one
resource.  A page that no rule names takes the decision of its aliases; an
explicit allow among them wins over a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = (r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)")
REFRESH = (r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\bcontent\s*=\s*[\"'][^\"'>]*?url\s*=\s*([^\"'\s>]+)")
MIRRORS = ("www.", "m.")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """The url without scheme and fragment: host, path (``/`` if empty) and query; empty without a host."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1), F.lit(""))
    host = host_of(url)
    return F.when(host == "", "").otherwise(F.concat(host, F.when(rest.startswith("/"), "").otherwise("/"), rest))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and action of the longest of ``rules`` (action, host, path) that fits, else nulls.

    A rule fits its host and all subdomains where the path starts with the
    rule's.  Of two rules of one length, an allow comes first.
    """
    text, action = F.lit(None).cast("string"), F.lit(None).cast("string")
    for act, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == "allow")):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        text = F.when(fits, F.lit(rule_host + rule_path)).otherwise(text)
        action = F.when(fits, F.lit(act)).otherwise(action)
    return text, action


def alias_links(pages: DataFrame, mirrors: Sequence[str] = MIRRORS) -> DataFrame:
    """``(address, alias)`` pairs from ``pages`` (host, address, html): declared canonical links,
    refresh redirects, and mirror hosts (``www.``, ``m.``) of the same site."""
    named = pages.filter(F.col("address") != "")
    targets = F.array(*[F.regexp_extract(F.coalesce("html", F.lit("")), p, 1) for p in (CANONICAL, REFRESH)])
    declared = (named.filter(F.col("html").rlike(r"(?i)canonical|http-equiv"))
                .select("host", "address", F.explode(targets).alias("to")).filter("to != ''"))
    to = F.replace("to", F.lit("&amp;"), F.lit("&"))
    to = F.when(to.startswith("//"), F.concat(F.lit("http:"), to)) \
        .when(to.startswith("/"), F.concat(F.lit("http://"), "host", to)).otherwise(to)
    links = declared.select("address", address_of(to).alias("alias")).filter("alias != ''")
    for prefix in mirrors:
        own = named.filter(F.col("host").startswith(prefix))
        links = links.union(own.select("address", F.expr(f"substring(address, {len(prefix) + 1})")))
    return links


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], mirrors: Sequence[str] = MIRRORS,
               redirects: DataFrame | None = None) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, host, path, the ``rule`` that decides and
    the ``verdict``.

    Without a rule of its own (``rule`` is null), a page is allowed if an alias
    is allowed by a rule, else blocked if an alias is blocked, else allowed.
    Urls that differ in more than scheme and fragment are different pages.
    ``redirects`` (from, to) adds known redirects between urls.  A url that is null or
    has no ``://`` has empty host and path and no aliases.  Repeated rows give
    repeated results; other columns are ignored.
    """
    base = pages.select("page_id", "url", "html")
    base = base.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html",
                       address_of(F.col("url")).alias("address"))
    rule, action = matching_rule(F.col("host"), F.col("path"), rules)
    judged = base.select("page_id", "host", "path", rule.alias("rule"), action.alias("action"), "address")
    links = alias_links(base, mirrors)
    if redirects is not None:
        old, new = (F.col(c) for c in redirects.columns)
        links = links.union(redirects.select(address_of(old), address_of(new))
                            .toDF("address", "alias").filter("address != '' and alias != ''"))
    members = connected_components(links).toDF("address", "component")
    # The node that names a component belongs to it too.
    members = members.union(members.select("component", "component").distinct())
    ruled = judged.filter("action is not null").select("address", "action").distinct()
    decided = (members.join(ruled, "address").groupBy("component")
               .agg(F.min("action").alias("alias_action")))  # "allow" sorts before "block"
    aliases = members.join(decided, "component").select("address", "alias_action")
    return (judged.join(aliases, "address", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("action", "alias_action", F.lit("allow")).alias("verdict")))
