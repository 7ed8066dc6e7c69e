"""URL allow/block rules that follow redirects and canonical links, using only Spark built-ins.

A blocked page is often reachable through other URLs. Redirects and canonical links group these
aliases into connected components of the link graph. Blocking one URL blocks its whole component,
except for URLs that a rule explicitly allows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemline.llm.columns import text_or_empty, join_results
from stemline.operators.components import connected_components
from stemline.operators.joins import join_dimension
from stemline.runtime.scratch import materialize

# HTML comments and scripts are matched only to skip their contents.
_LINK_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""
# Query parameters used only for visitor tracking.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_\w+|fbclid|gclid)=[^&]*&?"


def extract_host(url: Column) -> Column:
    """Return the text from the first ``://`` to ``/``, ``?`` or ``#``, ASCII-lowercased, or ''."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the URL path without the query or fragment, or '' if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from ``html`` as (source, target) rows.

    Relative targets are resolved against the page's ``url``. Null ``html`` yields no links.
    """
    tags = pages.select(
        text_or_empty("url").alias("source"),
        F.explode(
            F.regexp_extract_all(text_or_empty("html"), F.lit(_LINK_TAG_PATTERN))
        ).alias("tag"),
    )
    refresh_target = F.regexp_extract(
        _extract_attribute("content"), _REFRESH_TARGET_PATTERN, 1
    )
    reference = F.when(
        _extract_attribute("rel").rlike(r"(?i)(^|\s)canonical(\s|$)"),
        _extract_attribute("href"),
    ).when(_extract_attribute("http-equiv").rlike(r"(?i)^refresh$"), refresh_target)
    references = tags.select(
        "source",
        F.replace(F.trim(reference), F.lit("&amp;"), F.lit("&")).alias("reference"),
    )
    return references.filter("reference != ''").select(
        "source", _resolve_url(F.col("source"), F.col("reference")).alias("target")
    )


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_by`` for each page's ``url``.

    ``rules`` has ``verdict`` ("allow" or "block"), ``host`` and ``path``. A rule matches its host
    and all subdomains by path prefix. The longest rule takes precedence, with ties resolved to
    "allow". A URL that matches no rule is blocked if ``links`` (source, target) connect it,
    transitively and in either direction, to a URL that a rule blocks, even one not in ``pages``.
    Otherwise it is allowed. ``blocked_by`` is the rule that blocks the URL or one of its aliases.

    A URL that is null or has no host matches no rule, has no aliases and is allowed. Links to or
    from such URLs and rules without a host or a valid verdict are ignored; a null rule path matches
    every path. Duplicate pages get the same result, and rules and links are deduplicated.
    """
    endpoints = links.select(
        _normalise_url(F.col("source")).alias("a"),
        _normalise_url(F.col("target")).alias("b"),
    )
    edges = materialize(endpoints.filter("a != '' AND b != '' AND a != b"))
    aliases = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    urls = (
        pages.select(_normalise_url(F.col("url")).alias("node"))
        .union(aliases)
        .distinct()
    )
    rule_matches = materialize(_match_best_rules(urls, rules))

    components = materialize(connected_components(aliases, edges))
    blocked_components = (
        components.join(rule_matches.filter("verdict = 'block'"), "node")
        .groupBy("component")
        .agg(F.min("rule").alias("inherited"))
    )
    inherited_blocks = join_dimension(
        components, blocked_components, ["component"], "inner"
    )
    decisions = rule_matches.join(inherited_blocks, "node", "full").selectExpr(
        "node",
        "rule",
        "CASE WHEN rule IS NULL THEN inherited WHEN verdict = 'block' THEN rule END AS blocked_by",
    )
    url = F.col("url")
    return join_results(pages, {"node": _normalise_url(url)}, decisions).withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "verdict": F.when(F.isnull("blocked_by"), "allow").otherwise("block"),
        }
    )


def _extract_attribute(name: str) -> Column:
    value = F.regexp_extract("tag", rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S*)""", 1)
    return F.regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")


def _resolve_url(base_url: Column, reference: Column) -> Column:
    """Resolve a relative or absolute ``reference`` against ``base_url``."""
    origin = F.regexp_extract(base_url, r"^[^/?#]*://[^/?#]*", 0)
    reference_path = F.regexp_extract(reference, r"^[^?#]*", 0)
    query_and_fragment = F.regexp_extract(reference, r"(?s)[?#].*", 0)
    base_dir = F.regexp_extract(extract_path(base_url), r"(?s)^(.*)/", 1)
    path = (
        F.when(reference_path == "", extract_path(base_url))
        .when(reference_path.startswith("/"), reference_path)
        .otherwise(F.concat(base_dir, F.lit("/"), reference_path))
    )
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            F.concat(F.substring_index(base_url, "//", 1), reference),
        )
        .when(reference.startswith("#"), base_url)
        .otherwise(F.concat(origin, _remove_dot_segments(path), query_and_fragment))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )


def _normalise_url(url: Column) -> Column:
    """Reduce a URL to its host, path and non-tracking query parameters, or '' if it has no host."""
    query = F.regexp_extract(url, r"://[^?#]*(\?[^#]*)?", 1)
    query = F.regexp_replace(
        F.regexp_replace(query, _TRACKING_PARAM_PATTERN, ""), r"[?&]\z", ""
    )
    return F.when(extract_host(url) == "", "").otherwise(
        F.concat(extract_host(url), extract_path(url), query)
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each matched URL ``node``.

    URLs are joined on their domain suffixes, then on path prefixes of the lengths used by each
    domain's rules. Both are equi-joins, which avoids a cross product of a host's pages and rules.
    """
    rules = rules.filter(
        F.col("verdict").isin("allow", "block") & (F.col("host") != "")
    ).select(
        F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias(
            "domain"
        ),
        text_or_empty("path").alias("prefix"),
        "verdict",
    )
    max_domain_labels = (
        rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    domains = [
        F.substring_index("host", ".", -n) for n in range(1, max_domain_labels + 1)
    ]
    candidates = urls.select(
        "node",
        F.regexp_extract("node", r"^[^/?]*", 0).alias("host"),
        F.regexp_extract("node", r"^[^/?]*([^?]*)", 1).alias("path"),
    ).select(
        "node", "path", F.explode(F.array_distinct(F.array(*domains))).alias("domain")
    )
    prefixes = join_dimension(
        candidates, prefix_lengths, ["domain"], "inner"
    ).selectExpr(
        "node", "domain", "explode(transform(lengths, n -> left(path, n))) AS prefix"
    )
    matches = join_dimension(prefixes, rules.distinct(), ["domain", "prefix"], "inner")
    rule = F.concat("domain", "prefix")
    best_match = F.min(F.struct(-F.length(rule), "verdict", rule.alias("rule")))
    return (
        matches.groupBy("node")
        .agg(best_match.alias("best"))
        .select("node", "best.rule", "best.verdict")
    )
