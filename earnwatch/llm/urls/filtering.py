"""URL filtering that propagates blocks through redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnwatch.functions.names import make_temp_column_name
from earnwatch.graphs.components import EDGE_COLUMNS
from earnwatch.llm.components import connected_components
from earnwatch.llm.urls.rules import (
    ALLOW,
    BLOCK,
    UrlRules,
    url_address,
    url_host,
    url_path,
)
from earnwatch.scale.joins import lookup


def classify_urls(
    pages: DataFrame, rules: UrlRules, links: DataFrame, propagate_allow: bool = False
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked.

    A matching rule takes precedence, so an explicit allow is never overridden. A URL with no
    matching rule is blocked if its connected component in the undirected link graph contains an
    explicitly blocked address, even one that was not crawled. All other URLs are allowed.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed; links with such
    an endpoint are ignored. Duplicates are preserved and empty input returns an empty DataFrame.
    Input columns pass through unless an output column of the same name overwrites them.

    Args:
        links: ``(source, target)`` URLs from crawler redirects, :func:`extract_alias_links`, or both.
        propagate_allow: Also allow aliases of an explicitly allowed address if they match no rule.
            Disabled by default because a single link to an allowed site would bypass a block.

    Returns:
        The input rows with ``host``, ``path``, the matching ``rule`` or null, ``verdict`` and
        ``alias_of``. For rows blocked only through an alias, ``alias_of`` is the lexicographically
        smallest explicitly blocked address in the component.
    """
    address_col, cause_col, match_col = (
        make_temp_column_name(stem, pages) for stem in ("address", "cause", "match")
    )
    aliases_df = _find_blocked_aliases(links, rules, propagate_allow).toDF(
        address_col, cause_col
    )
    url = F.col("url")
    url_parts = {
        "host": url_host(url),
        "path": url_path(url),
        address_col: url_address(url),
    }
    matched_df = pages.withColumns(url_parts).withColumn(
        match_col, rules.match(F.col("host"), F.col("path"))
    )
    is_allowed = F.coalesce(F.col(match_col)["allows"], F.col(cause_col).isNull())
    output_columns = {
        "rule": F.col(match_col)["rule"],
        "verdict": F.when(is_allowed, ALLOW).otherwise(BLOCK),
        "alias_of": F.when(F.col(match_col).isNull(), F.col(cause_col)),
    }
    classified_df = lookup(matched_df, aliases_df, [address_col], "left").withColumns(
        output_columns
    )
    return classified_df.drop(address_col, cause_col, match_col)


def _find_blocked_aliases(
    links: DataFrame, rules: UrlRules, propagate_allow: bool
) -> DataFrame:
    """Map each address in a blocked component to the smallest explicitly blocked address in it."""
    components = connected_components(
        links.select(*(url_address(F.col(c)).alias(c) for c in EDGE_COLUMNS))
    )
    allows = F.col("allows")
    blocked_df = (
        components.frame.withColumn("allows", _rule_allows(F.col("node"), rules))
        .groupBy("component")
        .agg(
            F.min(F.when(~allows, F.col("node"))).alias("cause"),
            F.max(allows).alias("allows"),
        )
        .filter(F.col("cause").isNotNull() & ~(allows & F.lit(propagate_allow)))
    )
    return lookup(components.frame, blocked_df, ["component"]).select("node", "cause")


def _rule_allows(address: Column, rules: UrlRules) -> Column:
    url = F.concat(F.lit("://"), address)
    return rules.match(url_host(url), url_path(url))["allows"]
