"""Extraction of canonical links and meta refresh redirects from HTML."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnwatch.llm.blocks import sanitize_text

# Comments and raw text elements are matched only so they can be skipped. Unclosed markup consumes
# the rest of the page, which avoids scanning any part of it twice.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)\b.*?(?:</(?P=raw)|\Z)
    | <(?P<tag>link|meta|base)(?P<attributes>[\s/](?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_ENTITY = re.compile(r"&#?\w+;")
_REFRESH = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""", re.IGNORECASE
)


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return a ``(source, target)`` row for each canonical link and meta refresh redirect.

    Targets are resolved against the page's ``url`` and its ``base`` tag. Tags in comments and
    scripts, invalid target URLs, and pages with a null ``url`` or ``html`` are skipped. Only
    pages containing "canonical" or "refresh" are parsed.
    """
    targets_udf = F.udf(declared_targets, "array<string>", useArrow=True)
    candidates_df = pages.filter(
        F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|refresh")
    )
    return candidates_df.select(
        F.col("url").alias("source"),
        F.explode(targets_udf(sanitize_text("url"), sanitize_text("html"))).alias(
            "target"
        ),
    )


def declared_targets(url: str, html: str) -> list[str]:
    """Return the absolute URLs of a page's canonical links and meta refresh redirects."""
    base_hrefs, targets = [], []
    for tag, attributes in _parse_tags(html):
        if tag == "base" and "href" in attributes:
            base_hrefs.append(attributes["href"])
        elif tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            targets.append(attributes.get("href", ""))
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            refresh = _REFRESH.match(attributes.get("content", ""))
            targets.append(refresh[1].strip() if refresh else "")
    base_url = (base_hrefs and _resolve_url(url, base_hrefs[0])) or url
    return [
        resolved
        for target in targets
        if target and (resolved := _resolve_url(base_url, target))
    ]


def _parse_tags(html: str) -> Iterator[tuple[str, dict[str, str]]]:
    for match in _MARKUP.finditer(html):
        if match["tag"]:
            attributes: dict[str, str] = {}
            for name, *value_groups in _ATTRIBUTE.findall(match["attributes"]):
                value = _ENTITY.sub(
                    lambda entity: unescape(entity[0]), "".join(value_groups)
                )
                attributes.setdefault(name.lower(), value.strip())
            yield match["tag"].lower(), attributes


def _resolve_url(base_url: str, target: str) -> str | None:
    try:
        return urljoin(base_url, target)
    except ValueError:
        return None
