"""Column expressions for parsing URLs and matching host and path rules."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW = "allow"
BLOCK = "block"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = _extract_url_part(url, r"://([^/?#]*)")
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def url_address(url: Column) -> Column:
    """Normalize a URL to its host, path and query, using ``/`` for an empty path.

    The scheme and fragment are dropped. Returns null if the URL has no host.
    """
    host, path, query = (
        url_host(url),
        url_path(url),
        _extract_url_part(url, r"://[^?#]*([^#]*)"),
    )
    return F.when(
        host != "", F.concat(host, F.when(path == "", "/").otherwise(path), query)
    )


@dataclass(frozen=True)
class UrlRules:
    """Rules written as a lower-case host and a path, such as ``example.com/en/`` or ``net/``.

    A rule fits its host and all subdomains if the URL's path starts with its own. The longest rule
    wins, and of equally long ones a rule that allows.
    """

    allow: Collection[str] = ()
    block: Collection[str] = ()

    def __post_init__(self) -> None:
        for rule in (*self.allow, *self.block):
            host, slash, _ = rule.partition("/")
            if not (host and slash) or host != host.lower():
                raise ValueError(f"a rule needs a lower-case host and a path: {rule!r}")

    def match(self, host: Column, path: Column) -> Column:
        """Return a struct with the best matching ``rule`` and its ``allows`` flag, or null if none.

        Rules with the same verdict, host label count and path length share one set lookup, so the
        per-row cost does not scale with the number of rules.
        """
        rule_groups = defaultdict(list)
        for allows, rules in ((True, self.allow), (False, self.block)):
            for rule in rules:
                path_start = rule.index("/")
                rule_groups[
                    allows, rule.count(".", 0, path_start) + 1, len(rule) - path_start
                ].append(rule)
        matches = [
            F.lit(None).cast("struct<length: int, allows: boolean, rule: string>")
        ]
        for (allows, num_labels, path_length), rules in rule_groups.items():
            key = F.concat(
                F.substring_index(host, ".", -num_labels),
                F.substring(path, 1, path_length),
            )
            fields = (
                F.length(key).alias("length"),
                F.lit(allows).alias("allows"),
                key.alias("rule"),
            )
            matches.append(F.when(key.isin(rules), F.struct(*fields)))
        return F.array_max(F.array(*matches))


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)
