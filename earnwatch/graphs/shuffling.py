"""Deterministic pseudo-random ordering of node ids.

Choosing the smallest id converges slowly on a path with ascending ids. Randomising the order makes
performance independent of how the input ids were assigned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PREFIX_LENGTH = 8


def add_hash_prefix(node: Column | str, seed: int) -> Column:
    """Prefix a node id with its seeded hash. Ids stay distinct even if their hashes collide."""
    digest = F.hex(F.xxhash64(node, F.lit(seed)).bitwiseAND(16**_PREFIX_LENGTH - 1))
    return F.concat(F.lpad(digest, _PREFIX_LENGTH, "0"), node)


def strip_hash_prefix(node: Column) -> Column:
    """Recover the original node id. Inverse of :func:`add_hash_prefix`."""
    return F.substr(node, F.lit(_PREFIX_LENGTH + 1))
