"""Near-duplicate document detection using SimHash over word shingles."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnwatch.functions.names import quoted_col, make_temp_column_name
from earnwatch.llm.blocks import map_blocks, sanitize_text
from earnwatch.llm.components import connected_components
from earnwatch.llm.dedup.pigeonring import PigeonringConfig, find_near_duplicate_edges
from earnwatch.scale.joins import lookup, anti_join
from earnwatch.scale.snapshots import snapshot

SHINGLE_WORDS = 3
SEED = 42


def fingerprint(text_col: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A bit is set if it is set in
    the XXH64 hash of more than half the shingles, counting duplicates. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null text or text with no words hashes to 0.
    """

    def hash_block(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_simhash(text.lower().split(), shingle_words) for text in raw], pa.int64()
        )

    return map_blocks(sanitize_text(text_col), "long", lambda: hash_block)


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    ring: PigeonringConfig = PigeonringConfig(),
) -> DataFrame:
    """Group documents into connected components of near-duplicate fingerprints.

    The texts are scanned once. Fingerprints are deduplicated before the search, so a group of exact
    duplicates costs the same as one document, and document pairs are never materialized.

    Null and empty texts all hash to 0 and so belong to the same group. The output has one row per
    input row, including duplicates, and is empty for empty input. Only ``doc_id`` and ``text`` are
    read.

    Returns:
        A DataFrame with ``doc_id``; ``fingerprint``; ``component``, the group's representative
        fingerprint; and ``component_id``, the group's smallest ID, or null if all its IDs are null.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    doc_hashes = snapshot(docs_df.select("doc_id", fingerprint_col))
    distinct_hashes = snapshot(
        doc_hashes.frame.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), (F.count("*") > 1).alias("copied")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_hashes.frame, ring)
    )
    component_col = F.coalesce("component", "fingerprint").alias("component")
    components_df = components.frame.withColumnRenamed("node", "fingerprint")
    # Exclude documents with no duplicates, which usually keeps the lookup table small.
    duplicates = distinct_hashes.advance(
        lookup(
            distinct_hashes.frame,
            components_df,
            ["fingerprint"],
            "left",
            components.size,
        )
        .filter(F.col("copied") | F.col("component").isNotNull())
        .select("fingerprint", component_col, "first_id")
    )
    components.discard()
    min_ids_df = duplicates.frame.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    groups_df = lookup(
        duplicates.frame.drop("first_id"),
        min_ids_df,
        ["component"],
        "inner",
        duplicates.size,
    )
    return lookup(
        doc_hashes.frame, groups_df, ["fingerprint"], "left", duplicates.size
    ).select(
        "doc_id",
        "fingerprint",
        component_col,
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    ring: PigeonringConfig = PigeonringConfig(),
) -> DataFrame:
    """Keep the row with the smallest ID in each group from :func:`find_near_duplicate_groups`.

    All columns are returned unchanged. Null IDs sort last and ties are broken by the text that
    sorts first, so exact duplicate rows are also reduced to one.
    """
    groups_df = find_near_duplicate_groups(docs_df, shingle_words, ring)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    is_non_unique = (F.count("*") > 1) | F.col("doc_id").isNull()
    id_flags_df = groups_df.groupBy("doc_id").agg(
        F.bool_or(is_canonical).alias("leads"), is_non_unique.alias("shared")
    )
    is_ambiguous = F.col("leads") & F.col("shared")
    excluded_ids = snapshot(
        id_flags_df.filter(~F.col("leads") | F.col("shared")), unclear=is_ambiguous
    )
    columns = [quoted_col(name) for name in docs_df.columns]
    has_id = F.col("doc_id").isNotNull()
    canonical_df = anti_join(docs_df.filter(has_id), excluded_ids, ["doc_id"])
    if not excluded_ids.tallies["unclear"]:
        return canonical_df

    # Null or duplicate IDs do not uniquely identify a row, so add the fingerprint to the join key.
    def filter_to_ambiguous_ids(df: DataFrame) -> DataFrame:
        ambiguous_ids_df = excluded_ids.frame.filter(is_ambiguous)
        matched_df = lookup(
            df, ambiguous_ids_df, ["doc_id"], "left_semi", excluded_ids.size
        )
        return matched_df.unionByName(df.filter(~has_id))

    key_col = make_temp_column_name("key", docs_df)
    group_col = make_temp_column_name("group", docs_df)
    canonical_keys_df = filter_to_ambiguous_ids(groups_df.filter(is_canonical)).select(
        F.struct("doc_id", "fingerprint").alias(key_col),
        F.col("component").alias(group_col),
    )
    join_key = F.struct(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    resolved_df = (
        lookup(
            filter_to_ambiguous_ids(docs_df).withColumn(key_col, join_key),
            canonical_keys_df.distinct(),
            [key_col],
        )
        .groupBy(group_col)
        .agg(F.min_by(F.struct(*columns), sanitize_text("text")).alias("row"))
    )
    return canonical_df.union(resolved_df.select("row.*"))


def _simhash(words: list[bytes], shingle_words: int) -> int:
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])
