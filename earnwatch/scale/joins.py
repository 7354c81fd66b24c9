"""Many-to-one joins with size-aware broadcasting and salting for skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnwatch.functions.names import quoted_col, make_temp_column_name
from earnwatch.scale.snapshots import Snapshot, snapshot

BROADCAST_SETTING = "spark.earnwatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Tables up to this fraction of the broadcast limit are too small to justify extra shuffle stages.
_SMALL_TABLE_SHARE = 1 / 16

KEY_BUCKETS = 16_384
HOT_KEY_SHARE = 0.001

# The Bloom filter is a table of 64-bit words, and each key sets three bits in one word. The false
# positive rate is about 1% at the target load and about one in six at the maximum load.
_BITS_PER_KEY = 3
_TARGET_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 16
_BROADCAST_BYTES_PER_WORD = 32


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    table_size: int | None = None,
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table with few rows per key.

    The table is broadcast if its measured size is within ``spark.earnwatch.broadcastBytes``.
    Otherwise both sides are shuffled and the hot keys of ``rows`` are salted.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        table_size: A known upper bound on the table's size in bytes, such as the size of its source
            snapshot. If omitted, the table is materialized and measured here.
    """
    table, table_size = _ensure_size_known(table, table_size)
    if table_size <= _get_broadcast_limit(rows):
        return rows.join(F.broadcast(table), list(on), how)
    return _salted_join(rows, table, on, how)


def partitioned_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    table_size: int | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join like :func:`lookup` when both sides are of similar size, such as edges and their nodes.

    Broadcasting such a table saves little and sends all of it through the driver, once per
    iteration in a loop. A shuffle join is used unless the table is far below the broadcast limit.

    Args:
        origin: ``rows`` before any earlier lookups, which must not have added rows. Hot keys are
            counted on this DataFrame to avoid running those joins twice.
    """
    table, table_size = _ensure_size_known(table, table_size)
    if table_size <= _SMALL_TABLE_SHARE * _get_broadcast_limit(rows):
        return rows.join(F.broadcast(table), list(on), how)
    # Without the hint, Spark would still broadcast either side if it compresses well.
    return _salted_join(rows, table.hint("merge"), on, how, origin)


def anti_join(rows: DataFrame, table: Snapshot, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is not in ``table``, optimized for wide rows with few matches.

    If the keys are too large to broadcast, a Bloom filter of them is broadcast instead. Rows that
    fail the filter cannot match and are never shuffled; a second scan sends the rest through the
    exact join. If the filter would also be too large, all rows go through the exact join. The
    result is the same in every case.
    """
    keys = table.frame.select(*on)
    key_bytes = table.size_of(on)
    broadcast_limit = _get_broadcast_limit(rows)
    columns = [quoted_col(name) for name in rows.columns]
    num_words = min(
        table.count // _TARGET_KEYS_PER_WORD + 1,
        broadcast_limit // _BROADCAST_BYTES_PER_WORD,
    )
    # Equal values of different types have different hashes.
    same_types = keys.dtypes == rows.select(*on).dtypes
    if (
        key_bytes <= broadcast_limit
        or table.count > num_words * _MAX_KEYS_PER_WORD
        or not same_types
    ):
        return lookup(rows, keys, on, "left_anti", key_bytes).select(*columns)
    possible_matches, definite_non_matches = _split_by_bloom_filter(
        rows, keys, on, num_words
    )
    false_positives = lookup(possible_matches, keys, on, "left_anti", key_bytes)
    return definite_non_matches.select(*columns).union(false_positives.select(*columns))


def key_bucket(keys: Sequence[str]) -> Column:
    """Hash a key, which may be null, into one of ``KEY_BUCKETS`` buckets."""
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS)).cast("int")


def find_heavy_buckets(
    rows: DataFrame, keys: Sequence[str], share: float
) -> tuple[dict[int, int], int]:
    """Return the row counts of buckets with more than ``share`` of all rows, and the total count.

    These buckets contain every key above that share, and there are fewer than ``1 / share``.
    Counting buckets instead of keys limits each task's shuffle output to ``KEY_BUCKETS`` rows.
    """
    bucket_counts = rows.groupBy(key_bucket(keys).alias("bucket")).agg(
        F.count("*").alias("rows")
    )
    stats = (
        bucket_counts.agg(
            F.sum("rows").alias("total"),
            F.collect_list(F.struct("bucket", "rows")).alias("all"),
        )
        .select(
            "total",
            F.filter("all", lambda b: b.rows > F.col("total") * share).alias("heavy"),
        )
        .first()
    )
    return dict(stats.heavy), stats.total or 0


def _get_broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _ensure_size_known(
    table: DataFrame, size_bytes: int | None
) -> tuple[DataFrame, int]:
    if size_bytes is not None:
        return table, size_bytes
    table_snapshot = snapshot(table)
    return table_snapshot.frame, table_snapshot.size


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches with a Bloom filter of ``keys``."""
    word_col = make_temp_column_name("word", rows)
    bits_col = make_temp_column_name("bits", rows)
    word_index = F.pmod(F.xxhash64(*on), F.lit(num_words))
    bit_hash = F.hash(*on)
    # A 64-bit shift uses only the lowest six bits of the shift amount.
    shift_amounts = (F.shiftright(bit_hash, 6 * n) for n in range(_BITS_PER_KEY))
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift)
        for shift in shift_amounts
    )
    key_mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
    bloom_filter = keys.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    joined = rows.withColumn(word_col, word_index).join(
        F.broadcast(bloom_filter), word_col, "left"
    )
    might_match = F.zeroifnull(bits_col).bitwiseAND(key_mask) == key_mask
    return joined.filter(might_match).drop(word_col, bits_col), joined.filter(
        ~might_match
    ).drop(word_col, bits_col)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join with hot keys salted into groups of about ``HOT_KEY_SHARE`` of all rows.

    The matching table rows are replicated for each salt value.
    """
    heavy_buckets, total = find_heavy_buckets(
        rows if origin is None else origin, on, HOT_KEY_SHARE
    )
    if not heavy_buckets:
        return rows.join(table, list(on), how)
    entries = ", ".join(
        f"{b}, {math.ceil(n / total / HOT_KEY_SHARE)}" for b, n in heavy_buckets.items()
    )
    num_salts = F.coalesce(
        F.try_element_at(F.expr(f"map({entries})"), key_bucket(on)), F.lit(1)
    )
    salt_col = make_temp_column_name("salt", rows, table)
    # Salt by input partition ID: unlike a row hash it can separate duplicate rows, and unlike a
    # random number it is stable across task retries.
    salted_rows = rows.withColumn(salt_col, F.spark_partition_id() % num_salts)
    replicated_table = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_table, [*on, salt_col], how).drop(salt_col)
