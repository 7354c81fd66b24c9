"""Format conversations for training and compute audit summaries from the formatted output."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnwatch.llm.blocks import sanitize_text, expand_struct
from earnwatch.llm.chat.template import ChatTemplate
from earnwatch.scale.joins import lookup
from earnwatch.scale.ordering import OrderedGroups
from earnwatch.scale.snapshots import snapshot

PART_BYTES = 4 * 1024 * 1024

# Fixed overhead added to each turn's role and text, so empty turns count towards the part size.
_BYTES_PER_TURN = 64

_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_FORMATTED_SCHEMA = """struct<
    text: string, loss_spans: array<struct<start: long, end: long>>, n_turns: long, n_escaped: long
>"""
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_FIELDS = ("turns", "loss")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render ``conv_id``, ``turn``, ``role`` and ``text`` rows as text that parses back losslessly.

    Each conversation produces one row unless it exceeds ``part_bytes``. Oversized conversations are
    split at turn boundaries into parts of roughly that size and rendered by separate tasks. Turns
    are never split or dropped.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and then text, and duplicate rows are kept as separate turns. Rows with a null ID form
    one conversation. Empty input produces empty output, and other columns are ignored.

    Returns:
        A DataFrame with ``conv_id``; ``part``, ascending from 0; ``whole``, false if the
        conversation exceeds ``part_bytes``; ``text``; ``loss_spans``, the half-open code point
        ranges of the text from ``loss_roles``; ``n_turns``; and ``n_escaped``, the number of turns
        that required escaping.
    """

    @F.udf(returnType=_FORMATTED_SCHEMA, useArrow=True)
    def render_part(roles: list[str], texts: list[str]) -> dict:
        text, parsed, n_escaped = template.render(list(zip(roles, texts)))
        spans = [
            {"start": t.start, "end": t.end} for t in parsed if t.role in loss_roles
        ]
        return {
            "text": text,
            "loss_spans": spans,
            "n_turns": len(parsed),
            "n_escaped": n_escaped,
        }

    sanitized_df = turns_df.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    parts_df = (
        _assign_parts(sanitized_df, part_bytes)
        .groupBy("conv_id", "part", "whole")
        .agg(F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns"))
    )
    return expand_struct(parts_df, render_part("turns.role", "turns.text")).drop(
        "turns"
    )


def summarize_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums per conversation using only its formatted text and loss mask.

    Returns:
        A DataFrame with ``conv_id``; ``n_turns``; ``turns_sha256``, the hash of every turn's role
        and text, each followed by a newline; ``loss_chars`` and ``loss_sha256``, the length and
        hash of the unescaped text in the loss spans; and ``formatted_chars``.
    """

    @F.udf(
        returnType="struct<n_turns: long, turns: string, loss: string>", useArrow=True
    )
    def parse_part(text: str, starts: list[int], ends: list[int]) -> dict:
        parsed = template.parse(text)
        return {
            "n_turns": len(parsed),
            "turns": "".join(f"{turn.role}\n{turn.text}\n" for turn in parsed),
            "loss": "".join(template.unescape(text[a:b]) for a, b in zip(starts, ends)),
        }

    parsed_df = expand_struct(
        formatted_df, parse_part("text", "loss_spans.start", "loss_spans.end")
    )
    length_cols = {"loss_chars": F.length("loss"), "formatted_chars": F.length("text")}
    parts_df = parsed_df.withColumns(
        {name: col.cast("long") for name, col in length_cols.items()}
    )
    digest_cols = (F.sha2(name, 256).alias(f"{name}_sha256") for name in _DIGEST_FIELDS)
    unsplit_summary_df = parts_df.filter("whole").select(
        "conv_id", *_COUNT_COLUMNS, *digest_cols
    )
    # SHA-256 digests cannot be merged, so hash a split conversation's parts incrementally in order.
    split_summary_df = (
        parts_df.filter(~F.col("whole"))
        .select("conv_id", "part", *_COUNT_COLUMNS, *_DIGEST_FIELDS)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest_parts, unsplit_summary_df.schema.toNullable())
    )
    return unsplit_summary_df.union(split_summary_df).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _assign_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    turn_bytes = (F.octet_length("role") + F.octet_length("text")).cast(
        "long"
    ) + _BYTES_PER_TURN
    keyed_df = turns_df.withColumn("key", F.xxhash64("conv_id"))
    sizes_df = keyed_df.groupBy("key").agg(F.sum(turn_bytes).alias("size"))
    oversized_keys = snapshot(sizes_df.filter(F.col("size") > part_bytes).select("key"))
    unsplit_cols = {"part": F.lit(0).cast("long"), "whole": F.lit(True)}
    if not oversized_keys.count:
        return turns_df.withColumns(unsplit_cols)

    # Add a unique tiebreaker so that a run of identical turns can still be split across parts.
    indexed_turns = snapshot(
        lookup(
            keyed_df, oversized_keys.frame, ["key"], "left_semi", oversized_keys.size
        ).withColumn("serial", F.monotonically_increasing_id())
    )
    ordered_groups = OrderedGroups.of(
        indexed_turns.frame, ["key"], [*_TURN_ORDER, "serial"]
    )
    indexed_turns.discard()
    part_index = F.floor((F.col("so_far") - turn_bytes) / part_bytes)
    split_df = ordered_groups.running_sum("so_far", turn_bytes).to_frame()
    split_df = split_df.withColumns({"part": part_index, "whole": F.lit(False)}).drop(
        "serial", "so_far"
    )
    unsplit_df = lookup(
        keyed_df, oversized_keys.frame, ["key"], "left_anti", oversized_keys.size
    )
    return unsplit_df.withColumns(unsplit_cols).unionByName(split_df).drop("key")


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
    for conv_id, conv_parts in groupby(parts, key=lambda part: part["conv_id"]):
        counts = dict.fromkeys(_COUNT_COLUMNS, 0)
        digests = {name: hashlib.sha256() for name in _DIGEST_FIELDS}
        for part in conv_parts:
            for name in counts:
                counts[name] += part[name][0].as_py()
            for name, digest in digests.items():
                digest.update(part[name][0].as_buffer())
        yield pa.record_batch(
            {"conv_id": conv_id}
            | {name: [count] for name, count in counts.items()}
            | {
                f"{name}_sha256": [digest.hexdigest()]
                for name, digest in digests.items()
            }
        )
