"""Best-fit packing of documents into training sequences under multiple capacity constraints."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from earnwatch.functions.names import make_temp_column_name
from earnwatch.llm.tokens.chunks import ID_TYPE, library_encoder, token_count, token_ids
from earnwatch.scale.joins import lookup
from earnwatch.scale.snapshots import Snapshot, snapshot

SHARD_PIECES = 8192

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and the heuristic for assigning a piece to a sequence.

    Attributes:
        tokens: Maximum number of tokens.
        documents: Maximum number of pieces. Defaults to the token limit.
        attention: Maximum attention cost, defined as the sum of squared piece lengths. Defaults to
            the cost of a single piece that fills the sequence.
        weights: Weights of the three dimensions above, each normalized by its capacity.
        choice: ``residual_norm`` selects the sequence left with the least weighted capacity;
            ``dot_product`` maximizes the weighted dot product of remaining capacity and demand.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    choice: str = "residual_norm"

    def __post_init__(self) -> None:
        if self.choice not in ("residual_norm", "dot_product"):
            raise ValueError(f"unknown way to choose a sequence: {self.choice}")
        if min(self.limits) < 1:
            raise ValueError("every capacity must be positive")

    @property
    def limits(self) -> tuple[int, int, int]:
        """The limits on tokens, pieces and attention cost."""
        documents = self.tokens if self.documents is None else self.documents
        return (
            self.tokens,
            documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: SequenceCapacity = SequenceCapacity(),
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it if it does not fit in a sequence.

    Every piece after a document's first has the maximum length. Null or empty text produces a
    single one-token piece, and duplicates are preserved. Only ``doc_id`` and ``text`` are read.

    Returns:
        One row per piece with ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in
        the document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    max_length = capacity.longest_piece
    id_size = ID_TYPE.itemsize
    ids = token_ids(docs.sparkSession, "text", tokenizer_file, library_encoder)
    ids_with_eos = F.concat(ids, F.lit(np.array(eos_id, ID_TYPE).tobytes()))
    last_piece = F.floor((token_count("ids") - 1) / max_length)
    end = token_count("ids") - (last_piece - F.col("piece")) * max_length
    start = F.greatest(end - max_length, F.lit(0))
    piece_tokens = F.substr(
        "ids", (start * id_size + 1).cast("int"), ((end - start) * id_size).cast("int")
    )
    return (
        docs.select("doc_id", ids_with_eos.alias("ids"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), last_piece.cast("int"))))
        .select("doc_id", "piece", start, end - start, piece_tokens)
        .toDF("doc_id", "piece", "start", "length", "ids")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Pieces are hash-partitioned on ``doc_id``, ``piece`` and ``length`` into shards of about
    ``shard_pieces`` rows, so each shard reflects the corpus's length distribution. Each shard is
    packed with vector best-fit decreasing. Ties are broken by smaller id and earlier sequence, so
    the result does not depend on input partitioning. The exceptions are rows with a null id and
    shards that duplicates have skewed to over twice the target size, which use row position.

    Every row is assigned, including those with null or duplicate ids; a null length counts as zero.
    Empty input returns an empty DataFrame. Existing ``sequence_id`` and ``offset`` columns are
    overwritten, and all other columns are preserved.

    Raises:
        ValueError: If a piece is longer than ``capacity.longest_piece``.
    """
    materialized = snapshot(
        pieces.drop(*_PLACEMENT_COLUMNS),
        too_long=F.col("length") > capacity.longest_piece,
    )
    if materialized.tallies["too_long"]:
        raise ValueError(f"pieces may have at most {capacity.longest_piece} tokens")
    shard_col = make_temp_column_name("shard", pieces)
    num_shards = max(1, math.ceil(materialized.count / shard_pieces))

    def pack_shard(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        table = table.drop_columns(shard_col).sort_by(sort_keys)
        sequence_ids, offsets = pack_best_fit(
            table["length"].fill_null(0).to_numpy(), capacity
        )
        table = table.append_column(
            "sequence_id", pa.array(sequence_ids * num_shards + key[0].as_py())
        )
        return table.append_column("offset", pa.array(offsets))

    schema = StructType(
        [
            *materialized.frame.schema,
            *(StructField(n, LongType()) for n in _PLACEMENT_COLUMNS),
        ]
    )
    sharded_df = _assign_shards(
        materialized, shard_col, num_shards, most=2 * shard_pieces
    )
    return sharded_df.groupBy(shard_col).applyInArrow(pack_shard, schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order, opening a new sequence only when no existing one has capacity.

    Returns each piece's zero-based sequence id and its offset within that sequence.
    """
    lengths = lengths.astype(np.int64)
    limits = np.array(capacity.limits)[:, None]
    scale = np.array(capacity.weights) / np.square(capacity.limits, dtype=float)
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])[:, :, None]
    remaining = np.repeat(limits, len(lengths), axis=1)
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    num_sequences = 0
    for piece, demand in enumerate(demands):
        candidates = np.flatnonzero(
            (remaining[:, :num_sequences] >= demand).all(axis=0)
        )
        if candidates.size:
            available = remaining.take(candidates, axis=1).astype(float)
            cost = (
                (available - demand) ** 2
                if capacity.choice == "residual_norm"
                else -demand * available
            )
            best = candidates[(scale @ cost).argmin()]
        else:
            best = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[piece], offsets[piece] = best, capacity.tokens - remaining[0, best]
        remaining[:, best] -= demand[:, 0]
    return sequence_ids, offsets


def _assign_shards(
    pieces: Snapshot, shard_col: str, num_shards: int, most: int
) -> DataFrame:
    """Add ``shard_col``, redistributing any shard with more than ``most`` rows across all shards.

    A row's position in the snapshot files distinguishes it from its duplicates and is stable
    across task retries.
    """
    row_id_col, skewed_col = (
        make_temp_column_name(stem, pieces.frame) for stem in ("place", "crowded")
    )
    metadata = pieces.frame.metadataColumn("_metadata")
    file_prefix = F.substring_index(metadata["file_name"], "-", 2)
    content_hash = F.xxhash64(F.coalesce("doc_id", row_id_col), "piece", "length")
    indexed_df = pieces.frame.withColumn(
        row_id_col, F.xxhash64(file_prefix, metadata["row_index"])
    )
    sharded_df = indexed_df.withColumn(
        shard_col, F.pmod(content_hash, F.lit(num_shards))
    )
    skew_flags_df = sharded_df.groupBy(shard_col).agg(
        (F.count("*") > most).alias(skewed_col)
    )
    skewed_shards = snapshot(skew_flags_df.filter(F.col(skewed_col)))
    if skewed_shards.count:
        new_shard = F.when(
            F.col(skewed_col), F.pmod(row_id_col, F.lit(num_shards))
        ).otherwise(F.col(shard_col))
        sharded_df = lookup(
            sharded_df, skewed_shards.frame, [shard_col], "left", skewed_shards.size
        )
        sharded_df = sharded_df.withColumn(shard_col, new_shard)
    return sharded_df.drop(row_id_col, skewed_col)
