"""Corpus tokenization with a per-partition cache that avoids re-encoding repeated chunks.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the layout that
training data loaders memory-map. Spark's ``substring``, ``concat`` and hash functions work on them.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from earnwatch.llm.blocks import (
    lengths_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    map_blocks,
    sanitize_text,
)

ID_TYPE = np.dtype("<u4")

# Returns the concatenated ids of all chunks and the offsets that delimit each chunk's ids.
ChunkEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

_BLOCK_BYTES = 4 * 1024 * 1024
_MEMO_BYTES = 32 * 1024 * 1024
_MEMO_SLOT_BITS = 22
_CHUNKS_PER_CALL = 32
_CHUNKS_PER_PROBE = 32 * 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Split pattern used by vocabularies that mark word endings and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a binary value."""
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("long")


def token_ids(
    spark: SparkSession,
    text: Column | str,
    tokenizer_file: str,
    make_encoder: Callable[[str], ChunkEncoder],
) -> Column:
    """Return the token ids of the full text as a binary column. Null text produces no ids.

    The tokenizer file is read on the driver and broadcast to the executors, where its content is
    passed to ``make_encoder``.
    """
    content = Path(tokenizer_file).read_text(encoding="utf-8")
    by_word = supports_word_chunking(json.loads(content))
    broadcast_content = spark.sparkContext.broadcast(content)

    def make_cached_encoder() -> _CachedEncoder:
        return _CachedEncoder(make_encoder(broadcast_content.value), by_word)

    return map_blocks(sanitize_text(text), "binary", make_cached_encoder, _BLOCK_BYTES)


def library_encoder(content: str) -> ChunkEncoder:
    """Build a ``tokenizers`` encoder without special token insertion, truncation or padding."""
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = array("I")
        word_ids = array("I")
        token_counts = []
        batch_starts = range(0, len(chunks), _CHUNKS_PER_CALL)
        for start in batch_starts:
            batch = chunks[start : start + _CHUNKS_PER_CALL]
            encoded = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.fromlist(encoded.ids)
            word_ids.fromlist(encoded.word_ids)
            token_counts.append(len(encoded))
        lengths = np.bincount(
            np.repeat(batch_starts, token_counts) + word_ids, minlength=len(chunks)
        )
        return np.array(ids, ID_TYPE), lengths_to_offsets(lengths)

    return encode


def steps(config: dict, stage: str) -> list[dict]:
    """Return the steps of a tokenizer's ``normalizer`` or ``pre_tokenizer``, in order."""
    if not (step := config.get(stage)):
        return []
    return step.get("normalizers") or step.get("pretokenizers") or [step]


def is_plain(added_token: dict) -> bool:
    """Return whether an added token matches the raw input literally, regardless of context."""
    return not any(
        added_token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
    )


def supports_word_chunking(config: dict) -> bool:
    """Return whether splitting text at word boundaries is known to leave token ids unchanged."""
    *split_steps, last_step = steps(config, "pre_tokenizer") or [{}]
    return (
        last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and split_steps == ([] if last_step.get("use_regex", True) else [_WORD_SPLIT])
        and all(step in _LOCAL_NORMALIZERS for step in steps(config, "normalizer"))
        and all(
            is_plain(token) and not re.search(r"[ \n.,]", token["content"])
            for token in config["added_tokens"]
        )
    )


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets in UTF-8 text that are guaranteed to be word boundaries.

    A boundary falls before a space or line feed that follows non-whitespace, and before a period
    or comma that follows an ASCII letter.
    """
    is_space = (data == ord(" ")) | (data == ord("\n"))
    candidates = np.flatnonzero(is_space | (data == ord(".")) | (data == ord(",")))
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    # All non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    after_non_space = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    return candidates[np.where(is_space[candidates], after_non_space, after_letter)]


class _CachedEncoder:
    """Encodes blocks of text, caching the ids of each chunk. The cache is cleared when full.

    A direct-mapped hash table, reused across blocks, maps each chunk to one cached candidate. The
    two are always compared, so hash collisions affect performance but never the resulting ids.
    """

    def __init__(self, encoder: ChunkEncoder, by_word: bool) -> None:
        self._encode = encoder
        self._by_word = by_word
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[find_word_boundaries(data)] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        id_lists = self._ids_of(from_byte_buffer(data, chunk_offsets, pa.string()))
        id_offsets = id_lists.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, text_offsets)
        ].astype(np.int64)
        ids = id_lists.values.to_numpy().astype(ID_TYPE, copy=False)
        return from_byte_buffer(ids, id_offsets * ID_TYPE.itemsize, pa.binary())

    def _forget(self) -> None:
        # Unused slots point to the empty string, which never matches a chunk.
        self._slots = np.zeros(2**_MEMO_SLOT_BITS, np.int32)
        self._chunks = pa.array([""], pa.string())
        self._ids = pa.array([[]], pa.list_(pa.uint32()))

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        indices = np.empty(len(chunks), np.int32)
        for start in range(0, len(chunks), _CHUNKS_PER_PROBE):
            batch = slice(start, start + _CHUNKS_PER_PROBE)
            indices[batch] = self._recall(chunks[batch])
        if (misses := np.flatnonzero(indices == 0)).size:
            uncached = chunks.take(misses).dictionary_encode()
            indices[misses] = self._learn(uncached.dictionary)[
                uncached.indices.to_numpy()
            ]
        return self._ids.take(indices)

    def _recall(self, chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index, or 0 on a cache miss."""
        indices = self._slots[_hash_to_slots(chunks)]
        return indices * pc.equal(self._chunks.take(indices), chunks).to_numpy(
            zero_copy_only=False
        )

    def _learn(self, chunks: pa.Array) -> np.ndarray:
        """Encode and cache distinct chunks, and return their cache indices."""
        ids, offsets = self._encode(chunks.to_numpy(zero_copy_only=False).tolist())
        indices = len(self._chunks) + np.arange(len(chunks))
        slots = _hash_to_slots(chunks)
        # Frequent chunks tend to appear early, so occupied slots are not overwritten.
        is_free = self._slots[slots] == 0
        self._slots[slots[is_free]] = indices[is_free]
        id_lists = pa.ListArray.from_arrays(offsets, ids.astype(np.uint32))
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._ids = pa.concat_arrays([self._ids, id_lists])
        return indices


def _hash_to_slots(chunks: pa.Array) -> np.ndarray:
    """Hash each chunk's length and first and last eight bytes. Chunks must be non-empty."""
    data, offsets = to_byte_buffer(chunks)
    windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    starts, lengths = offsets[:-1], np.diff(offsets)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    hashes = lengths.view(np.uint64)
    for positions in (starts, np.maximum(offsets[1:] - 8, starts)):
        hashes = (
            hashes ^ hashes >> 32 ^ windows[positions] << excess_bits
        ) * _HASH_MULTIPLIER
    return (hashes >> (64 - _MEMO_SLOT_BITS)).view(np.int64)
