"""Column functions that process text in Arrow blocks of bounded size."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwatch.functions.names import make_temp_column_name

BLOCK_BYTES = 512 * 1024

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024

BlockFunction = Callable[[pa.Array], pa.Array]


def sanitize_text(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    text = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def map_blocks(
    values: Column,
    return_type: str,
    make_block_fn: Callable[[], BlockFunction],
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Map non-null string or binary values to ``return_type`` with a blockwise Arrow UDF.

    Each task calls ``make_block_fn`` once and applies the returned function to every block. Values
    are never split, so memory use scales with ``block_bytes`` plus the longest value.

    A task holds several copies of each batch it sends to Python, so this lowers the session's Arrow
    batch size from 64 to 4 MiB unless it is explicitly configured. Results are unaffected.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = make_block_fn()
        for batch in batches:
            offsets = to_byte_buffer(batch)[1]
            start = 0
            while start < len(batch):
                stop = int(np.searchsorted(offsets, offsets[start] + block_bytes))
                yield block_fn(batch[start:stop])
                start = stop
        del block_fn
        _release_memory()

    return F.arrow_udf(process_batches, return_type)(values)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_name = make_temp_column_name("record", df)
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.fieldNames()
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def records(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values as a contiguous byte buffer and the offsets that delimit them."""
    is_large_type = values.type in (pa.large_string(), pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    stop = values.offset + len(values) + 1
    offsets = np.frombuffer(
        offsets_buffer, np.int64 if is_large_type else np.int32, stop
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from a byte buffer and offsets, without copying the data."""
    offsets_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class Words(NamedTuple):
    """A tokenised block: the words, each word's row index, and each row's word offsets."""

    text: pa.Array
    row: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    row_indices = pc.list_parent_indices(word_lists).to_numpy()[non_empty]
    return Words(
        words.filter(non_empty),
        row_indices,
        np.searchsorted(row_indices, np.arange(len(texts) + 1)),
    )


def _release_memory() -> None:
    """Return freed memory to the OS; workers outlive tasks and share the executor memory limit."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
