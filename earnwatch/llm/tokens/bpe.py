"""Encoding and decoding with a byte-level BPE vocabulary in the ``tokenizers`` file format."""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from earnwatch.llm.blocks import lengths_to_offsets, to_byte_buffer, map_blocks
from earnwatch.llm.tokens.chunks import ID_TYPE, is_plain, steps, token_ids
from earnwatch.llm.tokens.pair_index import MergeTable, PairIndex

# Byte-level vocabularies map printable bytes to themselves and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_ALPHABET_END = 0x100 + len(_NON_PRINTABLE_BYTES)


def encode(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "ids"
) -> DataFrame:
    """Tokenize ``text_col`` into ``ids_col``, packed as little-endian unsigned 32-bit integers.

    The ids match the ``tokenizers`` library with special token insertion, truncation and padding
    disabled. Special tokens that appear in the text are still recognized. For each block of its
    partition, a task collects the uncached words and merges them together using one pair index.

    Null or empty text produces no ids. Rows are not shuffled or deduplicated, and empty input
    returns an empty DataFrame. An existing ``ids_col`` column is overwritten.

    Raises:
        ValueError: If the tokenizer requires features beyond plain byte-level BPE.
    """
    _load_supported_tokenizer(tokenizer_file)
    return docs.withColumn(
        ids_col, token_ids(docs.sparkSession, text_col, tokenizer_file, PairEncoder)
    )


def decode(
    df: DataFrame,
    tokenizer_file: str,
    ids_col: str = "ids",
    decoded_col: str = "decoded",
) -> DataFrame:
    """Decode the token ids in ``ids_col`` into ``decoded_col``, keeping special tokens.

    As in the ``tokenizers`` library, tokens are joined with spaces if the file has no decoder,
    unknown ids are skipped, and invalid UTF-8 becomes U+FFFD. Null ids decode to an empty string.
    An existing ``decoded_col`` column is overwritten.
    """
    config = _load_supported_tokenizer(tokenizer_file)
    vocab = config["model"]["vocab"] | _get_added_tokens(config)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocab)
    byte_level = config["decoder"] is not None
    packed_ids = F.coalesce(F.col(ids_col), F.lit(b""))
    text = map_blocks(
        packed_ids, "string", lambda: _Decoder(broadcast_vocab.value, byte_level)
    )
    return df.withColumn(decoded_col, text)


class PairEncoder:
    """Encodes chunks of text with a :class:`PairIndex`.

    Normalization and pre-tokenization are delegated to the ``tokenizers`` library because their
    results depend on the version of the Unicode tables.
    """

    def __init__(self, content: str) -> None:
        config = json.loads(content)
        model = config["model"]
        added_tokens = _get_added_tokens(config)
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        vocab_size = max((vocab | added_tokens).values()) + 1
        self._table = MergeTable(np.array(merges, np.int64).reshape(-1, 3), vocab_size)

        # Each added token passes through merging as a one-character placeholder outside the alphabet.
        self._stand_ins = {
            token: chr(_ALPHABET_END + i) for i, token in enumerate(added_tokens)
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._inner = np.array(
            [0] * _ALPHABET_END + list(added_tokens.values()), np.int32
        )
        self._final = self._inner.copy()
        for char in _CHAR_TO_BYTE:
            self._inner[ord(char)] = vocab[char]
            self._final[ord(char)] = vocab[char + suffix]

        minimal_config = {
            **config,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(minimal_config))
        self._normalize = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __call__(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words: list[str] = []
        chunk_word_offsets = [0]
        for chunk in chunks:
            for part in self._added.split(chunk):
                if part in self._stand_ins:
                    words.append(self._stand_ins[part])
                else:
                    words += [word for word, _ in self._split(self._normalize(part))]
            chunk_word_offsets.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets([len(word) for word in words])
        symbols = self._inner[code_points]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final[code_points[last_positions]]
        ids, offsets = PairIndex(self._table, symbols, offsets).merge_all()
        return ids, offsets[chunk_word_offsets]


class _Decoder:
    def __init__(self, vocab: dict[str, int], byte_level: bool) -> None:
        # The last entry is a null sentinel for ids beyond the end of the vocabulary.
        id_to_bytes: list[bytes | None] = [None] * (max(vocab.values()) + 2)
        for token, token_id in vocab.items():
            if byte_level and all(char in _CHAR_TO_BYTE for char in token):
                id_to_bytes[token_id] = bytes(_CHAR_TO_BYTE[char] for char in token)
            else:
                id_to_bytes[token_id] = token.encode()
        self._spellings = pa.array(id_to_bytes, pa.binary())
        self._separator = b"" if byte_level else b" "

    def __call__(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(packed_ids)
        tokens = self._spellings.take(
            np.minimum(data.view(ID_TYPE), len(self._spellings) - 1)
        )
        unknown = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        offsets //= ID_TYPE.itemsize
        token_lists = pa.ListArray.from_arrays(
            offsets - unknown.searchsorted(offsets), tokens.drop_null()
        )
        joined = pc.binary_join(token_lists, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _get_added_tokens(config: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in config["added_tokens"]}


def _load_supported_tokenizer(tokenizer_file: str) -> dict:
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = config["model"]
    decoder = config["decoder"]
    if not (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and any(step["type"] == "ByteLevel" for step in steps(config, "pre_tokenizer"))
        and all(char in model["vocab"] for char in _CHAR_TO_BYTE)
        and all(map(is_plain, config["added_tokens"]))
        and (decoder is None or decoder["type"] == "ByteLevel")
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return config
