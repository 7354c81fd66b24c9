"""Scan documents for licenses using a single suffix automaton built from all templates."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from earnwatch.llm.blocks import (
    Words,
    to_byte_buffer,
    from_byte_buffer,
    map_blocks,
    records,
    split_words,
    sanitize_text,
    expand_struct,
)
from earnwatch.llm.licenses.automaton import SuffixAutomaton
from earnwatch.llm.licenses.chaining import Anchor, Chain, find_best_chains
from earnwatch.llm.licenses.templates import TEMPLATES, Template

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_UNKNOWN_TOKEN_ID = -1

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "template": pa.int32(),
            "label": pa.string(),
            "coverage": pa.float64(),
        }
    )
)

Statistics = list[tuple[int, int, int]]


class LicenseScanner:
    """Matches license templates against blocks of texts.

    Words are runs of ASCII letters, digits and non-ASCII characters. ASCII letters are lowercased.

    Args:
        templates: License templates to match. Each task receives a copy.
        min_match: Minimum number of consecutive words in a match against a non-exact template.
        max_gap: Maximum number of words inserted, substituted or deleted between two such matches.
        min_coverage: Minimum fraction of a template's words that must match to report a span.
        min_excerpt: Number of matched words at which a span is reported regardless of coverage.
    """

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        min_match: int = 4,
        max_gap: int = 40,
        min_coverage: float = 0.5,
        min_excerpt: int = 24,
    ) -> None:
        self.templates = templates
        self.min_match = min_match
        self.max_gap = max_gap
        words = _split_normalized_words(
            pa.array([template.text for template in templates], pa.string())
        )
        encoded = words.text.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._sizes = np.diff(words.bounds).tolist()
        self._needed = [min(min_coverage * size, min_excerpt) for size in self._sizes]
        sequences = [
            ids.tolist()
            for ids in np.split(encoded.indices.to_numpy(), words.bounds[1:])
        ]
        self._automaton = automaton = SuffixAutomaton(sequences)

        # A (state, length) pair identifies an n-gram. These map n-grams to template occurrences.
        self._phrases: dict[int, dict[int, list[int]]] = {}
        self._seeds: dict[int, list[tuple[int, int]]] = {}
        for index, (template, size) in enumerate(zip(templates, self._sizes)):
            length = size if template.exact else min_match
            if not 0 < length <= size:
                raise ValueError(f"the template for {template.label} has too few words")
            for end, _, state in automaton.matching_statistics(
                sequences[index], length
            ):
                state = automaton.suffix_state(state, length)
                if template.exact:
                    self._phrases.setdefault(size, {}).setdefault(state, []).append(
                        index
                    )
                else:
                    self._seeds.setdefault(state, []).append((index, end))
        self._shortest = min([min_match, *self._phrases])

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = _split_normalized_words(texts)
        spans: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, statistics in self._statistics_by_row(words):
            spans[row] = sorted(
                (
                    chain.start,
                    chain.end,
                    i,
                    self.templates[i].label,
                    chain.covered / self._sizes[i],
                )
                for i, chain in (
                    *self._phrases_in(statistics),
                    *self._wordings_in(statistics),
                )
            )
        return records(
            {"n_words": np.diff(words.bounds), "spans": pa.array(spans, _SPANS_TYPE)}
        )

    def _statistics_by_row(self, words: Words) -> Iterator[tuple[int, Statistics]]:
        tokens = (
            pc.index_in(words.text, self._vocabulary)
            .fill_null(_UNKNOWN_TOKEN_ID)
            .to_numpy()
        )
        # Out-of-vocabulary words reset the automaton, so scan only the runs of known words that
        # are long enough to contain a match.
        known_positions = np.flatnonzero(tokens != _UNKNOWN_TOKEN_ID)
        is_run_start = (
            np.diff(known_positions + words.row[known_positions], prepend=-2) > 1
        )
        run_ids = np.cumsum(is_run_start)
        is_long_enough = np.bincount(run_ids)[run_ids] >= self._shortest
        positions, run_starts = known_positions[is_long_enough], np.flatnonzero(
            is_run_start[is_long_enough]
        )
        stream, positions = np.insert(
            tokens[positions], run_starts, _UNKNOWN_TOKEN_ID
        ), np.insert(positions, run_starts, 0)
        matches = self._automaton.matching_statistics(stream.tolist(), self._shortest)
        for row, row_matches in groupby(
            matches, key=lambda match: words.row[positions[match[0] - 1]]
        ):
            offset = words.bounds[row] - 1
            yield row, [
                (int(positions[end - 1] - offset), size, state)
                for end, size, state in row_matches
            ]

    def _phrases_in(self, statistics: Statistics) -> Iterator[tuple[int, Chain]]:
        for size, phrases in self._phrases.items():
            for end, length, state in statistics:
                if length >= size:
                    for index in phrases.get(
                        self._automaton.suffix_state(state, size), ()
                    ):
                        yield index, Chain(end - size, end, size, size)

    def _wordings_in(self, statistics: Statistics) -> Iterator[tuple[int, Chain]]:
        """Yield fuzzy matches, keeping the chain with the most matched words when spans overlap."""
        candidates = [
            (-chain.covered, self._sizes[index], index, chain)
            for index, anchors in self._anchors(statistics).items()
            for chain in find_best_chains(anchors, self.max_gap)
            if chain.covered >= self._needed[index]
        ]
        is_covered = np.zeros(statistics[-1][0], bool)
        for _, _, index, chain in sorted(candidates):
            if not is_covered[chain.start : chain.end].any():
                is_covered[chain.start : chain.end] = True
                yield index, chain

    def _anchors(self, statistics: Statistics) -> dict[int, list[Anchor]]:
        """Return each template's maximal exact matches of at least ``min_match`` words."""
        lengths: dict[tuple[int, int, int], int] = {}
        for end, length, state in statistics:
            if length >= self.min_match:
                seed = self._automaton.suffix_state(state, self.min_match)
                for index, template_end in self._seeds.get(seed, ()):
                    prev_length = lengths.pop(
                        (index, end - 1, template_end - 1), self.min_match - 1
                    )
                    lengths[index, end, template_end] = prev_length + 1
        anchors = defaultdict(list)
        for (index, end, template_end), length in lengths.items():
            anchors[index].append(Anchor(end - length, template_end - length, length))
        return anchors


def scan_licenses(
    docs_df: DataFrame, scanner: LicenseScanner | None = None, text_col: str = "text"
) -> DataFrame:
    """Detect licenses in each document's full text using a single projection with no shuffle.

    The automaton finds the longest template substring ending at each word. Sufficiently long
    matches are chained into spans, so a license is still detected when the copyright holder is
    filled in or a clause is omitted. If templates match a passage equally well, the shortest is
    selected.

    Null or empty text has no words and no spans. Duplicate rows are preserved, and empty input
    produces empty output. Existing ``n_words`` and ``spans`` columns are overwritten; all other
    columns pass through.

    Returns:
        The input rows with ``n_words`` and ``spans`` added. Spans are in text order. Each has
        ``start`` and ``end``, a half-open range of zero-based word offsets; the ``template`` index
        and ``label``; and ``coverage``, the fraction of the template's words that matched.
    """
    scanner = scanner or LicenseScanner()
    result_schema = (
        f"struct<n_words: long, spans: {from_arrow_type(_SPANS_TYPE).simpleString()}>"
    )
    return expand_struct(
        docs_df, map_blocks(sanitize_text(text_col), result_schema, lambda: scanner)
    )


def _split_normalized_words(texts: pa.Array) -> Words:
    data, offsets = to_byte_buffer(texts)
    return split_words(
        from_byte_buffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), offsets, pa.string()
        )
    )
