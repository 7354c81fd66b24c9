"""Tests for the suffix automaton against brute force and for license detection in synthetic text."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from earnwatch.llm import queries
from earnwatch.llm.licenses.automaton import SuffixAutomaton
from earnwatch.llm.licenses.scanning import LicenseScanner, scan_licenses
from earnwatch.llm.licenses.templates import KEY_PHRASES, LICENSE_TEXTS, Template
from tests.llm.support import (
    HYPOTHESIS_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TOKENS = st.text("abc", max_size=12)
ALPHABET_TEMPLATE = Template("letters", " ".join("abcdefghijklmnopqrst"))


def plain_base(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = {phrase.label: phrase.text.split() for phrase in KEY_PHRASES}
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases.items()
        if words[start : start + len(phrase)] == phrase
    ]
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        len(words),
        len(matches),
        first,
        last,
        ",".join(sorted({label for _, label in matches})),
    )


def scan_spans(text: str, scanner: LicenseScanner) -> list[tuple]:
    spans = scanner(pa.array([text]))[0]["spans"].as_py()
    return [
        (span["label"], span["start"], span["end"], span["coverage"]) for span in spans
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_matching_statistics_returns_longest_matching_suffixes(sequences, stream):
    def longest_match(end: int) -> int:
        lengths = (
            n
            for n in range(end + 1)
            if any(stream[end - n : end] in s for s in sequences)
        )
        return max(lengths, default=0)

    actual = SuffixAutomaton(map(str.encode, sequences)).matching_statistics(
        stream.encode()
    )
    expected = [
        (end, longest_match(end))
        for end in range(1, len(stream) + 1)
        if longest_match(end)
    ]
    assert [(end, length) for end, length, _ in actual] == expected


@pytest.mark.parametrize(
    "letters, spans",
    [
        ("xabcdefghijklmnopqrstx", [(1, 21, 1.0)]),
        ("abcdefxxxhijklmnopqrst", [(0, 22, 0.95)]),
        ("abcdefghefghijkl", [(0, 16, 0.6)]),
        ("abcdefghijabcdefghijkl", [(0, 10, 0.5), (10, 22, 0.6)]),
        ("abcdefghxxxxxxijklmnop", []),
        ("mnopqrstabcdefgh", []),
        ("abcxdefxghixjklxmnoxpqr", []),
    ],
)
def test_long_matches_chain_in_order_across_small_gaps(letters, spans):
    actual = scan_spans(
        " ".join(letters), LicenseScanner([ALPHABET_TEMPLATE], max_gap=5)
    )
    assert [span[1:] for span in actual] == spans


def test_distinguishes_similar_licenses():
    scanner = LicenseScanner(LICENSE_TEXTS)
    for template in LICENSE_TEXTS:
        commented = template.text.upper().replace("\n", "\n * ")
        ((label, start, _, coverage),) = scan_spans(
            generate_text(50, 1) + commented + generate_text(50, 2), scanner
        )
        assert (label, start, coverage) == (template.label, 50, 1.0)


def test_detects_license_with_custom_copyright_holder():
    bsd = next(
        template for template in LICENSE_TEXTS if template.label == "bsd-3-clause"
    )
    text = re.sub("(?i)the copyright holders?", "Made Up Widgets Ltd", bsd.text)
    ((label, _, _, coverage),) = scan_spans(text, LicenseScanner())
    assert label == "bsd-3-clause" and 0.9 < coverage < 1


def test_other_columns_pass_through(spark):
    row = scan_licenses(
        with_conflicting_columns(documents(spark, ["cc by"]), "spans", "label")
    ).first()
    assert (row.label, row.spans) == ("theirs", [(0, 2, 0, "cc-by", 1.0)])


def test_license_findings_on_edge_case_texts(spark, tmp_path):
    texts = [
        "Released under the MIT License. CC BY-NC, cc_by; ALL\nRIGHTS...reserved",
        *(
            "all rights",
            "reserved cc",
            "by general public licenses",
            "écc by cc\u00a0by",
        ),
        generate_text(150_000, 1) + LICENSE_TEXTS[3].text,
        "cc by " * 20_000,
        *EDGE_CASE_TEXTS,
    ]
    documents(spark, texts).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.license_findings(spark, str(tmp_path)).collect())
    assert [row[1:6] for row in rows] == list(map(plain_base, texts))
    assert rows[0].labels == "cc-by,cc-by-nc,mit,reserved"
    assert [row.doc_id for row in rows if row.score] == [0, 5, 6]


def test_license_findings_on_sample_and_empty_input(
    spark, sample_dir, sample_texts, empty_corpus
):
    actual = {
        row.doc_id: row[1:6]
        for row in queries.license_findings(spark, sample_dir).collect()
    }
    assert actual == {doc_id: plain_base(text) for doc_id, text in sample_texts.items()}
    assert queries.license_findings(spark, empty_corpus).collect() == []
