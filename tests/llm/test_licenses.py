"""Tests for license detection: template matching, partial coverage and false positives."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import reports
from shoptrail.llm.license_templates import TEMPLATES
from shoptrail.llm.licenses import banded_alignment, scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
)

NOTICES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "GNU General Public License, version 3",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": "Released under the MIT License",
}
WORDS = st.lists(st.integers(1, 3), min_size=1, max_size=12)


def collect_license_scan(session, texts) -> list:
    return scan_licenses(documents(session, enumerate(texts))).sort("doc_id").collect()


@settings(database=None, deadline=None)
@given(WORDS, WORDS)
def test_wide_band_alignment_matches_full_smith_waterman_score(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for row, column in np.ndindex(len(template), len(words)):
        diagonal = scores[row, column] + (2 if template[row] == words[column] else -1)
        gap = max(scores[row, column + 1], scores[row + 1, column]) - 1
        scores[row + 1, column + 1] = max(0, diagonal, gap)
    score, pairs = banded_alignment(np.array(template), np.array(words), -12, 12)
    assert score == scores.max() <= 2 * len(pairs)
    assert all(template[row] == words[column] for row, column in pairs)
    assert not pairs or (np.diff(pairs, axis=0) > 0).all()


def test_each_template_matches_only_its_own_license(session):
    cases = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    actual = collect_license_scan(
        session,
        [
            f"{generate_text(1, 9)} {text.upper()} {generate_text(2, 9)}"
            for _, text in cases
        ],
    )
    assert [[match[:2] for match in row.matches] for row in actual] == [
        [(n, 1.0)] for n, _ in cases
    ]


def test_edited_license_has_partial_coverage_and_spans_exclude_edit(session):
    template = TEMPLATES["MIT"][-1]
    edited = "😀 é " + template.replace("to any person", "to all staff of Example Ltd")
    [match], truncated_matches = (
        row.matches for row in collect_license_scan(session, [edited, template[:200]])
    )
    before, after = (edited[span.start : span.end] for span in match.spans)
    assert before.startswith("Permission") and before.endswith("of charge, to")
    assert after.startswith("obtaining a copy") and after.endswith("of the Software")
    assert (match.start, match.end) == (4, len(edited) - 1)
    assert 0.95 < match.coverage < 1 and truncated_matches == []


def test_reports_every_occurrence_including_at_end_of_long_text(session):
    texts = [
        "All rights reserved. " * 500,
        generate_text(1, 50_000) + "\nLicensed under the\nMIT license",
    ]
    assert [len(row.matches) for row in collect_license_scan(session, texts)] == [
        500,
        1,
    ]


def test_edge_cases_and_near_misses_match_no_license(session):
    near_misses = [
        "Licensed under the Apache License, Version 1.1",
        "all my rights are reserved",
    ]
    actual_df = scan_licenses(
        documents(session, EDGE_CASE_DOCUMENTS + list(enumerate(near_misses)))
    )
    assert actual_df.select("licenses", "matches").collect() == [([], [])] * (
        len(EDGE_CASE_DOCUMENTS) + 2
    )
    assert collect_license_scan(session, []) == []


def test_detects_license_notices_in_sample(session, sample):
    expected = [
        (
            doc_id,
            [name for name, notice in NOTICES.items() if notice.lower() in normalised],
        )
        for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text")
        for normalised in [" ".join(text.lower().split())]
    ]
    assert any(licenses for _, licenses in expected)
    actual_df = reports.document_licenses(session, sample).select("doc_id", "licenses")
    assert_same_rows(actual_df.collect(), expected)
