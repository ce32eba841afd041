"""License detection: find candidates by winnowed fingerprints and score them by banded alignment.

The word trigrams of every template are winnowed (Schleimer, Wilkerson and Aiken, 2003) into an
inverted index, which is serialised with the UDF. Index hits determine which templates to align and
along which diagonals, so a document with no hits costs a single pass over its words.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort

from shoptrail.llm.batches import with_row_udf_columns
from shoptrail.llm.corpus import sanitised_text
from shoptrail.llm.hashing import window_hashes
from shoptrail.llm.license_templates import TEMPLATES

_WORD = re.compile(r"[^\W_]+")
# Any six consecutive words shared by a document and a template guarantee an index hit.
_GRAM_WORDS, _WINNOW_GRAMS = 3, 4
# Notices up to this length need full coverage, since one word can distinguish related licenses.
_NOTICE_WORDS = 16
_BAND_MARGIN = 16
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_MATCHES_SCHEMA = (
    "matches array<struct<license: string, coverage: double, start: int, end: int,"
    " spans: array<struct<start: int, end: int>>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Add the sorted ``licenses`` detected in each full text and their supporting ``matches``.

    Each match has a ``license``, a ``coverage`` (the fraction of template words found in order),
    ``start`` and exclusive ``end`` character offsets, and the ``spans`` that match word for word.
    Case, punctuation and line breaks are ignored. Templates of up to 16 words require full
    coverage; longer ones require ``min_coverage``.

    Overlapping matches are resolved by highest alignment score, then by template order. Null and
    empty texts get empty arrays. Rows are scanned independently, and existing ``licenses`` and
    ``matches`` columns are overwritten.
    """
    index = _TemplateIndex(templates, min_coverage)
    scanned = with_row_udf_columns(
        docs, lambda text: (index.scan(text),), _MATCHES_SCHEMA, sanitised_text()
    )
    return scanned.withColumn("licenses", array_sort(array_distinct("matches.license")))


class Alignment(NamedTuple):
    """An alignment ``score`` and the ``pairs`` of matching template and text positions."""

    score: int
    pairs: list[tuple[int, int]]


def banded_alignment(
    template: np.ndarray, word_ids: np.ndarray, low: int, high: int
) -> Alignment:
    """Return the best Smith-Waterman alignment with text minus template position in [low, high]."""
    positions = np.arange(len(template))[:, None] + np.arange(low, high + 1)
    in_bounds = (positions >= 0) & (positions < len(word_ids))
    is_match = in_bounds & (word_ids.take(positions, mode="clip") == template[:, None])
    match_scores = np.where(is_match, _MATCH, _MISMATCH)
    gap_penalties = _GAP * np.arange(high - low + 1)
    # Row 0 and the last column are zero padding; column -1 wraps around to the latter.
    scores = np.zeros((len(template) + 1, len(gap_penalties) + 1), np.int64)
    for prev_row, current_row, match_row in zip(scores, scores[1:], match_scores):
        best = np.maximum(np.maximum(prev_row[:-1] + match_row, prev_row[1:] + _GAP), 0)
        current_row[:-1] = np.maximum.accumulate(best - gap_penalties) + gap_penalties

    row, column = divmod(int(scores.argmax()), scores.shape[1])
    pairs = []
    while (score := scores[row, column]) > 0:
        if score == scores[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            if is_match[row, column]:
                pairs.append((row, row + low + column))
        elif score == scores[row - 1, column + 1] + _GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(int(scores.max()), pairs[::-1])


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Return the positions of each sliding window's minimum hash. Short inputs form one window."""
    windows = sliding_window_view(hashes, min(_WINNOW_GRAMS, len(hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


class _TemplateIndex:
    """License templates encoded as word ids, with an inverted index of their fingerprints."""

    def __init__(self, templates: Mapping[str, Sequence[str]], min_coverage: float):
        self._min_coverage = min_coverage
        self._licenses = [name for name, texts in templates.items() for _ in texts]
        self._numbers: dict[str, int] = {}
        self._templates: list[np.ndarray] = []
        self._postings: dict[int, list[tuple[int, int]]] = {}
        for text in (text for texts in templates.values() for text in texts):
            for word in _WORD.findall(text):
                self._numbers.setdefault(word.lower(), len(self._numbers) + 1)
            word_ids = self._numbered(text)
            if len(word_ids) < _GRAM_WORDS:
                raise ValueError(
                    f"a template needs at least {_GRAM_WORDS} words: {text!r}"
                )
            hashes = window_hashes(word_ids, _GRAM_WORDS)
            for position in winnow(hashes).tolist():
                posting = len(self._templates), position
                self._postings.setdefault(int(hashes[position]), []).append(posting)
            self._templates.append(word_ids)

    def scan(self, text: str) -> list[tuple]:
        """Return the license matches in a text, sorted by start offset."""
        word_ids = self._numbered(text)
        alignments = [
            (
                template_id,
                banded_alignment(self._templates[template_id], word_ids, low, high),
            )
            for template_id, diagonals in sorted(self._hits(word_ids).items())
            for low, high in _group_diagonals_into_bands(
                diagonals, len(self._templates[template_id])
            )
        ]
        is_covered = np.zeros(len(word_ids), bool)
        accepted = []
        for template_id, (_, pairs) in sorted(
            alignments, key=lambda item: -item[1].score
        ):
            template_length = len(self._templates[template_id])
            required_coverage = (
                1 if template_length <= _NOTICE_WORDS else self._min_coverage
            )
            if not pairs or len(pairs) / template_length < required_coverage:
                continue
            overlap_mask = is_covered[pairs[0][1] : pairs[-1][1] + 1]
            if not overlap_mask.any():
                overlap_mask[:] = True
                accepted.append(
                    (self._licenses[template_id], len(pairs) / template_length, pairs)
                )
        if not accepted:
            return []

        word_spans = [word.span() for word in _WORD.finditer(text)]
        matches = []
        for name, coverage, pairs in accepted:
            spans = [
                (word_spans[first][0], word_spans[last][1])
                for first, last in _find_contiguous_spans(pairs)
            ]
            matches.append((name, coverage, spans[0][0], spans[-1][1], spans))
        return sorted(matches, key=lambda match: match[2])

    def _numbered(self, text: str) -> np.ndarray:
        """Encode a text as word ids, using 0 for words outside the template vocabulary."""
        words = map(str.lower, _WORD.findall(text))
        return np.fromiter(map(self._numbers.get, words, repeat(0)), np.uint64)

    def _hits(self, word_ids: np.ndarray) -> dict[int, set[int]]:
        """Return the diagonals (text minus template position) of index hits, by template id."""
        hashes = window_hashes(word_ids, _GRAM_WORDS)
        in_vocab = word_ids > 0
        diagonals: dict[int, set[int]] = {}
        for position in np.flatnonzero(
            in_vocab[:-2] & in_vocab[1:-1] & in_vocab[2:]
        ).tolist():
            for template_id, offset in self._postings.get(int(hashes[position]), ()):
                diagonals.setdefault(template_id, set()).add(position - offset)
        return diagonals


def _group_diagonals_into_bands(
    diagonals: set[int], template_length: int
) -> Iterator[tuple[int, int]]:
    """Group diagonals that could belong to one template occurrence into bands, with a margin."""
    margin = min(_BAND_MARGIN, template_length // 4)
    sorted_diagonals = sorted(diagonals)
    low = high = sorted_diagonals[0]
    for diagonal in sorted_diagonals:
        if diagonal - low > template_length // 2:
            yield low - margin, high + margin
            low = diagonal
        high = diagonal
    yield low - margin, high + margin


def _find_contiguous_spans(pairs: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Return the first and last text position of each run contiguous in both template and text."""
    positions = np.array(pairs)
    breaks = (np.diff(positions, axis=0) != 1).any(axis=1)
    return zip(
        positions[np.append(True, breaks), 1], positions[np.append(breaks, True), 1]
    )
