"""Two-stage language identification: predict the language family, then the language within it.

Both stages are one-vs-one linear SVMs over hashed character n-grams. The second stage is trained
only on the family's languages, so its weights focus on the features that distinguish them.
"""

import sys
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm.batches import map_groups, with_row_udf_columns
from shoptrail.llm.corpus import sanitised_text
from shoptrail.llm.svm import PairwiseMachines, SparseVector
from shoptrail.operators.ranking import top_per_group

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne"),
    "malayic": ("id", "ms"),
}

_HASH_BITS = 14
_NUM_FEATURES = 1 << _HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_NGRAM_LENGTH = 4
_CHARACTERS_PER_CHUNK = 1 << 20
_EXCERPT_CHARACTERS = 24


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier and one language classifier per family."""

    families: PairwiseMachines | None
    languages: dict[str, PairwiseMachines]

    def predict(self, vector: SparseVector) -> tuple[str, float]:
        """Return the predicted language and the product of both stages' confidence scores."""
        family, family_score = self.families.predict(vector)
        language, score = self.languages[family].predict(vector)
        return language, family_score * score


def train_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 4000,
    families: Mapping[str, tuple] = FAMILIES,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of a sample of at most ``max_documents`` rows.

    The sample is balanced across languages and selected by text hash. Rows with a null language or
    no letters are skipped. Each text is used both in full and as a short excerpt, so that short
    texts are classified as reliably as long ones.
    """
    letter_mask = _build_letter_mask()

    def featurise(text: str) -> tuple:
        excerpt = text[len(text) // 2 :][:_EXCERPT_CHARACTERS]
        return (
            [
                vector
                for part in (text, excerpt)
                if (vector := _extract_ngram_features(part, letter_mask))
            ],
        )

    schema = "vectors array<struct<positions: array<smallint>, values: array<float>>>"
    sample = with_row_udf_columns(
        _stratified_sample(labelled_docs, max_documents),
        featurise,
        schema,
        sanitised_text(),
    )
    family = col("lang")
    for name, codes in families.items():
        family = when(col("lang").isin(*codes), name).otherwise(family)
    # Each example trains both stages: the family classifier and its family's language classifier.
    stages = array(
        struct(lit(None).alias("within"), family.alias("label")),
        struct(family.alias("within"), col("lang").alias("label")),
    )
    examples = sample.select("lang", "rank", "vectors", inline(stages)).groupBy(
        "within"
    )
    fitted = map_groups(
        examples,
        _fit_stage_classifiers,
        "within string, labels array<string>, weights binary",
    )
    classifiers = {
        family_name: PairwiseMachines(
            labels, np.frombuffer(weights, np.float32).reshape(-1, _NUM_FEATURES)
        )
        for family_name, labels, weights in fitted.collect()
    }
    return LanguageModel(classifiers.pop(None, None), classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language of each full text as ``lang_pred``, with a ``score`` from 0 to 1.

    Only the text column is used. If it is null or has no letters, or the model has no languages,
    the result is ``und`` with a score of 0. Existing columns with these names are overwritten.
    """
    letter_mask = _build_letter_mask()

    def predict_language(text: str) -> tuple:
        vector = _extract_ngram_features(text, letter_mask)
        return (
            model.predict(vector) if vector and model.languages else (UNDETERMINED, 0.0)
        )

    return with_row_udf_columns(
        docs, predict_language, "lang_pred string, score double", sanitised_text()
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep documents, unchanged, whose language is identified with at least ``min_score``.

    A model with no languages cannot score documents, so it only drops texts without letters.
    """
    if not model.languages:
        return docs.filter(sanitised_text().rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select("text", struct("*").alias("document")), model
    )
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.filter(is_confident).select("document.*")


def _stratified_sample(labelled_docs: DataFrame, max_documents: int) -> DataFrame:
    """Return one row per sampled ``text`` and ``lang``, with its ``rank`` within the language.

    Sampling runs on text hashes, so only the selected texts are shuffled.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & sanitised_text().rlike(r"\p{L}")
    )
    valid_docs = valid_docs.select(
        col("lang").cast("string"), "text", xxhash64("text").alias("lot")
    )
    ranked_hashes = top_per_group(
        valid_docs.select("lang", "lot").distinct(), ["lang"], ["lot"], max_documents
    )
    sampled_hashes = ranked_hashes.orderBy("rank", "lang").limit(max_documents)
    return valid_docs.join(broadcast(sampled_hashes), ["lang", "lot"]).dropDuplicates(
        ["lang", "lot"]
    )


def _fit_stage_classifiers(rows: pa.Table) -> dict:
    """Fit one stage's pairwise SVMs on its training examples, sorted for determinism."""
    rows = rows.sort_by([("lang", "ascending"), ("rank", "ascending")])
    vectors = rows["vectors"].combine_chunks()
    labels = rows["label"].take(vectors.value_parent_indices()).to_pylist()
    vector_fields = [
        field.to_numpy(zero_copy_only=False) for field in vectors.flatten().flatten()
    ]
    classifier = PairwiseMachines.fit(
        list(zip(labels, zip(*vector_fields))), _NUM_FEATURES
    )
    weights = classifier.weights.tobytes()
    return {
        "within": rows["within"][:1],
        "labels": [classifier.labels],
        "weights": [weights],
    }


def _build_letter_mask() -> np.ndarray:
    """Return a boolean lookup table, indexed by code point, that is true for letters."""
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _extract_ngram_features(text: str, letter_mask: np.ndarray) -> SparseVector | None:
    """Return the square roots of a text's hashed n-gram frequencies, or None if it has no letters.

    Letters are lower-cased, and each run of non-letters is collapsed into a single separator.
    """
    counts = np.zeros(_NUM_FEATURES, np.int64)
    has_letter = False
    for start in range(0, len(text), _CHARACTERS_PER_CHUNK):
        chunk = f" {text[start : start + _CHARACTERS_PER_CHUNK].lower()} "
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        is_letter = letter_mask.take(code_points)
        has_letter |= is_letter.any()
        code_points = (code_points * is_letter)[
            np.append(True, is_letter[1:] | is_letter[:-1])
        ]
        hashes = [code_points * _HASH_MULTIPLIER]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes.append(
                (hashes[-1][:-1] + code_points[offset:] + offset) * _HASH_MULTIPLIER
            )
        counts += np.bincount(
            np.concatenate(hashes) >> 32 - _HASH_BITS, minlength=len(counts)
        )
    if not has_letter:
        return None
    indices = np.flatnonzero(counts > 0)
    counts = counts[indices]
    return indices.astype(np.int16), np.sqrt(counts / counts.sum()).astype(np.float32)
