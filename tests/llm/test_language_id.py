"""Tests for language identification, including held-out accuracy and label leakage."""

import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from shoptrail.llm import language_id, reports
from shoptrail.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, read_sample_rows, table

SENTENCES = {
    "en": "the weather is nice and the children are playing in the garden with their friends",
    "de": "das wetter ist schön und die kinder spielen mit ihren freunden im garten",
    "es": "el tiempo es bueno y los niños juegan en el jardín con sus amigos",
    "fr": "le temps est beau et les enfants jouent dans le jardin avec leurs amis",
    "ja": "天気が良くて子供たちは友達と庭で遊んでいます",
}


def make_labelled_df(session, rows):
    return table(session, rows, lang=pa.string(), text=pa.string())


@pytest.fixture(scope="module")
def model(session):
    rows = [*SENTENCES.items(), (None, "no label"), ("xx", None), ("yy", "123")]
    return train_language_model(make_labelled_df(session, rows))


@pytest.fixture(scope="module")
def predictions(session, sample):
    return reports.document_languages(session, sample).collect()


def test_held_out_accuracy_meets_threshold(predictions, sample):
    true_labels = dict(read_sample_rows(sample, "documents", "doc_id", "lang"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions) and len(predictions) == len(
        true_labels
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_labels_do_not_affect_predictions(
    session, sample, predictions, tmp_path
):
    is_held_out = col("doc_id").isin(
        [row.doc_id for row in predictions if row.held_out]
    )
    docs_df = session.read.parquet(f"{sample}/documents.parquet").repartition(3)
    docs_df = docs_df.withColumn(
        "lang", when(is_held_out, "wrong").otherwise(col("lang"))
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        reports.document_languages(session, str(tmp_path)).collect(), predictions
    )


def test_distinguishes_languages_within_family(session, model):
    labels_by_family = {
        family: classifier.labels for family, classifier in model.languages.items()
    }
    assert labels_by_family == {
        "germanic": ["de", "en"],
        "romance": ["es", "fr"],
        "ja": ["ja"],
    }
    texts = ["THEIR children", "die Kinder", "los niños", "les enfants", "子供たち"]
    actual_df = identify_languages(documents(session, enumerate(texts)), model).sort(
        "doc_id"
    )
    assert [row.lang_pred for row in actual_df.collect()] == list(SENTENCES)


def test_classifies_long_text_without_truncation(session, model):
    text = f"{SENTENCES['en']} " * 14_000 + f"{SENTENCES['fr']} " * 80_000
    assert (
        identify_languages(documents(session, [(1, text)]), model).first().lang_pred
        == "fr"
    )


def test_only_texts_without_letters_are_undetermined(session, model):
    docs_df = documents(session, [*EDGE_CASE_DOCUMENTS, (1, "4² + _ ½")])
    actual = identify_languages(docs_df, model).collect()
    assert len(actual) == len(EDGE_CASE_DOCUMENTS) + 1
    for row in actual:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SENTENCES) == (row.score > 0) == has_letter


def test_score_filter_preserves_columns_and_handles_untrained_model(session, model):
    docs_df = documents(
        session, [(1, SENTENCES["de"]), (2, "ШШШ"), (3, "!!!"), (4, None)]
    )
    filtered_df = filter_by_language_score(docs_df, model, min_score=0.6)
    assert filtered_df.collect() == docs_df.filter("doc_id = 1").collect()
    untrained_model = train_language_model(make_labelled_df(session, []))
    assert {
        row.lang_pred for row in identify_languages(docs_df, untrained_model).collect()
    } == {"und"}
    assert filter_by_language_score(docs_df, untrained_model).count() == 2


def test_stratified_sample_is_bounded_and_includes_rare_languages(session):
    rows = (
        [("en", f"text {n}") for n in range(500)]
        + [("de", "Text")] * 50
        + [("de", "Satz")]
    )
    sampled_df = language_id._stratified_sample(
        make_labelled_df(session, rows), max_documents=10
    )
    assert dict(sampled_df.groupBy("lang").count().collect()) == {"en": 8, "de": 2}
