"""Tests for URL filter rules and the fallback boosted-tree classifier. All URLs are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from shoptrail.llm import reports
from shoptrail.llm.boosting import BoostingParams
from shoptrail.llm.url_filter import (
    apply_rules,
    entropy,
    classify_urls,
    train_url_model,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import table

URL_RULE_CASES = [
    (
        "https://A.Example.ORG/es/x?q=/en/",
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    (
        "https://example.org/en/17#top",
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    ("https://example.org/EN/17", "example.org", "/EN/17", "org/", "allow"),
    ("https://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("x://É.com/fr/\n://b.com/de/", "É.com", "/fr/\n://b.com/de/", "com/fr/", "allow"),
    ("https://example.org?/es/", "example.org", "", None, None),
    ("https://example.org:80/es/", "example.org:80", "/es/", None, None),
    ("https://sitcom/de/", "sitcom", "/de/", None, None),
    ("example.org/es/", "", "", None, None),
    (None, "", "", None, None),
]


def make_pages_df(session, urls):
    return table(session, enumerate(urls), page_id=pa.int64(), url=pa.string())


def make_labelled_df(session, seed: int, num_rows: int):
    """Generate labelled URLs. Spam has a random host, many query parameters or a distinct TLD."""
    rng, rows = random.Random(seed), []
    for _ in range(num_rows):
        site, topic = rng.choices(
            ["news", "garden", "recipes", "library", "travel"], k=2
        )
        urls = [
            f"https://{rng.getrandbits(64):x}.example/{topic}",
            f"https://{site}.example/{topic}?" + "&".join(["a=b"] * rng.randint(4, 9)),
            f"https://{site}.invalid/{topic}",
            *[
                f"https://{site}.example/{topic}{suffix}"
                for suffix in ("", "/2024/5.html", "?page=2")
            ],
        ]
        url_index = rng.randrange(len(urls))
        rows.append((urls[url_index], "block" if url_index < 3 else "allow"))
    urls = table(session, rows, url=pa.string(), truth=pa.string())
    return urls.withColumn("verdict", col("truth"))


@pytest.fixture(scope="module")
def model(session):
    return train_url_model(make_labelled_df(session, 1, 600), BoostingParams(trees=3))


def test_longest_matching_rule_takes_precedence(session):
    actual_df = apply_rules(
        make_pages_df(session, [url for url, *_ in URL_RULE_CASES]), reports.URL_RULES
    )
    assert_same_rows(
        actual_df.select("url", "host", "path", "rule", "verdict").collect(),
        URL_RULE_CASES,
    )


def test_entropy_is_in_bits_per_character(session):
    texts = ["", "aaaa", "abab", "a😀cd"]
    assert session.range(1).select([entropy(lit(text)) for text in texts]).first() == (
        0,
        0,
        1,
        2,
    )


def test_classifies_held_out_urls_accurately_without_python_udfs(
    session, model, capsys
):
    predictions_df = classify_urls(make_labelled_df(session, 2, 400), {}, model)
    assert predictions_df.where("verdict = truth").count() >= 0.98 * 400
    predictions_df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)


def test_rules_override_model_and_edge_case_urls_are_classified(session, model):
    spam_url = "https://news.invalid/garden"
    urls = [
        spam_url,
        spam_url,
        "https://news.invalid/travel",
        None,
        "",
        "://" + "a" * 200_000 + "/b" * 9,
    ]
    actual = sorted(
        classify_urls(
            make_pages_df(session, urls), {"invalid/t": "allow"}, model
        ).collect()
    )
    assert [row.verdict for row in actual[:3]] == ["block", "block", "allow"]
    assert all(row.verdict and 0 < row.block_score < 1 for row in actual) and len(
        actual
    ) == len(urls)
    assert {row.url_length for row in actual} == {"extra"}


def test_model_trained_without_labels_allows_all_urls(session):
    model = train_url_model(make_pages_df(session, []))
    actual_df = classify_urls(
        make_pages_df(session, ["https://news.example/"]), {}, model
    )
    assert actual_df.select("verdict", "block_score").collect() == [("allow", 0.5)]


def test_model_mostly_agrees_with_rule_labels_on_sample(session, sample):
    actual = reports.url_verdicts(session, sample).collect()
    agreements = [
        (row.block_score > 0.5) == (row.verdict == "block")
        for row in actual
        if row.rule
    ]
    assert sum(agreements) >= 0.8 * len(agreements) and {
        row.verdict for row in actual
    } == {"allow", "block"}
