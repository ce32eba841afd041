"""URL filtering with explicit rules, falling back to gradient-boosted trees on lexical features.

Everything here is a built-in column expression, so no Python runs on the executors.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    translate,
    when,
)

from shoptrail.llm.boosting import BoostedTrees, BoostingParams, fit_boosted_trees
from shoptrail.workspace import materialise_sized, scratch_tables

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)(?:[?]([^#]*))?"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Maps each suffix type to its source URL component and the regex that extracts it.
_SUFFIXES = {
    "top_level": ("host", r"(?<![^.])([^.]*+)\z"),
    "domain": ("host", r"(?<![^.])([^.]*+\.[^.]*+)\z"),
    "extension": ("path", r"\.([^./]*+)\z"),
}
# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
_PRIOR_URLS = 20
_FEATURE_BINS = 64


@dataclass(frozen=True)
class UrlModel:
    """Boosted ``trees``, block ``rates`` per suffix type, and a fallback rate for unseen suffixes."""

    trees: BoostedTrees
    rates: dict[str, DataFrame]
    overall_rate: float


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule``, and its ``verdict``.

    ``rules`` maps patterns like ``example.org/es/`` to ``allow`` or ``block``. A rule matches URLs
    on its host or any subdomain that have its path prefix. The longest matching rule takes
    precedence, then the first listed; if none matches, ``rule`` and ``verdict`` are null. The host
    follows the first ``://`` and is ASCII-lowercased. A null URL or one without ``://`` has an empty
    host and path.
    """
    components = _url_components()
    pages = pages.withColumns({"host": components["host"], "path": components["path"]})
    rule = verdict = when(lit(False), "")
    for pattern in sorted(rules, key=len, reverse=True):
        host, slash, path = pattern.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{host}")
        is_match &= col("path").startswith(slash + path)
        rule = rule.when(is_match, pattern)
        verdict = verdict.when(is_match, rules[pattern])
    return pages.withColumns({"rule": rule, "verdict": verdict})


def train_url_model(
    labelled_urls: DataFrame, settings: BoostingParams = BoostingParams()
) -> UrlModel:
    """Train a classifier on every ``url`` whose ``verdict`` is ``allow`` or ``block``."""
    urls = labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        "url", (col("verdict") == BLOCK).cast("int").alias("blocked")
    )
    with scratch_tables(labelled_urls.sparkSession) as store:
        urls = store(_with_suffixes(urls))
        overall_rate = urls.agg(avg("blocked")).first()[0] or 0.0
        smoothed_rate = (F.sum("blocked") + _PRIOR_URLS * overall_rate) / (
            count("*") + _PRIOR_URLS
        )
        rates = {
            suffix_type: materialise_sized(
                urls.groupBy(suffix_type).agg(
                    smoothed_rate.alias(f"{suffix_type}_rate")
                )
            )
            for suffix_type in _SUFFIXES
        }
        features, feature_cols = _with_features(urls, rates, overall_rate)
        label_counts = features.groupBy(feature_cols).agg(
            count("*").alias("rows"), F.sum("blocked").alias("positives")
        )
        return UrlModel(
            fit_boosted_trees(store(label_counts), feature_cols, settings),
            rates,
            overall_rate,
        )


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Run ``apply_rules``, falling back to the model for the ``verdict`` when no rule matches.

    Every row gets a ``block_score``, and the model blocks scores above ``threshold``. A model trained
    on no labelled rows scores 0.5. A null URL is scored as an empty string, rows are scored
    independently, and existing columns with the same names as the outputs are overwritten.
    """
    urls = _with_suffixes(pages.select("url", struct("*").alias("page")))
    features, _ = _with_features(urls, model.rates, model.overall_rate)
    scored_page = col("page").withField("block_score", model.trees.probability())
    rule_results = apply_rules(
        features.select(scored_page.alias("page")).select("page.*"), rules
    )
    prediction = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return rule_results.withColumn("verdict", coalesce("verdict", prediction))


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text's characters, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    characters = array_remove(array_distinct(split(text, "")), "")
    return aggregate(characters, lit(0.0), add_entropy_term)


def _url_components() -> dict[str, Column]:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return {"url": url, "host": host, "path": path, "query": query}


def _with_suffixes(urls: DataFrame) -> DataFrame:
    suffixes = {
        suffix_type: regexp_extract(*extract_args, 1)
        for suffix_type, extract_args in _SUFFIXES.items()
    }
    return urls.withColumns(_url_components()).withColumns(suffixes)


def _with_features(
    urls: DataFrame, rates: Mapping[str, DataFrame], overall_rate: float
) -> tuple[DataFrame, list[str]]:
    """Add feature columns binned from 0 to 64, and return the DataFrame and the feature names."""

    def count_matches(component: str, pattern: str) -> Column:
        return regexp_count(component, lit(pattern))

    def match_ratio(component: str, pattern: str) -> Column:
        return count_matches(component, pattern) / greatest(length(component), lit(1))

    counts = {
        f"{component}_length": length(component)
        for component in ("url", "host", "path", "query")
    } | {
        "host_depth": count_matches("host", "[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "parameters": count_matches("query", "[^&]+"),
        "host_hyphens": count_matches("host", "-"),
    }
    ratios = {
        "digit_ratio": match_ratio("url", "[0-9]"),
        "host_digit_ratio": match_ratio("host", "[0-9]"),
        "path_vowel_ratio": match_ratio("path", "[aeiou]"),
        "url_entropy": entropy(col("url")) / 8,
        "host_entropy": entropy(col("host")) / 8,
    }
    for suffix_type, rate_table in rates.items():
        urls = urls.join(rate_table, suffix_type, "left")
        ratios[f"{suffix_type}_rate"] = coalesce(
            f"{suffix_type}_rate", lit(overall_rate)
        )

    scaled = {name: 6 * log2(1 + value) for name, value in counts.items()}
    scaled |= {name: _FEATURE_BINS * value for name, value in ratios.items()}
    binned = {
        name: least(ceil(value), lit(_FEATURE_BINS)) for name, value in scaled.items()
    }
    return urls.withColumns(binned), list(binned)
