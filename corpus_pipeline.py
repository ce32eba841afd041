"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the document schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shoptrail.llm.corpus import read_corpus
from shoptrail.llm.exact_dedup import drop_exact_duplicates
from shoptrail.llm.jaccard_join import drop_near_duplicates
from shoptrail.llm.language_id import filter_by_language_score, train_language_model
from shoptrail.llm.reports import packing_plan
from shoptrail.llm.staging import staging
from shoptrail.llm.substring_dedup import drop_repeated_spans
from shoptrail.session import build_session


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on labelled documents and drop documents matching no language."""
    return filter_by_language_score(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans of at least 200 bytes and drop documents that become blank."""
    deduplicated = drop_repeated_spans(docs, length=200)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4,096 tokens."""
    return packing_plan(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, staging intermediate results as Parquet."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_corpus(spark, sf_dir, "documents")
    with staging(spark) as write_staging_table:
        for _, stage in cleaning_stages:
            docs = write_staging_table(stage(spark, docs, sf_dir))
        # Packing materialises its chunks, so its result does not depend on the staging tables.
        return packing_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="a folder with documents.parquet, or catalog:DATABASE"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus_pipeline"), options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
