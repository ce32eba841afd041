"""Reports that run each corpus operator on its source table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from shoptrail.llm import url_filter
from shoptrail.llm.corpus import read_corpus, sanitised_text
from shoptrail.llm.embedding_dedup import find_embedding_duplicates
from shoptrail.llm.exact_dedup import find_exact_duplicates
from shoptrail.llm.jaccard_join import cluster_near_duplicates
from shoptrail.llm.language_id import identify_languages, train_language_model
from shoptrail.llm.licenses import scan_licenses
from shoptrail.llm.packing import pack_chunks, tokenize_and_chunk
from shoptrail.llm.sentence_pieces import encode_pieces
from shoptrail.llm.substring_dedup import find_repeated_spans
from shoptrail.llm.vocabularies import read_vocabulary

URL_RULES = {
    "org/": url_filter.ALLOW,
    "example.org/es/": url_filter.BLOCK,
    "example.org/en/1": url_filter.BLOCK,
    "com/fr/": url_filter.ALLOW,
    "com/de/": url_filter.BLOCK,
}
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the licenses detected in each document, with each match's coverage and offsets."""
    return scan_licenses(read_corpus(spark, source, "documents")).select(
        "doc_id",
        "licenses",
        array_max("matches.coverage").alias("best_coverage"),
        "matches",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using the URL rules or a model trained on rule-labelled pages."""
    pages = read_corpus(spark, source, "pages").select("page_id", "url")
    model = url_filter.train_url_model(url_filter.apply_rules(pages, URL_RULES))
    classified = url_filter.classify_urls(pages, URL_RULES, model)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def piece_digests(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return hashes of each document's SentencePiece ids, token spans and decoded text."""
    docs = read_corpus(spark, source, "documents")
    return encode_pieces(
        docs, read_vocabulary(SENTENCEPIECE_MODEL, tokenizers), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        xxhash64("starts", "ends").alias("spans_hash"),
    )


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a word-trigram Jaccard threshold of 0.9."""
    clusters = cluster_near_duplicates(
        read_corpus(spark, source, "documents"), width=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def exact_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    groups = find_exact_duplicates(read_corpus(spark, source, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packing_plan(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return the sequence id and offset of each document chunk, with a checksum of its token ids."""
    tokenizer = read_vocabulary(PACKING_TOKENIZER, tokenizers)
    chunks = tokenize_and_chunk(docs, tokenizer, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    return pack_chunks(chunks.drop("ids"), SEQUENCE_TOKENS)


def packed_documents(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed 4,096-token training sequences."""
    return packing_plan(read_corpus(spark, source, "documents"), tokenizers)


def embedding_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's matches and near-duplicate cluster at a cosine threshold of 0.95."""
    return find_embedding_duplicates(
        read_corpus(spark, source, "embeddings"), threshold=0.95
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_corpus(spark, source, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's bytes in duplicated 200-byte substrings and hash the remaining bytes."""
    docs = read_corpus(spark, source, "documents").select("doc_id", "text")
    n_bytes = octet_length(sanitised_text()).cast("long")
    return find_repeated_spans(docs, length=200).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
