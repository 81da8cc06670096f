"""Queries that run the corpus operators with production settings on a data directory.

The tables are ``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id, quality,
toxic)``, ``benchmark(item_id, text)`` and ``pages(page_id, url, html)``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    xxhash64,
    zeroifnull,
)

from codecensus.llm import (
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    mixing,
    quality_classifier,
    quality_rules,
    sharding,
    url_filters,
)
from codecensus.llm.token_counts import with_token_counts
from codecensus.llm.url_filters import ALLOW, BLOCK, Rule
from codecensus.scaling.joins import salted_join
from codecensus.sources.tables import table_path
from codecensus.storage.scratch import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8

MIN_QUALITY_SCORE = 0.7

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def record_size() -> Column:
    """Return a document's size in a shard, in bytes, including the record header."""
    return _text_bytes() + RECORD_HEADER_BYTES


def build_mix_config(docs: DataFrame) -> mixing.MixConfig:
    return mixing.MixConfig(
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return with_token_counts(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to its path template.

    Pages are joined to labels on the document ID at the start of their last path segment. A page
    is labelled bad if that document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    url_doc_id = regexp_extract(
        url_filters.url_path(col("url")), r"/([0-9]++)[^/]*+/?\z", 1
    )
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    labels = read_table(spark, data_dir, "labels")
    doc_flags_df = labels.groupBy("doc_id").agg(F.max(is_bad).alias("is_bad"))
    keyed_pages_df = pages.withColumn("doc_id", url_doc_id.try_cast("long"))
    labelled_df = salted_join(
        keyed_pages_df, doc_flags_df, ["doc_id"], ["page_id", "url"]
    )
    verdicts_df = url_filters.with_url_verdicts(
        pages, url_filters.fit_templates(labelled_df), URL_RULES
    )
    return verdicts_df.drop("url")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to ``NUM_SHARDS`` shards balanced by bytes, colocating identical texts.

    A null text has the same size and checksum as an empty one.
    """
    digests_df = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            record_size().alias("size"),
            zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32"),
            xxhash64("text").alias("key"),
        )
    )
    sharded_df = sharding.with_shards(
        digests_df, NUM_SHARDS, col("key"), col("size"), col("doc_id")
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _cross_validation_fold(4).eqNullSafe(2)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = quality_classifier.fit_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return quality_classifier.with_quality_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and report the matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.measure_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter results, using ``source`` as the host."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.evaluate_quality_rules(docs, col("source")).select(
        "doc_id",
        *quality_rules.METRIC_COLUMNS,
        "base_failed",
        "kept",
        "rule_failed",
        "host_failure_rate"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after deduplicating three-line passages across the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    num_removed_spans = size("removed_spans").cast("long").alias("n_removed_spans")
    deduplicated_df = line_dedup.deduplicate_lines(docs)
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_removed_lines", num_removed_spans, "text"
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the first document in its near-duplicate cluster."""
    clusters_df = jaccard_join.cluster_similar_documents(
        read_table(spark, data_dir, "documents")
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the training mix, including repeats."""
    docs = read_table(spark, data_dir, "documents")
    num_sampled_words = (col("copies") * col("size")).alias("taken")
    counts_df = mixing.compute_mix_counts(docs, build_mix_config(docs))
    return counts_df.select(
        "doc_id", "size", "source_size", "target", num_sampled_words, "source", "copies"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _cross_validation_fold(5).eqNullSafe(0).alias("held_out")
    predictions_df = language_id.with_language(
        docs, language_id.fit_profiles(docs.filter(_cross_validation_fold(5) != 0))
    )
    return predictions_df.select("doc_id", held_out, "lang_pred", "score")


def _text_bytes() -> Column:
    return zeroifnull(octet_length("text")).cast("long")


def _cross_validation_fold(num_folds: int) -> Column:
    """Return a document's cross-validation fold, or null if ``doc_id`` is null."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
