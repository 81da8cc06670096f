"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last return rows of ``docs``
unchanged, including any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from codecensus.llm import decontamination, jaccard_join, language_id, mixing, sharding
from codecensus.llm.queries import NUM_SHARDS, build_mix_config, read_table, record_size
from codecensus.storage.scratch import materialize, scratch_tables

# Below this score, very few of a text's frequent n-grams appear in the closest language profile.
MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in the corpus.

    Language profiles are fitted on documents with a ``lang`` label. Unlabeled documents are scored
    like the others. If no document is labeled, there are no profiles and the result is empty.
    """
    return language_id.filter_known_language(
        docs, language_id.fit_profiles(docs), MIN_LANGUAGE_SCORE
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, per near-duplicate cluster. Blank texts pass through."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a passage from the benchmark in ``sf_dir``. Null texts are kept."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of the word count."""
    return mixing.mix_documents(docs, build_mix_config(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, ordering by hash to interleave the sources.

    Each row gets its own slot, and copies of a document are adjacent.
    """
    return sharding.with_shards(
        docs, NUM_SHARDS, xxhash64("text"), record_size(), col("doc_id")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet and read back by the next stage.
    Each intermediate table is deleted as soon as the next one, or the final result, is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, last_stage) = STAGES
    with scratch_tables(spark, "pipeline") as store:
        for _, stage in intermediate_stages:
            docs, previous_docs = store(stage(spark, docs, sf_dir)), docs
            store.discard(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir))
