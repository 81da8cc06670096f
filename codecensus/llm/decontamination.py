"""Benchmark contamination detection for training documents, using a positional inverted index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from codecensus.llm.inverted_index import (
    get_indexed_documents,
    find_phrase_matches,
    extract_terms,
    write_index,
)
from codecensus.llm.rows import anti_join_by_identity
from codecensus.storage.scratch import materialize, temporary_folder

WINDOW_WORDS = 10


def build_item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return ``(item_id, terms)`` per sliding word window. A shorter item yields one window."""
    last_start = greatest(size("words") - window_words + 1, lit(1))
    windows = transform(
        sequence(lit(1), last_start),
        lambda start: F.slice("words", start, window_words),
    )
    tokenized = items.select("item_id", extract_terms(col("text")).alias("words"))
    return tokenized.select("item_id", explode(windows).alias("terms")).filter(
        size("terms") > 0
    )


def measure_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Run ``measure_contamination_from_index`` on a temporary index of ``docs``."""
    with temporary_folder(docs.sparkSession, "index") as temp_dir:
        index = write_index(docs, f"{temp_dir}/postings")
        return materialize(
            measure_contamination_from_index(index, items, window_words, slop)
        )


def measure_contamination_from_index(
    index: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``(doc_id, identity, n_words, n_hit, item_ids)`` for each indexed row.

    ``items`` has columns ``(item_id, text)``. ``n_hit`` counts the words covered by any match of an
    item window, allowing up to ``slop`` intervening words. ``item_ids`` lists the distinct matched
    items, sorted as strings. Null or empty text has no words, in both documents and items. Items
    with a null id count towards ``n_hit`` but are not listed, and items that share an id are
    treated as one item.
    """
    spans = sort_array(collect_set(struct("first_word", "end_word")))
    hits = (
        find_phrase_matches(index, build_item_windows(items, window_words), slop)
        .groupBy("identity")
        .agg(spans.alias("spans"), sort_array(collect_set("item_id")).alias("item_ids"))
        .select(
            "identity", _count_covered_words(col("spans")).alias("n_hit"), "item_ids"
        )
    )
    joined = get_indexed_documents(index).join(hits, "identity", "left")
    return joined.select(
        "identity.doc_id",
        "identity",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Filter ``docs`` to the rows that match no window of any benchmark item."""
    return anti_join_by_identity(
        docs,
        measure_contamination(docs, items, window_words, slop).filter(col("n_hit") > 0),
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    def make_state(word_count: Column, end: Column) -> Column:
        return struct(
            word_count.cast("long").alias("words"), end.cast("long").alias("end")
        )

    def add_span(acc: Column, span: Column) -> Column:
        end = greatest(acc.end, span.end_word)
        return make_state(acc.words + end - greatest(acc.end, span.first_word), end)

    return aggregate(sorted_spans, make_state(lit(0), lit(0)), add_span)["words"]
