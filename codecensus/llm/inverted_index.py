"""Positional inverted index stored as a Parquet table, with phrase search.

The index is partitioned by document: each segment covers a few megabytes of whole documents,
assigns their words consecutive positions, and stores one posting list per term. This keeps posting
lists short even for the most frequent terms and lets every phrase be matched within one segment.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    regexp_extract_all,
    size,
    xxhash64,
)

from codecensus.llm import arrays
from codecensus.llm.postings import Postings, merge_spans
from codecensus.llm.rows import IDENTITY_TYPE, ascii_lower, identity
from codecensus.llm.words import NOT_ALPHANUMERIC, split_words
from codecensus.scaling.joins import MAX_BROADCAST_BYTES, estimate_hash_table_bytes
from codecensus.storage.scratch import materialize

SEGMENT_BYTES = arrays.LARGE_SLICE_BYTES

# Each row holds either a term and its posting list, or a document and its position range.
INDEX_SCHEMA = (
    "segment BIGINT, term STRING, positions ARRAY<INT>, "
    f"identity {IDENTITY_TYPE}, first_position BIGINT, n_words BIGINT"
)
MATCH_SCHEMA = f"identity {IDENTITY_TYPE}, item_id STRING, first_word BIGINT, end_word BIGINT, is_exact BOOLEAN"

# With dictionary encoding disabled, Parquet v2 delta-encodes the ascending positions.
_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class _PhraseBlock(NamedTuple):
    terms: pa.Array
    phrases: np.ndarray  # one row of term ids per phrase, padded with -1
    item_ids: pa.Array
    item_of: np.ndarray  # index into item_ids for each phrase


def extract_terms(text: Column) -> Column:
    """Tokenize ``text`` using the same rules as the index."""
    return regexp_extract_all(ascii_lower(text), lit(_TERM_PATTERN), 0)


def write_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every word of ``text`` into a new directory, without a shuffle, and read it back."""
    arrays.limit_arrow_batch_size(docs)
    segment_fn = partial(
        _build_segments, arrays.arrow_schema(INDEX_SCHEMA), segment_bytes
    )
    index = docs.select(identity().alias("identity"), "text").mapInArrow(
        segment_fn, INDEX_SCHEMA
    )
    index.write.options(**_PARQUET_OPTIONS).parquet(path)
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``(identity, n_words)`` for each indexed row."""
    return index.filter(col("n_words").isNotNull()).select("identity", "n_words")


def find_phrase_matches(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    block_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the word spans that match the ``(item_id, terms)`` phrases, as ``MATCH_SCHEMA`` rows.

    A phrase matches where its terms appear in order with at most ``slop`` intervening words;
    ``is_exact`` is true if there are none. Word positions are 0-based within a document and
    ``end_word`` is exclusive. Overlapping spans of the same item may be merged.

    Phrases are broadcast in blocks of about ``block_bytes``, based on their estimated size. For
    each block, only the postings of its terms are read from the index and grouped by segment.
    """
    spark = index.sparkSession
    match_dfs = [spark.createDataFrame([], MATCH_SCHEMA).limit(0)]
    documents = index.filter(col("n_words").isNotNull()).drop("term", "positions")
    for block in _collect_phrase_blocks(phrases, block_bytes):
        term_lookup = pa.table(
            {"term": block.terms, "number": np.arange(len(block.terms))}
        )
        postings = index.join(broadcast(spark.createDataFrame(term_lookup)), "term")
        broadcast_block = spark.sparkContext.broadcast(tuple(block))
        search_fn = arrays.make_grouped_map_function(
            _search, arrays.arrow_schema(MATCH_SCHEMA), broadcast_block, slop
        )
        match_dfs.append(
            postings.select("segment", "number", "positions")
            .unionByName(documents, allowMissingColumns=True)
            .groupBy("segment")
            .applyInArrow(search_fn, MATCH_SCHEMA)
        )
    return reduce(DataFrame.union, match_dfs)


def _build_segments(
    schema: pa.Schema, segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, batch in enumerate(
        arrays.split_text_batches(batches, segment_bytes), first_segment_id
    ):
        words = split_words(batch["text"], NOT_ALPHANUMERIC, lower_case=True)
        packed_postings = np.sort(
            words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
        )
        yield arrays.record_batch(
            schema,
            segment=np.full(len(batch), segment_id),
            identity=batch["identity"],
            first_position=words.bounds[:-1],
            n_words=words.counts,
        )
        yield arrays.record_batch(
            schema,
            segment=np.full(len(words.vocabulary), segment_id),
            term=words.vocabulary,
            positions=arrays.list_array(
                packed_postings.astype(np.int32),
                arrays.find_run_offsets(packed_postings >> 32),
            ),
        )


def _collect_phrase_blocks(
    phrases: DataFrame, block_bytes: int
) -> Iterator[_PhraseBlock]:
    unique_phrases = materialize(
        phrases.select(col("item_id").cast("string"), "terms")
        .filter(size("terms") > 0)
        .distinct()
    )
    n_blocks = -(
        -unique_phrases.agg(estimate_hash_table_bytes(unique_phrases)).first()[0]
        // block_bytes
    )
    for block_id in range(n_blocks):
        rows = unique_phrases.filter(
            pmod(xxhash64("item_id", "terms"), n_blocks) == block_id
        ).toArrow()
        if rows.num_rows:
            terms = pc.list_flatten(rows["terms"]).combine_chunks().dictionary_encode()
            lengths = pc.list_value_length(rows["terms"]).to_numpy()
            padded = np.full((len(lengths), lengths.max()), -1, np.int32)
            padded[np.arange(lengths.max()) < lengths[:, None]] = (
                terms.indices.to_numpy()
            )
            items = (
                rows["item_id"]
                .combine_chunks()
                .dictionary_encode(null_encoding="encode")
            )
            yield _PhraseBlock(
                terms.dictionary, padded, items.dictionary, items.indices.to_numpy()
            )


def _search(
    schema: pa.Schema, shared: Broadcast, slop: int, segment: pa.Table
) -> pa.Table:
    block = _PhraseBlock(*shared.value)
    posting_lists = segment.filter(pc.is_valid(segment["number"])).sort_by("number")
    docs = segment.filter(pc.is_null(segment["number"])).sort_by(
        [("first_position", "ascending"), ("n_words", "ascending")]
    )
    doc_starts = docs["first_position"].to_numpy()
    positions, lengths = arrays.flatten_lists(posting_lists["positions"])
    postings = Postings(
        len(block.terms), posting_lists["number"].to_numpy(), positions, lengths
    )

    batches = []
    for phrase_idx, starts, ends, is_exact in postings.occurrences(block.phrases, slop):
        doc_idx = np.searchsorted(doc_starts, starts, "right") - 1
        in_same_doc = doc_idx == np.searchsorted(doc_starts, ends - 1, "right") - 1
        group_keys = np.stack([doc_idx, block.item_of[phrase_idx], is_exact])[
            :, in_same_doc
        ]
        (doc_idx, item_idx, is_exact), starts, ends = merge_spans(
            group_keys, starts[in_same_doc], ends[in_same_doc]
        )
        batches.append(
            arrays.record_batch(
                schema,
                identity=docs["identity"].combine_chunks().take(doc_idx),
                item_id=block.item_ids.take(item_idx),
                first_word=starts - doc_starts[doc_idx],
                end_word=ends - doc_starts[doc_idx],
                is_exact=is_exact.astype(bool),
            )
        )
    return pa.Table.from_batches(batches, schema)
