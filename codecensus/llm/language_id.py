"""Language identification using rank-order n-gram profiles.

Based on Cavnar and Trenkle, "N-gram-based text categorization" (1994). A profile ranks the most
frequent character 1- to 3-grams in lowercased words, where a word is a run of letters padded with
a space on each side. Frequency ties are broken by code point order.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from codecensus.llm.arrays import (
    lengths_to_parent_indices,
    find_run_offsets,
    struct_array,
    split_text_batches,
    make_text_udf,
    limit_arrow_batch_size,
)
from codecensus.llm.words import concat_utf8
from codecensus.scaling.ranks import top_k_per_group
from codecensus.storage.scratch import materialize

UNDETERMINED = "und"

LANGUAGE_GRAMS = 1_000
DOCUMENT_GRAMS = 300

# Limits the broadcast size. Larger sets of languages are compared in multiple blocks.
LANGUAGES_PER_BLOCK = 128

# N-grams are counted as packed integer keys: 9 bits for the group id and 18 per character code.
_MAX_GROUPS = 512
_LETTER_BITS = 18
_LETTERS_PER_SORT = 1 << 20
_SPACE_CODE = 1


class LanguageProfiles(NamedTuple):
    table: DataFrame  # (lang, gram, rank), with 0-based ranks
    size: int  # maximum n-grams per language; also the distance penalty for a missing n-gram


class _ProfileBlock(NamedTuple):
    languages: list[str]
    grams: np.ndarray  # sorted
    ranks: (
        np.ndarray
    )  # language x n-gram, -1 if absent, with an extra column for unknown n-grams


def fit_profiles(
    docs: DataFrame, profile_size: int = LANGUAGE_GRAMS
) -> LanguageProfiles:
    """Build an n-gram profile for each non-null ``lang`` from the full ``text`` of its documents."""
    limit_arrow_batch_size(docs)
    labeled_docs = docs.filter(col("lang").isNotNull())
    counts = (
        labeled_docs.select("lang", make_valid_utf8("text").alias("text"))
        .mapInArrow(_count_ngrams_by_language, "lang STRING, gram STRING, n BIGINT")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    ranked = top_k_per_group(counts, ["lang"], [desc("n"), "gram"], profile_size)
    profile_table = ranked.select("lang", "gram", (col("place") - 1).alias("rank"))
    return LanguageProfiles(materialize(profile_table), profile_size)


def with_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    document_grams: int = DOCUMENT_GRAMS,
    languages_per_block: int = LANGUAGES_PER_BLOCK,
) -> DataFrame:
    """Add ``lang_pred``, the language whose profile is nearest to that of ``text``, and ``score``.

    The out-of-place distance sums the rank differences between the text's most frequent n-grams
    and the language profile. ``score`` ranges from 0 (no n-gram is in the profile) to 1 (all ranks
    match). Ties are broken by language name. Text that is null or has no letters gets ``und`` with
    score 0, as does every text when there are no profiles. The documents are not shuffled.
    """
    limit_arrow_batch_size(docs)
    document_grams = min(document_grams, profiles.size)
    nearest = struct(
        lit(np.inf).alias("distance"), lit(None).cast("string").alias("lang")
    )
    for block in _collect_profile_blocks(profiles.table, languages_per_block):
        broadcast_block = docs.sparkSession.sparkContext.broadcast(tuple(block))
        nearest_fn = partial(
            _find_nearest_language, broadcast_block, profiles.size, document_grams
        )
        nearest_udf = make_text_udf(
            nearest_fn, "distance DOUBLE, lang STRING", _MAX_GROUPS
        )
        nearest = least(nearest, nearest_udf(make_valid_utf8("text")))
    return docs.withColumns(
        {
            "lang_pred": coalesce(nearest["lang"], lit(UNDETERMINED)),
            "score": greatest(1 - nearest["distance"], lit(0.0)),
        }
    )


def filter_known_language(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float
) -> DataFrame:
    """Filter ``docs`` to the rows with an identified language scoring at least ``min_score``."""
    predictions = with_language(docs.select(struct("*").alias("row"), "text"), profiles)
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.filter(is_known).select("row.*")


def _collect_profile_blocks(
    profile_table: DataFrame, languages_per_block: int
) -> Iterator[_ProfileBlock]:
    n_blocks = -(-profile_table.filter(col("rank") == 0).count() // languages_per_block)
    for block_id in range(n_blocks):
        rows = profile_table.filter(
            pmod(xxhash64("lang"), n_blocks) == block_id
        ).toArrow()
        if rows.num_rows:
            languages, language_idx = np.unique(
                rows["lang"].to_numpy(), return_inverse=True
            )
            code_points = (
                rows["gram"].to_numpy().astype("U3").view(np.uint32).reshape(-1, 3)
            )
            ngrams, ngram_idx = np.unique(
                _pack_code_points(code_points), return_inverse=True
            )
            ranks = np.full((len(languages), len(ngrams) + 1), -1, np.int32)
            ranks[language_idx, ngram_idx] = rows["rank"].to_numpy()
            yield _ProfileBlock(list(languages), ngrams, ranks)


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, max_rows=_MAX_GROUPS):
        languages = batch["lang"].dictionary_encode()
        keys, counts, alphabet = _count_ngrams(
            batch["text"], languages.indices.to_numpy()
        )
        ngrams = pa.array(
            _decode_ngram_keys(keys, alphabet).view("U3").ravel(), pa.string()
        )
        ngram_languages = languages.dictionary.take(keys >> 3 * _LETTER_BITS)
        yield pa.record_batch({"lang": ngram_languages, "gram": ngrams, "n": counts})


def _find_nearest_language(
    shared: Broadcast, penalty: int, document_grams: int, texts: pa.Array
) -> pa.StructArray:
    block = _ProfileBlock(*shared.value)
    keys, counts, alphabet = _count_ngrams(texts, np.arange(len(texts)))
    doc_idx = keys >> 3 * _LETTER_BITS
    frequency_order = np.argsort((doc_idx << 32) - counts, kind="stable")
    doc_ranks = (
        np.arange(len(keys)) - np.searchsorted(doc_idx, np.arange(len(texts)))[doc_idx]
    )
    top_idx = np.flatnonzero(doc_ranks < document_grams)
    doc_idx = doc_idx[top_idx]
    doc_ranks = doc_ranks[top_idx]

    ngrams = _pack_code_points(
        _decode_ngram_keys(keys[frequency_order[top_idx]], alphabet)
    )
    ngram_idx = (
        pc.index_in(ngrams, pa.array(block.grams))
        .fill_null(len(block.grams))
        .to_numpy()
    )
    distances = np.empty((len(block.languages), len(texts)))
    for language_distances, language_ranks in zip(distances, block.ranks):
        profile_ranks = language_ranks[ngram_idx]
        out_of_place = np.where(
            profile_ranks < 0, penalty, np.abs(profile_ranks - doc_ranks)
        )
        language_distances[:] = np.bincount(doc_idx, out_of_place, len(texts))

    max_distances = penalty * np.bincount(doc_idx, minlength=len(texts))
    nearest_idx = pa.array(distances.argmin(axis=0), mask=max_distances == 0)
    return struct_array(
        distance=np.where(
            max_distances > 0,
            distances.min(axis=0) / np.maximum(max_distances, 1),
            np.inf,
        ),
        lang=pa.array(block.languages, pa.string()).take(nearest_idx),
    )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (group, n-gram) keys, their counts, and each character code's code point."""
    lowercased = pc.utf8_lower(texts).fill_null("")
    code_points = np.frombuffer(
        concat_utf8(lowercased)[0].decode().encode("utf-32-le"), np.uint32
    )
    unique_code_points = np.sort(pc.unique(code_points).to_numpy())
    letters = unique_code_points[np.strings.isalpha(unique_code_points.view("U1"))]
    code_lookup = np.full(unique_code_points[-1] + 1, _SPACE_CODE, np.int32)
    code_lookup[letters] = _SPACE_CODE + 1 + np.arange(len(letters))
    char_codes = code_lookup[code_points]
    char_group_ids = group_ids.astype(np.int16)[
        lengths_to_parent_indices(pc.utf8_length(lowercased).to_numpy() + 1)
    ]

    keys = counts = np.empty(0, np.int64)
    for start in range(0, len(char_codes), _LETTERS_PER_SORT):
        positions = start + np.flatnonzero(
            char_codes[start : start + _LETTERS_PER_SORT] != _SPACE_CODE
        )
        chunk_keys = np.sort(
            _build_ngram_keys(char_codes, positions, char_group_ids[positions])
        )
        run_offsets = find_run_offsets(chunk_keys)
        keys = np.append(keys, chunk_keys[run_offsets[:-1]])
        counts = np.append(counts, np.diff(run_offsets))
        if start:
            keys, key_idx = np.unique(keys, return_inverse=True)
            counts = np.bincount(key_idx, counts).astype(np.int64)
    return keys, counts, np.concatenate([[0, ord(" ")], letters]).astype(np.uint32)


def _build_ngram_keys(
    char_codes: np.ndarray, positions: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Build packed keys for the n-grams around the letters at ``positions``.

    Every text ends in a space, which also serves as the leading space of the next text.
    """
    before, letter, after = (
        char_codes[positions + offset].astype(np.int64) for offset in (-1, 0, 1)
    )
    group_prefix = group_ids.astype(np.int64) << 3 * _LETTER_BITS
    unigrams = group_prefix | letter << 2 * _LETTER_BITS
    bigrams = group_prefix | before << 2 * _LETTER_BITS | letter << _LETTER_BITS
    word_end_bigrams = unigrams[after == _SPACE_CODE] | _SPACE_CODE << _LETTER_BITS
    return np.concatenate([unigrams, bigrams, word_end_bigrams, bigrams | after])


def _decode_ngram_keys(keys: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Decode each key into three code points, right-padding shorter n-grams with 0."""
    shifts = np.array([2, 1, 0]) * _LETTER_BITS
    return alphabet[keys[:, None] >> shifts & (1 << _LETTER_BITS) - 1]


def _pack_code_points(code_points: np.ndarray) -> np.ndarray:
    first, second, third = code_points.T.astype(np.int64)
    return first << 42 | second << 21 | third
