"""Exact tokenisation of documents of any length, using overlapping chunks.

A tokenizer needs about 100x a text's size in memory, so long texts are encoded in overlapping
chunks. Tokens near a chunk's edge can be wrong, so adjacent chunks are spliced in the middle of
their overlap, at a boundary that no token can cross and where both agree on the surrounding
tokens. The left chunk is correct from the previous splice up to that boundary; the right chunk is
correct from there on because text before such a boundary cannot affect the tokens after it.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import accumulate, chain, pairwise
from pathlib import Path
from typing import Any, NamedTuple

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from codecensus.llm.arrays import limit_arrow_batch_size

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256

_BOUNDARY_CONTEXT_TOKENS = 4

# Matches a word and its leading whitespace. Only Python treats U+001C to U+001F as whitespace.
_SPACED_WORD = re.compile(r"[^\S\x1c-\x1f]*+[\S\x1c-\x1f]+|\s+")
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_CHARS = 32


class Encoding(NamedTuple):
    ids: list[int]
    offset_of: Callable[[int], int]  # character offset at which a token starts
    is_stable: Callable[
        [int], bool
    ]  # whether a token's start is a boundary in every context


class _WordTokenCache(dict):
    """Bounded cache of token ids for short words, cleared when full."""

    def __init__(self, tokenizer: tokenizers.Tokenizer) -> None:
        self._tokenizer = tokenizer

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = tuple(self._tokenizer.encode(word, add_special_tokens=False).ids)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_CHARS:
            self[word] = ids
        return ids


class _CachedWordEncoding:
    """An ``Encoding`` built from cached per-word token ids. Offsets are computed lazily."""

    def __init__(
        self, text: str, cache: _WordTokenCache, encode: Callable[[str], Encoding]
    ) -> None:
        self._words = _SPACED_WORD.findall(text)
        self._runs = list(map(cache.__getitem__, self._words))
        self._encode, self._encoded = encode, {}
        self.ids = list(chain.from_iterable(self._runs))

    def offset_of(self, token_idx: int) -> int:
        word_start, word_encoding, idx_in_word = self._locate(token_idx)
        return word_start + word_encoding.offset_of(idx_in_word)

    def is_stable(self, token_idx: int) -> bool:
        _, word_encoding, idx_in_word = self._locate(token_idx)
        return idx_in_word == 0 or word_encoding.is_stable(idx_in_word)

    @cached_property
    def _starts(self) -> list[list[int]]:
        return [
            list(accumulate(map(len, parts), initial=0))
            for parts in (self._words, self._runs)
        ]

    def _locate(self, token_idx: int) -> tuple[int, Encoding, int]:
        char_offsets, token_offsets = self._starts
        word_idx = bisect_right(token_offsets, token_idx) - 1
        if word_idx not in self._encoded:
            self._encoded[word_idx] = self._encode(self._words[word_idx])
        return (
            char_offsets[word_idx],
            self._encoded[word_idx],
            token_idx - token_offsets[word_idx],
        )


class PreTokenizedEncoder:
    """Encoder for a ``tokenizers`` file. Words are encoded separately, so word starts are stable.

    A plain byte-level tokenizer always splits where whitespace begins. In that case token ids are
    cached per distinct word, which is several times faster and produces the same tokens.
    """

    def __init__(self, model: bytes) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.cut_margin = max((len(token.content) for token in added_tokens), default=0)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        splits_before_whitespace = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.rstrip or re.search(r"\s", token.content)
                for token in added_tokens
            )
        )
        self._known = (
            _WordTokenCache(self._tokenizer) if splits_before_whitespace else None
        )

    def encode(self, text: str) -> Encoding:
        if self._known is None:
            return self._encode_at_once(text)
        encoded = _CachedWordEncoding(text, self._known, self._encode_at_once)
        return Encoding(encoded.ids, encoded.offset_of, encoded.is_stable)

    def _encode_at_once(self, text: str) -> Encoding:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        return Encoding(
            encoded.ids,
            lambda idx: encoded.token_to_chars(idx)[0],
            lambda idx: encoded.token_to_word(idx - 1) != encoded.token_to_word(idx),
        )


class SentencePieceEncoder:
    """SentencePiece encoder. Two characters can only merge if they are adjacent in some piece."""

    def __init__(self, model: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        self._joinable = {pair for piece in pieces for pair in pairwise(piece)}
        self.cut_margin = max(map(len, pieces))

    def encode(self, text: str) -> Encoding:
        encoded = self._processor.encode(text, return_type="offset_mapping")
        ids, pieces = encoded["ids"], encoded["pieces"]

        def is_stable(token_idx: int) -> bool:
            is_byte_fallback = any(
                self._processor.is_byte(ids[token_idx - 1 : token_idx + 1])
            )
            boundary_chars = pieces[token_idx - 1][-1], pieces[token_idx][0]
            return not is_byte_fallback and boundary_chars not in self._joinable

        return Encoding(ids, lambda idx: encoded["offsets"][idx][0], is_stable)


Encoder = PreTokenizedEncoder | SentencePieceEncoder
ENCODERS = {".json": PreTokenizedEncoder, ".model": SentencePieceEncoder}


def with_token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the whole ``text`` with no special tokens added.

    ``tokenizer_file`` is a ``.json`` or ``.model`` file on the driver. Null or empty text has
    0 tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are processed independently, so ties
    and duplicates do not matter and no shuffle is needed.
    """

    def count_tokens(chunks: Iterator[list[int]]) -> int:
        return sum(map(len, chunks))

    counts = _tokenize_text_column(
        docs, tokenizer_file, chunk_chars, overlap_chars, count_tokens, pa.int64()
    )
    return docs.withColumn("n_tokens", counts)


def with_token_ids(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``token_ids``, using the same tokenisation as ``with_token_counts``."""

    def concat_ids(chunks: Iterator[list[int]]) -> list[int]:
        return list(chain.from_iterable(chunks))

    ids = _tokenize_text_column(
        docs,
        tokenizer_file,
        chunk_chars,
        overlap_chars,
        concat_ids,
        pa.list_(pa.int32()),
    )
    return docs.withColumn("token_ids", ids)


def encode_in_chunks(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[list[int]]:
    """Yield the token ids of ``text``, one list per chunk.

    If two chunks share no stable boundary, e.g. inside a very long word, their overlap is
    doubled until they do or the left chunk reaches the end of the text.
    """
    initial_radius = encoder.cut_margin + (overlap_chars + 1) // 2
    start, split_pos, radius, first_token = 0, chunk_chars, initial_radius, 0
    left = encoder.encode(text[: split_pos + radius])
    while split_pos + radius < len(text):
        right_start = max(split_pos - radius, start)
        next_split = split_pos + radius + chunk_chars
        right = encoder.encode(text[right_start : next_split + initial_radius])
        safe_span = range(
            right_start + encoder.cut_margin, split_pos + radius - encoder.cut_margin
        )
        left_boundaries = _find_stable_boundaries(left, start, safe_span, first_token)
        right_boundaries = _find_stable_boundaries(right, right_start, safe_span, 0)
        if common := left_boundaries.keys() & right_boundaries.keys():
            splice = min(common, key=lambda boundary: abs(boundary[0] - split_pos))
            yield left.ids[first_token : left_boundaries[splice]]
            left = right
            first_token = right_boundaries[splice]
            start, split_pos, radius = right_start, next_split, initial_radius
        else:
            radius *= 2
            left = encoder.encode(text[start : split_pos + radius])
    yield left.ids[first_token:]


def _find_stable_boundaries(
    chunk: Encoding, chunk_start: int, safe_span: range, first_token: int
) -> dict[tuple[int, ...], int]:
    """Map each stable boundary's offset and surrounding token ids to the next token's index."""
    indices = range(
        max(first_token, _BOUNDARY_CONTEXT_TOKENS),
        len(chunk.ids) - _BOUNDARY_CONTEXT_TOKENS,
    )
    low = bisect_left(indices, safe_span.start - chunk_start, key=chunk.offset_of)
    high = bisect_left(indices, safe_span.stop - chunk_start, key=chunk.offset_of)

    def boundary_key(idx: int) -> tuple[int, ...]:
        context_ids = chunk.ids[
            idx - _BOUNDARY_CONTEXT_TOKENS : idx + _BOUNDARY_CONTEXT_TOKENS
        ]
        return (chunk_start + chunk.offset_of(idx), *context_ids)

    return {boundary_key(idx): idx for idx in indices[low:high] if chunk.is_stable(idx)}


def _tokenize_text_column(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int,
    overlap_chars: int,
    combine_chunks: Callable[[Iterator[list[int]]], Any],
    result_type: pa.DataType,
) -> Column:
    path = Path(tokenizer_file)
    if path.suffix not in ENCODERS:
        raise ValueError(f"A tokenizer file must end in one of {', '.join(ENCODERS)}")
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps need at least one character")
    limit_arrow_batch_size(docs)
    encoder_cls = ENCODERS[path.suffix]
    broadcast_model = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_cls(broadcast_model.value)
        for batch in batches:
            texts = (text.as_py() or "" for text in batch)
            encoded = (
                encode_in_chunks(encoder, text, chunk_chars, overlap_chars)
                for text in texts
            )
            yield pa.array(map(combine_chunks, encoded), result_type)

    return arrow_udf(tokenize, from_arrow_type(result_type))(make_valid_utf8("text"))
