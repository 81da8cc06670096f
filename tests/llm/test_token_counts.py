"""Chunked encoding produces exactly the same tokens as encoding the full text."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from codecensus.llm import token_counts
from tests.llm.corpus import (
    assert_columns_preserved,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"a the The I'll ' 's ll 7 2024 . ... \u00e9 e\u0301 \u0130 \u4e2d\u6587 \U0001f600".split(),
    *[
        "<|endoftext|>",
        "<|",
        "<s>",
        " ",
        " ",
        " ",
        "   ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "ab" * 30,
    ],
    *"\x0b\x0c\x1c\x1f\x85\xa0 ᠎ ​   　﻿",
]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def load_reference_encoder(path):
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def encoders(request):
    path = Path(get_tokenizer_path(request.param))
    return token_counts.ENCODERS[path.suffix](
        path.read_bytes()
    ), load_reference_encoder(str(path))


@settings(max_examples=150, deadline=None)
@given(seed=st.integers(), chunk=st.integers(1, 200), overlap=st.integers(1, 64))
def test_chunked_encoding_matches_full_text_encoding(encoders, seed, chunk, overlap):
    encoder, reference_encode = encoders
    text = "".join(random.Random(seed).choices(FRAGMENTS, k=150))
    token_chunks = token_counts.encode_in_chunks(encoder, text, chunk, overlap)
    assert [token for tokens in token_chunks for token in tokens] == reference_encode(
        text
    )


def test_overlaps_widen_only_around_unsplittable_spans(encoders):
    encoder, reference_encode = encoders
    text = f"{generate_text(1, 2000)} {'ab' * 1500} {generate_text(2, 2000)}"
    token_chunks = list(token_counts.encode_in_chunks(encoder, text, 500, 64))

    assert [token for tokens in token_chunks for token in tokens] == reference_encode(
        text
    )
    assert len(token_chunks) > 30
    assert sum(len(tokens) > 400 for tokens in token_chunks) in (1, 2)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_and_ids_for_edge_case_and_long_texts(spark, name):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "a<|endoftext|>b"),
        (5, generate_text(5, 30_000)),
    ]
    rows += [(6, "x" * 40_000), (7, "twice"), (7, "twice")]
    path = get_tokenizer_path(name)
    encode = load_reference_encoder(path)

    docs_df = token_counts.with_token_counts(create_texts_df(spark, rows), path)
    expected = [
        (doc_id, text, len(encode(text or "")), encode(text or ""))
        for doc_id, text in rows
    ]
    assert_same_rows(token_counts.with_token_ids(docs_df, path), expected)


def test_empty_input_and_conflicting_columns(spark):
    path = get_tokenizer_path(TOKENIZER_FILES[0])
    assert (
        token_counts.with_token_counts(create_texts_df(spark, []), path).collect() == []
    )
    docs_df = with_conflicting_columns(create_texts_df(spark, [(1, "one two")]))
    result_df = token_counts.with_token_counts(docs_df, path)
    assert_columns_preserved(result_df, ["n_tokens"])
    assert result_df.first().n_tokens == 2


def test_rejects_unsupported_tokenizer_file_extension(spark):
    with pytest.raises(ValueError, match="must end in"):
        token_counts.with_token_counts(create_texts_df(spark, []), "vocabulary.txt")
