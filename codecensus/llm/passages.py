"""Split texts into passages and extract a fixed-length feature vector for each."""

import string

import numpy as np
import pyarrow as pa

from codecensus.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from codecensus.llm.attention import Bags
from codecensus.llm.words import WHITE_SPACE, concat_utf8, split_words

PASSAGE_WORDS = 64

# A byte's class id is its index in this list; unlisted bytes share one additional class.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    *(bytes([byte]) for byte in b" \n" + string.punctuation.encode()),
]
_CLASS_OF_BYTE = bytes(
    next(
        (idx for idx, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_WORD_BUCKETS = 64
_PHRASE_WORDS = 3

NUM_FEATURES = len(_BYTE_CLASSES) + 1 + _WORD_BUCKETS + 5


def extract_passage_features(texts: pa.Array) -> Bags:
    """Return one bag per text, with ``NUM_FEATURES`` features for each evenly sized passage.

    The features are character class frequencies, hashed word frequencies, three repetition metrics
    and two length metrics. Every word belongs to a passage; a text without words yields one empty
    passage.
    """
    words = split_words(texts, WHITE_SPACE, lower_case=True)
    text_bytes, text_offsets = concat_utf8(texts)
    n_passages = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_idx = lengths_to_parent_indices(n_passages)
    passage_idx = concat_ranges(np.zeros_like(n_passages), n_passages)
    word_offsets = (
        words.bounds[text_idx]
        + passage_idx * words.counts[text_idx] // n_passages[text_idx]
    )
    byte_offsets = text_offsets[text_idx]
    byte_offsets[passage_idx > 0] = words.starts[word_offsets[passage_idx > 0]]
    n_words = np.diff(word_offsets, append=len(words.codes))
    n_bytes = np.diff(byte_offsets, append=len(text_bytes))

    def compute_sqrt_frequencies(
        lengths: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            lengths_to_parent_indices(lengths) * n_bins + bin_ids,
            minlength=len(lengths) * n_bins,
        )
        return np.sqrt(counts.reshape(-1, n_bins) / np.maximum(lengths, 1)[:, None])

    passage_word_keys = lengths_to_parent_indices(n_words) << 32 | words.codes
    features = np.column_stack(
        [
            compute_sqrt_frequencies(
                n_bytes,
                np.frombuffer(text_bytes.translate(_CLASS_OF_BYTE), np.uint8),
                len(_BYTE_CLASSES) + 1,
            ),
            compute_sqrt_frequencies(
                n_words, words.hashes() % _WORD_BUCKETS, _WORD_BUCKETS
            )
            / 4,
            compute_sqrt_frequencies(n_words, _equals_previous(passage_word_keys), 2)[
                :, 1
            ],
            compute_sqrt_frequencies(
                n_words, _equals_previous(np.sort(passage_word_keys)), 2
            )[:, 1],
            compute_sqrt_frequencies(n_words, words.repeated_windows(_PHRASE_WORDS), 2)[
                :, 1
            ],
            np.log1p(n_words) / np.log1p(PASSAGE_WORDS),
            np.log(n_bytes / np.maximum(n_words, 1)) / 2,
        ]
    )
    return Bags(features.astype(np.float32), lengths_to_offsets(n_passages))


def _equals_previous(values: np.ndarray) -> np.ndarray:
    is_repeat = np.ones(len(values), bool)
    is_repeat[find_run_offsets(values)[:-1]] = False
    return is_repeat
