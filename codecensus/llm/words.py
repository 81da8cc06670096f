"""Split a batch of texts into words without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from codecensus.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    lengths_to_parent_indices,
)

WHITE_SPACE = b"\t\n\x0b\x0c\r "
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Regex for a word delimited by WHITE_SPACE.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOWER_CASE = bytes(range(256)).lower()
_WINDOW_MULTIPLIER = 0x2545F4914F6CDD1D


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, flattened in text order."""

    vocabulary: pa.LargeStringArray
    codes: np.ndarray  # each word's index in the vocabulary
    starts: np.ndarray  # each word's byte offset in concat_utf8(texts)
    bounds: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Unlike ``codes``, hashes are stable across batches."""
        distinct = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes.view(np.int64)[self.codes]

    def repeated_windows(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by a ``width``-gram that repeats within its text."""
        text_indices = lengths_to_parent_indices(self.counts)
        windows = window_hashes(splitmix64(text_indices << 32 | self.codes), width)
        starts = np.flatnonzero(
            text_indices[: len(windows)] == text_indices[width - 1 :]
        )
        starts = starts[np.argsort(windows[starts])]
        duplicates = np.flatnonzero(np.diff(windows[starts]) == 0)
        repeated_starts = np.concatenate([starts[duplicates], starts[duplicates + 1]])
        covered = np.zeros(len(text_indices), bool)
        for offset in range(width):
            covered[repeated_starts + offset] = True
        return covered


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the newline-terminated texts as UTF-8 bytes plus offsets, treating null as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def split_words(texts: pa.Array, separators: bytes, lower_case: bool = False) -> Words:
    """Split ``texts`` into words on ASCII ``separators``; ``lower_case`` affects A-Z only."""
    data, text_offsets = concat_utf8(texts)
    is_word_byte = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(b"\0" + data.translate(is_word_byte), bool)
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[::2], edges[1::2]
    word_bytes = data.translate(_LOWER_CASE if lower_case else None, separators)
    encoded = pa.LargeStringArray.from_buffers(
        len(starts),
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(word_bytes),
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_offsets)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), starts, bounds)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive 64-bit ``hashes``."""
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.int64)
    for offset in range(width):
        windows *= _WINDOW_MULTIPLIER
        windows += hashes[offset : offset + len(windows)]
    return splitmix64(windows)
