"""Fixed-length text feature vectors built from character, word and repetition statistics."""

import string

import numpy as np
import pyarrow as pa

from skyledger.llm.batches import (
    flatten_bytes,
    counts_to_row_indices,
    split_words,
    hash_words,
)

# ASCII character classes. Non-ASCII bytes count as lowercase letters, and any other unlisted byte as a symbol.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:?'\"()-",
)
_NUM_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (n for n, chars in enumerate(_CHARACTER_CLASSES) if chr(byte) in chars),
            _NUM_CHARACTER_CLASSES - 1,
        )
        for byte in range(128)
    ]
    + [0] * 128,
    np.uint8,
)
_NUM_WORD_LENGTH_BINS = 12
_NUM_WORD_BUCKETS = 128
# Smoothing term added to every denominator, so one capital or repeat in a very short text does not inflate a ratio.
_DAMPING = 4

NUM_FEATURES = (
    _NUM_CHARACTER_CLASSES
    + _NUM_CHARACTER_CLASSES**2
    + _NUM_WORD_LENGTH_BINS
    + _NUM_WORD_BUCKETS
    + 3
)


def _relative_frequencies(
    values: np.ndarray, row_indices: np.ndarray, totals: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return each text's histogram of the values 0..n_bins-1, normalized by its smoothed total."""
    counts = np.bincount(
        row_indices * n_bins + values, minlength=len(totals) * n_bins
    ).reshape(-1, n_bins)
    return counts / (totals[:, None] + _DAMPING)


def _repetition_ratios(
    hashes: np.ndarray, row_indices: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Return the fractions of words that repeat the previous word, an earlier bigram and an earlier trigram."""
    repeat_rows = [
        row_indices[1:][
            (hashes[1:] == hashes[:-1]) & (row_indices[1:] == row_indices[:-1])
        ]
    ]
    ngram_hashes = hashes + row_indices.astype(np.uint64)
    for shift in (1, 2):
        ngram_hashes = (
            ngram_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[shift:]
        )
        valid_starts = np.flatnonzero(row_indices[shift:] == row_indices[:-shift])
        order = valid_starts[np.argsort(ngram_hashes[valid_starts])]
        repeat_rows.append(
            row_indices[order[1:][ngram_hashes[order[1:]] == ngram_hashes[order[:-1]]]]
        )
    return np.hstack(
        [_relative_frequencies(0, rows, n_words, 1) for rows in repeat_rows]
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``NUM_FEATURES`` ratios between 0 and 1 per text. An empty text yields all zeros."""
    data, n_bytes = flatten_bytes(texts)
    char_classes = _BYTE_TO_CLASS.take(data)
    byte_rows = counts_to_row_indices(n_bytes)
    is_same_row = byte_rows[1:] == byte_rows[:-1]
    class_bigrams = (char_classes[:-1] * _NUM_CHARACTER_CLASSES + char_classes[1:])[
        is_same_row
    ]

    words, n_words = split_words(texts)
    hashes = hash_words(words)
    word_rows = counts_to_row_indices(n_words)
    length_bins = (
        np.minimum(flatten_bytes(words.dictionary)[1], _NUM_WORD_LENGTH_BINS)[
            words.indices.to_numpy()
        ]
        - 1
    )
    feature_groups = (
        _relative_frequencies(char_classes, byte_rows, n_bytes, _NUM_CHARACTER_CLASSES),
        _relative_frequencies(
            class_bigrams,
            byte_rows[1:][is_same_row],
            n_bytes,
            _NUM_CHARACTER_CLASSES**2,
        ),
        _relative_frequencies(length_bins, word_rows, n_words, _NUM_WORD_LENGTH_BINS),
        _relative_frequencies(
            (hashes % _NUM_WORD_BUCKETS).astype(np.int64),
            word_rows,
            n_words,
            _NUM_WORD_BUCKETS,
        ),
        _repetition_ratios(hashes, word_rows, n_words),
    )
    return np.hstack(feature_groups, dtype=np.float32)
