"""Arrow and NumPy helpers for the work inside a task.

Many short sequences are held as one flat array and the ``counts`` of its rows.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 64


def compute_slice_bounds(values: pa.Array, max_bytes: int = SLICE_BYTES) -> list[int]:
    """Row numbers, from 0 to the end, that cut texts or blobs into runs of about ``max_bytes``; no row is cut."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    return [
        *np.flatnonzero(
            np.diff(counts_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
        ).tolist(),
        len(values),
    ]


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """The texts in runs whose temporary arrays stay small, with null as the empty text."""
    for start, end in pairwise(compute_slice_bounds(texts, max_bytes)):
        yield texts[start:end].fill_null("")


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts or blobs, without copying them, and the count of each row."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value per row, holding the raw bytes of that row's ``values``."""
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(counts) * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words between ASCII white space, coded by a dictionary of the distinct ones, and each text's count."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten().dictionary_encode(), words.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    distinct = np.fromiter(
        map(xxh64_intdigest, to_bytes_list(words.dictionary)),
        np.uint64,
        len(words.dictionary),
    )
    return distinct[words.indices.to_numpy()]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each row starts in the flat array, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """The row of each element of the flat array."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each pair, one after another."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def sum_per_row(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each row of a flat integer array."""
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])
