"""N-best SentencePiece segmentation and decoding of whole documents, without a shuffle.

Text is not normalised apart from the usual leading space, and every segmentation decodes to exactly the input.
Text is split at boundaries that no piece can span, roughly into words, so its lattice is a chain of word lattices.
Each distinct word is scored once with Viterbi. The n best paths can differ from the best only in the n - 1 words
with the smallest margin over their second-best path, so the backward A* search covers only those words, regardless
of document length.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    counts_to_offsets,
    sum_per_row,
    to_struct_array,
    iter_text_slices,
)
from skyledger.llm.columns import let, make_struct, with_struct_fields
from skyledger.llm.piece_lattice import Lattice, PieceModel
from skyledger.llm.tasks import map_text_batches, broadcast_model

N_BEST = 4

_SPACE = ord(" ")
_SLICE_BYTES = 8 << 20
_LATTICE_BYTES = 1 << 20
_DECODE_BATCH_SIZE = 256
_EDIT_ARROW_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_ARROW_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_ARROW_TYPE)})
)
_SEGMENTATION_SCHEMA = """
    ids array<int>, score double,
    alternatives array<struct<score: double, edits: array<struct<start: int, end: int, ids: array<int>>>>>,
    lossless boolean
"""


def _pretokenise(
    model: PieceModel, texts: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at boundaries that no piece can span. Return the resulting words and the word count per text."""
    data, sizes = flatten_bytes(texts)
    data = np.insert(data, counts_to_offsets(sizes)[:-1][sizes > 0], _SPACE)
    text_offsets = counts_to_offsets(sizes + (sizes > 0))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.may_join[data[:-1], data[1:]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, np.diff(boundaries)).dictionary_encode(), np.diff(
        np.searchsorted(boundaries, text_offsets)
    )


def _find_best_paths(
    model: PieceModel, words: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each word's best path as binary-packed ids, its score, and its margin over the second-best path."""
    ids = [pa.array([], pa.binary())]
    scores = [[]]
    margins = [[]]
    for batch in iter_text_slices(words, _LATTICE_BYTES):
        lattice = Lattice(model, *flatten_bytes(batch))
        ids.append(to_binary_array(*lattice.best_paths()))
        scores.append(lattice.forward[lattice.ends])
        margins.append(lattice.lead[lattice.ends])
    return pa.concat_arrays(ids), np.concatenate(scores), np.concatenate(margins)


def _iter_alternative_paths(
    lattice: Lattice, chunks: range, spans: list, ids: np.ndarray, score: float
) -> Iterator[tuple]:
    """Yield alternative paths through a document's candidate words as edits to their ``spans`` in the best ``ids``."""
    best_path = [ids[start:end].tolist() for start, end in spans]
    for loss, path in lattice.paths_by_score(chunks) if chunks else ():
        if edits := [
            (*span, pieces)
            for span, pieces, best_pieces in zip(spans, path, best_path)
            if pieces != best_pieces
        ]:
            yield score - loss, edits


def _segment_batch(model: PieceModel, texts: pa.Array, n_best: int) -> pa.StructArray:
    words, n_words = _pretokenise(model, texts)
    word_indices = words.indices.to_numpy()
    word_offsets = counts_to_offsets(n_words)
    packed_ids, word_scores, margins = _find_best_paths(model, words.dictionary)
    data, sizes = flatten_bytes(packed_ids.take(word_indices))
    ids = data.view(np.int32)
    id_offsets = counts_to_offsets(sizes // 4)
    scores = np.diff(np.append(0, np.cumsum(word_scores[word_indices]))[word_offsets])

    candidate_positions = [
        start
        + np.sort(
            np.argsort(margins[word_indices[start:end]], kind="stable")[: n_best - 1]
        )
        for start, end in zip(word_offsets, word_offsets[1:])
    ]
    lattice = Lattice(
        model,
        *flatten_bytes(
            words.dictionary.take(word_indices[np.concatenate(candidate_positions)])
        ),
    )
    alternatives, chunk_start = [], 0
    for positions, doc_offset, score in zip(
        candidate_positions, id_offsets[word_offsets], scores.tolist()
    ):
        spans = list(
            zip(
                (id_offsets[positions] - doc_offset).tolist(),
                (id_offsets[positions + 1] - doc_offset).tolist(),
            )
        )
        paths = _iter_alternative_paths(
            lattice,
            range(chunk_start, chunk_start + len(positions)),
            spans,
            ids[doc_offset:],
            score,
        )
        alternatives.append(list(islice(paths, n_best - 1)))
        chunk_start += len(positions)

    best_ids = to_list_array(ids, np.diff(id_offsets[word_offsets]))
    lossless = pc.equal(_decode(model, best_ids), texts.cast(pa.binary()))
    return to_struct_array(
        ids=best_ids,
        score=scores,
        alternatives=pa.array(alternatives, _ALTERNATIVES_ARROW_TYPE),
        lossless=lossless,
    )


def _decode(model: PieceModel, ids: pa.ListArray) -> pa.Array:
    piece_bytes = pa.array(model.spellings, pa.binary())
    texts = [pa.array([], pa.binary())]
    for start in range(0, len(ids), _DECODE_BATCH_SIZE):
        batch = ids[start : start + _DECODE_BATCH_SIZE]
        data, sizes = flatten_bytes(piece_bytes.take(batch.flatten()).fill_null(b""))
        decoded = to_binary_array(
            data, sum_per_row(sizes, batch.value_lengths().fill_null(0).to_numpy())
        )
        texts.append(
            pc.if_else(
                pc.starts_with(decoded, " "),
                pc.binary_replace_slice(decoded, 0, 1, b""),
                decoded,
            )
        )
    return pa.concat_arrays(texts)


def segment_documents(
    docs: DataFrame, model_file: str, n_best: int = N_BEST
) -> DataFrame:
    """Add the ``n_best`` segmentations of each ``text`` using the SentencePiece model in ``model_file``.

    ``ids`` is the best segmentation, ``score`` its log-probability, and ``lossless`` whether it decodes to the text.
    ``alternatives`` lists up to ``n_best - 1`` further segmentations, best first. Each has a ``score`` and ``edits``
    that replace ``ids[start:end]`` with other ids; use ``nth_best_ids`` to apply them. Tie-breaking depends only on
    the text. Null or empty text yields no ids, a score of 0 and no alternatives.

    For a BPE model this is the most likely segmentation, which may differ from the result of applying its merges.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    model = broadcast_model(docs.sparkSession, PieceModel(model_file))
    text = F.make_valid_utf8("text")
    segmentation = map_text_batches(
        lambda texts: _segment_batch(model.value, texts, n_best),
        _SEGMENTATION_SCHEMA,
        text,
        _SLICE_BYTES,
    )
    return with_struct_fields(docs, segmentation)


def nth_best_ids(rank: int) -> Column:
    """Return the ids at the 1-based ``rank`` in the output of ``segment_documents``, or null if there is no such rank."""
    ids = F.col("ids")

    def apply_edits(edits: Column) -> Column:
        def splice_edit(edit: Column, i: Column) -> Column:
            next_start = F.coalesce(F.get(edits, i + 1)["start"], F.size(ids))
            return F.concat(
                edit["ids"], F.slice(ids, edit["end"] + 1, next_start - edit["end"])
            )

        return F.concat(
            F.slice(ids, 1, F.get(edits, 0)["start"]),
            F.flatten(F.transform(edits, splice_edit)),
        )

    return (
        ids if rank == 1 else let(F.get("alternatives", rank - 2)["edits"], apply_edits)
    )


def decode(df: DataFrame, model_file: str, ids: Column | str = "ids") -> DataFrame:
    """Decode a column of piece ids and add the text as ``decoded``.

    A null array decodes to an empty string. Null ids and control pieces are skipped, invalid UTF-8 is replaced with
    U+FFFD, and an out-of-vocabulary id raises an error.
    """
    model = broadcast_model(df.sparkSession, PieceModel(model_file))

    @F.arrow_udf("binary")
    def decode_udf(batch: pa.Array) -> pa.Array:
        return _decode(model.value, batch)

    return with_struct_fields(
        df, make_struct(decoded=F.make_valid_utf8(decode_udf(ids).cast("string")))
    )
