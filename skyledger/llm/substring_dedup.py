"""Exact substring deduplication across documents, using a prefix-partitioned, word-level suffix tree.

Suffixes with a common prefix form a subtree that a task can build independently (Mansour et al., VLDB 2011).

1. Assign each suffix a variable-length prefix. It covers the words before the suffix's anchor (its minimizer: the
   n-gram with the smallest hash in the first ``window`` words) plus ``key_length`` words starting at the anchor.
   Suffixes under the same deep node therefore share a prefix.
2. Group prefixes by their last ``key_length`` words. Adjacent suffixes share an anchor, so they are shuffled to
   their group as one text segment rather than as one window per suffix.
3. Compute group sizes before shuffling any text. Groups confined to one document cannot contain a cross-document
   repeat. Groups too large for a task have their segments deduplicated and their prefixes extended until they fit.
4. Build the subtrees from the actual words. Internal nodes of depth at least ``window`` give the maximal repeats,
   and every occurrence outside the earliest document is removed. Hashes are only used for partitioning, so the
   result is exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    to_list_array,
    counts_to_offsets,
    ranges,
    sum_per_row,
    compute_slice_bounds,
    split_words,
    to_struct_array,
    hash_words,
)
from skyledger.llm.columns import (
    complement_spans,
    let,
    slice_array,
    make_struct,
    document_join_key,
    total,
    unpack_row,
    with_struct_fields,
    split_on_whitespace,
)
from skyledger.llm.suffix_tree import SuffixTree
from skyledger.llm.tasks import (
    BatchIterator,
    map_partitions,
    map_text_batches,
    stage_and_clean_shuffle,
)
from skyledger.operators.joins import join_lookup
from skyledger.operators.keyed import union_by_name
from skyledger.storage.scratch import stage

WINDOW_WORDS = 50
MAX_GROUP_WORDS = 1 << 19

_ANCHOR_WORDS = 8
_REACH_GROWTH = 3
_TREE_BYTES = 1 << 20
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_LOW_HALF = np.uint64(0xFFFFFFFF)
_OUTLINE = "array<struct<start: int, words: int, prefix: long>>"
_SPANS = "row struct<doc_id: long, digest: long>, start int, end int"


def _reduce_sliding_windows(values: np.ndarray, length: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by combining pairs of growing, possibly overlapping windows."""
    covered = 1
    while covered < length:
        shift = min(covered, length - covered)
        values = combine(values[:-shift], values[shift:])
        covered = covered + shift
    return values


def _hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    return _reduce_sliding_windows(
        hashes,
        length,
        lambda left, right: (left ^ left >> np.uint64(29)) * _MIXER + right,
    )


def _compute_prefix_runs(texts: pa.Array, window: int, key_length: int) -> pa.Array:
    """Return each text's runs of consecutive same-group suffixes: ``start``, length in ``words`` and ``prefix``."""
    words, counts = split_words(texts)
    hashes = hash_words(words)
    suffix_counts = np.maximum(counts - window + 1, 0)
    positions = ranges(counts_to_offsets(counts)[:-1], suffix_counts)
    starts = ranges(0, suffix_counts)

    anchor_words = min(_ANCHOR_WORDS, window)
    ngram_hashes = _hash_ngrams(hashes, anchor_words)
    indexed_hashes = ngram_hashes & ~_LOW_HALF | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    anchors = (
        _reduce_sliding_windows(indexed_hashes, window - anchor_words + 1, np.minimum)[
            positions
        ]
        & _LOW_HALF
    ).astype(np.int64)
    key_hashes = (
        ngram_hashes if key_length == anchor_words else _hash_ngrams(hashes, key_length)
    )
    prefixes = key_hashes[np.minimum(anchors, positions + window - key_length)].view(
        np.int64
    )

    is_run_start = starts == 0
    is_run_start[1:] |= prefixes[1:] != prefixes[:-1]
    # Periodic text can stay in one group indefinitely, so split long runs to cap each segment at three windows.
    is_run_start = (
        ranges(0, np.diff(np.flatnonzero(is_run_start), append=len(is_run_start)))
        % (2 * window)
        == 0
    )
    lengths = (
        np.diff(np.flatnonzero(is_run_start), append=len(is_run_start)) + window - 1
    )
    runs = to_struct_array(
        start=starts[is_run_start].astype(np.int32),
        words=lengths.astype(np.int32),
        prefix=prefixes[is_run_start],
    )
    return to_list_array(runs, sum_per_row(is_run_start, suffix_counts))


def _extract_shared_passages(
    passages: DataFrame, window: int, key_length: int
) -> DataFrame:
    """Extract the segments of ``passages`` (``row``, word ``offset``, ``text``) whose group spans multiple documents.

    The output has the same columns, plus the group's ``prefix`` and its size in ``group_words``.
    """
    runs = map_text_batches(
        lambda texts: _compute_prefix_runs(texts, window, key_length), _OUTLINE
    )
    prefix_runs = stage(passages.select("row", "offset", F.inline(runs)))
    groups = prefix_runs.groupBy("prefix").agg(
        F.sum("words").alias("group_words"),
        (F.min("row.doc_id") < F.max("row.doc_id")).alias("shared"),
    )
    shared_runs = prefix_runs.join(
        stage_and_clean_shuffle(groups.filter("shared").drop("shared")), "prefix"
    )
    runs_by_passage = shared_runs.groupBy("row", "offset").agg(
        F.collect_set(F.struct("start", "words", "prefix", "group_words"))
    )

    def extract_segments(words: Column) -> Column:
        def build_segment(run: Column) -> Column:
            text = F.array_join(
                slice_array(words, run["start"], run["start"] + run["words"]), " "
            )
            offset = F.col("offset") + run["start"]
            return make_struct(
                offset=offset,
                text=text,
                prefix=run["prefix"],
                group_words=run["group_words"],
            )

        return F.transform("runs", build_segment)

    with_runs = passages.join(
        stage_and_clean_shuffle(runs_by_passage.toDF("row", "offset", "runs")),
        ["row", "offset"],
    )
    return stage_and_clean_shuffle(
        with_runs.select(
            "row", F.inline(let(split_on_whitespace("text"), extract_segments))
        )
    )


def _deduplicate_passages(stretches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical segments, which would produce the same suffix tree leaves.

    Returns the spans of the duplicates in later documents, and the segments from the earliest document.
    """
    hashed = stretches.select(
        "row", "offset", "text", F.unhex(F.sha2("text", 256)).alias("content")
    )
    earliest = hashed.groupBy("content").agg(F.min("row.doc_id").alias("earliest"))
    is_duplicate = F.col("row.doc_id") > F.col("earliest")
    end = F.col("offset") + F.size(F.split("text", " "))
    columns = (
        "row",
        "offset",
        end.alias("end"),
        F.when(~is_duplicate, F.col("text")).alias("text"),
    )
    flagged = stage_and_clean_shuffle(
        join_lookup(hashed, earliest, ["content"]).select(*columns)
    )
    spans = flagged.filter("text IS NULL").select(
        "row", F.col("offset").alias("start"), "end"
    )
    return spans, flagged.filter("text IS NOT NULL").drop("end").distinct()


def _rebatch_by_prefix(batches: BatchIterator) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``prefix`` into small batches without splitting a group."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        prefixes, start = rows["prefix"].to_numpy(), 0
        for bound in compute_slice_bounds(rows["text"], _TREE_BYTES)[1:]:
            end = int(np.searchsorted(prefixes, prefixes[bound - 1]))
            if end > start:
                yield rows[start:end]
                start = end
        pending = [rows[start:]]
    yield from filter(len, pending)


def _repeats_in_subtrees(stretches: DataFrame, window: int) -> DataFrame:
    def find_repeats(batches: BatchIterator) -> BatchIterator:
        for rows in _rebatch_by_prefix(batches):
            words, counts = split_words(rows["text"])
            tree = SuffixTree(words.indices.to_numpy(), counts, window)
            lengths = tree.longest_earlier_repeat(
                rows["row"].field("doc_id").to_numpy()
            )

            # Sort by text position and drop repeats that are fully contained in a preceding one.
            positions = counts_to_offsets(counts)[tree.rows] + tree.starts
            leaves = np.flatnonzero(lengths)
            leaves = leaves[np.argsort(positions[leaves])]
            leaves = leaves[
                np.diff(np.maximum.accumulate((positions + lengths)[leaves]), prepend=0)
                > 0
            ]
            matches = rows.select(["row", "offset"]).take(tree.rows[leaves])
            starts = (matches["offset"].to_numpy() + tree.starts[leaves]).astype(
                np.int32
            )
            ends = starts + lengths[leaves].astype(np.int32)
            yield pa.record_batch({"row": matches["row"], "start": starts, "end": ends})

    return map_partitions(
        stretches.repartition("prefix").sortWithinPartitions("prefix"),
        find_repeats,
        _SPANS,
    )


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, max_group_words: int = MAX_GROUP_WORDS
) -> DataFrame:
    """Return the sorted word ``spans`` of each document that also occur in an earlier document.

    The result is keyed by ``row`` (see ``document_join_key``) and omits documents with no repeated spans.
    """
    passages = docs.filter("doc_id IS NOT NULL").select(
        document_join_key().alias("row"), F.lit(0).alias("offset"), "text"
    )
    key_lengths = [min(_ANCHOR_WORDS, window)]
    while key_lengths[-1] < window:
        key_lengths.append(min(key_lengths[-1] * _REACH_GROWTH, window))

    bounded_segments, duplicate_spans = [], []
    for key_length in key_lengths:
        segments = _extract_shared_passages(passages, window, key_length)
        bounded_segments.append(
            segments.filter(F.col("group_words") <= max_group_words)
        )
        oversized = segments.filter(F.col("group_words") > max_group_words)
        if oversized.isEmpty():
            break
        spans, passages = _deduplicate_passages(oversized)
        duplicate_spans.append(spans)
    else:
        # Each group is now a single window, and deduplication has left it one document per segment length.
        bounded_segments.append(_extract_shared_passages(passages, window, window))

    spans = union_by_name(
        [
            _repeats_in_subtrees(
                union_by_name(bounded_segments).drop("group_words"), window
            ),
            *duplicate_spans,
        ]
    )
    spans_by_row = spans.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    return stage_and_clean_shuffle(spans_by_row)


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, max_group_words: int = MAX_GROUP_WORDS
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Adds ``n_words`` and ``n_removed``. Words are matched exactly against the original input, so a passage is kept in
    its first document even if it repeats there. Retained words keep their trailing whitespace, and texts with nothing
    to remove (including nulls) are unchanged. Rows with equal ids are not deduplicated against each other, and rows
    with a null id are excluded from matching. ``max_group_words`` controls subtree size without affecting the result.
    """
    packed = docs.select(
        document_join_key().alias("row"), F.struct("*").alias("document")
    )
    with_spans = packed.join(
        find_repeated_spans(docs, window, max_group_words), "row", "left"
    )
    text = F.col("document")["text"]

    def remove_spans(words: Column) -> Column:
        def rebuild_text(kept_spans: Column) -> Column:
            word_slices = F.transform(
                kept_spans, lambda span: slice_array(words, span["start"], span["end"])
            )
            n_removed = F.size(words) - total(
                kept_spans, lambda span: span["end"] - span["start"]
            )
            counts = {
                "n_words": F.size(words).cast("long"),
                "n_removed": n_removed.cast("long"),
            }
            return make_struct(text=F.array_join(F.flatten(word_slices), ""), **counts)

        return let(complement_spans(F.col("spans"), F.size(words)), rebuild_text)

    unchanged = make_struct(
        text=text,
        n_words=F.size(split_on_whitespace(text)).cast("long"),
        n_removed=F.lit(0).cast("long"),
    )
    words_with_whitespace = F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0)
    result = F.when(F.col("spans").isNull(), unchanged).otherwise(
        let(words_with_whitespace, remove_spans)
    )
    return unpack_row(
        with_struct_fields(with_spans.select("document", "spans"), result).drop(
            "spans"
        ),
        "document",
    )
