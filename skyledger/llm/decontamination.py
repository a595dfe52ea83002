"""Find benchmark passages in a corpus with an Aho-Corasick automaton, in one pass and without a shuffle.

Questions, answers and documents share one normalisation: A to Z are lowercased, and non-alphanumeric ASCII
characters separate words. Matching therefore ignores case, punctuation and line breaks.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    ranges,
    compute_slice_bounds,
    split_words,
)
from skyledger.llm.columns import (
    ascii_lower,
    slice_array,
    unpack_row,
    with_struct_fields,
)
from skyledger.llm.tasks import broadcast_model
from skyledger.llm.word_automaton import NO_MATCH, WordAutomaton
from skyledger.operators.joins import join_lookup
from skyledger.operators.keyed import union_by_name
from skyledger.storage.scratch import stage

WINDOW_WORDS = 10
# In each Python worker, an automaton uses about 2 bytes per byte of window text, or 8 for one-letter words.
MAX_AUTOMATON_BYTES = 64 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPACE = ord(" ")
_NORMALISATION_TABLE = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() else _SPACE
        for byte in bytes(range(256)).lower()
    ],
    "u1",
)

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_MATCHES_SCHEMA = (
    f"n_words long, n_hit long, spans {_SPANS_SCHEMA}, item_ids array<string>"
)
_MATCHES_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "item_ids": pa.list_(pa.string()),
    }
)


def extract_benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], window: int
) -> DataFrame:
    """Return the distinct normalised word n-grams per ``item_id``. A field shorter than ``window`` is one n-gram."""
    texts = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    )
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_WORD_PATTERN), 0)
    items = texts.select("item_id", words.alias("words")).filter("size(words) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    windows = F.transform(
        starts,
        lambda start: F.array_join(
            slice_array(F.col("words"), start, start + window), " "
        ),
    )
    return items.select(F.explode(windows).alias("window"), "item_id").distinct()


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start indices and exclusive end indices of the runs of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


class _BenchmarkScanner:
    """Matches texts against benchmark windows and maps each matched window to its source items."""

    def __init__(self, windows: pa.Table):
        items_by_window = windows.group_by("window").aggregate(
            [("item_id", "distinct")]
        )
        self._automaton = WordAutomaton(
            items_by_window["window"].combine_chunks().cast(pa.string())
        )
        self._item_ids = items_by_window["item_id_distinct"].combine_chunks()

    def findings(
        self, texts: pa.Array, spans: pa.Array, item_ids: pa.Array
    ) -> pa.Array:
        """Return the matches for each text, merged with the ``spans`` and ``item_ids`` from previous passes."""
        data, sizes = flatten_bytes(texts.fill_null(""))
        words, counts = split_words(
            to_binary_array(_NORMALISATION_TABLE.take(data), sizes).view(pa.string())
        )
        matches = np.split(self._automaton.scan(words, counts), np.cumsum(counts))
        rows = zip(
            np.split(data, np.cumsum(sizes)),
            matches,
            spans.to_pylist(),
            item_ids.to_pylist(),
        )
        return pa.array([self._located(*row) for row in rows], _MATCHES_ARROW_TYPE)

    def _located(
        self,
        text_bytes: np.ndarray,
        matches: np.ndarray,
        spans: list[dict],
        item_ids: list[str],
    ) -> tuple:
        """Build the match result for one text from its bytes and the longest window ending at each word."""
        match_ends = np.flatnonzero(matches != NO_MATCH)
        if not len(match_ends) and not spans:
            return len(matches), 0, [], []

        # Normalisation preserves byte offsets, so the n-th word is the n-th run of non-space normalised bytes.
        code_point_offsets = counts_to_offsets((text_bytes & 0xC0) != 0x80)
        word_starts, word_ends = code_point_offsets[
            _find_true_runs(_NORMALISATION_TABLE.take(text_bytes) != _SPACE)
        ]

        window_ids = matches[match_ends]
        is_matched = np.zeros(len(matches), bool)
        lengths = self._automaton.lengths[window_ids]
        is_matched[ranges(match_ends + 1 - lengths, lengths)] = True
        for span in spans:
            is_matched[
                slice(*np.searchsorted(word_starts, [span["start"], span["end"]]))
            ] = True
        run_starts, run_ends = _find_true_runs(is_matched)
        merged_spans = list(
            zip(word_starts[run_starts].tolist(), word_ends[run_ends - 1].tolist())
        )
        matched_item_ids = (
            self._item_ids.take(self._automaton.with_endings(window_ids))
            .flatten()
            .unique()
        )
        return (
            len(matches),
            int(is_matched.sum()),
            merged_spans,
            sorted({*item_ids, *matched_item_ids.to_pylist()}),
        )


def _match_windows(
    windows: DataFrame,
    text: Column | str,
    spans: Column | None = None,
    item_ids: Column | None = None,
) -> Column:
    """Match ``text`` against ``windows`` with one automaton, merging in ``spans`` and ``item_ids`` from other passes."""
    scanner = broadcast_model(
        windows.sparkSession, _BenchmarkScanner(windows.toArrow())
    )

    @F.arrow_udf(_MATCHES_SCHEMA)
    def scan_texts(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for start, end in pairwise(compute_slice_bounds(columns[0])):
                yield scanner.value.findings(*(column[start:end] for column in columns))

    previous_matches = (
        F.lit(spans).cast(_SPANS_SCHEMA),
        F.lit(item_ids).cast("array<string>"),
    )
    return scan_texts(
        text, *(F.coalesce(column, F.array()) for column in previous_matches)
    )


def _scan_in_multiple_passes(
    docs: DataFrame, window_shards: Sequence[DataFrame]
) -> DataFrame:
    """Scan the corpus once per shard. All passes but the last stage only their matches, deduplicated by text."""
    digest = F.sha2("text", 256).alias("digest")

    def stage_matches(windows: DataFrame) -> DataFrame:
        matched = with_struct_fields(
            docs.select("text"), _match_windows(windows, "text")
        ).filter("n_hit > 0")
        return stage(matched.select(digest, "spans", "item_ids").distinct())

    aggregations = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("spans", "item_ids")
    )
    previous_matches = (
        union_by_name(map(stage_matches, window_shards[:-1]))
        .groupBy("digest")
        .agg(*aggregations)
    )
    joined = join_lookup(
        docs.select(digest, F.struct("*").alias("document")),
        previous_matches,
        ["digest"],
        "left",
    )
    final_matches = _match_windows(
        window_shards[-1], F.col("document")["text"], F.col("spans"), F.col("item_ids")
    )
    return unpack_row(
        with_struct_fields(joined.drop("digest"), final_matches), "document"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with passages that also occur in the ``benchmark`` ``fields`` (e.g. question, answer).

    Adds ``n_words``; ``n_hit``, the number of words covered by a match of ``window`` consecutive benchmark words;
    ``spans``, the runs of matched words as code-point offsets into the original text, end exclusive; and
    ``item_ids``, the distinct ids of the matched items, sorted as strings.

    Null or empty text, on either side, has no words and matches nothing. An item with a null ``item_id`` still
    matches but is omitted from ``item_ids``. Duplicate items count once, and an empty benchmark matches nothing.

    The size of the benchmark windows is checked before broadcasting. If it exceeds ``max_automaton_bytes``, they
    are sharded across several automata of about that size, which take one pass each and give the same result.
    """
    windows = stage(extract_benchmark_windows(benchmark, fields, window))
    total_bytes = (
        windows.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "window", "item_id")))
        ).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / max_automaton_bytes)
    shard_id = F.pmod(F.xxhash64("window", "item_id"), F.lit(num_shards))
    if num_shards > 1:
        return _scan_in_multiple_passes(
            docs, [windows.filter(shard_id == i) for i in range(num_shards)]
        )
    return with_struct_fields(docs, _match_windows(windows, "text"))
