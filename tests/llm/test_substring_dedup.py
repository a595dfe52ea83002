import random

import numpy as np
import pytest

from skyledger.llm import substring_dedup
from skyledger.llm.substring_dedup import remove_repeated_spans
from skyledger.llm.suffix_tree import SuffixTree
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_clean_text


@pytest.mark.parametrize("seed", range(5))
def test_suffix_tree_maximal_repeats_match_brute_force(seed):
    rng = random.Random(seed)
    texts = [[rng.randrange(2) for _ in range(rng.randint(3, 25))] for _ in range(8)]
    texts.append(texts[0])
    occurrences = {}
    for row, text in enumerate(texts):
        padded_text = [f"start {row}", *text, f"end {row}"]
        for length in range(3, len(text) + 1):
            for start, repeat in enumerate(brute_force.windows(text, length)):
                occurrences.setdefault(repeat, []).append(
                    ((row, start), padded_text[start], padded_text[start + length + 1])
                )
    positions_and_contexts = {
        repeat: list(map(set, zip(*matches))) for repeat, matches in occurrences.items()
    }
    expected = [
        (len(repeat), sorted(positions))
        for repeat, (positions, *contexts) in positions_and_contexts.items()
        if min(map(len, contexts)) > 1
    ]

    tree = SuffixTree(
        np.concatenate(texts), np.array(list(map(len, texts))), min_depth=3
    )
    leaves = list(zip(tree.rows.tolist(), tree.starts.tolist()))
    nodes = [
        (depth, *node)
        for depth, *leaf_ranges in tree.maximal_repeats()
        for node in zip(*leaf_ranges)
    ]
    assert sorted(
        (depth, sorted(leaves[first_leaf : first_leaf + size]))
        for depth, first_leaf, size in nodes
    ) == sorted(expected)


def assert_equals_brute_force(rows, window, **options):
    result_rows = remove_repeated_spans(documents(rows), window, **options).collect()
    deduplicated_words = brute_force.remove_duplicate_spans(rows, window)
    expected = [
        (doc_id, len(brute_force.words(text)), len(words), words)
        for (doc_id, text), words in zip(rows, deduplicated_words)
    ]
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_words - row.n_removed,
            brute_force.words(row.text),
        )
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert any(0 < row.n_removed < row.n_words for row in result_rows)


@pytest.mark.parametrize("window", [3, 12])
def test_overlapping_repeats_match_brute_force(window):
    rng = random.Random(window)
    vocabulary = "ab" if window > 8 else "abcdefghij"
    rows = [
        (rng.randrange(60), " ".join(rng.choices(vocabulary, k=rng.randint(0, 150))))
        for _ in range(80)
    ]
    assert_equals_brute_force(rows, window)


def test_removes_repeats_of_at_least_fifty_words_including_edge_case_rows():
    source_words = generate_clean_text(907, 40_000).split()
    rows = [
        (n, f"{generate_clean_text(n)} {' '.join(source_words[-n * 100 :][:n])} end")
        for n in (49, 50, 51, 300)
    ]
    rows += [
        (1, f"{generate_clean_text(1)} {generate_clean_text(1)}"),
        (2, generate_clean_text(900)),
        (None, generate_clean_text(1)),
    ]
    rows += [(3, "la " * 700), (4, "la " * 60 + "end")]
    assert_equals_brute_force(
        [
            *rows,
            *EDGE_CASE_ROWS,
            (910, generate_clean_text(906)),
            (910, generate_clean_text(906)),
        ],
        50,
    )


def test_skewed_groups_are_split_to_fit_max_group_words(monkeypatch, as_if_huge):
    original_repeats_in_subtrees = substring_dedup._repeats_in_subtrees
    max_group_sizes = []

    def spy_repeats_in_subtrees(segments_df, window):
        group_sizes_df = (
            segments_df.selectExpr("prefix", "size(split(text, ' ')) AS words")
            .groupBy("prefix")
            .sum("words")
        )
        max_group_sizes.append(max(n_words for _, n_words in group_sizes_df.collect()))
        return original_repeats_in_subtrees(segments_df, window)

    monkeypatch.setattr(
        substring_dedup, "_repeats_in_subtrees", spy_repeats_in_subtrees
    )
    rows = [
        (
            n,
            f"{generate_clean_text(n, 30)} {generate_clean_text(0, 26)} {generate_clean_text(-n - 500, 30)}",
        )
        for n in range(1, 150)
    ]
    assert_equals_brute_force(
        rows + [(n, generate_clean_text(999)) for n in range(200, 280)],
        20,
        max_group_words=1000,
    )
    assert max_group_sizes[0] <= 1000


def test_preserves_whitespace_and_other_columns():
    rows = [(1, " a b c\n"), (2, "x\ty\na  b\nc z\n"), (3, None)]
    result_df = remove_repeated_spans(
        documents(rows, "row", "spans", "document", "n_words"), window=3
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "row",
        "spans",
        "document",
        "n_words",
        "n_removed",
    ]
    assert sort_rows(
        result_df.select("doc_id", "text", "spans", "n_words", "n_removed")
    ) == [
        (1, " a b c\n", "theirs", 3, 0),
        (2, "x\ty\nz\n", "theirs", 6, 3),
        (3, None, "theirs", 0, 0),
    ]


def test_empty_input_returns_no_rows():
    assert remove_repeated_spans(documents([])).isEmpty()
