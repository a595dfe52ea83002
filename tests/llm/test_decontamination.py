import random

import pytest

from skyledger.llm.decontamination import find_contamination
from tests.builders import plan_of
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_clean_text


def benchmark(rows):
    return documents(rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("max_automaton_bytes", [1 << 20, 150])
def test_hits_match_brute_force_with_single_or_multiple_automata(max_automaton_bytes):
    rng = random.Random(1)

    def generate_random_text(n_words):
        words = rng.choices(["a", "A", "b", "ab", "É", "é", "7"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [
        (item_id, generate_random_text(rng.randint(2, 7))) for item_id in range(12)
    ]
    items += [
        items[0],
        (3, generate_random_text(6)),
        (None, "7 7 7"),
        (20, None),
        (21, "?!"),
        (22, generate_clean_text(907, 5)),
    ]
    rows = [
        (doc_id, generate_random_text(rng.randint(1, 200))) for doc_id in range(100)
    ] + EDGE_CASE_ROWS
    result_df = find_contamination(
        documents(rows),
        benchmark(items),
        window=4,
        max_automaton_bytes=max_automaton_bytes,
    )

    expected = brute_force.compute_contamination(
        [text for _, text in rows], items, window=4
    )
    expected = [(doc_id, *findings) for (doc_id, _), findings in zip(rows, expected)]
    assert sort_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == sort_rows(expected)


def test_spans_index_original_text_and_cover_questions_and_answers(spark):
    item = "q", "Which river is longest?", "The Blue Öre"
    benchmark_df = spark.createDataFrame(
        [item], "item_id string, asked string, answer string"
    )
    text = "😀 née: WHICH river -- is\nlongest?! Not the blue Öres but (the blue Öre)."
    result_df = find_contamination(
        documents([(1, text)]), benchmark_df, ["asked", "answer"]
    )
    assert [text[start:end] for start, end in result_df.first().spans] == [
        "WHICH river -- is\nlongest",
        "the blue Öre",
    ]
    assert "Exchange" not in plan_of(result_df)


def test_handles_empty_inputs_and_conflicting_columns():
    result_df = find_contamination(
        documents([(1, "a b")], "N_HIT", "spans", "window", "a.b"), benchmark([])
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "window",
        "a.b",
        "n_words",
        "n_hit",
        "spans",
        "item_ids",
    ]
    assert sort_rows(result_df) == [(1, "a b", None, "theirs", "theirs", 2, 0, [], [])]
    assert find_contamination(documents([]), benchmark([(1, "a")])).isEmpty()
