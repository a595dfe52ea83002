import pickle

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.batches import split_words
from skyledger.llm.word_automaton import NO_MATCH, WordAutomaton
from tests.llm import brute_force
from tests.llm.corpus import generate_clean_text


def to_text_array(sequences):
    return pa.array(map(" ".join, sequences), pa.string())


@settings(max_examples=150, deadline=None, database=None)
@given(
    phrases=st.lists(st.text("abc", min_size=1, max_size=7), max_size=12, unique=True),
    texts=st.lists(
        st.builds(
            lambda text, n_repeats: text * n_repeats,
            st.text("abcd"),
            st.integers(1, 40),
        ),
        max_size=5,
    ),
)
def test_finds_all_matches_across_lane_boundaries_but_not_across_texts(phrases, texts):
    automaton = WordAutomaton(to_text_array(phrases))
    longest_matches = automaton.scan(*split_words(to_text_array(texts)))
    prefixes = [text[: position + 1] for text in texts for position in range(len(text))]
    suffix_matches = [
        sorted(filter(prefix.endswith, phrases), key=len) for prefix in prefixes
    ]
    assert longest_matches.tolist() == [
        phrases.index(matches[-1]) if matches else NO_MATCH
        for matches in suffix_matches
    ]
    for phrase_id, expected in dict(zip(longest_matches, suffix_matches)).items():
        if expected:
            assert automaton.with_endings(np.array([phrase_id])).tolist() == sorted(
                map(phrases.index, expected)
            )


def test_matches_phrase_longer_than_scan_lane():
    words = generate_clean_text(1, 1000).split()
    longest_matches = WordAutomaton(to_text_array([words[50:450]])).scan(
        *split_words(to_text_array([words]))
    )
    assert np.flatnonzero(longest_matches != NO_MATCH).tolist() == [449]


def test_serialized_automaton_size_is_bounded_relative_to_phrases():
    phrases = to_text_array(
        set(brute_force.windows(generate_clean_text(2, 20_000).split(), 10))
    )
    assert len(pickle.dumps(WordAutomaton(phrases))) < 2.5 * phrases.nbytes
