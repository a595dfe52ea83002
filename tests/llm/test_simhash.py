import random

import pyarrow as pa
import pytest

from skyledger.llm import simhash
from skyledger.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    find_near_duplicate_groups,
)
from skyledger.storage.scratch import stage
from tests.builders import plan_of
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_clean_text,
    table,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def generate_fingerprint_cluster(rng, size, bit_positions, max_flips):
    center = rng.getrandbits(64)
    return [
        to_signed_int64(
            center
            ^ sum(
                1 << bit for bit in rng.sample(bit_positions, rng.randint(0, max_flips))
            )
        )
        for _ in range(size)
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_hamming_pairs_match_brute_force(distance):
    rng = random.Random(distance)
    fingerprints = [
        0,
        -1,
        1,
        -(2**63),
        *(
            value
            for _ in range(20)
            for value in generate_fingerprint_cluster(rng, 25, range(64), 3)
        ),
    ]
    pairs_df = find_hamming_pairs(table(fingerprint=pa.array(fingerprints)), distance)
    assert sort_rows(pairs_df) == sort_rows(
        brute_force.find_near_duplicate_pairs(fingerprints, distance)
    )


def test_skewed_bucket_is_split_instead_of_compared_pairwise(monkeypatch):
    rng = random.Random(5)
    original_verified_pairs = simhash._verified_pairs
    max_comparisons_per_call = []
    fingerprints = generate_fingerprint_cluster(rng, 600, [3, *range(32, 64)], 3)

    def spy_verified_pairs(members_df, distance):
        comparisons_df = members_df.groupBy("bucket").agg(
            simhash.F.expr("least(count_if(clear), count_if(set)) AS partners")
        )
        max_comparisons_per_call.append(
            comparisons_df.groupBy().max("partners").first()[0] or 0
        )
        return original_verified_pairs(members_df, distance)

    monkeypatch.setattr(simhash, "_verified_pairs", spy_verified_pairs)
    pairs_df = find_hamming_pairs(
        table(fingerprint=pa.array(fingerprints)), max_comparisons=16
    )
    assert sort_rows(pairs_df) == sort_rows(
        brute_force.find_near_duplicate_pairs(fingerprints, 2)
    )
    assert len(max_comparisons_per_call) > 2 and max(max_comparisons_per_call) <= 16


def generate_near_duplicate_chain():
    """Generate rows whose texts each differ from the previous by one word, so the endpoints are only connected transitively."""
    words = generate_clean_text(1, 700).split()
    rows = []
    for step in range(40):
        words[step * 17] = f"edit{step}"
        rows.append((step * 7 % 40, " ".join(words)))
    return rows


def test_grouping_handles_transitive_matches_and_hot_fingerprint(as_if_huge):
    rows = (
        generate_near_duplicate_chain()
        + [(100 + n, generate_clean_text(2).replace("ba", "BA", n)) for n in range(30)]
        + [(200, "Two words")]
    )
    rows += [row for row in EDGE_CASE_ROWS if row[0] not in (None, 905)]
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in rows}
    components = brute_force.find_connected_components(fingerprints)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 2
        for doc_id, component_id in components.items()
    )
    expected = [
        (doc_id, to_signed_int64(value), components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sort_rows(
        find_near_duplicate_groups(documents(rows, "fingerprint", "first"))
    ) == sort_rows(expected)


def test_grouping_preserves_null_ids_and_duplicate_rows():
    rows = [(None, "alone here"), (None, "a b c"), (4, "A b  c"), (4, "A b  c")]
    groups_df = find_near_duplicate_groups(documents(rows)).select(
        "doc_id", "component_id"
    )
    assert sort_rows(groups_df) == sort_rows([(None, None), (None, 4), (4, 4), (4, 4)])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns():
    deduplicated_df = drop_near_duplicates(
        documents(
            [*EDGE_CASE_ROWS, (None, generate_clean_text(905))],
            "rank",
            "row",
            "copy",
            "fingerprint",
        )
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "lang",
        "rank",
        "row",
        "copy",
        "fingerprint",
    ]
    expected = {
        row
        for row in EDGE_CASE_ROWS
        if row[0] not in (902, 903) and row != (None, None)
    }
    assert sort_rows(deduplicated_df) == sort_rows(
        (*row, None, *["theirs"] * 4) for row in expected
    )


def test_deduplication_shuffles_text_once(as_if_huge):
    deduplicated_df = drop_near_duplicates(stage(documents([(1, "a"), (2, "b")])))
    # One exchange shuffles the text; the other shuffles the retained IDs.
    assert plan_of(deduplicated_df).count("Exchange") == 2


def test_empty_input_returns_no_groups():
    assert find_near_duplicate_groups(documents([])).isEmpty()
