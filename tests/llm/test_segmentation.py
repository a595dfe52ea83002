import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm.piece_lattice import PieceModel
from skyledger.llm.queries import PIECE_MODEL, get_tokenizer_path
from skyledger.llm.segmentation import decode, nth_best_ids, segment_documents
from tests.builders import plan_of
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_clean_text

N_BEST = 6


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path(PIECE_MODEL)


def compute_n_best_scores(text, tokenizer, piece_scores):
    """Return the top ``N_BEST`` segmentation scores for the text, keeping the top ``N_BEST`` at each character position."""
    best_scores = [[0.0]]
    normalized_text = f" {text}".replace(" ", "▁")
    for end in range(1, len(normalized_text) + 1):
        piece_ids = {
            start: tokenizer.piece_to_id(normalized_text[start:end])
            for start in range(max(end - 16, 0), end)
        }
        edge_scores = {
            start: piece_scores[piece_id]
            for start, piece_id in piece_ids.items()
            if piece_id > 258
        }
        edge_scores.setdefault(
            end - 1,
            sum(piece_scores[3 + byte] for byte in normalized_text[end - 1].encode()),
        )
        path_scores = [
            prefix_score + score
            for start, score in edge_scores.items()
            for prefix_score in best_scores[start]
        ]
        best_scores.append(sorted(path_scores, reverse=True)[:N_BEST])
    return best_scores[-1]


@pytest.mark.parametrize("how_many", [1, 60])
def test_n_best_segmentations_match_exhaustive_search_and_decode_to_input(
    model_file, how_many
):
    rng = random.Random(1)
    parts = [
        "the",
        "inter",
        "national",
        "ing",
        " ",
        " ",
        "   ",
        "\n",
        "é",
        "中",
        "🜚",
        "<s>",
        "<0x41>",
    ]
    texts = [
        "unbelievably so",
        "a",
        "tie tie tie tie tie tie tie tie",
        generate_clean_text(1),
    ]
    texts = [
        *texts,
        *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(56)),
    ][:how_many]
    ranked_ids = F.array_compact(
        F.array(*(nth_best_ids(rank) for rank in range(1, N_BEST + 1)))
    ).alias("ranked")
    rows = (
        segment_documents(documents(list(enumerate(texts))), model_file, N_BEST)
        .select("*", ranked_ids)
        .collect()
    )

    tokenizer = SentencePieceProcessor(model_file=model_file)
    piece_scores = PieceModel(model_file).scores
    for row in rows:
        actual_scores = [
            row.score,
            *(alternative.score for alternative in row.alternatives),
        ]
        assert (
            actual_scores
            == [piece_scores[ids].sum() for ids in row.ranked]
            == compute_n_best_scores(row.text, tokenizer, piece_scores)
        )
        assert len(set(map(tuple, row.ranked))) == len(row.ranked)
        assert set(tokenizer.decode(row.ranked)) == {row.text}


def test_edge_case_rows_round_trip_losslessly_without_shuffle(model_file):
    segmented_df = segment_documents(
        documents(EDGE_CASE_ROWS, "ids", "score", "decoded"), model_file
    )
    rows = decode(segmented_df, model_file).collect()
    assert sort_rows(
        (row.doc_id, row.decoded, row.lossless) for row in rows
    ) == sort_rows((doc_id, text or "", True) for doc_id, text in EDGE_CASE_ROWS)
    assert all(
        (row.ids, row.score, row.alternatives) == ([], 0, [])
        for row in rows
        if not row.text
    )
    assert "Exchange" not in plan_of(segmented_df)


def test_segmentation_is_independent_of_batch(model_file):
    rows = [
        (n, f"aaaaaaa {generate_clean_text(n, 3)} ======= aaaaaaa") for n in range(30)
    ]
    single_result, batch_result = (
        segment_documents(documents(batch), model_file).filter("doc_id = 0").first()
        for batch in (rows[:1], rows)
    )
    assert single_result == batch_result


def test_decoding_skips_nulls_and_control_pieces(spark, model_file):
    word_ids = SentencePieceProcessor(model_file=model_file).encode("word")
    sequences = [None, [], [1, *word_ids, None, 2], [3 + 0xC3]]
    encoded_df = spark.createDataFrame(
        list(enumerate(sequences)), "n int, ids array<int>"
    )
    assert sort_rows(decode(encoded_df, model_file).drop("ids")) == [
        (0, ""),
        (1, ""),
        (2, "word"),
        (3, "\ufffd"),
    ]


def test_handles_empty_input_null_text_and_n_best_of_one(model_file):
    assert segment_documents(documents([]), model_file).isEmpty()
    assert segment_documents(documents([(1, None)]), model_file).first().ids == []
    assert (
        segment_documents(documents([(1, "words")]), model_file, n_best=1)
        .first()
        .alternatives
        == []
    )
