import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import stream_vbyte, tokenizing
from skyledger.llm.queries import WORD_TOKENIZER, get_tokenizer_path
from skyledger.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_clean_text

EOS_TOKEN_ID = 2


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trips_uint32_values(values):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


def test_stream_vbyte_encoding_matches_published_format():
    control, data = stream_vbyte.encode(np.array([255, 256, 0x10000, 0x01020304]))
    assert (control.tolist(), data.tolist()) == (
        [0b11_10_01_00],
        [255, 0, 1, 0, 0, 1, 4, 3, 2, 1],
    )
    with pytest.raises(ValueError):
        stream_vbyte.decode(control, data[:-1], 4)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 500)
    rng = random.Random(1)
    encoder = tokenizing.TextEncoder(get_tokenizer_path(name))
    parts = [
        *"aesAΣİ9.,'! \n\v\x1c\x85\u00a0\u0301\u0338\u2000😀",
        "'ll",
        "'re",
        "<|endoftext|>",
        " ",
        "word",
    ]
    parts += ["?", "$$", "*", *map(chr, range(0xA8, 0x104)), *"          "]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for _ in range(10):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(200)]
        ids, counts = encoder.encode(pa.array(["left out", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_token_files_round_trip_all_rows_in_order(spark, tmp_path):
    rows = [(n * 37 % 101, generate_clean_text(n)) for n in range(101)] + EDGE_CASE_ROWS
    output_dir = str(tmp_path / "with space")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    manifest = write_token_files(
        documents(rows, "ids", "place"),
        output_dir,
        tokenizer_path,
        EOS_TOKEN_ID,
        shard_tokens=5000,
    ).collect()
    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (
            doc_id,
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID],
        )
        for doc_id, text in rows
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(row.n_tokens for row in stored_rows[:-1])]
    ).tolist()

    shards = sorted(Path(output_dir).glob("tokens-*"))
    assert len(shards) > 4
    assert [shard.name for shard in shards] == [
        row.shard for row in sorted(manifest, key=lambda row: row.start)
    ]
    frequencies = np.bincount([token for _, ids in expected for token in ids])
    tokens_by_rank = np.frombuffer(
        shards[0].read_bytes(), "<u4", np.count_nonzero(frequencies), offset=12
    )
    assert tokens_by_rank.tolist() == sorted(
        np.flatnonzero(frequencies), key=lambda token: (-frequencies[token], token)
    )

    shards[1].write_bytes(shards[1].read_bytes()[:-1])
    with pytest.raises(Exception, match="not the shard"):
        read_token_files(spark, output_dir).collect()
    with pytest.raises(FileExistsError):
        write_token_files(documents(rows), output_dir, tokenizer_path, EOS_TOKEN_ID)


def test_empty_input_writes_empty_manifest(spark, tmp_path):
    assert write_token_files(
        documents([]), str(tmp_path), get_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
