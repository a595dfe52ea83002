"""Encode text with a ``tokenizers`` file, caching token ids per word when that does not change the result."""

import json
import os
import re
import string
from array import array
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from skyledger.llm.batches import (
    to_bytes_list,
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    sum_per_row,
    split_words,
)

MAX_REMEMBERED_WORDS = 1 << 20

# Serialized pipeline steps of a tokenizer that drops whitespace and splits letters from punctuation.
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_MARKS = "!#$%&*,.:;?"
# Letters that such a tokenizer normalizes independently of the surrounding characters.
_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_ENCODINGS_AT_ONCE = 1024


def _get_component_steps(component: dict | None, key: str) -> list[dict]:
    return [] if component is None else component.get(key, [component])


def _can_encode_per_word(definition: dict) -> bool:
    """Return whether encoding each word and concatenating the ids is guaranteed to match encoding the whole text."""
    pre_tokenizers = _get_component_steps(definition["pre_tokenizer"], "pretokenizers")
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        pre_tokenizers[:1] == [_WORDWISE_SPLIT]
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in pre_tokenizers[1:]
        )
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in _get_component_steps(definition["normalizer"], "normalizers")
        )
        and all(
            set(token).isdisjoint(_MARKS + string.whitespace) and not token.isalpha()
            for token in added_tokens
        )
        and not definition["model"].get("dropout")
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and trailing punctuation, reducing distinct words by a third."""
    data, sizes = flatten_bytes(texts)
    is_punctuation, is_letter = (
        np.isin(np.arange(256), list(chars.encode()))
        for chars in (_MARKS, string.ascii_letters)
    )
    positions = np.flatnonzero((data[1:] > ord(" ")) & (data[1:] < ord("A"))) + 1
    positions = positions[
        is_punctuation[data[positions]] & is_letter[data[positions - 1]]
    ]
    n_inserted = np.diff(np.searchsorted(positions, counts_to_offsets(sizes)))
    return to_binary_array(
        np.insert(data, positions, ord(" ")), sizes + n_inserted
    ).view(pa.string())


class TextEncoder:
    """Encodes whole texts without special tokens, truncation or padding."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._wordwise = _can_encode_per_word(json.loads(self._definition))
        self._remembered: dict[bytes, bytes] = {}
        self.vocabulary_size = (
            max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )
        self.id_type = np.dtype(
            np.uint16 if self.vocabulary_size <= 1 << 16 else np.uint32
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, so the library's own threads would only oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _letter_forms(self) -> list[str]:
        """Translation table from code point to the normalized, pre-tokenized form of each Latin letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(letter: str) -> str:
            return pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(letter) if normalizer else letter
            )[0][0]

        return [
            preprocess(letter) if _LATIN_WORD.match(letter) else letter
            for letter in map(chr, range(256))
        ]

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        encoded = []
        for start in range(0, len(texts), _ENCODINGS_AT_ONCE):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + _ENCODINGS_AT_ONCE]
            ]
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            encoded += to_bytes_list(
                to_binary_array(
                    np.fromiter(chain.from_iterable(ids), self.id_type),
                    list(map(len, ids)),
                )
            )
        return encoded

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._remembered.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        if len(self._remembered) + len(cache_misses) > MAX_REMEMBERED_WORDS:
            self._remembered.clear()
        # Fast path: an all-Latin word is a single pre-token, so call the model directly at less than half the cost.
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._letter_forms
        typecode = self.id_type.char
        fallback_indices = []
        for index in cache_misses:
            if _LATIN_WORD.fullmatch(word := words[index].decode(errors="replace")):
                ids = array(
                    typecode,
                    [token.id for token in tokenize(word.translate(translation_table))],
                )
                encoded[index] = self._remembered[words[index]] = ids.tobytes()
            else:
                fallback_indices.append(index)
        for index, ids in zip(
            fallback_indices,
            self._encode_each([words[index] for index in fallback_indices]),
        ):
            encoded[index] = self._remembered[words[index]] = ids
        return encoded

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning a flat array of token ids and the token count of each text."""
        if self._wordwise:
            words, n_words = split_words(_separate_punctuation(texts))
            encoded_dictionary = pa.array(
                self._encode_words(to_bytes_list(words.dictionary)), pa.large_binary()
            )
            data, word_sizes = flatten_bytes(encoded_dictionary.take(words.indices))
            sizes = sum_per_row(word_sizes, n_words)
        else:
            data, sizes = flatten_bytes(
                pa.array(self._encode_each(to_bytes_list(texts)), pa.large_binary())
            )
        return data.view(self.id_type), sizes // self.id_type.itemsize
