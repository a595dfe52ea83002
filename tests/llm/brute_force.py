"""Brute-force reference implementations that compute the exact expected results of the text operators."""

import hashlib
import re
from collections import Counter

from xxhash import xxh64_intdigest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def windows(items, length):
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def compute_contamination(texts, benchmark, window=10):
    """Yield each text's token count, contaminated token count and sorted matching benchmark item IDs."""
    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        item_tokens = tokenize(text)
        for ngram in (
            windows(item_tokens, min(window, len(item_tokens))) if item_tokens else ()
        ):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for text in texts:
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start, ngram in enumerate(windows(tokens, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield len(tokens), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def simhash(text, shingle_size=3):
    tokens = words(lower(text))
    shingles = windows(tokens, min(shingle_size, len(tokens))) if tokens else []
    hash_bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        )
        or "0",
        2,
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    fingerprints = sorted(set(fingerprints))
    return {
        (a, b)
        for i, a in enumerate(fingerprints)
        for b in fingerprints[i + 1 :]
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def find_connected_components(fingerprints, max_distance=2):
    """Map ``{doc_id: fingerprint}`` to ``{doc_id: minimum doc_id in its connected component}``."""
    component_ids = {}
    for doc_id, fingerprint in sorted(fingerprints.items()):
        component_ids.setdefault(fingerprint, doc_id)
    pairs = find_near_duplicate_pairs(component_ids, max_distance)
    while unmerged_pairs := [
        (a, b) for a, b in pairs if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_pairs:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return {
        doc_id: component_ids[fingerprint]
        for doc_id, fingerprint in fingerprints.items()
    }


def known_secrets(text, whole_matches=False):
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_quality_counts(text):
    tokens = words(text)
    ngram_counts = Counter(windows(tokens, 5))
    repeated_positions = {
        start + k
        for start, ngram in enumerate(windows(tokens, 5))
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_duplicate_spans(rows, window=50):
    """Yield the words of each ``(doc_id, text)`` after removing spans that also occur in a lower-ID document."""
    min_doc_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in windows(words(text), window) if doc_id is not None else ():
            min_doc_id_by_ngram[ngram] = min(
                min_doc_id_by_ngram.get(ngram, doc_id), doc_id
            )
    for doc_id, text in rows:
        tokens = words(text)
        keep_mask = [True] * len(tokens)
        for start, ngram in enumerate(
            windows(tokens, window) if doc_id is not None else ()
        ):
            if min_doc_id_by_ngram[ngram] < doc_id:
                keep_mask[start : start + window] = [False] * window
        yield [token for token, keep in zip(tokens, keep_mask) if keep]
