"""Near-duplicate detection using SimHash (Charikar 2002) and deletion-variant signatures (Zhang et al., SSDBM 2013).

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some segment differs by at
most one bit. They therefore match on that segment or on one of its single-bit deletion variants. Long segments keep
random collisions rare across billions of documents: 32 bits at distance 2, versus 21 with exact block matching.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm.batches import to_bytes_list
from skyledger.llm.columns import document_join_key
from skyledger.llm.tasks import map_text_batches, stage_and_clean_shuffle
from skyledger.operators.components import connected_components
from skyledger.operators.joins import join_lookup
from skyledger.operators.keyed import union_by_name
from skyledger.storage.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_COMPARISONS = 128

_BITS = 64
_SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)
_BYTE_PLACES = 256 * np.arange(8, dtype=np.uint16)


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_size, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES).ravel(), minlength=8 * 256
    )
    majority_bits = 2 * (byte_counts.reshape(8, 256) @ _BITS_OF_BYTE) > len(hashes)
    return int.from_bytes(np.packbits(majority_bits), "little", signed=True)


def fingerprint(
    text: Column | str = "text", shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Return the SimHash as a signed long: the bitwise majority of the XXH64 hashes of the text's word shingles.

    ASCII letters are lowercased and tied bits are 0. Text with fewer than ``shingle_size`` words forms a single
    shingle, and text with no words hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(text_bytes, shingle_size)
                for text_bytes in to_bytes_list(texts)
            ],
            pa.int64(),
        )

    return map_text_batches(fingerprint_batch, "long", text)


def _iter_signature_masks(width: int, distance: int) -> Iterator[str]:
    """Yield a SQL struct of bit masks for each signature of a ``width``-bit value.

    For an even distance the last segment needs no deletion variants: if all others differ by two bits, it must match.
    """
    n_segments = distance // 2 + 1
    for segment in range(n_segments):
        low, high = width * segment // n_segments, width * (segment + 1) // n_segments
        deletions = (
            [1 << bit for bit in range(low, high)]
            if distance % 2 or segment < n_segments - 1
            else []
        )
        for wildcard in (0, *deletions):
            masks = {
                "compared": (1 << high) - (1 << low) - wildcard,
                "wildcard": wildcard,
                "above": (1 << _BITS) - (1 << high),
                "below": (1 << low) - 1,
            }
            fields = ", ".join(
                f"{np.uint64(mask).astype(np.int64)}L AS {name}"
                for name, mask in masks.items()
            )
            yield f"struct({fields}, {high - low} AS length)"


def _explode_signatures(members: DataFrame, width: int, distance: int) -> DataFrame:
    """Explode each member into one sub-bucket per signature, removing that signature's segment from ``bits``.

    Members that also match on the deleted bit already share the full segment's ``bucket``, so a deletion variant
    only needs to pair members where that bit is ``clear`` with members where it is ``set``.
    """
    variants_df = members.selectExpr(
        "*", f"inline(array({', '.join(_iter_signature_masks(width, distance))}))"
    )
    return variants_df.selectExpr(
        "xxhash64(bucket, compared, wildcard, below, bits & compared) AS bucket",
        "fingerprint",
        "shiftrightunsigned(bits & above, length) | (bits & below) AS bits",
        "(bits & wildcard) = 0 AS clear",
        "(bits & wildcard) = wildcard AS set",
    )


def _verified_pairs(members: DataFrame, distance: int) -> DataFrame:
    left_df = members.filter("clear").select("bucket", F.col("fingerprint").alias("a"))
    right_df = members.filter("set").select("bucket", F.col("fingerprint").alias("b"))
    pairs_df = left_df.join(right_df, "bucket").filter(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, distance)
    )
    return pairs_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )


def find_hamming_pairs(
    fingerprints: DataFrame,
    distance: int = MAX_DISTANCE,
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``fingerprint`` values that differ in at most ``distance`` bits.

    Skewed buckets that would need more than ``max_comparisons`` per member are not self-joined. Their members
    already match on one segment, so the search is repeated within the bucket on the remaining bits. No pairs are missed.
    """
    members = (
        fingerprints.select("fingerprint")
        .distinct()
        .selectExpr("0L AS bucket", "*", "fingerprint AS bits")
    )
    pair_dfs, width = [], _BITS
    while True:
        signatures_df = _explode_signatures(members, width, distance)
        min_segment_bits = width // (distance // 2 + 1)
        n_comparisons = F.least(F.count_if("clear"), F.count_if("set"))
        buckets_df = signatures_df.groupBy("bucket").agg(
            ((n_comparisons > 0) & (F.count("*") > 1)).alias("shared"),
            ((n_comparisons > max_comparisons) & F.lit(min_segment_bits > 0)).alias(
                "crowded"
            ),
        )
        candidate_buckets_df = stage_and_clean_shuffle(
            buckets_df.filter("shared").drop("shared")
        )
        members = stage_and_clean_shuffle(
            signatures_df.join(candidate_buckets_df, "bucket")
        )
        pair_dfs.append(_verified_pairs(members.filter("NOT crowded"), distance))
        members = members.filter("crowded")
        width = width - min_segment_bits
        if members.isEmpty():
            return union_by_name(pair_dfs).distinct()


def _with_component(
    docs: DataFrame, name: str, distance: int, max_comparisons: int
) -> DataFrame:
    """Add ``first``, the minimum of column ``name`` over the connected component of each row's ``fingerprint``."""
    distinct_df = stage(docs.groupBy("fingerprint").agg(F.min(name).alias("first")))
    components_df = connected_components(
        find_hamming_pairs(distinct_df, distance, max_comparisons)
    ).toDF("fingerprint", "leader")
    linked_df = stage(distinct_df.join(components_df, "fingerprint"))
    merged_df = join_lookup(
        linked_df.drop("first"),
        linked_df.groupBy("leader").agg(F.min("first").alias("first")),
        ["leader"],
    )
    singletons_df = distinct_df.join(linked_df, "fingerprint", "left_anti")
    return join_lookup(
        docs, singletons_df.unionByName(merged_df.drop("leader")), ["fingerprint"]
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in the document's connected component.

    Fingerprints are connected if they differ in at most ``distance`` bits. They are deduplicated first, so a group
    of exact duplicates costs the same as one document. Null and empty texts all have fingerprint 0. Rows with a null
    id are grouped normally; ``component_id`` is null only if every id in the group is null. Other columns are dropped.
    """
    fingerprints_df = stage(
        docs.select("doc_id", fingerprint("text", shingle_size).alias("fingerprint"))
    )
    grouped_df = _with_component(fingerprints_df, "doc_id", distance, max_comparisons)
    return grouped_df.select(
        "doc_id", "fingerprint", F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Keep only the row with the minimum id in each ``find_near_duplicate_groups`` group, preserving all columns.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and text, an arbitrary
    one is kept.
    """
    rank = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), document_join_key().alias("row")
    ).alias("rank")
    fingerprints_df = stage(
        docs.select(rank, fingerprint("text", shingle_size).alias("fingerprint"))
    )
    canonical_df = _with_component(
        fingerprints_df, "rank", distance, max_comparisons
    ).filter("rank = first")
    canonical_keys_df = stage_and_clean_shuffle(
        canonical_df.select(F.to_json("rank.row").alias("key")).distinct()
    )
    # Spark also applies this window limit before the shuffle. With a plain column as the key, the join reuses that shuffle.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    keyed_df = docs.select(
        F.to_json(document_join_key()).alias("key"), F.struct("*").alias("row")
    )
    return (
        keyed_df.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(canonical_keys_df, "key", "left_semi")
        .select("row.*")
    )
