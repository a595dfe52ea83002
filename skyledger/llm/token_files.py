"""Read and write a tokenized corpus as compact binary shards.

Token ids are replaced by their corpus-wide frequency rank, so the 256 most frequent take one byte, and ranks are
encoded with Stream VByte. A folder contains shards, whose names sort in document order, and a Parquet ``manifest``.
The manifest is written last and is the source of truth for which shards are valid. Shards are little-endian:

    header   "SVBTOK01", u32 number of ranks, u32 token id of each rank
    blocks   u64 document count, u64 token count, u64 data byte count,
             i64 doc ids, u8 null flag per id, u32 token count per document, control bytes, data bytes

Executors access the folder through PyArrow, so it can be on a shared mount, HDFS, S3 or Google Cloud Storage.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import stream_vbyte
from skyledger.llm.batches import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    compute_slice_bounds,
)
from skyledger.llm.tasks import (
    BatchIterator,
    map_partitions,
    map_text_batches,
    broadcast_model,
    stage_and_clean_shuffle,
    sum_over_partitions,
)
from skyledger.llm.tokenizing import TextEncoder
from skyledger.operators.ordering import with_rows_before
from skyledger.storage.files import Location
from skyledger.storage.scratch import scratch_scope, stage

SHARD_TOKENS = 1 << 27

_MAGIC = b"SVBTOK01"
_MANIFEST_SCHEMA = "shard string, n_docs long, n_tokens long, n_bytes long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))


def _tokenise_sorted(docs: DataFrame, encoder: TextEncoder, end_id: int) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``place``, which rises with the id and is consecutive in each partition."""
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def tokenize(texts: pa.Array) -> pa.Array:
        ids, counts = broadcast_encoder.value.encode(texts)
        return to_binary_array(np.insert(ids, np.cumsum(counts), end_id), counts + 1)

    sorted_docs = docs.select(F.col("doc_id").cast("long"), "text").orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text")
    )
    ids = map_text_batches(tokenize, "binary")
    position = F.monotonically_increasing_id()
    return stage_and_clean_shuffle(
        sorted_docs.select("doc_id", ids.alias("ids"), position.alias("place"))
    )


def _sort_ids_by_frequency(
    tokenized: DataFrame, vocabulary_size: int, id_type: np.dtype
) -> np.ndarray:
    """Return the token ids present in the corpus by descending frequency, breaking ties by ascending id."""

    def count_tokens(batches: BatchIterator) -> np.ndarray:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            for start, end in pairwise(compute_slice_bounds(batch["ids"])):
                counts += np.bincount(
                    flatten_bytes(batch["ids"][start:end])[0].view(id_type),
                    minlength=vocabulary_size,
                )
        return counts

    counts = sum_over_partitions(
        tokenized.select("ids"), count_tokens, (vocabulary_size,)
    )
    return np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")


def _iter_shard_blocks(
    batches: BatchIterator, shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield small blocks of consecutive documents, each paired with the start position of its shard."""
    shard_start = next_position = None
    current_bytes = 0
    for batch in batches:
        positions = batch["place"].to_numpy()
        gap_indices = np.flatnonzero(np.diff(positions) != 1) + 1
        for start, end in pairwise(
            sorted(
                {
                    *compute_slice_bounds(batch["ids"], min(shard_bytes, 1 << 20)),
                    *gap_indices.tolist(),
                }
            )
        ):
            if positions[start] != next_position or current_bytes >= shard_bytes:
                shard_start, current_bytes = positions[start], 0
            block = batch[start:end]
            next_position = positions[end - 1] + 1
            current_bytes = current_bytes + len(flatten_bytes(block["ids"])[0])
            yield shard_start, block


def _write_shard(
    uri: str,
    blocks: Iterable[pa.RecordBatch],
    rank_to_id: np.ndarray,
    id_type: np.dtype,
) -> dict:
    """Write a shard to a unique temporary file, then move it into place. Task retries write identical bytes."""
    id_to_rank = np.zeros(rank_to_id.max() + 1, np.uint32)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    n_docs = n_tokens = 0
    with filesystem.open_output_stream(temp_path) as file:
        file.write(
            _MAGIC + len(rank_to_id).to_bytes(4, "little") + rank_to_id.tobytes()
        )
        for block in blocks:
            raw, sizes = flatten_bytes(block["ids"])
            ids, doc_ids = raw.view(id_type), block["doc_id"]
            control, data = stream_vbyte.encode(id_to_rank.take(ids))
            file.write(np.array([len(block), len(ids), len(data)], "<u8"))
            file.write(doc_ids.fill_null(0).to_numpy().astype("<i8"))
            file.write(
                doc_ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint8)
            )
            file.write((sizes // id_type.itemsize).astype("<u4"))
            file.write(control)
            file.write(data)
            n_docs, n_tokens = n_docs + len(block), n_tokens + len(ids)
        n_bytes = file.tell()
    filesystem.move(temp_path, path)
    return {"n_docs": n_docs, "n_tokens": n_tokens, "n_bytes": n_bytes}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the ids in ascending ``doc_id`` order. Returns the manifest.

    A null or empty text is stored as just ``end_id``. Null ids sort last, and rows with duplicate ids are all
    written, ordered by a hash of their text. Other columns are not stored, and empty input yields an empty manifest.
    A shard is closed once it reaches ``shard_tokens``, but only at a document boundary. ``folder`` must be new or
    empty.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(tokenizer_path)
    target = Location(spark, folder)
    id_type = encoder.id_type
    if not 0 <= end_id < encoder.vocabulary_size:
        raise ValueError(f"the tokenizer has no id {end_id}")
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    uri = target.uri()

    with scratch_scope():
        tokenized = _tokenise_sorted(docs, encoder, end_id)
        rank_to_id = _sort_ids_by_frequency(tokenized, encoder.vocabulary_size, id_type)

        def write_partition(batches: BatchIterator) -> BatchIterator:
            for shard_start, blocks in groupby(
                _iter_shard_blocks(batches, shard_tokens * id_type.itemsize),
                itemgetter(0),
            ):
                name = f"tokens-{shard_start:016x}.svb"
                shard_stats = _write_shard(
                    f"{uri}/{name}", map(itemgetter(1), blocks), rank_to_id, id_type
                )
                yield pa.RecordBatch.from_pylist([{"shard": name, **shard_stats}])

        shards = with_rows_before(
            stage(map_partitions(tokenized, write_partition, _MANIFEST_SCHEMA)),
            ["shard"],
            "n_tokens",
        )
        shards.withColumnRenamed("rows_before", "start").write.parquet(
            f"{folder}/manifest"
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``shard`` with ``n_docs``, ``n_tokens``, ``n_bytes`` and its global token offset ``start``."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def _read_shard(uri: str, n_bytes: int, token_offset: int) -> BatchIterator:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:

        def read_array(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(
                file.read(count * np.dtype(dtype).itemsize), dtype, count
            )

        if file.size() != n_bytes or file.read(len(_MAGIC)) != _MAGIC:
            raise ValueError(f"{uri} is not the shard that the manifest describes")
        rank_to_id = read_array("<u4", read_array("<u4", 1).item())
        while file.tell() < n_bytes:
            n_docs, n_tokens, n_data_bytes = read_array("<u8", 3).tolist()
            doc_ids = pa.array(
                read_array("<i8", n_docs), mask=read_array("u1", n_docs).astype(bool)
            )
            counts = read_array("<u4", n_docs).astype(np.int64)
            ranks = stream_vbyte.decode(
                read_array("u1", stream_vbyte.count_control_bytes(n_tokens)),
                read_array("u1", n_data_bytes),
                n_tokens,
            )
            starts, ids = token_offset + counts_to_offsets(counts)[
                :-1
            ], to_binary_array(rank_to_id.take(ranks), counts)
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": starts, "n_tokens": counts, "ids": ids}
            )
            token_offset += n_tokens


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds the original tokenizer ids, packed into one binary value as little-endian unsigned 32-bit integers.
    """
    manifest = read_manifest(spark, folder)
    uri = Location(spark, folder).uri()

    def read_partition(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(
                    f"{uri}/{shard['shard']}", shard["n_bytes"], shard["start"]
                )

    return map_partitions(
        manifest.repartitionByRange(max(manifest.count(), 1), "shard"),
        read_partition,
        _DOCUMENTS_SCHEMA,
    )
