"""Per-document word shingle sets, ordered by ascending document frequency.

Counting shingles row by row and joining the counts back would shuffle many times the corpus size.
Instead, documents are hash-partitioned into blocks of bounded size. Each block emits one packed row
per hash bucket with its distinct shingles and their counts, and receives totals only for shingles
found in multiple documents. A common shingle thus costs one entry per block, with no broadcast.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricehouse.llm.buffers import pack_binary_column, unpack_binary_column
from pricehouse.llm.columns import estimate_partition_count, text_or_empty

# 2^64 divided by the golden ratio, an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_COUNTS_SCHEMA = "block long, bucket long, keys binary, counts binary"
_SHINGLE_SET_TYPE = pa.struct(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("prefix", pa.list_(pa.int64())),
        ("shared", pa.binary()),
    ]
)


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of ``width``-word shingles, ASCII-lowercased.

    A text with fewer words is one shingle, and a text without words has none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    shingles = hashes[: len(words) - width + 1].copy()
    for offset in range(1, width):
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> 32
        shingles += hashes[offset : offset + len(shingles)]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return one row per non-null id with doc_id, n_shingles, ``prefix`` and ``shared``.

    Prefix filtering: two sets with similarity of at least ``threshold`` share a shingle among the
    first n - ceil(threshold * n) + 1 of each. Shingles unique to one document sort first and cannot
    match, so they are omitted: ``prefix`` holds the rest of the prefix, and ``shared`` packs all
    remaining shingles. Both are null if a document has too many unique shingles to match any other.
    """
    n_blocks = estimate_partition_count(docs, block_bytes)
    # Shingles are counted by the upper bits of their hash: the bucket bits plus 32 more. A key
    # collision only overestimates frequency, and does so consistently across documents.
    key_shift = 32 - (n_blocks // 2).bit_length()
    blocks_df = (
        docs.select(
            F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
        )
        .filter(F.isnotnull("doc_id"))
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)))
        .repartition("block")
        .groupBy("block", "doc_id")
        .agg(F.max("text").alias("text"))
    )

    def count_shingles(texts: pa.Table) -> pa.Table:
        return _count_block_shingles(texts, width, key_shift)

    def order_shingles(texts: pa.Table, global_counts: pa.Table) -> pa.Table:
        return _order_block_shingles(texts, global_counts, width, key_shift, threshold)

    block_counts_df = blocks_df.groupBy("block").applyInArrow(
        count_shingles, _SHINGLE_COUNTS_SCHEMA
    )
    global_counts_df = block_counts_df.groupBy("bucket").applyInArrow(
        _merge_bucket_counts, _SHINGLE_COUNTS_SCHEMA
    )
    texts = blocks_df.toDF(*blocks_df.columns).groupBy("block")
    return texts.cogroup(global_counts_df.groupBy("block")).applyInArrow(
        order_shingles,
        "doc_id long, n_shingles long, prefix array<long>, shared binary",
    )


def _count_block_shingles(texts: pa.Table, width: int, key_shift: int) -> pa.Table:
    """Return one row per bucket with the block's shingle keys and their document frequencies."""
    shingles = np.concatenate(
        [hash_shingles(text.as_py(), width) for text in texts["text"]]
    )
    keys, counts = np.unique(shingles >> key_shift, return_counts=True)
    buckets, starts = np.unique(keys >> 32, return_index=True)
    offsets = np.append(starts, len(keys))
    columns = {
        "block": pa.repeat(texts["block"][0], len(buckets)),
        "bucket": buckets.astype(np.int64),
        "keys": pack_binary_column(keys.astype(np.uint32), offsets),
        "counts": pack_binary_column(counts.astype(np.uint32), offsets),
    }
    return pa.table(columns)


def _merge_bucket_counts(tallies: pa.Table) -> pa.Table:
    """Replace per-block counts with corpus-wide totals, dropping keys that occur only once."""
    keys, offsets = unpack_binary_column(tallies["keys"], np.uint32)
    codes = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(
        codes, weights=unpack_binary_column(tallies["counts"], np.uint32)[0]
    )[codes]
    shared_indices = np.flatnonzero(totals > 1)
    counts = totals[shared_indices].clip(max=np.iinfo(np.uint32).max).astype(np.uint32)
    offsets = shared_indices.searchsorted(offsets)
    columns = {
        "block": tallies["block"],
        "bucket": tallies["bucket"],
        "keys": pack_binary_column(keys[shared_indices], offsets),
        "counts": pack_binary_column(counts, offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _order_block_shingles(
    texts: pa.Table,
    global_counts: pa.Table,
    width: int,
    key_shift: int,
    threshold: Fraction,
) -> pa.Table:
    global_counts = global_counts.sort_by("bucket")
    low_bits, offsets = unpack_binary_column(global_counts["keys"], np.uint32)
    buckets = np.repeat(
        global_counts["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    # A sentinel greater than every key keeps the lookups in bounds.
    shared_keys = np.append(buckets << 32 | low_bits, ~np.uint64(0))
    counts = np.append(unpack_binary_column(global_counts["counts"], np.uint32)[0], 1)

    rows = []
    for doc_id, text in zip(texts["doc_id"].to_pylist(), texts["text"]):
        shingles = hash_shingles(text.as_py(), width)
        keys = shingles >> key_shift
        indices = shared_keys.searchsorted(keys)
        is_shared = shared_keys[indices] == keys
        prefix_size = (
            np.count_nonzero(is_shared) - math.ceil(threshold * len(shingles)) + 1
        )
        if len(shingles) and prefix_size > 0:
            shared = shingles[is_shared][
                np.argsort(counts[indices[is_shared]], kind="stable")
            ]
            prefix = shared[:prefix_size].view(np.int64)
            rows.append((doc_id, len(shingles), prefix, shared.tobytes()))
        else:
            rows.append((doc_id, len(shingles), None, None))
    return pa.Table.from_struct_array(pa.array(rows, _SHINGLE_SET_TYPE))
