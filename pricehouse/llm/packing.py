"""Pack documents into training sequences of several context sizes.

Attention cost is quadratic in context length, so short documents are better trained in short
windows. Each piece is assigned to the smallest tier it fits. Tiers are packed longest first, and
leftover space in their windows is filled from shorter tiers. Windows of the same size and similar
attention cost are then batched into steps to avoid stragglers among data-parallel workers.

Pieces are hash-partitioned into pools of bounded size, and each pool is packed independently. This
single shuffle also mixes the sources and evenly distributes long documents and duplicate rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pricehouse.llm.buffers import unpack_binary_column
from pricehouse.llm.columns import estimate_partition_count
from pricehouse.llm.tokens import Vocabulary, tokenize_into_chunks

ID_BYTES = 4
_SEQUENCE_SCHEMA = """
    sequence_id long, step_id long, context int, ids binary,
    pieces array<struct<doc_id: long, doc_tokens: long, start: long, length: long, offset: long>>
"""


class Piece(NamedTuple):
    """A slice of ``length`` token ids at offset ``skip`` in the pool's chunk at index ``chunk``."""

    chunk: int
    skip: int
    length: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    tiers: Sequence[int] = (512, 1024, 2048),
    sequences_per_step: int = 8,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per sequence: sequence_id, step_id, ``context``, ``ids`` and ``pieces``.

    ``ids`` are little-endian unsigned 32-bit integers, without padding. Each piece (doc_id,
    doc_tokens, start, length, offset) maps a document's token range to its offset in the sequence.
    Every sequence fills its context exactly, except at most one per pool of ``pool_bytes`` of text.
    Every step has ``sequences_per_step`` sequences, except at most one per pool and tier.

    Every row is packed in full: duplicates once per occurrence, a null or empty text as just the
    end token, and a long text as several pieces. Null ids are preserved, and ties in piece length
    are broken by hash. Empty input returns no rows, and other columns are ignored.
    """
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    id_type = vocabulary.id_type
    row_type = to_arrow_type(schema)

    def pack_pool(key: tuple, chunks: pa.Table) -> pa.Table:
        rows = _build_sequence_rows(
            key[0].as_py(), chunks.sort_by("lot"), id_type, tiers, sequences_per_step
        )
        return pa.Table.from_struct_array(pa.array(list(rows), row_type))

    return (
        tokenize_into_chunks(docs, vocabulary, max(tiers))
        .withColumn("lot", F.xxhash64("doc_id", "start", "salt"))
        .withColumn(
            "pool", F.pmod("lot", F.lit(estimate_partition_count(docs, pool_bytes)))
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )


def pack_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Bin-pack chunks of the given lengths and return the windows for each tier.

    Chunks are split only when their window cannot be filled exactly with whole chunks. These
    leftovers are concatenated and split into full windows, and the remainder moves down a tier.
    """
    sizes = sorted(tiers, reverse=True)
    unplaced = _UnplacedChunks(lengths, sizes[0])
    leftovers = []
    packed = {size: [] for size in sizes}
    for size, next_size in zip(sizes, [*sizes[1:], 0]):
        while (longest := unplaced.longest(size)) > next_size:
            window = [unplaced.take(longest)]
            gap = size - longest
            while filler_length := unplaced.best_filler(gap):
                window.append(unplaced.take(filler_length))
                gap -= filler_length
            if gap:
                leftovers += window
            else:
                packed[size].append(window)
        *full_windows, leftovers = _concat_and_split(leftovers, size)
        packed[size] += full_windows
    if leftovers:
        packed[sizes[-1]].append(leftovers)
    return packed


def balance_steps(
    windows: Sequence[list[Piece]], sequences_per_step: int
) -> list[list[list[Piece]]]:
    """Group same-size windows into steps of similar attention cost (sum of squared lengths)."""
    by_cost = sorted(
        windows, key=lambda window: -sum(piece.length**2 for piece in window)
    )
    return [
        by_cost[i : i + sequences_per_step]
        for i in range(0, len(by_cost), sequences_per_step)
    ]


class _UnplacedChunks:
    """Unplaced chunks, indexed by length. Each chunk belongs to the smallest tier it fits."""

    def __init__(self, lengths: Sequence[int], max_length: int) -> None:
        self.counts = np.bincount(lengths, minlength=max_length + 1)
        self.chunks = defaultdict(list)
        for chunk, length in enumerate(lengths):
            self.chunks[length].append(chunk)

    def take(self, length: int) -> Piece:
        self.counts[length] -= 1
        return Piece(self.chunks[length].pop(), 0, length)

    def longest(self, limit: int) -> int:
        """Return the largest available length up to ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: limit + 1]).max(initial=0))

    def best_filler(self, gap: int) -> int:
        """Return a length that fills ``gap`` alone, else as a pair, else the longest that fits."""
        if self.counts[gap]:
            return gap
        candidates = np.arange((gap + 1) // 2, gap)
        has_pair = (self.counts[candidates] > (2 * candidates == gap)) & (
            self.counts[gap - candidates] > 0
        )
        return int(candidates[has_pair][0]) if has_pair.any() else self.longest(gap)


def _concat_and_split(pieces: Sequence[Piece], size: int) -> list[list[Piece]]:
    """Concatenate pieces and split into full windows, followed by a possibly empty remainder."""
    windows, gap = [[]], size
    for chunk, skip, length in pieces:
        while length:
            slice_length = min(length, gap)
            windows[-1].append(Piece(chunk, skip, slice_length))
            skip = skip + slice_length
            length = length - slice_length
            gap = gap - slice_length
            if not gap:
                windows.append([])
                gap = size
    return windows


def _build_sequence_rows(
    pool_id: int,
    chunks: pa.Table,
    id_type: str,
    tiers: Sequence[int],
    sequences_per_step: int,
) -> Iterator[tuple]:
    """Yield one pool's rows. Sequence and step ids hold ``pool_id`` in their upper 32 bits."""
    ids, bounds = unpack_binary_column(chunks["ids"], id_type)
    chunk_metadata = list(
        zip(*chunks.select(["doc_id", "doc_tokens", "start"]).to_pydict().values())
    )
    sequence_id = step_id = pool_id << 32
    for size, windows in pack_tiers(np.diff(bounds).tolist(), tiers).items():
        for step in balance_steps(windows, sequences_per_step):
            for window in step:
                id_slices, pieces, offset = [], [], 0
                for chunk, skip, length in window:
                    doc_id, doc_tokens, start = chunk_metadata[chunk]
                    id_slices.append(ids[bounds[chunk] + skip :][:length])
                    pieces.append((doc_id, doc_tokens, start + skip, length, offset))
                    offset += length
                yield sequence_id, step_id, size, np.hstack(
                    id_slices, dtype="<u4"
                ).tobytes(), pieces
                sequence_id += 1
            step_id += 1
