"""Tests for sequence packing: token preservation, window utilization and step balancing."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricehouse.llm.packing import Piece, balance_steps, pack_documents, pack_tiers
from pricehouse.llm.queries import (
    packed_pieces,
    build_piece_manifest,
    load_training_vocabulary,
)
from pricehouse.llm.tokens import Vocabulary
from tests.llm.prose import generate_text


@pytest.fixture(scope="module")
def vocabulary():
    return load_training_vocabulary()


def encode_texts(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids + [vocabulary.end_id] for encoding in encodings]


def unpack_sequences(sequences):
    """Count each (doc_id, position, token_id) in the packed sequences."""
    return Counter(
        (piece.doc_id, piece.start + i, token)
        for piece in build_piece_manifest(sequences).collect()
        for i, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )


def test_pieces_cover_sample_without_gaps(spark, sample_dir, sample_texts, vocabulary):
    token_ids = dict(zip(sample_texts, encode_texts(vocabulary, sample_texts.values())))
    pieces = packed_pieces(spark, sample_dir).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        expected_ids = np.array(
            token_ids[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
        doc_lengths[piece.doc_id] += piece.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    size_counts = Counter(sequence_lengths.values())
    assert (
        min(size_counts[size] for size in (512, 1024, 2048)) > 0
        and max(size_counts) == 2048
    )
    assert (
        sum(
            count
            for size, count in size_counts.items()
            if size not in (512, 1024, 2048)
        )
        <= 1
    )


def test_edge_case_rows_round_trip(corpus, vocabulary):
    texts = [
        None,
        "",
        " \n",
        generate_text(30_000, 1),
        "x" * 5000,
        "ΟΔΟΣ e\u0301 \u0301a\u00a0b\x1cc it's 😀",
    ]
    rows = [
        *enumerate(texts),
        (None, "a <|endoftext|>b"),
        (9, "twice over"),
        (9, "twice over"),
    ]
    docs = corpus(rows).withColumns(
        {name: F.lit("extra") for name in ("ids", "start", "pool")}
    )
    expected = Counter(
        (doc_id, position, token)
        for (doc_id, _), ids in zip(
            rows, encode_texts(vocabulary, [text for _, text in rows])
        )
        for position, token in enumerate(ids)
    )
    assert (
        unpack_sequences(pack_documents(docs, vocabulary, pool_bytes=50_000))
        == expected
    )
    assert pack_documents(corpus([]), vocabulary).count() == 0


def test_per_word_encoding_matches_full_text_encoding(corpus, vocabulary):
    fragments = [
        *"JjIAas ..,,!'1éΣß\u030c\u0307\u00a0\n\x0b",
        "ll",
        "The",
        "<|endoftext|>",
        "<|END",
    ]
    rng = random.Random(6)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    sequences = pack_documents(corpus(texts), vocabulary)
    expected = enumerate(encode_texts(vocabulary, texts))
    assert unpack_sequences(sequences) == Counter(
        (doc_id, *indexed_token)
        for doc_id, ids in expected
        for indexed_token in enumerate(ids)
    )


def test_whitespace_preserving_tokenizer_encodes_full_text(corpus):
    vocabulary = Vocabulary.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", 70_000
    )
    text = "two  spaces\n\nand a break"
    expected = Counter(
        (0, *indexed_token)
        for indexed_token in enumerate(encode_texts(vocabulary, [text])[0])
    )
    assert unpack_sequences(pack_documents(corpus([text]), vocabulary)) == expected


def test_packing_is_partition_independent_and_spreads_duplicates_across_pools(
    corpus, vocabulary
):
    docs = corpus([generate_text(20 + i, i) for i in range(200)])
    original, repartitioned = (
        sorted(pack_documents(df, vocabulary, pool_bytes=40_000).collect())
        for df in (docs, docs.repartition(3))
    )
    assert original == repartitioned
    packed_duplicates = pack_documents(
        corpus([(1, generate_text(100, 1))] * 400), vocabulary, pool_bytes=40_000
    )
    pool_counts = Counter(row.sequence_id >> 32 for row in packed_duplicates.collect())
    assert max(pool_counts.values()) < pool_counts.total() / 4


def test_fills_gaps_from_shorter_tiers_without_splitting():
    packed = pack_tiers([13, 3, 6, 1, 1, 4], [4, 8, 16])
    lengths = {
        size: [[piece.length for piece in window] for window in packed[size]]
        for size in packed
    }
    assert lengths == {16: [[13, 3]], 8: [[6, 1, 1]], 4: [[4]]}


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 32), min_size=1, max_size=60))
def test_windows_are_full_and_contain_each_token_once(lengths):
    packed = pack_tiers(lengths, [8, 16, 32])
    windows = [(size, window) for size in packed for window in packed[size]]
    gaps = [size - sum(piece.length for piece in window) for size, window in windows]
    assert not any(gaps[:-1]) and gaps[-1] >= 0
    packed_positions = [
        (p.chunk, p.skip + i)
        for _, window in windows
        for p in window
        for i in range(p.length)
    ]
    assert sorted(packed_positions) == [
        (chunk, i) for chunk, length in enumerate(lengths) for i in range(length)
    ]


def test_full_pool_splits_few_chunks():
    rng = random.Random(3)
    lengths = [min(2048, int(rng.lognormvariate(6.3, 1)) + 1) for _ in range(3000)]
    windows = [
        window
        for tier in pack_tiers(lengths, [512, 1024, 2048]).values()
        for window in tier
    ]
    assert sum(map(len, windows)) < 1.15 * len(lengths)


def test_steps_group_windows_with_similar_cost():
    one_piece = [Piece(0, 0, 8)]
    two_pieces = [Piece(1, 0, 4), Piece(2, 0, 4)]
    assert balance_steps([one_piece, two_pieces, one_piece, two_pieces], 2) == [
        [one_piece, one_piece],
        [two_pieces, two_pieces],
    ]
