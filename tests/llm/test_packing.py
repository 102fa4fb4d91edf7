"""Test sequence packing against the tokenizer and a naive implementation of balanced packing."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkloom.llm.packing import (
    ATTENTION_COST,
    assemble_sequences,
    pack_balanced,
    pack_documents,
)
from linkloom.llm.texts import Texts
from linkloom.llm.token_ids import Encoder
from tests.llm.corpora import documents, edge_case_documents, generate_text
from tests.support import assert_rows_equal

EOS_TOKEN_ID = 2


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def naive_balanced_packing(
    lengths: list[int], capacity: int, attention_cost: float, min_split: int
) -> list[tuple]:
    pending = [(length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    placements = []
    sequences = [[] for _ in range(-(-sum(lengths) // capacity))]
    while pending:
        length, doc_idx, start = piece = min(
            pending, key=lambda piece: (-piece[0], piece[1])
        )
        pending.remove(piece)
        free_space = [capacity - sum(sequence) for sequence in sequences]
        if candidates := [i for i, space in enumerate(free_space) if space >= length]:
            seq_idx = min(
                candidates,
                key=lambda i: sum(n + attention_cost * n * n for n in sequences[i]),
            )
        elif max(free_space) >= min(min_split, capacity):
            seq_idx = free_space.index(max(free_space))
        else:
            seq_idx = len(sequences)
            sequences.append([])
        n_packed = min(length, capacity - sum(sequences[seq_idx]))
        placements.append((doc_idx, start, n_packed, seq_idx, sum(sequences[seq_idx])))
        sequences[seq_idx].append(n_packed)
        pending += [(length - n_packed, doc_idx, start + n_packed)] * (
            n_packed < length
        )
    return placements


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request) -> tuple[Tokenizer, Encoder]:
    tokenizer_json = Path(vocabulary(request.param)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json, slots=64)


TEXT_FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r\x1c\x85\xa0́\0'.İΣ9😀",
        "'s",
        "The",
        "the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
)


@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=12)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_cached_encoder_matches_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = encoder.encode(Texts.of(pa.array(texts)))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@given(
    st.lists(st.integers(1, 150), min_size=1, max_size=40),
    st.integers(1, 64),
    st.integers(1, 80),
)
def test_balanced_packing_matches_naive_implementation(lengths, capacity, min_split):
    placements = pack_balanced(np.array(lengths), capacity, 1 / 16, min_split)
    assert placements.tolist() == naive_balanced_packing(
        lengths, capacity, 1 / 16, min_split
    )
    n_sequences = len(set(placements["sequence"]))
    assert (
        n_sequences * capacity - sum(lengths) < (n_sequences - 1) * min_split + capacity
    )


def test_balanced_packing_has_lower_max_cost_than_sequential_packing():
    lengths = np.random.default_rng(0).lognormal(6, 0.8, 5000).astype(int).clip(1, 2500)
    placements = pack_balanced(lengths, 4096, ATTENTION_COST, 16)
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, lengths.sum(), 4096))

    def max_cost(sequence_ids: np.ndarray, piece_lengths: np.ndarray) -> float:
        return np.bincount(sequence_ids, ATTENTION_COST * piece_lengths**2).max()

    assert max_cost(placements["sequence"], placements["length"]) < 0.85 * max_cost(
        boundaries[:-1] // 4096, np.diff(boundaries)
    )


def test_each_token_is_packed_once_regardless_of_partitioning(spark):
    rng = random.Random(3)
    rows = [(i, generate_text(rng, rng.randint(1, 200))) for i in range(200)]
    rows += edge_case_documents() + [(None, "the same row")] * 900
    options = {"end_id": EOS_TOKEN_ID, "capacity": 256, "pool_bytes": 20_000}
    pieces_df = pack_documents(documents(spark, rows), vocabulary(), **options)

    tokenizer = Tokenizer.from_file(vocabulary())
    expected = Counter()
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        expected.update((doc_id, len(ids), pos, token) for pos, token in enumerate(ids))
    actual, sequences = Counter(), defaultdict(bytes)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length > 0 and 4 * piece.offset == len(
            sequences[piece.sequence_id]
        )
        actual.update(
            (piece.doc_id, piece.doc_tokens, pos, token)
            for pos, token in enumerate(ids, piece.start)
        )
        sequences[piece.sequence_id] += piece.ids
    assert actual == expected and max(map(len, sequences.values())) == 4 * 256

    assert_rows_equal(
        assemble_sequences(pieces_df).select("sequence_id", "ids"), sequences.items()
    )
    assert_rows_equal(
        pieces_df,
        pack_documents(
            documents(spark, rows[::-1]).coalesce(1), vocabulary(), **options
        ),
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), vocabulary(), EOS_TOKEN_ID).isEmpty()
