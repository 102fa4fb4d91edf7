import random
import string

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkloom.llm.fingerprints import (
    TARGET_CHUNKS,
    compare_fingerprints,
    edit_distance,
    fingerprint,
    compute_fingerprints,
    fingerprint_similarity,
)
from linkloom.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_documents, generate_text
from tests.support import assert_rows_equal


def fingerprint_text(text: str | None) -> str:
    return compute_fingerprints(Texts.of(pa.array([text], pa.string())))[0]


def fingerprinted_plainly(text: str) -> str:
    """Compute a reference fingerprint byte by byte, using the SplitMix64 constants."""
    data = text.encode()
    golden_gamma = 0x9E3779B97F4A7C15

    def mix64(value: int) -> int:
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value %= 2**64
            value = (value ^ value >> shift) * multiplier
        return value

    def compute_signature(block_size: int) -> str:
        signature, start, last_boundary = "", 0, {}
        for end in range(1, len(data) + 1):
            window = data[max(end - 7, 0) : end].rjust(7, b"\0")
            window_hash = (
                int.from_bytes(window, "little") + golden_gamma
            ) * golden_gamma % 2**64 >> 32
            if (
                end == len(data)
                or window_hash <= 0xFFFFFFFF // block_size
                and end - last_boundary.get(window_hash, -block_size) >= block_size
            ):
                head, *rest = (
                    int.from_bytes(data[offset : min(offset + 8, end)], "little")
                    for offset in range(start, end, 8)
                )
                chunk_hash = (
                    head
                    + (end - start) * golden_gamma
                    + sum(
                        mix64(part + n * golden_gamma) for n, part in enumerate(rest, 1)
                    )
                )
                signature += f"{string.ascii_letters.swapcase()}{string.digits}+/"[
                    mix64(mix64(chunk_hash) + window_hash) >> 58
                ]
                start = last_boundary[window_hash] = end
        return signature

    block_size = next(
        1 << bits for bits in range(64) if TARGET_CHUNKS << bits >= len(data)
    )
    while len(compute_signature(block_size)) < TARGET_CHUNKS // 4 and block_size > 1:
        block_size //= 2
    while len(compute_signature(block_size)) > 2 * TARGET_CHUNKS:
        block_size *= 2
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


@given(
    st.lists(
        st.builds(lambda text, repeats: text * repeats, st.text(), st.integers(1, 40)),
        min_size=1,
        max_size=4,
    )
)
def test_batch_fingerprints_match_reference_implementation(texts):
    texts.append(generate_text(random.Random(len(texts)), 150))
    assert compute_fingerprints(Texts.of(pa.array(texts))) == list(
        map(fingerprinted_plainly, texts)
    )


@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_edit_distance_matches_reference_implementation(first, second):
    assert edit_distance(first, second) == brute_force.edit_distance(first, second)


@pytest.mark.parametrize("words", [12, 100, 280, 5000])
def test_similarity_decreases_with_edit_size(words):
    rng = random.Random(words)
    text = generate_text(rng, words)
    other = generate_text(rng, words)
    variants = text, f"new {text}", text + other[: len(other) // 2], other
    scores = [
        compare_fingerprints(fingerprint_text(text), fingerprint_text(variant))
        for variant in variants
    ]
    assert 1 == scores[0] > scores[1] > scores[2] > 0.5 > 0.15 > scores[3]


def test_only_equal_or_adjacent_block_sizes_are_comparable():
    assert (
        compare_fingerprints("4:ABCD:EFGH", "8:EFGX:YZ")
        == compare_fingerprints("8:EFGX:YZ", "4:ABCD:EFGH")
        == 0.75
    )
    assert (
        compare_fingerprints("4:ABCD:ABCD", "16:ABCD:ABCD")
        == compare_fingerprints("1::", "1:A:A")
        == 0
    )


def test_repetitive_text_has_short_fingerprint_that_covers_its_suffix():
    fingerprints = {
        fingerprint_text("ab" * 50_000 + str(suffix)) for suffix in range(20)
    }
    assert len(fingerprints) > 10
    assert max(map(len, fingerprints)) < 4 * TARGET_CHUNKS + 10


def test_text_after_long_repetitive_prefix_affects_similarity():
    # Try enough synthetic prefixes that some match the chunk boundary condition on every repetition.
    rng = random.Random(3)
    body = generate_text(rng, 2000)[:6000]
    other = generate_text(rng, 2000)[:6000]
    for i in range(200):
        prefix = f"w{i:03} " * 600
        baseline = fingerprint_text(prefix + body)
        assert (
            0.4
            < compare_fingerprints(
                baseline, fingerprint_text(prefix + body[:-2250] + other[:2250])
            )
            < 0.9
        )
        assert compare_fingerprints(baseline, fingerprint_text(prefix + other)) < 0.6


def test_block_size_grows_until_signature_fits_length_limit():
    # Repeat a synthetic line to multiply any chunk boundaries it contains.
    for seed in range(100):
        text = (generate_text(random.Random(seed), 12) + "\n") * 200
        assert all(
            len(signature) <= 2 * TARGET_CHUNKS
            for signature in fingerprint_text(text).split(":")
        )


def test_fingerprint_is_independent_of_batch(spark):
    rows = edge_case_documents()
    docs = documents(spark, rows).withColumn("own", fingerprint("text"))
    result = docs.select(
        "doc_id",
        "own",
        fingerprint_similarity("own", F.lit("1::")),
        fingerprint_similarity("own", F.lit(None).cast("string")),
    )
    assert_rows_equal(
        result,
        [
            (doc_id, fingerprint_text(text), float(not text), None)
            for doc_id, text in rows
        ],
    )
    assert documents(spark, []).select(fingerprint("text")).collect() == []
