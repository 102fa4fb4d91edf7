import random

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm.minhash import LshConfig
from linkloom.llm.near_duplicates import drop_near_duplicates, jaccard_classes
from linkloom.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    mutate_text,
)
from tests.support import assert_rows_equal
from tests.work import measured


def test_band_collision_rate_meets_target_recall():
    lsh_config = LshConfig()
    n_bands, rows_per_band = lsh_config.shape
    assert 1 - (1 - 0.8**rows_per_band) ** n_bands >= lsh_config.recall

    # Each pair shares 80 of its 100 distinct shingles (Jaccard similarity 0.8).
    texts = [
        " ".join(f"{pair}-{i + shift}" for i in range(94))
        for pair in range(1000)
        for shift in (0, 10)
    ]
    band_hashes = np.array(lsh_config.sketch(Texts.of(pa.array(texts)))[-1].to_pylist())
    collisions = band_hashes[::2] == band_hashes[1::2]
    assert collisions.mean() == pytest.approx(0.8**rows_per_band, abs=0.01)
    assert collisions.any(axis=1).all()


@pytest.mark.parametrize(
    "banding",
    [LshConfig(), LshConfig(tile_rows=7, tile_bytes=4000), LshConfig(crowd_rows=4)],
)
def test_matches_brute_force_regardless_of_bucket_tiling_or_merging(spark, banding):
    rng = random.Random(3)
    original = mutated = generate_text(rng, 120)
    rows = [(i, mutate_text(rng, original, i % 4)) for i in range(70)]
    rows += [(200 - i, mutated := mutate_text(rng, mutated, 2)) for i in range(25)]
    rows += [
        (300, "Two  WORDS"),
        (301, "two words"),
        (302, "words two"),
        *edge_case_documents(),
    ]
    result = jaccard_classes(documents(spark, rows), banding)
    assert_rows_equal(
        result.select("doc_id", "class_id", "n_links"),
        brute_force.cluster_by_jaccard(rows),
    )


def test_counts_links_in_large_cluster_without_enumerating_pairs(spark):
    words = generate_text(random.Random(4), 150).split()
    rows = [
        (i, " ".join([*words[: i % 150], f"own{i}", *words[i % 150 :]]))
        for i in range(1500)
    ]
    with measured(spark) as metrics:
        result = jaccard_classes(documents(spark, rows), LshConfig(tile_rows=2))
    assert_rows_equal(result.select("class_id", "n_links").distinct(), [(0, 1499)])
    assert metrics.shuffled < 200 * len(rows)


def test_keeps_one_row_per_cluster(spark):
    words = [f"w{i}" for i in range(10)]
    rows = [
        (5, " ".join(words[:9])),
        (2, " ".join(words[:8])),
        (2, " ".join(words[:8])),
        (7, " ".join(words[:7])),
    ]
    docs = documents(spark, rows)
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows_equal(result.select("doc_id"), [(2,), (7,)])
    assert_columns_preserved(result)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
