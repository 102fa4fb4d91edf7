"""Iterative algorithms return the same results when executor cache and shuffle data are lost between steps."""

import pytest

from linkloom import scratch
from linkloom.operators.graph import index
from linkloom.operators.graph.components import connected_components
from linkloom.operators.graph.cores import core_numbers
from linkloom.operators.graph.pagerank import PageRank
from tests import naive
from tests.support import assert_rows_equal, create_df

EDGES = sorted(
    {(node, node * node % 37) for node in range(40)}
    | {(0, node) for node in range(20, 60)}
    | {(70, 71)}
)


@pytest.fixture(autouse=True)
def forgetful_executors(spark, monkeypatch):
    """Simulate executor loss by dropping all cached blocks and shuffle output after each write to shared storage."""
    sc = spark._jsc.sc()
    original_write = scratch.write_and_read

    def write_and_evict(*args, **kwargs):
        df = original_write(*args, **kwargs)
        sc.env().mapOutputTracker().removeOutputsOnExecutor(sc.env().executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            sc.env().blockManager().master().removeRdd(rdd_id, True)
        return df

    monkeypatch.setattr(scratch, "write_and_read", write_and_evict)
    monkeypatch.setattr(index, "LEAST_EDGES_PER_TASK", 16)


@pytest.fixture
def edges(spark):
    return create_df(spark, EDGES, "src bigint, dst bigint")


def test_simulated_executor_loss_evicts_cached_rows(edges):
    uuid_df = (
        edges.repartition(2)
        .selectExpr("reflect('java.util.UUID', 'randomUUID')")
        .persist()
    )
    cached_rows = set(uuid_df.collect())
    assert set(uuid_df.collect()) == cached_rows
    scratch.stage(edges)
    assert cached_rows.isdisjoint(uuid_df.collect())
    uuid_df.unpersist()


def test_pagerank(edges):
    with PageRank(edges) as pagerank:
        assert_rows_equal(pagerank.ranks(7), naive.pagerank(EDGES, 7).items())


def test_components(edges):
    assert_rows_equal(connected_components(edges), naive.components(EDGES))


def test_core_numbers(edges):
    assert_rows_equal(core_numbers(edges), naive.core_numbers(EDGES))
