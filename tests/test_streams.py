"""Tests for incremental stream processing and failure recovery. The malformed input lines are synthetic."""

import itertools
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from linkloom import filesystem
from linkloom.sources.commits import MAX_PUSHDOWN_KEYS
from linkloom.streaming.facts import NewFacts, PatternMatches
from linkloom.streaming.hits import HourlyHits, SiteTotals
from linkloom.streaming.links import LinkComponents, LinkDegrees
from linkloom.streaming.social import NeighborMeanAge
from linkloom.streaming.topics import TopicSuccessors
from tests.support import (
    START_TIME,
    create_archive_df,
    assert_rows_equal,
    create_df,
    stop,
    make_weight_line,
)
from tests.work import measured


@pytest.fixture
def feeder(spark, tmp_path):
    """Return a factory for functions that run a batch of lines through a new stream instance and return its result."""

    def make_runner(stream_cls, archive, *args):
        start_ids = itertools.count(step=100)

        def run_batch(*lines):
            stream = stream_cls(
                spark, str(tmp_path / "inbox"), str(tmp_path / "home"), *args
            )
            return stream.replay(
                [create_archive_df(spark, archive, lines, next(start_ids))]
            )

        return run_batch

    return make_runner


@pytest.fixture(params=["before the commit", "after the commit"])
def crash(request, monkeypatch):
    """Return a function that runs a batch and injects a failure just before or after the result table commit."""
    original_touch = filesystem.touch

    def failing_touch(spark, path):
        if "/result/" not in path or request.param == "after the commit":
            original_touch(spark, path)
        if "/result/" in path:
            stop()

    def run_with_failure(run_batch, *lines):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patch.setattr(filesystem, "touch", failing_touch)
            run_batch(*lines)

    return run_with_failure


def test_site_totals_count_each_line_exactly_once(spark, tmp_path, feeder, crash):
    run_batch = feeder(SiteTotals, "hit_lines")
    assert_rows_equal(
        run_batch((START_TIME, "en.m a 1"), (START_TIME, "broken")),
        [("en.m", "en", 1, 1)],
    )
    crash(
        run_batch,
        (START_TIME, "en.m a 10"),
        (START_TIME, "fr a 5"),
        (START_TIME, "fr a x"),
    )
    assert_rows_equal(
        run_batch((START_TIME, "en.m a 100")),
        [("en.m", "en", 3, 111), ("fr", "fr", 1, 5)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "home" / "rejected")).select("line"),
        [("broken",), ("fr a x",)],
    )


def test_running_stream_ingests_new_files(spark, tmp_path):
    stream = SiteTotals(spark, str(tmp_path / "inbox"), str(tmp_path / "home"))
    queries = stream.start(every="200 milliseconds")
    try:
        for n_lines in (1, 2):
            create_archive_df(
                spark, "hit_lines", [(START_TIME, "en a 5")], n_lines
            ).write.mode("append").parquet(stream.inbox)
            for query in queries:
                query.processAllAvailable()
            assert_rows_equal(stream.result(), [("en", "en", n_lines, 5 * n_lines)])
    finally:
        for query in queries:
            query.stop()


def test_stream_fails_when_result_table_is_ahead_of_checkpoint(spark, tmp_path):
    stream = SiteTotals(spark, str(tmp_path / "inbox"), str(tmp_path / "home"))
    stream.table.commit(stream.result(), number=5)
    with pytest.raises(StreamingQueryException, match="older than its result table"):
        stream.replay([create_archive_df(spark, "hit_lines", [(START_TIME, "en a 1")])])


def test_late_data_updates_hourly_aggregate(feeder):
    run_batch = feeder(HourlyHits, "hit_lines")
    assert_rows_equal(
        run_batch((START_TIME, "en a 1"), (None, "en a 7")),
        [(date(2020, 2, 24), 0, "en", 1, 1, 0)],
    )
    assert_rows_equal(
        run_batch((START_TIME, "en.m a 2")), [(date(2020, 2, 24), 0, "en", 2, 3, 1)]
    )


def test_new_facts_are_emitted_exactly_once(spark, feeder, crash):
    run_batch = feeder(
        NewFacts,
        "fact_lines",
        create_df(spark, [("a", "b", "old"), ("a", "b", None)], "facts"),
    )
    crash(run_batch, "a\tb\told", "a\tb\tnew", "a\tb\tnew")
    assert_rows_equal(
        run_batch("a\tb\tnew", "a\tb\tnewer"), [("a", "b", "new"), ("a", "b", "newer")]
    )


def test_pattern_match_is_emitted_when_both_facts_have_arrived(feeder):
    run_batch = feeder(
        PatternMatches,
        "fact_lines",
        ("?who", "plays", "?club"),
        ("?club", "in", "land"),
    )
    assert run_batch("ann\tplays\tred", "blue\tin\tland").isEmpty()
    assert_rows_equal(
        run_batch("red\tin\tland", "bob\tplays\tblue"),
        [(0, 100, "ann", "red"), (101, 1, "bob", "blue")],
    )


def test_degrees_ignore_duplicate_links(feeder):
    run_batch = feeder(LinkDegrees, "link_lines")
    assert_rows_equal(run_batch(*["a,b"] * 90), [("a", 1, 0), ("b", 0, 1)])
    assert_rows_equal(run_batch("a,b", "b,b"), [("a", 1, 0), ("b", 1, 2)])


def test_merged_components_use_smallest_label(spark, feeder):
    run_batch = feeder(
        LinkComponents,
        "link_lines",
        create_df(spark, [tuple("bc"), tuple("de"), tuple("xy")], "links"),
    )
    assert_rows_equal(run_batch("e,c", "s,s"), zip("bcdexys", "bbbbxxs", strict=True))
    assert_rows_equal(run_batch("e,a", "b,c"), zip("abcdexys", "aaaaaxxs", strict=True))


def test_chained_component_merges_recover_from_failure(spark, feeder, crash):
    run_batch = feeder(
        LinkComponents,
        "link_lines",
        create_df(spark, [tuple("bc"), tuple("de"), tuple("xy")], "links"),
    )
    run_batch("y,e", "y,s")
    crash(run_batch, "s,c", "t,u")
    assert_rows_equal(
        run_batch("u,d", ",t"), [(node, "") for node in ["", *"bcdexystu"]]
    )


def test_relabeling_giant_component_does_not_rewrite_member_rows(spark, tmp_path):
    star_edges_df = spark.range(1, 3001).selectExpr("string(id) AS src", "'1' AS dst")
    stream = LinkComponents(
        spark, str(tmp_path / "inbox"), str(tmp_path / "home"), star_edges_df
    )
    components_df = stream.replay([create_archive_df(spark, "link_lines", ["77,0"])])
    assert_rows_equal(components_df, [(str(node), "0") for node in range(3001)])
    assert_rows_equal(stream.table.read(), [("0", "0"), ("1", "0")])


def test_neighbor_mean_age_counts_each_contact_exactly_once(spark, feeder, crash):
    persons_df = create_df(
        spark, [(1, "a", "a", 10), (2, "b", "b", 21), (3, "c", "c", None)], "persons"
    )
    run_batch = feeder(NeighborMeanAge, "social_lines", persons_df)
    crash(run_batch, ("contacts", "1,2,friend,1"))
    means_df = run_batch(
        ("contacts", "01,2,friend,+1"),
        ("contacts", "1,1,self,0"),
        ("contacts", "3,2,friend,1"),
    )
    assert_rows_equal(means_df, [(1, 3, 41, 13), (2, 1, 10, 10), (3, 1, 21, 21)])


def test_topic_successors_are_updated_and_retracted(feeder):
    run_batch = feeder(TopicSuccessors, "model_lines")

    def ingest_weights(*weights):
        return run_batch(
            *(("weights", make_weight_line(*weight)) for weight in weights)
        ).select("topic_a", "topic_b", "score")

    initial_df = ingest_weights(
        ("2017", 0, "x", 1),
        ("2018", 1, "x", 1),
        ("2018", 2, "x", 1),
        ("2018", 2, "y", 3),
    )
    assert_rows_equal(initial_df, [(0, 1, 1.0)])
    assert_rows_equal(ingest_weights(("2018", 1, "unshared", 99)), [(0, 2, 0.5)])
    assert ingest_weights(("2018", 1, "x", -1), ("2018", 2, "x", -2)).isEmpty()


STORE_ROWS = 20_000


def prepare_large_store(spark, stream_cls):
    """Return the archive name, stream arguments and initial batch that build a large store, plus a follow-up line."""
    ids_df = spark.range(STORE_ROWS)
    if stream_cls is NewFacts:
        stored_df = ids_df.selectExpr(
            "string(id) AS subject", "'p' AS predicate", "'old' AS object"
        )
        return (
            "fact_lines",
            [stored_df],
            [f"{i}\tp\tnew" for i in range(STORE_ROWS)],
            "7\tp\tnewer",
        )
    if stream_cls is LinkComponents:
        return (
            "link_lines",
            [ids_df.selectExpr("string(id) AS src", "string(id - id % 2) AS dst")],
            ["0,1"],
            "7,9001",
        )
    if stream_cls is NeighborMeanAge:
        contacts = [("contacts", f"{i},{i + 1},friend,1") for i in range(STORE_ROWS)]
        return (
            "social_lines",
            [ids_df.selectExpr("id AS person_id", "30 AS age")],
            contacts,
            ("contacts", "7,9001,x,1"),
        )
    weights = [
        ("weights", make_weight_line(str(2017 + i % 2), i // 8, str(i // 2), 1))
        for i in range(STORE_ROWS)
    ]
    return (
        "model_lines",
        [],
        weights,
        ("weights", make_weight_line("2018", 7, "new", 1)),
    )


@pytest.mark.parametrize(
    "kind", [NewFacts, LinkComponents, NeighborMeanAge, TopicSuccessors]
)
def test_single_line_batch_reads_small_fraction_of_large_store(spark, feeder, kind):
    archive, stream_args, initial_lines, next_line = prepare_large_store(spark, kind)
    run_batch = feeder(kind, archive, *stream_args)
    # Shrink Parquet pages to mimic the page-to-table size ratio of a large store with default settings.
    spark.conf.set("parquet.page.row.count.limit", 100)
    try:
        run_batch(*initial_lines)
        with measured(spark) as metrics:
            run_batch(next_line)
    finally:
        spark.conf.unset("parquet.page.row.count.limit")
    assert 0 < metrics.read < STORE_ROWS / 5


@pytest.mark.parametrize("kind", [NewFacts, NeighborMeanAge])
def test_batch_with_many_keys_does_not_scan_large_store(spark, feeder, kind):
    ids_df = spark.range(500_000)
    keys = range(0, 500_000, 100)
    if kind is NewFacts:
        stored_df = ids_df.selectExpr(
            "string(id) AS subject", "'p' AS predicate", "'0' AS object"
        )
        run_batch = feeder(kind, "fact_lines", stored_df)
        lines = [f"{key}\tp\t{key % 200}" for key in keys]
        expected = [(str(key), "p", "100") for key in keys[1::2]]
    else:
        run_batch = feeder(
            kind,
            "social_lines",
            ids_df.selectExpr("id AS person_id", "int(id % 90) AS age"),
        )
        lines = [("contacts", f"{key},{key},self,1") for key in keys]
        expected = [(key, 2, 2 * (key % 90), key % 90) for key in keys]
    run_batch(lines[0])
    with measured(spark) as metrics:
        result_df = run_batch(*lines)
    assert_rows_equal(result_df, expected)
    assert 0 < metrics.read <= 10 * len(keys)


def test_rows_read_per_link_batch_are_independent_of_stored_graph_size(spark, tmp_path):
    n_affected_nodes = 4 * MAX_PUSHDOWN_KEYS
    lines = [f"{node + 1:06d},{node + 3:06d}" for node in range(0, n_affected_nodes, 4)]

    def count_rows_read(n_nodes: int) -> int:
        def create_node_pairs(target_expr: str):
            return spark.range(n_nodes).selectExpr(
                "format_string('%06d', id)", f"format_string('%06d', {target_expr})"
            )

        paths = (str(tmp_path / f"{name}{n_nodes}") for name in ("inbox", "home"))
        stream = LinkComponents(
            spark, *paths, create_node_pairs("id - id % 2").toDF("src", "dst")
        )
        stream.replay([create_archive_df(spark, "link_lines", lines[:1])])
        with measured(spark) as metrics:
            components_df = stream.replay(
                [create_archive_df(spark, "link_lines", lines, 1)]
            )
        assert_rows_equal(
            components_df,
            create_node_pairs(f"id - id % if(id < {n_affected_nodes}, 4, 2)").toDF(
                "node", "component"
            ),
        )
        return metrics.read

    assert (
        0 < count_rows_read(n_affected_nodes) == count_rows_read(25 * n_affected_nodes)
    )


def test_stored_facts_use_few_state_store_rows(spark, tmp_path):
    stored_df = spark.range(STORE_ROWS).selectExpr(
        "string(id) AS subject", "'p' AS predicate", "'old' AS object"
    )
    stream = NewFacts(
        spark, str(tmp_path / "inbox"), str(tmp_path / "home"), stored_df, expected=0
    )
    create_archive_df(
        spark, "fact_lines", ["7\tp\told", "7\tp\tnew", "\t\té"], 0
    ).write.parquet(stream.inbox)
    result_query, rejected_query = stream.start()
    result_query.awaitTermination()
    rejected_query.awaitTermination()
    assert_rows_equal(stream.result(), [("7", "p", "new"), ("", "", "é")])
    assert (
        0
        < sum(
            operator.numRowsTotal
            for operator in result_query.lastProgress.stateOperators
        )
        < STORE_ROWS / 100
    )
