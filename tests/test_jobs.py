"""End-to-end tests for the report jobs, from input files to output tables. The malformed lines are synthetic."""

import json

import pytest
from pyspark.errors import AnalysisException

from linkloom import cli
from linkloom.jobs.hit_log import roll_up_hits
from linkloom.jobs.link_analysis import analyze_links
from linkloom.jobs.people_sql import query_people
from linkloom.jobs.social_graph import describe_social_graph
from linkloom.jobs.topic_reports import (
    find_similar_topics,
    trace_topic_lineages,
    write_catalog,
)
from linkloom.plans.social.queries import adults_sql_report
from linkloom.scratch import stage
from linkloom.sources.archive import restore_text
from linkloom.sources.feeds import HITS
from linkloom.sources.formats import MalformedLineError
from linkloom.sources.tables import read_table
from tests.support import (
    create_archive_df,
    assert_rows_equal,
    get_data_dir,
    collect_rows,
    write_text_file,
    make_weight_line,
)

PAGEVIEW_LOG_LINES = [
    "en Home 3 100",
    "en.m Home 4 80",
    "en Help 1 20",
    "fr.m.b Accueil 5 60",
    "fr Accueil 2 40",
]
TOPIC_WEIGHTS = {
    ("2017", 0): {"x": 3, "y": 1},
    ("2017", 1): {"y": 1, "z": 1},
    ("2017", 2): {"w": 1},
    ("2018", 0): {"x": 1, "y": 1},
    ("2018", 1): {"z": 2},
    ("2019", 0): {"x": 1},
    ("2019", 1): {"y": 1},
}


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def export(tmp_path) -> list[str]:
    weight_lines = [
        make_weight_line(*topic, *entry)
        for topic, terms in TOPIC_WEIGHTS.items()
        for entry in terms.items()
    ]
    return [
        write_text_file(tmp_path / "papers", ['{"id":1,"title":"On x"}']),
        write_text_file(tmp_path / "weights", [*weight_lines, '{"period":']),
        write_text_file(tmp_path / "vocabulary", ['{"id":"w","term":"wave"}']),
    ]


def test_hit_log_totals_and_quarantine(spark, tmp_path, output):
    results = roll_up_hits(
        spark,
        write_text_file(tmp_path / "log", [*PAGEVIEW_LOG_LINES, "en Home"]),
        output,
    )
    assert_rows_equal(
        results["sites"].select("site", "total"),
        [("en", 4), ("en.m", 4), ("fr", 2), ("fr.m.b", 5)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/prefixes"), [("en", 3, 8), ("fr", 2, 7)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/rejected/hits"), [("en Home", "short")]
    )


def test_strict_job_fails_before_writing_output(spark, tmp_path, output):
    with pytest.raises(MalformedLineError, match="en Home x 1"):
        roll_up_hits(
            spark,
            write_text_file(tmp_path / "log", [*PAGEVIEW_LOG_LINES, "en Home x 1"]),
            output,
            strict=True,
        )
    assert not (tmp_path / "output").exists()


def test_job_does_not_overwrite_existing_output(spark, tmp_path, output):
    log_path = write_text_file(tmp_path / "log", PAGEVIEW_LOG_LINES)
    roll_up_hits(spark, log_path, output, strict=True)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        roll_up_hits(spark, log_path, output, strict=True)


def test_query_people_runs_sql_and_drops_temp_view(spark):
    rows = [("a", 10), ("b", 20), ("c", None)]
    adults_df = query_people(
        spark, rows, "SELECT * FROM pupils WHERE age > 18", view="pupils"
    )
    assert_rows_equal(adults_df, [("b", 20)])
    assert not spark.catalog.tableExists("pupils")


def test_link_report_includes_scores_and_node_and_iteration_counts(
    spark, tmp_path, output
):
    edges_path = write_text_file(
        tmp_path / "edges", ["a,b", "a,b", "a,c", "b,c", "c,a", "c,e", "d,c"]
    )
    results = analyze_links(spark, edges_path, output, long_list=1, short_list=1)
    assert_rows_equal(results["summary"], [(5, 1)])
    expected = [
        ("rank4", "c", 0.904236),
        ("rank9", "c", 0.623335),
        ("drift", "c", 0.280900),
        ("last_ids", "e", 0.557954),
        ("converged", "c", 2.275),
        ("hub", "a", 0.639722),
        ("authority", "c", 0.667684),
    ]
    assert_rows_equal(results["report"].drop("position"), expected, tolerance=1e-6)


def test_link_report_converges_without_iterating_when_initial_rank_is_near_zero(
    spark, tmp_path, output
):
    results = analyze_links(
        spark,
        write_text_file(tmp_path / "edges", [f"a,{dst}" for dst in range(1500)]),
        output,
    )
    assert_rows_equal(results["summary"], [(1501, 0)])
    assert_rows_equal(
        results["report"].filter("section = 'converged'"), [("converged", 1, "a", 1.0)]
    )


def test_sql_report_preserves_existing_temp_view(spark):
    spark.range(1).createTempView("people")
    try:
        assert not adults_sql_report(spark, get_data_dir("sf0.001")).isEmpty()
        assert spark.table("people").columns == ["id"]
    finally:
        spark.catalog.dropTempView("people")


def test_preserves_byte_order_mark_in_archived_lines(spark, output):
    log_path = restore_text(
        stage(create_archive_df(spark, "hit_lines", [(None, "\ufeffen a 1")] * 5)), HITS
    )
    assert_rows_equal(
        roll_up_hits(spark, log_path, output)["sites"].select("site", "total"),
        [("\ufeffen", 5)],
    )


def test_social_report_with_custom_name_and_relation(spark, tmp_path, output):
    persons_path = write_text_file(
        tmp_path / "persons",
        ["1,Kim,A,20", "2,Lee,B,31", "3,Kim,C,40", "4,Max,D,25", "5,Noa,E,50"],
    )
    contact_lines = [
        "1,2,friend,3",
        "1,2,friend,3",
        "1,3,friend,1",
        "4,1,colleague,2",
        "2,3,friend,5",
        "4,4,family,1",
    ]
    contacts_path = write_text_file(tmp_path / "contacts", contact_lines)
    results = describe_social_graph(
        spark, persons_path, contacts_path, output, "Kim", rel="colleague"
    )
    assert_rows_equal(results["lookup"], [(1, "Kim", "A", 20)])
    assert_rows_equal(results["incident"], [(4,)])
    assert_rows_equal(results["neighbors"], [(4, "Max", "D", 25)])
    assert_rows_equal(
        results["mean_ages"].select("person_id", "mean_age"),
        [(1, 32), (2, 30), (3, 25), (4, 23)],
    )


def test_similarity_report_summarizes_export_and_similarity_matrix(
    spark, export, output
):
    results = find_similar_topics(spark, *export, output)
    assert results["similar_pairs"].count() == 9
    assert results["distribution"].first().n == 25
    assert_rows_equal(results["mean_cosine"], [(0.991554,)], tolerance=1e-6)
    assert_rows_equal(results["labelled_weights"], [("2017", 2, 1.0, "wave")])
    assert {("papers", "title", "string", 1), ("weights", "", "corrupt", 1)} <= set(
        collect_rows(results["schemas"])
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/rejected/weights"), [('{"period":', "corrupt")]
    )


def test_duplicate_topics_have_identical_scores(spark, export, tmp_path, output):
    topics = {0: (9, 1), 1: (9, 1), 2: (18, 2), 3: (4, 1)}
    lines = [
        make_weight_line("2017", topic_id, *entry)
        for topic_id, weights in topics.items()
        for entry in zip("xy", weights, strict=True)
    ]
    papers_path, _, vocabulary_path = export
    results = find_similar_topics(
        spark,
        papers_path,
        write_text_file(tmp_path / "copies", lines),
        vocabulary_path,
        output,
    )

    non_duplicate_scores = (0.9 * 0.8) ** 0.5 + (0.1 * 0.2) ** 0.5, 37 / (
        82 * 17
    ) ** 0.5
    expected = [
        (a, b, *((1.0, 1.0) if (a == 3) == (b == 3) else non_duplicate_scores))
        for a in topics
        for b in topics
    ]
    assert_rows_equal(
        results["similar_pairs"].select(
            "topic_a", "topic_b", "bhattacharyya", "cosine"
        ),
        expected,
    )


def test_lineage_report_includes_successors_for_both_metrics(spark, export, output):
    results = trace_topic_lineages(spark, *export, output)
    sorted_topics = sorted((topic_id, period) for period, topic_id in TOPIC_WEIGHTS)
    assert_rows_equal(
        results["topics"],
        [(*topic, topic_no) for topic_no, topic in enumerate(sorted_topics)],
    )
    assert_rows_equal(
        results["links"].select("src", "dst", "lineage"),
        [(0, 1, 0), (1, 2, 0), (3, 4, 3)],
    )
    cosine_links_df = results["cosine_links"].select("topic_a", "period_a", "topic_b")
    assert_rows_equal(cosine_links_df, [(0, "2017", 0), (1, "2017", 0), (0, "2018", 0)])


def test_catalog_files_are_globally_sorted(spark, tmp_path, output, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_catalog(
        *(
            read_table(spark, get_data_dir("sf0.01"), name)
            for name in ("topic_weights", "vocabulary")
        ),
        output,
    )
    files = sorted((tmp_path / "output" / "catalog").glob("*.parquet"))
    topic_numbers = [
        row.topic_no
        for file in files
        for row in spark.read.parquet(str(file)).collect()
    ]
    assert len(files) > 1 and topic_numbers == list(range(len(topic_numbers)))


def test_cli_runs_batch_job(spark, tmp_path, output, capsys):
    dump_path = write_text_file(
        tmp_path / "dump",
        ["ann\tlivesIn\ttown", "bob\tlivesIn\ttown", "ann\tleads\tclub"],
    )
    patterns_json = json.dumps(
        {"leaders": [["?who", "livesIn", "town"], ["?who", "leads", "?what"]]}
    )
    cli.main(
        [
            "answer-patterns",
            "--dump",
            dump_path,
            "--output",
            output,
            "--questions",
            patterns_json,
            "--strict",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/matches/leaders"), [("ann", "club")]
    )
    assert_rows_equal(spark.read.parquet(f"{output}/summary"), [(3,)])
    assert "n_triples" in capsys.readouterr().out


def test_cli_runs_named_query(spark, output):
    cli.main(
        [
            "query",
            "--name",
            "social_graph_audit",
            "--tables",
            get_data_dir("sf0.001"),
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(f"{output}/social_graph_audit").count() == 8


def test_cli_runs_streaming_job(spark, tmp_path, output, capsys):
    input_dir = str(tmp_path / "inbox")
    facts_path = f"{get_data_dir('sf0.001')}/facts.parquet"
    create_archive_df(spark, "fact_lines", ["ann\tleads\tclub"]).write.parquet(
        input_dir
    )
    cli.main(
        [
            "stream-new-facts",
            "--inbox",
            input_dir,
            "--home",
            output,
            "--stored",
            facts_path,
        ]
    )
    assert "leads" in capsys.readouterr().out
