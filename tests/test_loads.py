"""Tests that loads are idempotent across reruns and interruptions. The malformed lines are synthetic test data."""

import itertools
from datetime import date, timedelta

import pytest

from linkloom import filesystem
from linkloom.jobs import loads
from tests import awkward
from tests.support import (
    START_TIME,
    Stopped,
    create_archive_df,
    assert_rows_equal,
    create_df,
    collect_rows,
    stop,
)

LOAD_CASES = {
    "hits": (loads.load_hits, None, "hit_lines"),
    "facts": (loads.merge_facts, "facts", "fact_lines"),
    "persons": (loads.upsert_persons, "persons", "social_lines"),
    "weights": (loads.replace_periods, "topic_weights", "model_lines"),
}


@pytest.mark.parametrize("feed", LOAD_CASES)
def test_load_is_idempotent_after_interruption_and_rerun(
    spark, tmp_path, monkeypatch, feed
):
    load_fn, base_table, archive_table = LOAD_CASES[feed]
    inputs = (
        [create_df(spark, awkward.ROWS[base_table], base_table)] if base_table else []
    )
    inputs.append(create_archive_df(spark, archive_table, awkward.LINES[archive_table]))
    expected = collect_rows(load_fn(*inputs, str(tmp_path / "once")))

    def read_rejected_rows(store_name: str) -> list[tuple]:
        commit_dirs = [
            str(marker.parent)
            for marker in (tmp_path / store_name / "rejected" / feed).glob(
                "*/_COMMITTED"
            )
        ]
        return collect_rows(spark.read.parquet(*commit_dirs))

    n_commits = len(list((tmp_path / "once").rglob("_COMMITTED")))
    side_effects = itertools.chain([filesystem.touch] * (n_commits - 1), [stop])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(filesystem, "touch", lambda *args: next(side_effects)(*args))
        load_fn(*inputs, str(tmp_path / "again"))

    for _ in range(2):
        assert_rows_equal(load_fn(*inputs, str(tmp_path / "again")), expected)
    assert read_rejected_rows("once")
    assert_rows_equal(read_rejected_rows("again"), read_rejected_rows("once"))


def test_overlapping_hit_batches_are_deduplicated_and_partitioned_by_day(
    spark, tmp_path
):
    lines = [
        (START_TIME, "a p 1"),
        (None, "b p 2"),
        (START_TIME + timedelta(days=1), "c p 3"),
    ]
    loads.load_hits(create_archive_df(spark, "hit_lines", lines[:2]), str(tmp_path))
    hits_df = loads.load_hits(
        create_archive_df(spark, "hit_lines", lines[1:], first_id=1), str(tmp_path)
    )
    assert_rows_equal(
        hits_df.select("site", "day"),
        [("a", date(2020, 2, 24)), ("b", None), ("c", date(2020, 2, 25))],
    )
    assert len(list(tmp_path.glob("hits/*/day=*"))) == 3


def test_upsert_persons_keeps_latest_record_when_batches_arrive_out_of_order(
    spark, tmp_path
):
    existing_df = create_df(spark, [(1, "Kim", "A", 20)], "persons")
    newer_df = create_archive_df(
        spark, "social_lines", [("persons", "1,Kim,New,22")], first_id=9
    )
    older_df = create_archive_df(
        spark, "social_lines", [("persons", "1,Kim,Old,21"), ("persons", "2,Lee,,30")]
    )
    loads.upsert_persons(existing_df, newer_df, str(tmp_path))
    persons_df = loads.upsert_persons(existing_df, older_df, str(tmp_path))
    assert_rows_equal(
        persons_df, [(1, "Kim", "New", 22, "updated"), (2, "Lee", "", 30, "inserted")]
    )
