"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import time
from datetime import datetime

import pytest

from lumenfold.plans import acquisition, feedback, revisions
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store
from lumenfold.sources.tables import load_table
from lumenfold.streaming import runs
from lumenfold.streaming.keyed import KeyedTable, KeyIndex
from lumenfold.streaming.preferences import (
    VERDICTS_SCHEMA,
    color_table,
    track_color_likes,
    track_verdicts,
    verdict_table,
)
from lumenfold.streaming.runner import await_queries, read_table_stream
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    rows,
    run_sql,
    get_job_sql,
    stop_at_write,
)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (feedback.stream_latest_verdicts, "verdicts"),
        (feedback.stream_color_preferences, "color_verdicts"),
        (feedback.stream_color_preferences, "color_likes"),
        (feedback.stream_rating_sessions, "session_ratings"),
        (feedback.stream_rating_sessions, "sessions"),
        (revisions.stream_page_daily_edits, "daily_edits"),
    ],
)
def test_stream_resumes_after_interruption(spark, odd_dir, output_dir, job, table):
    with stop_at_write(table, 2):
        job(spark, odd_dir, output_dir)
    assert Store(spark, output_dir).batches(table) == [0]
    assert_matches_sql(spark, job, odd_dir, output_dir)
    assert_matches_sql(spark, job, odd_dir, output_dir)
    assert Store(spark, output_dir).batches(table) == [0, 1, 2]


def test_rerun_processes_only_new_input_files(spark, odd_dir, tmp_path, output_dir):
    job = feedback.stream_latest_verdicts
    feedback_df = load_table(spark, odd_dir, "photo_feedback")
    for predicate in ("feedback_id >= 100", "feedback_id < 120"):
        feedback_df.where(predicate).write.parquet(
            str(tmp_path / "photo_feedback.parquet"), mode="append"
        )
        result_df = job(spark, str(tmp_path), output_dir)
    assert_rows_equal(
        result_df,
        (row.values() for row in run_sql(get_job_sql(job), odd_dir).to_pylist()),
    )
    assert Store(spark, output_dir).batches("verdicts") == [0, 1]


def test_only_newer_verdict_retracts_like(spark, output_dir):
    store = Store(spark, output_dir)
    photos_df = from_rows(
        spark,
        [(1, ["red"]), (2, ["red", "blue"]), (3, [None, "blue"])],
        "photo_id bigint, colors array<string>",
    )

    def process_batch(*verdicts: tuple) -> list[tuple]:
        batch = [
            (7, photo, day, datetime(2024, 1, day), verdict)
            for photo, day, verdict in verdicts
        ]
        store.append("inbox", from_rows(spark, batch, VERDICTS_SCHEMA))
        await_queries(
            track_color_likes(
                store, read_table_stream(store, "inbox", VERDICTS_SCHEMA), photos_df
            )
        )
        return rows(color_table(store).read())

    assert process_batch(
        (1, 10, "Favorite"),
        (2, 10, "Favorite"),
        (3, 10, "Favorite"),
        (4, 10, "Favorite"),
    ) == [(7, "red", 2)]
    assert process_batch((1, 5, "NotFavorite"), (1, 10, "Favorite"), (2, 11, None)) == [
        (7, "red", 1)
    ]
    assert process_batch((1, 12, "NotFavorite"), (2, 10, "Favorite")) == []
    assert process_batch((2, 13, "Favorite")) == [(7, "red", 1)]


def test_active_query_processes_new_batches_and_preserves_session_conf(
    spark, output_dir
):
    store = Store(spark, output_dir)
    original_conf = spark.conf.getAll
    query = track_verdicts(
        store,
        read_table_stream(store, "inbox", VERDICTS_SCHEMA),
        every="100 milliseconds",
    )
    try:
        verdict = (7, 1, 1, datetime(2024, 1, 1), "Favorite")
        store.append("inbox", from_rows(spark, [verdict], VERDICTS_SCHEMA))
        deadline = time.monotonic() + 120
        while not store.batches("verdicts") and time.monotonic() < deadline:
            query.processAllAvailable()
        assert query.isActive and rows(verdict_table(store).read()) == [verdict]
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_keyed_table_reads_are_consistent_across_snapshots(spark, output_dir):
    table = KeyedTable(
        Store(spark, output_dir),
        "t",
        "k int, v int",
        ["k"],
        alive="v > 0",
        compact_every=2,
    )
    state, history = {}, []
    for batch_id, changes in enumerate(
        [{1: 1, 2: 1}, {2: 0, 3: 5}, {1: 2}, {2: 7}, {3: 0}]
    ):
        table.upsert(from_rows(spark, changes.items(), table.schema), batch_id)
        state |= changes
        history.append([entry for entry in state.items() if entry[1]])
    table.upsert(from_rows(spark, [(9, 9)], table.schema), 4)
    for batch_id, expected in enumerate(history):
        assert_rows_equal(table.read(before=batch_id + 1), expected)
    assert_rows_equal(
        table.read(only=from_rows(spark, [(2,), (3,)], "k int")), [(2, 7)]
    )
    assert not any("batch=2" in path for path in table.read().inputFiles())


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (feedback.stream_latest_verdicts, "photo_feedback"),
        (feedback.stream_color_preferences, "photo_feedback"),
        (revisions.stream_page_daily_edits, "api_replies"),
        (acquisition.stream_image_metadata, "queue_messages"),
        (acquisition.stream_store_once, "queue_messages"),
    ],
)
def test_rerun_processes_rows_added_to_single_file(
    spark, odd_dir, make_input, output_dir, job, table
):
    subset_dir = make_input(**EDGE_CASE_TABLES | {table: EDGE_CASE_TABLES[table][::3]})
    initial_rows = rows(job(spark, subset_dir, output_dir).drop("message_id"))
    rerun_rows = rows(job(spark, odd_dir, output_dir).drop("message_id"))
    assert initial_rows != rerun_rows == rows(job(spark, odd_dir).drop("message_id"))


def test_key_index_compacts_and_prunes_buckets(spark, output_dir):
    store = Store(spark, output_dir)
    index = KeyIndex(store, "t", "id bigint", "id", compact_every=2)
    for batch_id in range(5):
        store.append(
            "t",
            spark.range(100 * batch_id, 100 * batch_id + 100).selectExpr(
                "id", "'wide' AS payload"
            ),
        )
        candidates_df = index.near(spark.range(0, 500, 50))
        assert set(range(0, 100 * batch_id + 100, 50)) <= {
            key for (key,) in rows(candidates_df)
        }
    assert store.batches("t_runs") == [1, 3] and candidates_df.count() < 120
    assert not any(
        f"/t/batch={batch_id}" in path
        for batch_id in range(4)
        for path in candidates_df.inputFiles()
    )


def test_compaction_is_size_tiered_and_lookup_reads_one_bucket_per_run(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(runs, "BUCKET_ROWS", 50)
    store = Store(spark, output_dir)
    table = runs.IndexedRuns(store, "t", "id bigint", ["id"], fanout=2)
    for batch_id in range(10):
        store.append(
            "t", spark.range(100 * batch_id, 100 * batch_id + 100, numPartitions=1)
        )
        table.compact()
    run_paths = (
        store.batch_folder("t_runs", batch_id).path
        for batch_id in store.batches("t_runs")
    )
    assert [
        spark.read.parquet(path, recursiveFileLookup=True).count() for path in run_paths
    ] == [200, 400, 200, 800, 200]
    assert_rows_equal(table.read(before=7), [(key,) for key in range(700)])
    result_df = table.read(wanted=spark.range(333, 334))
    assert (
        rows(result_df) == [(333,)]
        and spark.read.parquet(*result_df.inputFiles()).count() < 150
    )
