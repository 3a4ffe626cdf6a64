"""Test incremental processing and crash recovery for the folder watcher, deduplicated log and sessionization."""

import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from lumenfold.plans.acquisition import watch_image_folder
from lumenfold.plans.feedback import feedback_log, log_feedback_once
from lumenfold.sources.files import IN_PROGRESS_SUFFIX, deliver_files
from lumenfold.sources.folders import Folder
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store
from lumenfold.sources.tables import SCHEMAS
from lumenfold.streaming.arrivals import RECORDS_TABLE, UNREADABLE_TABLE
from lumenfold.streaming.runner import await_queries, read_table_stream
from lumenfold.streaming.sessions import session_table, track_sessions
from tests.odd_tables import RED_PIXEL_PNG, NOISE_BMP
from tests.pictures import exif, noise, png
from tests.support import (
    assert_rows_equal,
    read_table,
    records,
    rows,
    stop_at_write,
    write_folder,
)

FEEDBACK_SCHEMA = SCHEMAS["photo_feedback"]


@pytest.mark.parametrize("table", [RECORDS_TABLE, UNREADABLE_TABLE])
def test_each_new_file_is_ingested_exactly_once_after_crash(
    spark, tmp_path, output_dir, table
):
    inbox = tmp_path / "in box é"
    store = Store(spark, output_dir)
    initial_files = [
        "a.png",
        "b %41+[1].png",
        "deep/c.png",
        "_DSC1.png",
        ".d.png",
        "_x=1/e.png",
        "12:30.png",
    ]
    write_folder(
        inbox,
        dict.fromkeys([*initial_files, f"f{IN_PROGRESS_SUFFIX}"], RED_PIXEL_PNG)
        | {"empty": b"", "cut": RED_PIXEL_PNG[:30]},
    )
    with stop_at_write(table, 2):
        watch_image_folder(spark, str(inbox), output_dir, files_per_batch=2)
    watch_image_folder(spark, str(inbox), output_dir, files_per_batch=2)
    assert len(store.batches(RECORDS_TABLE)) >= 3

    # Overwrite the initial files so they would show up as BMP if reprocessed.
    write_folder(
        inbox, dict.fromkeys([*initial_files, "old.bmp", "_new.bmp"], NOISE_BMP)
    )
    os.utime(inbox / "old.bmp", (10**6, 10**6))
    result_df = watch_image_folder(spark, str(inbox), output_dir).select(
        "folder", "file_name", "image_format"
    )
    expected = [(*name.rpartition("/")[::2], "PNG") for name in initial_files]
    assert_rows_equal(
        result_df, [*expected, ("", "old.bmp", "BMP"), ("", "_new.bmp", "BMP")]
    )
    assert_rows_equal(
        store.appended(UNREADABLE_TABLE, "file_name string, reason string"),
        [("cut", "cut_off"), ("empty", "empty")],
    )


def test_watcher_restores_escaped_names_and_extracts_requested_tags(
    spark, tmp_path, output_dir
):
    # Deliberately truncate the EXIF block partway through its last string value.
    exif_block = exif(
        [
            (64999, b"a note\0"),
            (282, (72, 1)),
            (271, b"Maker\0"),
            (305, b"unasked\0"),
            (315, b"cut off\0"),
        ]
    )[:-3]
    image_bytes = png(noise(2, 3), tags=exif_block)
    inbox = Folder(spark, str(tmp_path / "inbox"))
    names = ["", "_a", ".", "../up", "a:b *+~/~%", "é" * 400, f"a{IN_PROGRESS_SUFFIX}"]
    files_df = from_rows(
        spark,
        [("_from/here", name, image_bytes) for name in names],
        "folder string, file_name string, file_bytes binary",
    )
    assert deliver_files(files_df, inbox) == len(names)

    tags = {
        "64999": "Note",
        "315": "Artist",
        "282": "XResolution",
        "274": "Turn",
        "271": "Make",
    }
    expected_tags = ["Make=Maker", "Turn=Undefined", "Note=a note"]
    result_df = watch_image_folder(
        spark, inbox.path, output_dir, tags=tags, escaped=True
    )
    assert_rows_equal(
        result_df,
        [
            ("_from/here", name, len(image_bytes), "PNG", 3, 2, expected_tags)
            for name in names
        ],
    )
    lines = [
        line
        for file in Path(output_dir, RECORDS_TABLE).glob("*/*.json")
        for line in file.read_text().splitlines()
    ]
    assert [list(json.loads(line)) for line in lines] == [
        ["Filename", "Metadata"]
    ] * len(names)


@pytest.mark.parametrize("start", [datetime(2024, 3, 1, 2, 30), datetime(1960, 1, 1)])
def test_log_evicts_expired_ids_and_quarantines_late_rows(spark, output_dir, start):
    store = Store(spark, output_dir)
    epsilon = timedelta(microseconds=1)
    log = feedback_log(store)
    time_offsets = {
        1: timedelta(0),
        2: timedelta(5),
        3: timedelta(9),
        4: timedelta(2),
        5: timedelta(2) + epsilon,
        6: timedelta(40),
    }

    def process_batch(*event_ids: int) -> int:
        store.append(
            "inbox",
            from_rows(
                spark,
                [
                    (event_id, 7, 8, None, ["x", None], start + time_offsets[event_id])
                    for event_id in event_ids
                ],
                FEEDBACK_SCHEMA,
            ),
        )
        await_queries(
            query := log.follow(read_table_stream(store, "inbox", FEEDBACK_SCHEMA))
        )
        state_rows_by_batch = {
            progress.batchId: progress.stateOperators[0].numRowsTotal
            for progress in query.recentProgress
        }
        assert state_rows_by_batch.items() <= set(
            rows(log.progress().select("batch_no", "remembered_ids"))
        )
        return state_rows_by_batch[max(state_rows_by_batch)]

    assert [
        process_batch(1, 1, 2, 3),
        process_batch(1, 2, 3, 4, 5, 5),
        process_batch(5, 6),
    ] == [2, 3, 1]
    assert_rows_equal(log.late().select("feedback_id"), [(1,), (4,)])
    assert_rows_equal(
        log.accounts(),
        [
            (
                event_id,
                7,
                8,
                None,
                ["x", None],
                start + time_offsets[event_id],
                int(event_id != 4),
            )
            for event_id in time_offsets
        ],
    )
    assert log.progress().selectExpr(
        "max(horizon)", "sum(logged_rows)", "sum(late_rows)"
    ).first() == (start + timedelta(33), 5, 2)


@pytest.mark.parametrize("table", ["feedback_log", "feedback_log_progress"])
def test_log_recovers_from_crash_without_loss_or_duplicates(
    spark, data_dir, output_dir, table
):
    with stop_at_write(table, 3):
        log_feedback_once(spark, data_dir, output_dir)
    actual = sorted(
        records(log_feedback_once(spark, data_dir, output_dir)),
        key=lambda row: row["feedback_id"],
    )
    expected_by_id = {
        row["feedback_id"]: row for row in read_table(data_dir, "photo_feedback")
    }
    max_event_time = datetime.min
    assert len(actual) == len(expected_by_id)
    for row in actual:
        assert row.pop("log_copies") in (
            (0, 1) if max_event_time >= row["rated_at"] + timedelta(7) else (1,)
        )
        assert row == expected_by_id[row["feedback_id"]]
        max_event_time = max(max_event_time, row["rated_at"])


def test_late_rating_extends_or_merges_stored_sessions(spark, output_dir):
    store = Store(spark, output_dir)
    midnight = datetime(2024, 1, 2)

    def process_batch(*ratings: tuple) -> list[tuple]:
        batch = [
            (minute, 7, photo_id, verdict, None, midnight + timedelta(minutes=minute))
            for minute, photo_id, verdict in ratings
        ]
        store.append("inbox", from_rows(spark, batch, FEEDBACK_SCHEMA))
        await_queries(
            track_sessions(
                store,
                read_table_stream(store, "inbox", FEEDBACK_SCHEMA),
                timedelta(minutes=30),
            )
        )
        sessions = rows(session_table(store).read())
        return [
            (
                *((time - midnight) // timedelta(minutes=1) for time in row[1:3]),
                *row[3:],
            )
            for row in sessions
        ]

    isolated_session = (500, 500, 1, 0, 1)
    assert process_batch(
        (-20, 1, "Favorite"), (40, 1, None), (50, 2, "Favorite"), (500, 1, None)
    ) == [(-20, -20, 1, 1, 1), (40, 50, 2, 1, 2), isolated_session]
    assert process_batch((10, 2, "favorite"), (40, 1, None), (500, 1, None)) == [
        (-20, 50, 4, 2, 2),
        isolated_session,
    ]
    assert process_batch((-50, 3, None), (-81, 3, None)) == [
        (-81, -81, 1, 0, 1),
        (-50, 50, 5, 2, 3),
        isolated_session,
    ]
    assert store.appended("sessions", "ratings bigint", [1]).count() == 2
