"""Test downloads, the queue and its consumers against Python reference results, with a crash injected at each write."""

import hashlib
import json
from collections import Counter
from pathlib import Path

import pytest

from lumenfold.images.acquisition import (
    FAILURES_TABLE,
    read_queued_messages,
    stored_images,
)
from lumenfold.plans import acquisition
from lumenfold.plans.shared_sql import bindings
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store
from lumenfold.sources.tables import SCHEMAS, load_named_images
from lumenfold.streaming.images import extract_metadata, read_metadata_outcomes
from lumenfold.streaming.runner import await_queries, read_table_stream
from tests.brute_force import make_fetcher, file_name
from tests.odd_tables import (
    IMAGE_FILES,
    SAMPLE_TIMESTAMP,
    RED_PIXEL_PNG,
    NOISE_BMP,
    STRIPED_JPEG,
    WEB_RESPONSES,
)
from tests.support import (
    assert_rows_equal,
    read_table,
    records,
    rows,
    run_sql,
    stop_at_write,
    write_folder,
)

SPECIAL_CHARS_FILENAME = 'a "b" +%é/*~🌄.png'
EXPECTED_COLLECTED_IMAGES = [
    ("new.jpg", "http://h/m/new.jpg?w=1", len(RED_PIXEL_PNG), "PNG", 1, 1),
    ("page.png", "http://h/page.png", 6, None, None, None),
]
EXPECTED_METADATA = [
    ("dot.png", "ok", len(RED_PIXEL_PNG), "PNG", 1, 1, None, None, "Undefined"),
    (
        SPECIAL_CHARS_FILENAME,
        "ok",
        len(STRIPED_JPEG),
        "JPEG",
        24,
        8,
        "Cam é ",
        "2021:01:02",
        "6",
    ),
    ("cut.png", "unreadable", *[None] * 7),
    ("never.png", "missing", *[None] * 7),
]


def get_queued_message_bodies(store: Store) -> list[str]:
    return sorted(
        json.loads(message["message_body"])
        for message in records(read_queued_messages(store))
    )


def expected_downloads(data_dir: str) -> list[tuple]:
    fetch = make_fetcher(data_dir)
    known_names = {file["file_name"] for file in read_table(data_dir, "image_files")}
    report, stored_names = [], set()
    for url in sorted(
        set(run_sql(bindings("city_images", "image"), data_dir)["image"].to_pylist())
        - {None}
    ):
        name, content = file_name(url), fetch(url)
        reasons = {
            "bad_name": not name,
            "known": name in known_names,
            "failed": content is None,
            "duplicate": name in stored_names,
        }
        outcome = next(
            (reason for reason, applies in reasons.items() if applies), "stored"
        )
        report.append(
            (url, name, outcome, len(content) if outcome == "stored" else None)
        )
        if outcome == "stored":
            stored_names.add(name)
    return report


def test_download_stores_and_enqueues_each_file_name_once(spark, tables, output_dir):
    store = Store(spark, output_dir)
    expected = expected_downloads(tables)
    fetch = make_fetcher(tables)
    assert_rows_equal(
        acquisition.download_city_images(spark, tables, output_dir), expected
    )
    failures_df = store.appended(FAILURES_TABLE, "url string, failure string").where(
        "failure IS NOT NULL"
    )
    assert_rows_equal(
        failures_df.select("url"),
        [(url,) for url, _, outcome, _ in expected if outcome == "failed"],
    )

    assert (
        acquisition.download_city_images(spark, tables, output_dir)
        .where("outcome = 'stored'")
        .isEmpty()
    )
    files = [
        (name, fetch(url)) for url, name, outcome, _ in expected if outcome == "stored"
    ]
    assert_rows_equal(stored_images(store).select("file_name", "file_bytes"), files)
    assert get_queued_message_bodies(store) == sorted(
        {name for _, name, outcome, _ in expected if outcome in ("known", "stored")}
    )


@pytest.mark.parametrize("table", ["images", "queue"])
def test_download_recovers_from_crash_without_loss_or_duplicates(
    spark, odd_dir, output_dir, table
):
    with stop_at_write(table):
        acquisition.download_city_images(spark, odd_dir, output_dir)
    acquisition.download_city_images(spark, odd_dir, output_dir)
    store = Store(spark, output_dir)
    files = {"new.jpg": RED_PIXEL_PNG, "a+b é%zz.bmp": NOISE_BMP, "page.png": b"<html>"}
    assert_rows_equal(
        stored_images(store).select("file_name", "file_bytes"), files.items()
    )
    assert get_queued_message_bodies(store) == sorted([*files, "dot.png"])


@pytest.mark.parametrize("table", ["images", "queue", "metadata", "metadata_errors"])
def test_collection_resumes_after_crash(spark, odd_dir, output_dir, table):
    with stop_at_write(table):
        acquisition.collect_images_to_metadata(spark, odd_dir, output_dir)
    assert_rows_equal(
        acquisition.collect_images_to_metadata(spark, odd_dir, output_dir),
        EXPECTED_COLLECTED_IMAGES,
    )
    assert get_queued_message_bodies(Store(spark, output_dir)) == [
        "new.jpg",
        "page.png",
    ]


def test_collection_stages_run_separately(spark, odd_dir, output_dir):
    for stage in ("find", "download", "announce"):
        assert acquisition.collect_images_to_metadata(
            spark, odd_dir, output_dir, stages=[stage]
        ).isEmpty()
    assert_rows_equal(
        acquisition.collect_images_to_metadata(
            spark, odd_dir, output_dir, stages=["extract"]
        ),
        EXPECTED_COLLECTED_IMAGES,
    )
    with pytest.raises(ValueError, match="unknown stages"):
        acquisition.collect_images_to_metadata(
            spark, odd_dir, output_dir, stages=["dance"]
        )


def test_extracts_two_dominant_colors_per_fetched_image(spark, odd_dir, output_dir):
    actual = {
        url: rest
        for url, *rest in rows(
            acquisition.city_image_two_colors(spark, odd_dir, output_dir)
        )
    }
    total_pixels, colors, counts = actual.pop("http://h/a+b%20%C3%A9%zz.bmp")
    assert (
        total_pixels == sum(counts) == 15
        and len(colors) == 2
        and counts[0] >= counts[1] > 0
    )
    assert actual == {
        "http://h/new.jpg": [192, ["#c8c8c8", "#0a0a0a"], [128, 64]],
        **dict.fromkeys(
            ["http://h/", "http://h/dot.png", "http://h/m/new.jpg?w=1"],
            [1, ["#ff0000"], [1]],
        ),
    }
    rejected_df = Store(spark, output_dir).current("picture_colors_rejected")
    assert_rows_equal(
        rejected_df.select("url", "reason"), [("http://h/page.png", "unknown_format")]
    )


def test_saved_pages_are_not_fetched_again(spark, odd_dir, make_input, output_dir):
    first_run = rows(acquisition.download_entity_pages(spark, odd_dir, output_dir))
    offline_dir = make_input(web_responses=[(url, 500) for url, *_ in WEB_RESPONSES])
    assert (
        rows(acquisition.download_entity_pages(spark, offline_dir, output_dir))
        == first_run
    )


def test_publishes_only_images_not_already_queued(spark, odd_dir, output_dir):
    expected = [
        (name, SAMPLE_TIMESTAMP, json.dumps(name))
        for name in ("empty.jpg", "speckles.v1.jpg")
    ]
    assert_rows_equal(
        acquisition.publish_new_images(spark, odd_dir, output_dir), expected
    )
    assert acquisition.publish_new_images(spark, odd_dir, output_dir).isEmpty()


def test_published_names_round_trip_through_json(spark, make_input):
    names = [SPECIAL_CHARS_FILENAME, "back\\slash", "line\nbreak ]", "\0"]
    data_dir = make_input(
        image_files=[(name, SAMPLE_TIMESTAMP, b"") for name in names], queue_messages=[]
    )
    published = rows(acquisition.publish_new_images(spark, data_dir))
    assert [(name, json.loads(body)) for name, _, body in published] == [
        (name, name) for name in sorted(names)
    ]


@pytest.mark.parametrize(
    "table", ["metadata", "metadata_errors", "metadata_rejected_messages"]
)
def test_metadata_stream_writes_one_record_per_file_after_crash(
    spark, odd_dir, output_dir, table
):
    with stop_at_write(table, 2):
        acquisition.stream_image_metadata(spark, odd_dir, output_dir)
    assert_rows_equal(
        acquisition.stream_image_metadata(spark, odd_dir, output_dir), EXPECTED_METADATA
    )
    lines = [
        line
        for file in Path(output_dir, "metadata").glob("*/*.json")
        for line in file.read_text().splitlines()
    ]
    assert sorted(
        (record["Filename"], record["Metadata"]["Image Size"])
        for record in map(json.loads, lines)
    ) == [
        (SPECIAL_CHARS_FILENAME, [24, 8]),
        ("dot.png", [1, 1]),
    ]
    quarantined_df = Store(spark, output_dir).appended(
        "metadata_rejected_messages", "reason string"
    )
    assert Counter(reason for (reason,) in rows(quarantined_df)) == {
        "no_json_string": 12,
        "empty_name": 2,
    }


def test_metadata_is_extracted_once_missing_file_arrives(spark, output_dir):
    store, files = Store(spark, output_dir), []
    for outcome in ("missing", "ok", "ok"):
        store.append(
            "inbox",
            from_rows(
                spark, [(1, '"late.png"')], "message_id bigint, message_body string"
            ),
        )
        messages_df = read_table_stream(
            store, "inbox", "message_id bigint, message_body string"
        )
        await_queries(
            extract_metadata(
                store,
                messages_df,
                lambda _: from_rows(
                    spark, files, "file_name string, file_bytes binary"
                ),
            )
        )
        assert_rows_equal(
            read_metadata_outcomes(store).select("file_name", "outcome"),
            [("late.png", outcome)],
        )
        files[:] = [("late.png", RED_PIXEL_PNG)]


@pytest.mark.parametrize("table", ["copies", "copies_rejected_messages"])
def test_each_file_is_copied_exactly_once_after_crash(
    spark, odd_dir, output_dir, table
):
    with stop_at_write(table, 2):
        acquisition.stream_store_once(spark, odd_dir, output_dir)
    copies = rows(acquisition.stream_store_once(spark, odd_dir, output_dir))
    message_ids_by_file = {
        SPECIAL_CHARS_FILENAME: {11},
        "cut.png": {4},
        "dot.png": {0, 5, 12},
    }
    assert [copy[:3] for copy in copies] == [
        (name, len(IMAGE_FILES[name]), hashlib.sha256(IMAGE_FILES[name]).hexdigest())
        for name in message_ids_by_file
    ]
    assert all(
        message_id in message_ids_by_file[name] for name, *_, message_id in copies
    )
    quarantined_df = Store(spark, output_dir).appended(
        "copies_rejected_messages", "reason string"
    )
    assert Counter(reason for (reason,) in rows(quarantined_df)) == {
        "no_json_string": 12,
        "empty_name": 2,
        "missing": 2,
    }


def test_load_named_images_scans_only_matching_parquet_files(spark, tmp_path):
    for i in range(4):
        part_df = from_rows(
            spark,
            [(f"{i} é.png", SAMPLE_TIMESTAMP, bytes([i]) * 9)],
            SCHEMAS["image_files"],
        )
        part_df.write.parquet(
            str(tmp_path / "in put" / "image_files.parquet"), mode="append"
        )
    result_df = load_named_images(
        spark,
        str(tmp_path / "in put"),
        from_rows(spark, [("2 é.png",), ("x",)], "file_name string"),
    )
    assert result_df.collect() == [("2 é.png", bytes([2]) * 9)]
    scan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    assert scan.metrics().apply("numFiles").value() == 1


def test_queued_names_resolve_only_within_image_folder(spark, make_input):
    # The path traversal attempts are synthetic test inputs.
    names = [
        "a.png",
        "_deep/b.png",
        "_deep",
        "never.png",
        "../secret",
        "/a.png",
        "a.png/x",
        "\0",
        "x" * 300,
    ]
    data_dir = make_input(queue_messages=list(enumerate(map(json.dumps, names))))
    write_folder(
        Path(data_dir),
        dict.fromkeys(
            ["image_files/a.png", "image_files/_deep/b.png", "secret"], RED_PIXEL_PNG
        ),
    )
    result_df = acquisition.stream_image_metadata(spark, data_dir).select(
        "file_name", "outcome"
    )
    assert_rows_equal(
        result_df, [(name, "ok" if name in names[:2] else "missing") for name in names]
    )
    assert_rows_equal(
        acquisition.stream_store_once(spark, data_dir).select("file_name"),
        [(name,) for name in names[:2]],
    )
