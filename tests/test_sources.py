"""Tests for reading input folders and writing job output."""

import hashlib
import json
import os
import re
from collections import Counter
from datetime import UTC, datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from lumenfold import __main__ as command_line
from lumenfold.operators.text import explode_lines
from lumenfold.plans import (
    catalog,
    images,
    languages,
    populations,
    replies,
    revisions,
    texts,
)
from lumenfold.plans.recommender import image_recommender_end_to_end
from lumenfold.sources import files, folders
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store
from lumenfold.sources.tables import SCHEMAS
from tests.odd_tables import (
    DATA_FILES,
    IMAGE_FILES,
    SAMPLE_TIMESTAMP,
    EDGE_CASE_TABLES,
    RED_PIXEL_PNG,
    NOISE_BMP,
    STRIPED_JPEG,
)
from tests.support import assert_rows_equal, records, rows, stop_at_write, write_folder


def count_rejection_reasons(store: Store, table: str) -> Counter:
    return Counter(row["reason"] for row in records(store.current(f"{table}_rejected")))


def test_folder_input_matches_table_input(spark, odd_dir, tmp_path):
    write_folder(tmp_path / "in put é" / "data_files", DATA_FILES)
    loaders = (languages.languages_per_year, languages.load_delimited_languages)
    for job in (*loaders, texts.csv_text_totals, populations.population_file_extremes):
        assert rows(job(spark, str(tmp_path / "in put é"))) == rows(job(spark, odd_dir))


def test_folder_input_includes_empty_and_hidden_files(spark, make_input, tmp_path):
    image_files = {
        "a.bmp": NOISE_BMP,
        "_DSC0001.jpg": STRIPED_JPEG,
        "empty.jpg": b"",
        ".thumbs/_2024/b.png": RED_PIXEL_PNG,
    }
    write_folder(tmp_path / "image_files", image_files)
    table_dir = make_input(
        image_files=[
            (name, SAMPLE_TIMESTAMP, data) for name, data in image_files.items()
        ]
    )
    for job in (
        images.image_folder_inventory,
        images.image_properties,
        images.dominant_colors,
    ):
        assert rows(job(spark, str(tmp_path))) == rows(job(spark, table_dir))
    assert [
        name for name, *_ in rows(images.image_properties(spark, str(tmp_path)))
    ] == sorted(image_files)


def test_reading_missing_file_raises(spark, tmp_path):
    content = files.read_file_bytes(folders.Folder(spark, str(tmp_path)), "name")
    with pytest.raises(Exception, match="FileNotFoundError"):
        from_rows(spark, [("gone.png",)], "name string").select(content).collect()


def test_large_files_parse_correctly_across_split_boundaries(
    spark, tmp_path, output_dir
):
    csv = 'name,year\r\n"é, ""x""",1999\r\n\r\nC,1972\rC,1972\n"a"b,1\n' * 40
    jsonl = '{"language_label":"Ada","release_year":1980}\n{"language_label":"","release_year":1}\n[1]\n{"cut\n'
    folder = write_folder(
        tmp_path / "in",
        {"big [1].csv": csv, "b.tsv": "Go\t2009", "c.jsonl": jsonl, "d.txt": "x"},
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 101)
    try:
        assert (
            files.read_large_files(
                spark, [f"{folder}/big [1].csv"]
            ).rdd.getNumPartitions()
            > 20
        )
        actual = rows(languages.load_language_files(spark, folder, output_dir))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert actual == [
        ("csv", None, 80, 0, 0),
        ("csv", 1972, 80, 1, 80),
        ("csv", 1999, 40, 1, 240),
        ("jsonl", None, 3, 0, 0),
        ("jsonl", 1980, 1, 1, 3),
        ("tsv", 2009, 1, 1, 2),
    ]
    rejection_counts = count_rejection_reasons(
        Store(spark, output_dir), "loaded_languages"
    )
    assert rejection_counts == {
        "invalid_year": 40,
        "malformed_line": 42,
        "missing_label": 1,
    }


def test_only_objects_in_well_formed_top_level_array_are_parsed(spark, make_input):
    # All files but the last are deliberately malformed to try to escape the array they are parsed in.
    record = '{"languageLabel": "say \\"C\\"", "year": 1972}'
    suffixes = [
        '],"x":[1',
        '],"items":[[' + record + "]",
        ']},"parts":{"x":[[]',
        '],"x":[]},"y":{"z":[1',
        ",[]",
        "]}} ",
    ]
    contents = [
        *(f"[{record}]{suffix}" for suffix in suffixes),
        f"[{json.dumps(record)}, [{record}], {record}, 7]",
    ]
    data_dir = make_input(
        data_files=[(f"languages/{i}.json", text) for i, text in enumerate(contents)]
    )
    assert_rows_equal(languages.languages_per_year(spark, data_dir), [(1972, 1, 1)])


def test_read_blobs_preserves_names_content_and_modification_times(spark, tmp_path):
    image_files = {name: data for name, data in IMAGE_FILES.items() if name and data}
    modified_at = datetime(2024, 11, 3, 9, 30)
    folder = write_folder(tmp_path, image_files)
    for name in image_files:
        os.utime(tmp_path / name, (0, modified_at.replace(tzinfo=UTC).timestamp()))
    assert_rows_equal(
        files.read_blobs(spark, folder, "*.png"),
        [
            (name, modified_at, data)
            for name, data in image_files.items()
            if name.endswith(".png")
        ],
    )


def test_image_export_sanitizes_names_to_prevent_path_traversal(
    spark, make_input, output_dir
):
    safe_names = ["a b.png", 'é "x" +%*.gz']
    image_files = {
        name: name.encode()
        for name in [
            *safe_names,
            "../out",
            "/root",
            ".",
            "_hidden",
            "~",
            "a:b",
            "a\n",
            "é" * 200,
            "",
        ]
    }
    data_dir = make_input(
        image_files=[
            (name, SAMPLE_TIMESTAMP, data) for name, data in image_files.items()
        ]
    )
    manifest = rows(images.export_image_folder(spark, data_dir, output_dir))
    folder = Path(Store(spark, output_dir).current_path("exported_images"))
    assert {
        name: (folder / exported_name).read_bytes()
        for name, exported_name, *_ in manifest
    } == image_files
    assert {path.name for path in folder.iterdir()} == {
        exported_name for _, exported_name, *_ in manifest
    }
    assert [
        name for name, exported_name, *_ in manifest if name == exported_name
    ] == safe_names
    assert {name: size for name, _, size, _ in manifest} == {
        name: len(data) for name, data in image_files.items()
    }
    assert all(
        digest == hashlib.sha256(image_files[name]).hexdigest()
        for name, *_, digest in manifest
    )


def test_reads_text_as_lines_and_whole_files(spark, tmp_path):
    folder = write_folder(
        tmp_path,
        {"a.html": "<p>one two\r\n\none", "deep/b.html": "x\n", "c.txt": "skipped"},
    )
    lines = [
        ("a.html", "<p>one two"),
        ("a.html", ""),
        ("a.html", "one"),
        ("deep/b.html", "x"),
    ]
    assert_rows_equal(
        explode_lines(files.read_text_parts(spark, folder, "*.html")).select(
            "file_path", "line"
        ),
        lines,
    )
    stats = [
        ("a.html", 16, 3, 3, 3, ["<p>one", "two", "one"]),
        ("deep/b.html", 2, 1, 1, 1, ["x"]),
    ]
    assert_rows_equal(texts.html_file_stats(spark, folder, pattern="*.html"), stats)


def test_publish_overwrites_table_and_keeps_previous_version_on_failure(
    spark, output_dir
):
    store = Store(spark, output_dir)
    with pytest.raises(FileNotFoundError):
        store.current("t")
    store.publish("t", spark.range(1))
    store.publish("t", spark.range(2))
    with stop_at_write("t"):
        store.publish("t", spark.range(3))
    with pytest.raises(Exception, match="halfway"):
        store.publish(
            "t",
            spark.range(100).selectExpr(
                "IF(id < 90, id, raise_error('halfway')) AS id"
            ),
        )
    assert rows(store.current("t")) == [(0,), (1,)]


def test_append_is_idempotent_per_batch_id(spark, output_dir):
    store = Store(spark, output_dir)
    assert store.appended("t", "id bigint").isEmpty()
    for value, batch_id in [(1, 0), (2, 0), (3, None)]:
        store.append("t", spark.range(value, value + 1), batch_id)
    assert rows(store.appended("t", "id bigint")) == [(1,), (3,)]


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_edge_case_strings_round_trip_in_each_format(spark, output_dir, file_format):
    values = [
        None,
        "",
        " ",
        '"',
        "\\",
        '\\"',
        "\r\n",
        "\n\n",
        "\ufeffx",
        "\0",
        "#",
        "a",
        "\\N",
        "x" * 100_000,
    ]
    df = from_rows(
        spark,
        [(first, second) for first in values for second in values[:4]],
        "a string, b string",
    )
    assert rows(Store(spark, output_dir).publish("t", df, file_format)) == rows(df)


def test_scratch_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    with folders.temporary_folder(spark) as folder:
        assert folder.exists() and folder.path.startswith(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not folder.exists()
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        folders.new_scratch_folder(cluster_session)


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (
            languages.languages_per_year,
            "languages",
            {"unreadable_file": 4, "missing_label": 4, "invalid_year": 2},
        ),
        (
            languages.load_delimited_languages,
            "delimited_languages",
            {"malformed_line": 4, "missing_label": 2, "invalid_year": 1},
        ),
        (
            catalog.import_annotation_files,
            "imported_annotations",
            {"unreadable_file": 1, "missing_name": 1, "invalid_size": 2},
        ),
        (
            revisions.revision_daily_counts,
            "revisions",
            {"unreadable_reply": 2, "invalid_timestamp": 5},
        ),
        (
            replies.latest_country_population,
            "country_bindings",
            {"invalid_population": 1},
        ),
    ],
)
def test_invalid_records_are_rejected_with_reason(
    spark, odd_dir, output_dir, job, table, expected
):
    job(spark, odd_dir, output_dir)
    assert count_rejection_reasons(Store(spark, output_dir), table) == expected


def test_catalog_upsert_is_idempotent(spark, odd_dir, make_input, output_dir):
    store = Store(spark, output_dir)
    catalog.upsert_photo_catalog(spark, odd_dir, output_dir)
    merged_df = store.current("catalog").drop("merge_action")
    assert rows(merged_df.select("photo_id")) == [(photo_id,) for photo_id in range(41)]
    catalog.upsert_photo_catalog(
        spark,
        make_input(
            photos=records(merged_df), data_files=EDGE_CASE_TABLES["data_files"]
        ),
        output_dir,
    )
    assert rows(store.current("catalog").drop("merge_action")) == rows(merged_df)


@pytest.mark.parametrize(
    "merge",
    [
        catalog.upsert_photo_catalog,
        partial(image_recommender_end_to_end, stages=["annotate", "catalog"]),
    ],
)
def test_existing_ids_are_stable_when_new_name_sorts_first(
    spark, make_input, output_dir, merge
):
    def merge_and_get_ids(photos: list[tuple], *names: str) -> list[tuple]:
        annotations_json = json.dumps(
            [{"Filename": name, "Image Size": "1x1"} for name in names]
        )
        tables = dict.fromkeys(SCHEMAS, ()) | {
            "photos": photos,
            "data_files": [("annotations/a.json", annotations_json)],
        }
        merge(spark, make_input(**tables), output_dir)
        return rows(
            Store(spark, output_dir).current("catalog").select("photo_id", "file_name")
        )

    assert merge_and_get_ids([(1, "old")], "m") == [(1, "old"), (2, "m")]
    assert merge_and_get_ids([(1, "old")], "a", "m") == [(1, "old"), (2, "m"), (3, "a")]
    assert merge_and_get_ids([(1, "old"), (2, "rival")]) == [
        (1, "old"),
        (2, "rival"),
        (3, "a"),
        (4, "m"),
    ]


def test_cli_runs_job_with_options(spark, odd_dir, output_dir, monkeypatch, capsys):
    monkeypatch.setattr(command_line, "build_session", lambda settings: spark)

    def run_cli(*args: str) -> list[tuple]:
        command_line.main([*args, "--input", odd_dir, "--output", output_dir])
        return rows(spark.read.parquet(capsys.readouterr().out.strip()))

    assert run_cli(
        "software_per_year_sql",
        "--set",
        "sql=SELECT count(*) n FROM software WHERE release_year = 1999",
    ) == [(2,)]
    assert run_cli("top_distinct_populations", "--set", "n=1") == [(1, 2**62, 2)]
    with pytest.raises(SystemExit):
        run_cli("top_distinct_populations", "--set", "k=1")
    assert "has no option 'k'" in capsys.readouterr().err
