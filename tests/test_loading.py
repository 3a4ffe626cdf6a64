"""Test loading large JSON arrays and declared tables: splits do not affect results, and corrupt files load nothing."""

import json
import random
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from lumenfold.functions.json_text import json_leaves
from lumenfold.operators.text import explode_lines
from lumenfold.plans.loading import load_declared_tables, load_json_array
from lumenfold.plans.texts import csv_text_totals
from lumenfold.sources import json_array, tables
from lumenfold.sources.declared import TableSpec
from lumenfold.sources.files import read_text_parts
from lumenfold.sources.json_array import InvalidJsonArray
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store
from tests.odd_tables import DATA_FILES
from tests.support import assert_rows_equal, records, rows, write_folder

EDGE_CASE_TEXTS = [
    "",
    " a ",
    "},{",
    "]",
    '"',
    "\\",
    '\\"',
    "\\" * 9,
    '{"a":1}',
    "[1, 2]",
    "é漢",
    "1.50 ",
    "null",
    "\n,",
]


def random_value(rng: random.Random, depth: int):
    kind = rng.randrange(5 if depth else 3)
    if kind == 3:
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    if kind == 4:
        return random_object(rng, depth - 1)
    return (
        rng.choice(EDGE_CASE_TEXTS)
        if kind
        else rng.choice([None, True, False, 0, -12, 2.5e-7, 10**30])
    )


def random_object(rng: random.Random, depth: int) -> dict:
    return {
        rng.choice(["a", "A", "b", "a.b", *EDGE_CASE_TEXTS]): random_value(rng, depth)
        for _ in range(rng.randrange(5))
    }


def flatten_record(record: dict, path: tuple = ()) -> dict:
    flattened = {}
    for key, value in record.items():
        if isinstance(value, dict):
            flattened |= flatten_record(value, (*path, key))
        else:
            compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
            flattened[".".join((*path, key))] = (
                value if value is None or isinstance(value, str) else compact_json
            )
    return flattened


@pytest.fixture
def load(spark, tmp_path, output_dir):
    def write_and_load(content: str | bytes, **options):
        return load_json_array(
            spark,
            write_folder(tmp_path, {"_a [1].json": content}) + "/_a [1].json",
            output_dir,
            **options,
        )

    return write_and_load


@pytest.mark.parametrize(
    ("indent", "part_bytes"), [(None, None), (None, 997), (1, 1_500)]
)
def test_flattened_json_array_matches_python_reference(load, indent, part_bytes):
    rng = random.Random(part_bytes or 0)
    entries = [random_object(rng, 3) for _ in range(300)] + [
        {"long": {"text": '\\",' * 1_500, "list": [[1]] * 700}},
        {"z": 1},
    ]
    expected = [
        (i, *leaf)
        for i, entry in enumerate(entries)
        for leaf in flatten_record(entry).items()
    ]
    assert_rows_equal(
        load(
            json.dumps(entries, indent=indent, ensure_ascii=bool(indent)),
            part_bytes=part_bytes,
        ),
        expected,
    )


def test_loads_json_array_with_single_byte_splits(load, monkeypatch):
    monkeypatch.setattr(json_array, "_LOOK_BYTES", 2)
    content = '﻿ \n [ {"a":"\\\\\\",é]"},{} ,{"b":{"c":[1,{}]}} ] \n '
    assert_rows_equal(
        load(content, part_bytes=1), [(0, "a", '\\",é]'), (2, "b.c", "[1,{}]")]
    )


def test_flattens_nested_objects_to_dotted_keys_and_keeps_last_duplicate(
    spark, load, output_dir
):
    content = """[{"id": 1, "label": {"value": "C", "by": {"xml.lang": "en"}}}, 7, "{}", null, {"e": {}},
        {"a": {"b": 1}, "a.b": 2, "a": {"b": 1.50, "c": null}, "a": "\\ud83d\\ude42",
        "pi": 3.14159265358979323846e0}]"""
    expected = [
        (0, "id", "1"),
        (0, "label.value", "C"),
        (0, "label.by.xml.lang", "en"),
        (5, "a", "🙂"),
    ]
    assert_rows_equal(
        load(content),
        [
            *expected,
            (5, "a.b", "1.50"),
            (5, "a.c", None),
            (5, "pi", "3.14159265358979323846e0"),
        ],
    )
    expected_rejects = [
        (1, " 7", "no_object"),
        (2, ' "{}"', "no_object"),
        (3, " null", "no_object"),
    ]
    assert_rows_equal(
        Store(spark, output_dir).current("json_leaves_rejected"), expected_rejects
    )
    assert_rows_equal(load(" [ ] "), [])


def test_invalid_json_array_is_reported_and_not_loaded(spark, load, output_dir):
    # These inputs are deliberately invalid.
    expected_errors = {
        b"": ("no_array", None),
        b'{"a": [1]}': ("no_array", None),
        b'[{"a": 1},': ("unbalanced", None),
        b'[{"a": "1}]': ("unbalanced", None),
        b'[{"a": [1]': ("unbalanced", None),
        b"[{}] [{}]": ("unbalanced", None),
        b"[{}, {},]": ("malformed_record", 2),
        b'[{}, {"a": 1], {"b"}]': ("malformed_record", 1),
        b'[{"a": "\xff"}]': ("malformed_record", 0),
        b'[{}, {"a": "%s"}]' % (b"x" * 200): ("record_too_large", 1),
    }
    store = Store(spark, output_dir)
    load('[{"a": "kept"}]')
    for content, (reason, _) in expected_errors.items():
        with pytest.raises(InvalidJsonArray, match=reason):
            load(content, part_bytes=50, max_record_bytes=100)
    assert_rows_equal(
        store.appended("invalid_json_files", "reason string, record_no bigint"),
        expected_errors.values(),
    )
    assert_rows_equal(store.current("json_leaves"), [(0, "a", "kept")])


def test_json_validation_matches_python_parser(spark):
    def is_valid_json(text: str) -> bool:
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    # Fuzz a valid document by inserting, replacing or deleting a single character.
    rng = random.Random(0)
    document = '{"a": [10, -2.5e3, "x\\n"], "b": {"c": null, "d": 0}}'
    offsets = (rng.randrange(len(document) + 1) for _ in range(3_000))
    texts = {
        document[:i]
        + rng.choice(["", *'{}[]",:\\ 01.-e\t'])
        + document[i + rng.randrange(2) :]
        for i in offsets
    }
    texts |= {"", "NaN", "{1: 2}", "{'a': 1}", "1 2", "{}, {}", "01", "null"}
    result_df = from_rows(spark, [(text,) for text in texts], "text string").select(
        "text", json_leaves("text", 3).isNotNull()
    )
    assert_rows_equal(result_df, [(text, is_valid_json(text)) for text in texts])


@pytest.mark.parametrize("part_bytes", [1, 7, 2**14])
def test_text_files_are_split_on_line_boundaries(spark, tmp_path, part_bytes):
    contents = {
        "_a": "é\r\n\r\rb\n\n" * 9 + "end",
        "empty": "",
        "long": "x" * (2 * part_bytes - 1) + "\r\ny\r",
    }
    splits_df = read_text_parts(
        spark, write_folder(tmp_path, contents), part_bytes=part_bytes
    )
    actual = rows(explode_lines(splits_df).where("line IS NOT NULL"))
    assert [(name, line) for name, *_, line in actual] == [
        (name, line) for name, text in contents.items() for line in text.splitlines()
    ]
    assert splits_df.where("file_path = 'long' AND file_text != ''").count() == 2


@pytest.mark.parametrize("job", [load_declared_tables, csv_text_totals])
def test_directory_input_with_small_splits_matches_table_input(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(
        tables, "read_text_parts", partial(read_text_parts, part_bytes=11)
    )
    assert rows(job(spark, write_folder(tmp_path, DATA_FILES))) == rows(
        job(spark, odd_dir)
    )


def test_loads_delimited_files_with_declared_schema(spark, tmp_path, output_dir):
    valid_line = '"a;""b""";+007;1.5;-1e3;TRUE;2024-02-29;2024-03-10 02:30:00'
    invalid_line = ";2147483648;1.234;1e999; true;2023-02-29;2024-03-10"
    lines = [
        "any header",
        valid_line,
        "",
        valid_line,
        invalid_line,
        valid_line.replace("+007", "7 "),
        "too;few",
        valid_line.replace('"""', '"""x'),
    ]
    schema = "reason string, `a.b c` int, line decimal(4, 2), values double, ok boolean, day date, at timestamp_ntz"
    table_specs = {"mixed": {"pattern": "**.txt", "separator": ";", "columns": schema}}
    input_dir = write_folder(
        tmp_path / "in", {"deep/a.txt": "\r\n".join(lines), "b.csv": "x\ny"}
    )
    report = records(
        load_declared_tables(spark, input_dir, output_dir, tables=table_specs)
    )
    store = Store(spark, output_dir)

    expected_row = (
        'a;"b"',
        7,
        Decimal("1.50"),
        -1000.0,
        True,
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30),
    )
    assert_rows_equal(store.current("mixed"), [expected_row] * 2)
    assert [row["column_name"] for row in report] == store.current("mixed").columns
    assert [row["misfits"] for row in report] == [0, 2, 1, 1, 1, 1, 1]
    assert tuple(report[1].values()) == ("mixed", "a.b c", 2, 2, 2, 1, "7", "7")
    rejected = zip(lines[4:], ["misfit"] * 2 + ["malformed_line"] * 2, strict=True)
    assert_rows_equal(
        store.current("mixed_rejected").drop("misfits"),
        [("deep/a.txt", *line) for line in rejected],
    )


@pytest.mark.parametrize(
    ("name", "separator"),
    [("../out", ","), ("_pending", ","), ("a_rejected", ","), ("a", ", ")],
)
def test_rejects_invalid_table_specs(name, separator):
    with pytest.raises(ValueError, match="cannot"):
        TableSpec(name, "*", separator, "x int")
