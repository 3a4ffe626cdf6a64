"""Test column functions against their Python equivalents on generated text."""

import json
from urllib.parse import quote

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size

from lumenfold.functions import arrays, colors, json_text, text, urls, vectors
from lumenfold.sources.local import from_rows
from tests.brute_force import file_name

TEXTS = st.text(st.sampled_from('ab,.|\\"%+*~/ \t\r\n\x1f\x85 é🌄'), max_size=12)
URL_PARTS = st.sampled_from(
    ["a", "/", "?", "#", "+", " ", "%", "%2", "%2F", "%25", "%C3%A9", "%e9", "é", ";"]
)
JSON_PARTS = st.sampled_from(
    ["[", "]", ",", '"a"', '"', "'b'", "null", " ", "{", "}", '"a":', "1", "\\"]
)

few_examples_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def batches(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=60, max_size=60, unique=True)


def evaluate_columns(spark, values: list, *columns) -> list[tuple]:
    return [
        tuple(row)
        for row in from_rows(spark, [(value,) for value in values], "v string")
        .select(*columns)
        .collect()
    ]


@few_examples_settings
@given(batches(TEXTS))
def test_text_splitting_and_counting_match_python(spark, values):
    actual = evaluate_columns(
        spark,
        values,
        text.lines("v"),
        text.words("v"),
        text.pieces("v", "."),
        text.token_count("v", "|"),
        text.occurrences("v", "é"),
    )
    assert actual == [
        (
            [line.decode() for line in value.encode().splitlines()],
            regex.findall(r"\P{White_Space}+", value),
            value.split("."),
            len(value.split("|")),
            value.count("é"),
        )
        for value in values
    ]


@few_examples_settings
@given(batches(TEXTS))
def test_percent_and_json_encodings_round_trip(spark, values):
    url_encoded = urls.percent_encode("v")
    json_encoded = json_text.encode_json_string("v")
    actual = evaluate_columns(
        spark,
        values,
        url_encoded,
        urls.percent_decode(url_encoded),
        json_text.decode_json_string(json_encoded),
    )
    assert actual == [(quote(value), value, value) for value in values]


@few_examples_settings
@given(
    batches(
        st.lists(URL_PARTS, max_size=7).map(
            lambda parts: "http://host/" + "".join(parts)
        )
    )
)
def test_extracts_file_name_from_url(spark, values):
    assert evaluate_columns(spark, values, urls.url_file_name("v")) == [
        (file_name(value),) for value in values
    ]


@few_examples_settings
@given(
    batches(st.lists(JSON_PARTS, max_size=5).map(lambda parts: f"[{''.join(parts)}]"))
)
def test_json_parsing_is_as_strict_as_python(spark, values):
    def get_array_length(value: str) -> int | None:
        try:
            return len(json.loads(value))
        except json.JSONDecodeError:
            return None

    assert evaluate_columns(
        spark, values, array_size(json_text.parse_json("v", "array<string>"))
    ) == [(get_array_length(value),) for value in values]


def test_vector_and_matrix_operations(spark):
    df = from_rows(
        spark, [([1, 2, 3, 4], [5, 6, 7, 8, 9, 10])], "a array<int>, b array<int>"
    )
    matrix = vectors.Matrix.of("b", 2, 3)
    result_df = df.select(
        vectors.dot("a", "b"),
        vectors.add("b", "a"),
        matrix.transposed().rows(),
        arrays.insert_at("a", 9, 0),
    )
    assert tuple(result_df.first()) == (
        70,
        [6, 8, 10, 12],
        [[5, 8], [6, 9], [7, 10]],
        [1, 2, 3, 4, 0],
    )


@pytest.mark.parametrize(
    ("levels", "expected"),
    [
        ((0.1, 15.0, 254.5), "#010fff"),
        ((-1.0, 255.0000001, 171.0), "#00ffab"),
        ((None, 1.0, 1.0), None),
    ],
)
def test_rgb_channels_are_rounded_up_and_clamped(spark, levels, expected):
    df = from_rows(spark, [levels], "r double, g double, b double")
    assert (
        df.select(colors.to_hex(colors.from_rgb("r", "g", "b"))).first()[0] == expected
    )
