"""Test language, text, numeric, digit scan and wine jobs against hand-computed results."""

import math

import pytest

from lumenfold.plans import arithmetic, languages, populations, texts, wines
from tests.support import assert_rows_equal, write_tables


def pad_scan_pixels(*pixels: int) -> list[int]:
    return [*pixels, *[0] * (64 - len(pixels))]


QUERY_LANGUAGE_NAME = "Query Language, a Language"
LANGUAGES = [
    (QUERY_LANGUAGE_NAME, "logic", 1952),
    ("", None, 2000),
    ("Ada", "object", 1983),
]
LANGUAGES += [("Ada", "logic", 1983), (None, "logic", 0)]
# The first three scans are the training set (mean intensity 1 for digit 0, 10 for digit 1), so the last is misclassified as 1.
INTENSITY_DIGIT_PAIRS = [(0, 0), (2, 0), (10, 1), (1, 0), (9, 1), (7, 0)]
TABLES = {
    "language_records": LANGUAGES,
    "documents": [(1, "noon\xa0Noon a noon"), (2, "a b,\n"), (3, None)],
    "pages": [
        (1, "", '<div><div/><div\nid="x"></div><divider><DIV>'),
        (2, "", None),
        (3, "", "<!--<div>-->"),
    ],
    "populations": [
        *(("line", year, 5 + 2 * year) for year in range(1960, 2000)),
        ("line", 2020, 4048),
        ("twin", 1970, 0),
        ("other", 2020, 1),
        ("third", 2020, 1),
        (None, 1950, 2),
        ("other", 1950, 8),
        ("other", 1951, -1),
    ],
    "lineitem": [
        (1, 2),
        (1, -3),
        (1, 2),
        (1, None),
        *[(2, 10**9)] * 3,
        *[(3, 10**9)] * 5,
        (3, 0),
    ],
    "embeddings": [(1, [3.0, 1.0, 4.0, 0.0]), (2, [1.0]), (3, [1.0, None])],
    "digit_scans": [
        *(
            (scan_id, pad_scan_pixels(0, intensity), digit)
            for scan_id, (intensity, digit) in enumerate(INTENSITY_DIGIT_PAIRS)
        ),
        (6, [1], 1),
    ],
    "wine_samples": [
        *(
            (sample_id, *[value] * 7, 1.0, "red")
            for sample_id, value in enumerate([1.0, 2.0, 3.0, 11.0])
        ),
        (4, *[math.nan] * 8, "red"),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("tables"), TABLES)
    return lambda job, **options: job(spark, data_dir, **options)


def test_clean_language_records(run):
    expected = [
        ("Ada", paradigm, 1983, 1980, False, "other")
        for paradigm in ("logic", "object")
    ]
    assert_rows_equal(
        run(languages.clean_language_records),
        [*expected, (QUERY_LANGUAGE_NAME, "logic", 1952, 1950, True, "query")],
    )


def test_convert_language_formats(run):
    expected = [
        (file_format, *row)
        for file_format in ("parquet", "orc", "csv")
        for row in LANGUAGES
    ]
    assert_rows_equal(run(languages.convert_language_formats), expected)


def test_describe_language_columns(run):
    expected = [
        ("language_label", "string", 5, 4, 3, "Ada", 2),
        ("paradigm_label", "string", 5, 4, 2, "logic", 3),
        ("release_year", "int", 5, 5, 4, "1983", 2),
    ]
    assert_rows_equal(run(languages.describe_language_columns), expected)


def test_label_encode_languages(run):
    label_codes = [(2, 0), (0, None), (1, 1), (1, 0), (None, 0)]
    assert_rows_equal(
        run(languages.label_encode_languages),
        [codes + row for codes, row in zip(label_codes, LANGUAGES, strict=True)],
    )


def test_label_string_features(run):
    label_parts = ["Query Language", " a Language"]
    words = ["Query", "Language,", "Language", "a"]
    expected = [
        (
            QUERY_LANGUAGE_NAME,
            1952,
            f"{QUERY_LANGUAGE_NAME} (1952)",
            26,
            "Q",
            "query language, a language",
            label_parts,
            words,
        ),
        ("", 2000, " (2000)", 0, None, "", [""], []),
        ("Ada", 1983, "Ada (1983)", 3, "A", "ada", ["Ada"], ["Ada"]),
    ]
    assert_rows_equal(run(languages.label_string_features), expected)


def test_paradigm_year_crosstab(run):
    expected = [("logic", 0, 0), ("logic", 1952, 1), ("logic", 1983, 1)]
    expected += [("object", 0, 0), ("object", 1952, 0), ("object", 1983, 1)]
    assert_rows_equal(run(languages.paradigm_year_crosstab), expected)


def test_user_defined_functions(run):
    expected = [
        (QUERY_LANGUAGE_NAME, 1952, 20, 2),
        ("", 2000, 21, 0),
        *[("Ada", 1983, 20, 0)] * 2,
        (None, 0, 1, None),
    ]
    assert_rows_equal(run(languages.user_function_centuries), expected)
    assert_rows_equal(run(languages.user_function_year_filter), LANGUAGES[:1])


def test_word_frequencies_and_palindromes(run):
    assert_rows_equal(
        run(texts.word_frequencies),
        [("noon", 2, 1), ("Noon", 1, 1), ("a", 2, 2), ("b,", 1, 1)],
    )
    assert_rows_equal(run(texts.palindrome_words), [("noon", 4, 2), ("a", 1, 2)])


def test_html_div_counts(run):
    assert_rows_equal(
        run(texts.html_div_counts), [(1, 2, 3, 3, 4), (2, 0, 0, 3, 4), (3, 1, 1, 3, 4)]
    )


def test_population_linear_forecast(run):
    assert_rows_equal(
        run(populations.population_linear_forecast), [("line", 40, 1, 2, 5, 3)]
    )


def test_population_means_by_year(run):
    actual_df = run(populations.population_means_by_year).where(
        "ref_year IN (1950, 1951, 1970)"
    )
    assert_rows_equal(
        actual_df,
        [
            (1950, 2, 10, 5, 4, 3.2),
            (1951, 1, -1, -1, None, None),
            (1970, 2, 3945, 1972.5, 0, 0),
        ],
    )


def test_pair_rankings_by_position(run):
    expected = [
        (1, "line", 3945, "line", 4048, 4048 / 3945),
        (2, "twin", 0, "other", 1, None),
    ]
    assert_rows_equal(run(populations.pair_rankings_by_position), expected)


def test_fold_exact_products(run):
    assert_rows_equal(
        run(arithmetic.fold_exact_products),
        [(1, 3, -12, 144), (2, 3, 10**27, None), (3, 6, 0, 0)],
    )
    assert_rows_equal(
        run(arithmetic.fold_exact_products, function=max).where("l_orderkey = 1"),
        [(1, 3, 2, 4)],
    )


def test_embedding_vector_math(run):
    assert_rows_equal(
        run(arithmetic.embedding_vector_math),
        [(1, [7, 1], [-1, 1], [12, 0], [6, 2], [5, 1], 12, 2)],
    )


def test_describe_measures(run):
    expected = {
        "count": 4,
        "mean": 4.25,
        "std": (62.75 / 3) ** 0.5,
        "min": 1,
        "max": 11,
    }
    expected |= {"25%": 1.75, "50%": 2.5, "75%": 5}
    assert_rows_equal(
        run(wines.describe_measures).select("statistic", "alcohol"), expected.items()
    )


def test_scale_measures(run):
    expected = [(3, "test", [9 / (2 / 3) ** 0.5] * 7 + [0], [9800] * 7 + [50])]
    assert_rows_equal(run(wines.scale_measures).where("split_name = 'test'"), expected)


def test_polynomial_features(run):
    quadratic_terms = [
        value for repeat_count in range(7, 0, -1) for value in [4] * repeat_count + [2]
    ]
    assert_rows_equal(
        run(wines.polynomial_features).where("sample_id = 1"),
        [(1, [1, *[2] * 7, 1, *quadratic_terms, 1])],
    )


def test_wine_scatter_grid(run):
    assert_rows_equal(
        run(wines.wine_scatter_grid),
        [("red", bin_idx, bin_idx, bin_idx, 1) for bin_idx in (0, 1, 2, 9)],
    )
