import pytest

from lumenfold.llm.line_dedup import LshBanding, remove_repeated_lines
from lumenfold.llm.queries import deduplicated_lines
from tests.llm import brute_force
from tests.llm.prose import EDGE_CASE_TEXTS, edited, random_text
from tests.support import assert_rows_equal, get_executed_plan


def make_duplicate_corpus() -> dict:
    footer = random_text(30, 1)
    base_line = random_text(30, 2)
    long_line = random_text(20_000, 3)
    return EDGE_CASE_TEXTS | {
        1: f"{base_line[:104]}\n\n{footer}\n\n {footer.upper()}\r",
        # The first line matches the first line of document 1 only transitively, through the second line.
        2: f"{base_line[:70]}\n{base_line[:84]}\n{base_line[:56]}",
        3: f"ok\nOK\nok.\n{'é' * 30}\n{'É' * 9}\n漢字漢字語\n漢字漢字",
        4: f"{long_line}\n{edited(long_line, 200, 4)}\n{long_line[:50_000]}",
        **{
            100 + i: f"{random_text(8, 100 + i)}\n{edited(footer, i % 5, i)}\nok"
            for i in range(200)
        },
    }


@pytest.mark.parametrize("block_bytes", [2**21, 4_000])
def test_edge_cases_and_frequent_line_match_brute_force(
    make_docs, without_broadcasts, block_bytes
):
    texts = make_duplicate_corpus()
    expected = brute_force.line_dedup(texts)
    assert [row[3] for row in expected if 1 <= row[0] <= 4] == [
        [4],
        [0, 1],
        [1, 4],
        [1],
    ]
    assert_rows_equal(
        remove_repeated_lines(make_docs(texts), block_bytes=block_bytes), expected
    )


def test_keeps_lines_shorter_than_min_chars(make_docs):
    result_df = remove_repeated_lines(
        make_docs({1: "}\nreturn\n  }\nreturn"}), min_chars=2
    )
    assert_rows_equal(result_df, [(1, "}\nreturn\n  }", 4, [3])])


def test_long_document_is_split_once_with_downstream_filter(make_docs):
    result_df = remove_repeated_lines(make_docs({1: "again\n\n" * 100_000})).where(
        "length(text) > 0"
    )
    assert get_executed_plan(result_df).count("split(") == 1
    assert_rows_equal(
        result_df.select("text", "n_lines"), [("again" + "\n" * 100_001, 200_001)]
    )


def test_rejects_threshold_with_low_lsh_recall(make_docs):
    assert LshBanding().recall(0.8) > 0.996
    with pytest.raises(ValueError, match="misses too many"):
        remove_repeated_lines(make_docs({}), threshold=0.5)


def test_empty_table(make_docs):
    assert_rows_equal(remove_repeated_lines(make_docs({})), [])


def test_sample_corpus_matches_brute_force(spark, small_dir, small_texts):
    expected = [(*row, len(row[3])) for row in brute_force.line_dedup(small_texts)]
    assert_rows_equal(deduplicated_lines(spark, small_dir), expected)
