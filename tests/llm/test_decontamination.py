import random
import re

import pytest

from lumenfold.llm import decontamination
from lumenfold.llm.decontamination import find_benchmark_matches, flag_contaminated
from lumenfold.llm.exchange import settle
from lumenfold.llm.queries import benchmark_leaks
from tests.llm import brute_force
from tests.llm.prose import EDGE_CASE_TEXTS, edited, random_text, random_words
from tests.support import assert_rows_equal, get_executed_plan, read_table, records

SCHEMA = "item_id bigint, text string"
# The questions are synthetic test data.
TEMPLATE = "{} has {} {} of rope and gives {} {} of it to {}. How many more pieces does {} need to buy today?"
QUESTION = TEMPLATE.format("Tom", "12", "meters", "five", "meters", "Ann", "Tom")
PASSAGE = random_text(60, 1)
NUMBERS = " ".join(map(str, range(100, 120)))
ITEMS = {
    1: QUESTION,
    2: PASSAGE,
    3: NUMBERS,
    4: "Wie groß ist die längste Straße hier?",
    5: "too short",
    6: None,
    7: "",
    8: "la " * 5_000,
    9: random_text(20_000, 2),
}
# Each case is (text, expected item IDs, whether the match is reparameterised).
CASES = [
    (QUESTION, [1], False),
    (QUESTION.upper().replace(" ", "!!\n"), [1], False),
    (QUESTION.lower(), [1], False),
    (TEMPLATE.format("Zoë", "1,250.5", "feet", "3", "feet", "Li", "Zoë"), [1], True),
    (TEMPLATE.format("Zoë", "7", "feet", "3", "hours", "Li", "Zoë"), [], False),
    (TEMPLATE.format("Zoë", "7", "feet", "3", "feet", "Li", "Max"), [], False),
    (TEMPLATE.format("Zoë", "7", "feet", "3", "feet", "Zoë", "Zoë"), [], False),
    (
        TEMPLATE.format("Tom", "12", "meters", "five", "meters", "Ann", "Max"),
        [1],
        False,
    ),
    (f"{edited(PASSAGE, 3, 0)} {QUESTION} {QUESTION}", [1, 2], False),
    (" ".join(PASSAGE.split()[20:33]), [2], False),
    (" ".join(PASSAGE.split()[20:32]), [], False),
    (NUMBERS, [3], False),
    (" ".join(map(str, range(500, 560))), [], False),
    (ITEMS[4].upper(), [4], False),
    ("too short", [], False),
    ("la " * 20_000, [8], False),
    (f"{random_text(30_000, 3)} {ITEMS[9]}", [9], False),
]


@pytest.mark.parametrize("fixture", ["spark", "without_broadcasts"])
def test_flags_only_copies_and_consistent_substitutions(
    request, make_docs, make_table, monkeypatch, fixture
):
    request.getfixturevalue(fixture)
    plans = []
    monkeypatch.setattr(
        decontamination,
        "settle",
        lambda df: plans.append(get_executed_plan(df)) or settle(df),
    )
    texts = {
        i: f"{random_text(10, 50 + i)} {text} {random_text(10, 90 + i)}"
        for i, (text, _, _) in enumerate(CASES)
    }
    flagged_df = flag_contaminated(
        make_docs(texts | EDGE_CASE_TEXTS), make_table(ITEMS.items(), SCHEMA)
    )
    expected = [
        (i, bool(item_ids), item_ids, reparameterised)
        for i, (_, item_ids, reparameterised) in enumerate(CASES)
    ]
    assert_rows_equal(
        flagged_df.drop("matched_tokens", "weak_item_ids"),
        expected + [(doc_id, False, [], False) for doc_id in EDGE_CASE_TEXTS],
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop",
        " ".join([*plans, get_executed_plan(flagged_df)]),
    )


def test_flags_reparameterised_questions_with_few_literal_tokens(make_docs, make_table):
    # The questions are synthetic test data.
    race_template = (
        "{} runs {} miles in {} minutes. {} runs {} miles in {} minutes. Who is faster?"
    )
    items = {
        1: race_template.format("Tom", 5, 30, "Ann", 3, 20),
        2: f"What is the mean of {NUMBERS}?",
        3: f"sort {NUMBERS}",
    }
    other_numbers = " ".join(map(str, range(500, 520)))
    cases = [
        (race_template.format("Max", 7, 45, "Eva", 2, 15), [1], 17, True),
        (items[1], [1], 17, False),
        (race_template.format("Max", 7, 45, "Max", 2, 15), [], 0, False),
        (
            race_template.format("Max", 7, 45, "Eva", 2, 15).replace("runs", "swims"),
            [],
            0,
            False,
        ),
        (f"What is the mean of {other_numbers}?", [2], 25, True),
        (f"{random_text(30_000, 3)} sort {other_numbers}", [3], 21, True),
        (other_numbers, [], 0, False),
    ]
    texts = {
        i: f"{random_text(10, 50 + i)} {text} {random_text(10, 90 + i)}"
        for i, (text, *_) in enumerate(cases)
    }
    flagged_df = flag_contaminated(make_docs(texts), make_table(items.items(), SCHEMA))
    assert_rows_equal(
        flagged_df,
        [
            (i, bool(item_ids), item_ids, *rest, [])
            for i, (_, item_ids, *rest) in enumerate(cases)
        ],
    )


def test_matches_title_case_unspaced_scripts_and_short_items(make_docs, make_table):
    # The questions are synthetic test data.
    chinese_template = "小明有{}个苹果，他给了小红{}个，请问小明现在还剩下多少个苹果？"
    sum_template = "What is {} + {} + {} + {} + {}?"
    items = {
        1: QUESTION,
        2: chinese_template.format(12, 5),
        3: "Who wrote Pride and Prejudice?",
        4: sum_template.format(12, 30, 7, 9, 14),
    }
    items |= {5: "add 1 2 3 4 5 6 7 8 9", 6: "Zyzzyva"}
    cases = [
        (QUESTION.title(), [1], []),
        (f"我们来看{items[2]}答案如下", [2], []),
        (chinese_template.format(40, 7), [2], []),
        (items[3], [], [3]),
        (items[4], [4], []),
        (sum_template.format(1, 2, 3, 4, 5), [], [4]),
        (f"{sum_template.format(1, 2, 3, 4, 5)} {items[4]}", [4], []),
        ("add 9 8 7 6 5 4 3 2 1 zyzzyva", [], [5, 6]),
        ("Who wrote that? 小明有苹果", [], []),
    ]
    docs = make_docs(
        {
            i: f"{random_text(10, 50 + i)} {text} {random_text(10, 90 + i)}"
            for i, (text, *_) in enumerate(cases)
        }
    )
    for count_weak in (False, True):
        flagged_df = flag_contaminated(
            docs, make_table(items.items(), SCHEMA), count_weak=count_weak
        )
        expected_matches = [
            (i, strong_ids + weak_ids * count_weak, weak_ids)
            for i, (_, strong_ids, weak_ids) in enumerate(cases)
        ]
        assert_rows_equal(
            flagged_df.drop("matched_tokens", "reparameterised"),
            [
                (i, bool(item_ids), item_ids, weak_ids)
                for i, item_ids, weak_ids in expected_matches
            ],
        )


def test_benchmark_matches_equal_brute_force_alignment(make_docs, make_table):
    rng = random.Random(0)
    slot_values = [["3", "45", "seven"], ["feet", "hours"], ["Tom", "Ann", "Li"]]
    literals = random_words(12, 0)

    def make_item(length: int) -> list[str]:
        return [
            rng.choice(rng.choice(slot_values) if position % 3 == 1 else literals)
            for position in range(length)
        ]

    def perturb_words(words: list[str]) -> list[str]:
        substitutions = {
            old: rng.choice(values)
            for values in slot_values
            for old in values
            if rng.random() < 0.5
        }
        vocabulary = [*literals, *(value for values in slot_values for value in values)]
        return [
            (
                rng.choice(vocabulary)
                if rng.random() < 0.04
                else substitutions.get(word, word)
            )
            for word in words
        ]

    items = {i: make_item(rng.randint(3, 30)) for i in range(25)}
    texts = {
        i: make_item(5)
        + perturb_words(items[i % 25])[rng.choice([0, 0, 3]) :]
        + make_item(5)
        for i in range(200)
    }
    texts |= {200 + i: [word.title() for word in words] for i, words in items.items()}
    expected = [
        (doc_id, item_id, *match)
        for doc_id, text in texts.items()
        for item_id, words in items.items()
        if (match := brute_force.template_match(text, words, slot_values))
    ]
    docs = make_docs({doc_id: " ".join(words) for doc_id, words in texts.items()})
    assert_rows_equal(
        find_benchmark_matches(
            docs,
            make_table(
                [(item_id, " ".join(words)) for item_id, words in items.items()], SCHEMA
            ),
        ),
        expected,
    )
    assert {match[3:] for match in expected} == {
        (False, False),
        (False, True),
        (True, False),
        (True, True),
    }


def test_empty_tables(make_docs, make_table):
    assert_rows_equal(
        flag_contaminated(make_docs({}), make_table([(1, QUESTION)], SCHEMA)), []
    )
    assert_rows_equal(
        flag_contaminated(make_docs({1: QUESTION}), make_table([], SCHEMA)),
        [(1, False, [], 0, False, [])],
    )


def test_flags_sample_documents_containing_benchmark_items(spark, data_dir):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = {
        row["item_id"]: normalize_text(row["text"])
        for row in read_table(data_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize_text(row["text"])
        for row in read_table(data_dir, "documents")
    }
    expected = {
        doc_id: [item_id for item_id, item in items.items() if item in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row["doc_id"]: row["item_ids"]
        for row in records(benchmark_leaks(spark, data_dir))
    } == expected
