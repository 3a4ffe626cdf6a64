import random
import re

import pytest

from lumenfold.llm.queries import URL_RULES
from lumenfold.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm import brute_force
from tests.support import assert_rows_equal, get_executed_plan

SCHEMA = "page_id bigint, url string"
LONG_HOST = "a." * 5_000 + "example.org"
LONG_PATH = "/es/" + "x/" * 50_000
# Synthetic test cases: a URL followed by its expected host, path, matching rule and verdict.
CASES = [
    (
        "https://WWW.Example.ORG/es/1?x=/en/1#top",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/155",
        "example.org",
        "/en/155",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?to=/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("://com/de/http://a.org/", "com", "/de/http://a.org/", "com/de/", "block"),
    ("x\n://Ä.com/fr/\né", "Ä.com", "/fr/\né", "com/fr/", "allow"),
    (
        f"http://{LONG_HOST}{LONG_PATH}",
        LONG_HOST,
        LONG_PATH,
        "example.org/es/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_applies_longest_matching_rule_without_python_udfs(spark, make_table):
    result_df = apply_url_rules(
        make_table(enumerate(url for url, *_ in CASES), SCHEMA),
        create_rule_table(spark, URL_RULES),
    )
    assert_rows_equal(
        result_df,
        [(page_id, *expected) for page_id, (_, *expected) in enumerate(CASES)],
    )
    assert not re.search("Python|Arrow|Pandas|NestedLoop", get_executed_plan(result_df))


def test_random_urls_and_rules_match_brute_force(spark, make_table):
    rng = random.Random(0)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "org"], k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "".join(rng.choices(["/", "/x", "/é1"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(150)
    ]
    prefixes, suffixes = ["http://", "http://A.", "://a", "x?://", ""], [
        "",
        "y",
        "?/x",
        "#/x",
        ":80/x",
    ]
    urls = [
        rng.choice(prefixes) + generate_host() + generate_path() + rng.choice(suffixes)
        for _ in range(2_000)
    ]
    result_df = apply_url_rules(
        make_table(enumerate(urls), SCHEMA),
        create_rule_table(spark, rules),
        default="block",
        prefix_bytes=1,
    )
    assert_rows_equal(
        result_df,
        [
            (page_id, *brute_force.url_verdict(url, rules, "block"))
            for page_id, url in enumerate(urls)
        ],
    )


def test_salted_join_resolves_prefix_collisions(spark, make_table, without_broadcasts):
    rules_df = create_rule_table(
        spark,
        [
            ("allow", "net", "/"),
            *(("block", f"h{i}.net", "/") for i in range(0, 2_000, 2)),
        ],
    )
    pages_df = make_table([(i, f"http://www.h{i}.net/") for i in range(2_000)], SCHEMA)
    result_df = apply_url_rules(pages_df, rules_df, prefix_bytes=1).select(
        "page_id", "rule"
    )
    assert_rows_equal(
        result_df, [(i, "net/" if i % 2 else f"h{i}.net/") for i in range(2_000)]
    )


def test_tied_and_malformed_rules(spark, make_table):
    rules = [
        ("allow", "a.net", "/"),
        ("block", "NET", "/ab"),
        ("block", "net", "/ab"),
        ("allow", "b.org", None),
    ]
    rules += [
        ("allow", None, "/"),
        ("allow", "", ""),
        (None, "org", "/"),
        ("maybe", "org", "/"),
    ]
    pages_df = make_table(
        enumerate(["http://a.net/abc", "http://b.org", "http://c.org/", None]), SCHEMA
    )
    result_df = apply_url_rules(
        pages_df, create_rule_table(spark, rules), default="block"
    ).select("page_id", "rule", "verdict")
    assert_rows_equal(
        result_df,
        [
            (0, "net/ab", "block"),
            (1, "b.org", "allow"),
            (2, None, "block"),
            (3, None, "block"),
        ],
    )


def test_empty_inputs_and_invalid_default_verdict(spark, make_table):
    pages_df = make_table([(1, "http://a/b")], SCHEMA)
    assert_rows_equal(
        apply_url_rules(pages_df, create_rule_table(spark, [])),
        [(1, "a", "/b", None, "allow")],
    )
    assert_rows_equal(
        apply_url_rules(make_table([], SCHEMA), create_rule_table(spark, URL_RULES)), []
    )
    with pytest.raises(ValueError, match="default verdict"):
        apply_url_rules(pages_df, create_rule_table(spark, []), default="maybe")
