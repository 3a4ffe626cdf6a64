"""Tests for knowledge graph and raw API response jobs, with hand-computed expected rows."""

import json
from datetime import date, datetime

import pytest

from lumenfold.plans import graph, replies, revisions
from tests.odd_tables import SAMPLE_TIMESTAMP
from tests.support import assert_rows_equal, write_tables

# Synthetic test data: each subject's triples, encoded as `pred=obj` or `pred=obj@lang`.
ENTITIES = {
    "a1": "instance_of=scientific_article; title=A@en; title=B@en; main_subject=s1; main_subject=s2; "
    "publication_date=2011-01-01; publication_date=2012-05-01",
    "a2": "instance_of=scientific_article; title=C@en; main_subject=s1; main_subject=s3; publication_date=2011-02",
    "a3": "instance_of=scientific_article; title=D@en-gb; main_subject=s1; publication_date=2011-01-01",
    "a4": "instance_of=scientific_article; title=E@en; main_subject=s1; publication_date=2010-12-31",
    "s1": "label=logic@en; label=logic@en",
    "s2": "label=logic@en",
    "s3": "label=Logik@de",
    "c1": "instance_of=big_city; country=n1; image=u1; image=u2; label=Ville@fr; label=Cité@fr",
    "c2": "instance_of=big_city; country=n1",
    "n1": "instance_of=country; label=Land@en; population_statement=p1; population_statement=p2",
    "p1": "population_value=20; population_value=3; point_in_time=2000-01-01",
    "p2": "population_value=1.5; population_value=7; point_in_time=1990-01-01; point_in_time=unknown",
    "h1": "heritage_status=world_heritage; country=n1; label=Gate@en; coordinates=Point(10 -20.5); "
    "coordinates=Point(0 91)",
    "h2": "heritage_status=local_heritage; country=n1; label=Well@en; coordinates=Point(1 2)",
    "l1": "instance_of=programming_language; label=Lo@en; inception=1972-01-01; paradigm=s1; paradigm=s2",
    "l2": "instance_of=programming_language; label=Old@en; inception=-0300-01-01; paradigm=s1",
}
ARTICLES = [
    ("A", "art", "2011"),
    ("A", "art", "2011"),
    ("B", "bio", "2011"),
    ("C", "bio", "2012"),
]
ARTICLES += [("D", "bio", "2012"), ("E", "art", "2012"), ("F", "art", "2010")]
EDIT_TIMESTAMPS = [
    "2023-01-01T23:59:59Z",
    "2023-01-21T00:00:00Z",
    "2023-01-21T01:00:00Z",
    "2023-01-21T02:00:00Z",
    "2023-02-30",
]


def build_triples() -> list[tuple]:
    triples = (
        (subject, *pair.split("="))
        for subject, encoded_pairs in ENTITIES.items()
        for pair in encoded_pairs.split("; ")
    )
    return [(subject, pred, *obj.split("@")) for subject, pred, obj in triples]


def build_raw_replies() -> list[tuple]:
    variables = ["title", "subjectLabel", "year"]
    article_bindings = [
        {name: {"value": value} for name, value in zip(variables, row, strict=True)}
        for row in ARTICLES
    ]
    page_revisions = [
        {"revid": i, "timestamp": timestamp, "comment": "x" * i}
        for i, timestamp in enumerate(EDIT_TIMESTAMPS)
    ]
    other_bindings = [{"a": {"value": " é", "xml:lang": "fr"}}]
    bodies = [
        (
            "articles",
            {"head": {"vars": variables}, "results": {"bindings": article_bindings}},
        ),
        (
            "other",
            {
                "head": {"vars": ["a", "A", "a"]},
                "results": {"bindings": other_bindings},
            },
        ),
        (
            "revisions",
            {"query": {"pages": {"7": {"revisions": page_revisions}, "8": {}}}},
        ),
        ("revisions", {"query": {"pages": {"7": {"revisions": page_revisions[::4]}}}}),
    ]
    return [
        (reply_id, topic, SAMPLE_TIMESTAMP, json.dumps(body))
        for reply_id, (topic, body) in enumerate(bodies)
    ]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    tables = {"graph_triples": build_triples(), "api_replies": build_raw_replies()}
    data_dir = write_tables(tmp_path_factory.mktemp("graph"), tables)
    return lambda job: job(spark, data_dir)


def test_article_subject_counts(run):
    assert_rows_equal(
        run(graph.article_subject_counts), [(2011, "logic", 2), (2012, "logic", 1)]
    )


def test_city_image_catalog(run):
    assert_rows_equal(
        run(graph.city_image_catalog),
        [("c1", "n1", url, "Cité", "n1") for url in ("u1", "u2")],
    )


def test_country_population_statements(run):
    expected = [("Land", 1990, 7, 1), ("Land", 2000, 3, 2), ("Land", 2000, 20, 3)]
    assert_rows_equal(run(graph.country_population_statements), expected)


def test_heritage_site_markers(run):
    expected = [
        ("h1", "n1", "Gate", "Point(10 -20.5)", -20.5, 10),
        ("h1", "n1", "Gate", "Point(0 91)", None, None),
    ]
    assert_rows_equal(run(graph.heritage_site_markers), expected)


def test_language_entity_table(run):
    assert_rows_equal(run(graph.language_entity_table), [("l1", "Lo", "logic", 1972)])


def test_flatten_bindings(run):
    assert_rows_equal(
        run(replies.flatten_bindings).where("reply_id > 0"),
        [(1, 0, "a", " é", "fr"), (1, 0, "A", None, None)],
    )


def test_top_subjects(run):
    assert_rows_equal(
        run(replies.top_subject_per_year),
        [(2011, "art", 1, 2), (2011, "bio", 1, 2), (2012, "bio", 2, 3)],
    )
    assert_rows_equal(run(replies.top_ten_subjects), [(1, "bio", 3), (2, "art", 2)])


def test_flatten_revisions(run):
    expected = [
        (3, "7", 0, 0, datetime(2023, 1, 1, 23, 59, 59), date(2023, 1, 1), 2023, ""),
        (3, "7", 1, 4, None, None, None, "xxxx"),
    ]
    assert_rows_equal(run(revisions.flatten_revisions).where("reply_id = 3"), expected)


def test_revision_calendar(run):
    calendar_df = run(revisions.revision_calendar)
    expected = [
        (date(2023, 1, 1), 0, 6, 1),
        (date(2023, 1, 2), 1, 0, 0),
        (date(2023, 1, 21), 3, 5, 3),
    ]
    assert_rows_equal(
        calendar_df.where("edits > 0 OR edit_date = '2023-01-02'").drop("edit_year"),
        expected,
    )
    assert_rows_equal(calendar_df.groupBy("edit_year").count(), [(2023, 365)])


def test_revision_time_histogram(run):
    edits_by_bin = {0: 1, 19: 3}
    expected = [
        (i, datetime(2023, 1, 1 + i), datetime(2023, 1, 2 + i), edits_by_bin.get(i, 0))
        for i in range(20)
    ]
    assert_rows_equal(run(revisions.revision_time_histogram), expected)


def test_daily_edit_density(run):
    expected = [
        (i, 1 + i / 10, 1.1 + i / 10, *((1, 5) if i in (0, 19) else (0, 0)))
        for i in range(20)
    ]
    assert_rows_equal(run(revisions.daily_edit_density), expected)
