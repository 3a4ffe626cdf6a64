import random

import pytest
from pyspark.ml.feature import CountVectorizer

from lumenfold.llm import source_divergence
from lumenfold.llm.source_divergence import audit_sources
from lumenfold.llm.term_counts import TERM_COUNTS_SCHEMA
from lumenfold.sources.local import from_rows
from tests.llm import brute_force
from tests.llm.prose import EDGE_CASE_TEXTS, random_words
from tests.support import assert_rows_equal

SCHEMA = "doc_id bigint, text string, lang string, source string"


def corpus() -> list[tuple]:
    """Build a corpus with source skew, a source with no terms, languages with one source or no vocabulary, and tied terms."""
    rng = random.Random(0)
    words = random_words(600, 0) + ["É", "é", "Ab9c_D", "漢 字"] * 20
    sources = ["hot"] * 4 + ["a", "b", "～", "🙂", None]
    docs = [
        (
            " ".join(rng.choices(words, k=40)),
            rng.choice(["en", None]),
            rng.choice(sources),
        )
        for _ in range(300)
    ]
    docs += [(text, "en", "odd") for text in EDGE_CASE_TEXTS.values()] + [
        ("1 2 3", "en", "mute"),
        (None, "", "mute"),
    ]
    docs += [(" ".join(words * 100), "en", "long")] + [("same words", "solo", "a")] * 5
    docs += [("x ～ 🙂 y", "tie", "a"), ("z", "tie", "～"), ("z", "tie", "🙂")] * 3
    docs += [(word, "sparse", word[0]) for word in words[:5]] + [
        ("7", "digits", source) for source in "abc"
    ]
    return docs + [("few few few", "few", "a"), ("few", "few", "b")]


def make_docs_df(make_table, docs: list[tuple]):
    return make_table([(doc_id, *doc) for doc_id, doc in enumerate(docs)], SCHEMA)


def test_audit_matches_brute_force(make_table):
    assert_rows_equal(
        audit_sources(make_docs_df(make_table, corpus()), min_documents=3),
        brute_force.source_audit(corpus(), 3, 10),
    )


def test_sharding_and_tiling_limit_vocabulary_size_without_changing_results(
    make_table, without_broadcasts, monkeypatch
):
    original_fit, models = CountVectorizer.fit, []

    def fit_and_record(vectorizer, docs_df):
        models.append(model := original_fit(vectorizer, docs_df))
        return model

    monkeypatch.setattr(CountVectorizer, "fit", fit_and_record)
    limits = {"shard_bytes": 25_000, "tile_sources": 3, "tile_terms": 200}
    result_df = audit_sources(
        make_docs_df(make_table, corpus()), min_documents=3, top_terms=2, **limits
    )
    assert_rows_equal(result_df, brute_force.source_audit(corpus(), 3, 2))
    assert 100 < max(len(model.vocabulary) for model in models) < 350


def test_results_are_exact_when_count_products_exceed_64_bits(
    spark, make_table, monkeypatch
):
    x_count, y_count = 3 * 10**15 - 2, 10**15 - 2
    counts = [
        ("en", "a", "x", x_count, x_count),
        ("en", "a", "y", y_count, y_count + 6),
        ("en", "b", "y", 6, y_count + 6),
    ]
    monkeypatch.setattr(
        source_divergence,
        "count_terms",
        lambda *_: from_rows(spark, counts, TERM_COUNTS_SCHEMA),
    )
    result_df = audit_sources(
        make_docs_df(make_table, [("", "en", "a"), ("", "en", "b")])
    ).where("part = 'pair'")
    divergence = 550_000_000**2 // 950_000_002 + 550_000_000**2 // 1_050_000_002
    assert_rows_equal(
        result_df,
        [
            ("en", "a", "pair", "b", divergence, 1),
            ("en", "b", "pair", "a", divergence, 1),
        ],
    )


def test_empty_input_and_invalid_min_documents(make_table):
    assert_rows_equal(audit_sources(make_table([], SCHEMA)), [])
    with pytest.raises(ValueError, match="at least one document"):
        audit_sources(make_table([], SCHEMA), min_documents=0)
