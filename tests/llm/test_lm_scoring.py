import random
import zlib

import numpy as np
import pytest
import xxhash

from lumenfold.llm import lm_training
from lumenfold.llm.exchange import by_bucket
from lumenfold.llm.lm_scoring import SuffixTreeModel, fit_suffix_tree, score_documents
from lumenfold.llm.queries import language_model_scores
from lumenfold.llm.record_tables import unpack_records
from lumenfold.llm.suffix_tree import ENTRY_DTYPE, Smoothing, successor_key
from lumenfold.llm.word_ids import EMPTY_CONTEXT, END_HASH, WORD_DTYPE, extend_contexts
from tests.llm import brute_force
from tests.llm.prose import EDGE_CASE_TEXTS, random_text
from tests.support import assert_rows_equal, records, rows


def make_patterned_text(num_phrases: int, seed: int) -> str:
    """Generate random text in which "blue" always follows "red and" and "white" always follows "black and"."""
    rng = random.Random(seed)
    return " ".join(
        rng.choices(
            ["red and blue", "black and white", "Noise", "din", "hum"], k=num_phrases
        )
    )


def get_model_entries(model: SuffixTreeModel) -> dict[int, list[int]]:
    return {
        key: values
        for key, *values in unpack_records(
            model.entries.toArrow(), ENTRY_DTYPE
        ).tolist()
    }


def make_context_hasher(model: SuffixTreeModel):
    """Return a function that hashes a context, given most recent word first. The empty string is the end token."""
    word_ids = dict(
        unpack_records(model.vocabulary.table.toArrow(), WORD_DTYPE).tolist()
    )

    def hash_context(context: tuple[str, ...]) -> np.ndarray:
        context_hash = np.array([EMPTY_CONTEXT])
        for word in context:
            context_hash = extend_contexts(
                context_hash,
                np.uint32(
                    [
                        word_ids[
                            (
                                xxhash.xxh3_64_intdigest(word.encode())
                                if word
                                else END_HASH
                            )
                        ]
                    ]
                ),
            )
        return context_hash

    return hash_context


def membership(model: SuffixTreeModel):
    entries = get_model_entries(model)
    hash_context = make_context_hasher(model)
    return lambda context: not context or hash_context(context).item() in entries


@pytest.fixture(scope="module")
def training() -> dict:
    return EDGE_CASE_TEXTS | {
        i: f"{make_patterned_text(100, i)} {random_text(5, i)}" for i in range(60)
    }


@pytest.fixture(scope="module")
def model(make_docs, training):
    return fit_suffix_tree(make_docs(training), max_depth=3, min_probability=0.002)


def test_retains_only_divergent_contexts(model):
    is_retained = membership(model)
    assert all(
        map(is_retained, [(), ("red",), ("and",), ("and", "red"), ("and", "black")])
    )
    assert not any(
        map(
            is_retained,
            [("red", "noise"), ("and", "red", "din"), ("hum", "noise"), ("x",)],
        )
    )


def get_retained_contexts(model: SuffixTreeModel, training: dict) -> set[tuple]:
    seen = {
        context
        for text in training.values()
        for _, contexts in brute_force.token_contexts(text, 4)
        for context in contexts
    }
    retained = set(filter(membership(model), seen))
    assert len(retained) - 1 == sum(
        num_types > 0 for _, num_types in get_model_entries(model).values()
    )
    return retained


def test_every_context_has_a_valid_probability_distribution(model, training):
    entries = get_model_entries(model)
    hash_context = make_context_hasher(model)
    word_counts = model.vocabulary.counts
    smoothing = Smoothing(word_counts, model.discount)
    word_ids = np.arange(word_counts.types + 1, dtype=np.uint64)
    for context in get_retained_contexts(model, training):
        probs = smoothing.at_root(word_ids)
        for context_hash in (
            hash_context(context[: depth + 1]) for depth in range(len(context))
        ):
            counts = np.array(
                [
                    entries.get(key, [0])[0]
                    for key in successor_key(context_hash, word_ids).tolist()
                ]
            )
            probs = smoothing.in_context(counts, *entries[context_hash.item()], probs)
        assert probs.min() > 0 and probs.sum() == pytest.approx(1)


@pytest.mark.parametrize(
    ("filter_words", "bucket_records"), [(2**20, 2**20), (1, 1_000)]
)
def test_scores_match_brute_force_across_filter_and_bucket_sizes(
    make_docs, training, model, monkeypatch, filter_words, bucket_records
):
    monkeypatch.setattr("lumenfold.llm.lm_scoring.FILTER_WORDS", filter_words)
    monkeypatch.setattr("lumenfold.llm.record_tables.BUCKET_RECORDS", bucket_records)
    texts = EDGE_CASE_TEXTS | {
        1: training[1],
        2: "RED and white",
        3: random_text(40, 99),
        4: make_patterned_text(20_000, 7),
    }
    expected = brute_force.suffix_tree_scores(
        training.values(),
        texts,
        get_retained_contexts(model, training).__contains__,
        3,
        0.9,
    )
    assert_rows_equal(score_documents(make_docs(texts), model), expected)


def test_suffix_tree_is_independent_of_partitioning(
    make_docs, training, model, monkeypatch
):
    monkeypatch.setattr("lumenfold.llm.corpus.spread", lambda texts: texts.coalesce(1))
    monkeypatch.setattr("lumenfold.llm.word_ids.BUCKET_RECORDS", 1_000)
    refitted_model = fit_suffix_tree(
        make_docs(training), max_depth=3, min_probability=0.002, branch_tokens=4
    )
    assert get_retained_contexts(refitted_model, training) == get_retained_contexts(
        model, training
    )
    assert rows(
        score_documents(make_docs({}), refitted_model, with_training=True)
    ) == rows(score_documents(make_docs(training), model))


def test_retains_rare_but_predictive_context(make_docs):
    training = {i: make_patterned_text(2_000, i) for i in range(30)} | {
        100 + i: "hum salt pepper" for i in range(3)
    }
    (scored,) = records(
        score_documents(
            make_docs({1: "salt pepper " * 50}), fit_suffix_tree(make_docs(training))
        )
    )
    assert (
        3 / scored["train_tokens"] < 1e-4
        and scored["score"] - scored["base_score"] > 3 * 50
    )


@pytest.mark.parametrize("branch_tokens", [500, 10**6])
def test_retained_contexts_match_brute_force(
    make_docs, training, monkeypatch, branch_tokens
):
    monkeypatch.setattr(lm_training, "_WAVE_TOKENS", 10_000)
    training = training | {
        100 + i: f"{make_patterned_text(3, i)} {random_text(12, i % 7)}"
        for i in range(20)
    }
    texts = training | {
        200: "RED and white",
        201: random_text(40, 99),
        202: f"{random_text(6, 1)} {make_patterned_text(200, 77)}",
    }
    model = fit_suffix_tree(make_docs(training), branch_tokens=branch_tokens)
    retained = brute_force.divergent_contexts(training.values(), 4, 0.02, 0.9)
    assert get_retained_contexts(model, training) == retained
    expected = brute_force.suffix_tree_scores(
        training.values(), texts, retained.__contains__, 4, 0.9
    )
    assert_rows_equal(score_documents(make_docs(texts), model), expected)


def test_hot_context_does_not_skew_buckets(make_docs, monkeypatch):
    def spy_by_bucket(df, buckets):
        bucket_sizes.extend(
            size for _, size in df.groupBy("bucket").sum("count").collect()
        )
        return by_bucket(df, buckets)

    bucket_sizes = []
    texts = {
        i: " the ".join(random_text(1_000, i).split()) + " la" * 1_000
        for i in range(10)
    }
    monkeypatch.setattr(lm_training, "by_bucket", spy_by_bucket)
    monkeypatch.setattr(lm_training, "BUCKET_RECORDS", 6_000)
    fit_suffix_tree(make_docs(texts), branch_tokens=300)
    assert sum(bucket_sizes) > 19_000 and max(bucket_sizes) < 2_500


def test_empty_tables(make_docs, model):
    assert_rows_equal(score_documents(make_docs({}), model), [])
    assert_rows_equal(
        score_documents(make_docs({1: "a b"}), fit_suffix_tree(make_docs({}))),
        [(1, 3, 0, 0, 0.0, 0.0)],
    )


def test_held_out_sample_likelihood_exceeds_unigram_baseline(
    spark, small_dir, small_texts
):
    scores_df = language_model_scores(spark, small_dir)
    held_out_ids = {
        doc_id for doc_id in small_texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    training = [
        text for doc_id, text in small_texts.items() if doc_id not in held_out_ids
    ]
    expected = brute_force.suffix_tree_scores(
        training, small_texts, lambda context: True, 0, 0.9
    )
    assert_rows_equal(
        scores_df.drop("score"),
        [(doc_id, doc_id in held_out_ids, *rest) for doc_id, *rest, _ in expected],
    )
    held_out_rows = records(scores_df.where("held_out"))
    assert sum(row["score"] - row["base_score"] for row in held_out_rows) > 0.1 * sum(
        row["n_tokens"] for row in held_out_rows
    )
