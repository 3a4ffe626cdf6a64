import zlib
from dataclasses import replace

import numpy as np
import pytest

from lumenfold.llm.language_id import fit_language_model, identify_languages
from lumenfold.llm.queries import document_languages
from tests.llm import brute_force
from tests.llm.prose import random_text
from tests.support import assert_rows_equal, read_table, records

SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages with mostly overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "abcdefgi", "cc": "cdefghiž"}


def labelled(num_docs: int, num_words: int, seed: int) -> list[tuple]:
    languages = list(ALPHABETS) * (num_docs // 3)
    return [
        (i, random_text(num_words, seed + i, ALPHABETS[lang]), lang)
        for i, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def training(make_table):
    edge_case_rows = [
        (-1, None, "xx"),
        (-2, "123", "yy"),
        (-3, "abc", None),
        *((-9 - i, "a copy", "aa") for i in range(3_000)),
    ]
    return make_table(labelled(3_000, 60, 0) + edge_case_rows, SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, max_documents=2_500)


def test_training_skips_invalid_examples_and_is_order_independent(training, model):
    assert model.languages == tuple(ALPHABETS)
    refitted_model = fit_language_model(
        training.drop("doc_id").repartition(5), max_documents=2_500
    )
    assert np.array_equal(refitted_model.embeddings, model.embeddings)


def test_scores_are_calibrated_and_rejection_improves_accuracy(make_table, model):
    short_docs = labelled(1_500, 2, 10**6)
    predictions = (
        identify_languages(make_table(short_docs, SCHEMA), model)
        .toPandas()
        .sort_values("doc_id")
    )
    is_correct = predictions["lang_pred"] == [lang for _, _, lang in short_docs]
    assert 0.6 < is_correct.mean() < 0.95 and predictions[
        "score"
    ].mean() == pytest.approx(is_correct.mean(), abs=0.06)
    assert (
        is_correct[predictions["rejected"]].mean()
        < 0.65
        < 0.8
        < is_correct[~predictions["rejected"]].mean()
    )


def test_edge_case_and_long_texts(make_docs, model):
    mixed_language_text = f"{random_text(300, 1, ALPHABETS['aa'])} {random_text(50_000, 2, ALPHABETS['cc'])}"
    texts = {1: None, 2: "", 3: " 12 %\n🙂", 4: mixed_language_text}
    texts |= {
        5: random_text(80, 3, ALPHABETS["bb"]).upper(),
        6: random_text(80, 4, "жщюяфы"),
    }
    predictions = {
        row.pop("doc_id"): tuple(row.values())
        for row in records(identify_languages(make_docs(texts), model))
    }
    assert len(predictions) == 6 and predictions[1] == predictions[2] == predictions[
        3
    ] == ("und", 0.0, True)
    assert (predictions[4][::2], predictions[5][::2]) == (("cc", False), ("bb", False))
    assert predictions[6][0] in ALPHABETS and predictions[6][2]


def test_predictions_match_brute_force(make_docs, model):
    texts = {doc_id: text for doc_id, text, _ in labelled(60, 3, 10**7)} | {
        100: "AB-c1ž, ŽE\tg\n",
        101: "a " * 500 + "漢字",
    }
    probs_by_doc = {
        doc_id: brute_force.language_probabilities(text, model)
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            model.languages[probs.argmax()],
            round(probs.max(), 9),
            probs.max() < 0.6,
        )
        for doc_id, probs in probs_by_doc.items()
    ]
    assert_rows_equal(identify_languages(make_docs(texts), model), expected)


def test_ties_are_broken_alphabetically(make_docs, model):
    tied_model = replace(model, weights=model.weights[:, [0, 2, 2]])
    result_df = identify_languages(
        make_docs({1: random_text(200, 1, ALPHABETS["cc"])}), tied_model
    )
    assert_rows_equal(result_df.drop("score"), [(1, "bb", True)])


def test_training_uses_full_sampled_texts_and_respects_max_bytes(make_docs, make_table):
    letters = "αβγδεζηθ"
    training_rows = [
        (1, " ".join(random_text(200, 0, letter) for letter in letters), "el"),
        (2, random_text(1_600, 0), "en"),
    ]
    fitted_model = fit_language_model(
        make_table([*training_rows, (3, random_text(20_000, 0), "huge")], SCHEMA),
        max_bytes=50_000,
    )
    result_df = identify_languages(
        make_docs({i: letter * 30 for i, letter in enumerate(letters)}),
        fitted_model,
        min_score=0.9,
    )
    assert fitted_model.languages == ("el", "en")
    assert_rows_equal(
        result_df.select("lang_pred", "rejected"), [("el", False)] * len(letters)
    )


def test_empty_tables(make_docs, make_table, model):
    assert_rows_equal(identify_languages(make_docs({}), model), [])
    untrained_result_df = identify_languages(
        make_docs({1: "words", 2: "7"}), fit_language_model(make_table([], SCHEMA))
    )
    assert_rows_equal(
        untrained_result_df, [(1, "und", 0.0, False), (2, "und", 0.0, True)]
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table(data_dir, "documents")
    }
    predictions = records(document_languages(spark, data_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.99
    )
    assert np.mean([row["rejected"] for row in predictions]) <= 0.005 and all(
        0 <= row["score"] <= 1 for row in predictions
    )
