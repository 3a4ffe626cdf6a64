import pytest

import corpus_pipeline
from lumenfold.llm.corpus import deduplicate_by_key
from lumenfold.llm.packing import assemble_sequences
from lumenfold.llm.queries import VOCABULARY
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store
from tests.llm import brute_force
from tests.llm.conftest import CONFLICTING_COLUMNS
from tests.llm.prose import random_text
from tests.support import assert_rows_equal, read_table, records, rows, stop_at_write

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_deduplicate_by_key_keeps_max_text(spark):
    data = [(1, "a", {"k": 1}), (1, "b", {"k": 2}), (1, "b", {"k": 3}), (1, None, None)]
    data += [(2, None, None), (None, "c", None)]
    deduped_df = deduplicate_by_key(
        from_rows(spark, data, "doc_id bigint, text string, row map<string, int>"),
        "doc_id",
        "text",
    )
    assert_rows_equal(
        deduped_df.selectExpr("doc_id", "text", "row.k"), [(1, "b", 3), (2, None, None)]
    )


def test_stages_filter_edge_case_rows_and_preserve_schema(
    spark, make_table, small_dir, output_dir
):
    article = random_text(200, 1)
    footer = random_text(12, 2)
    benchmark_text = read_table(small_dir, "benchmark")[0]["text"]
    texts = {
        1: f"{article}\n{footer}",
        2: f"{random_text(50, 3)}\n{footer}!",
        3: f"{article}\n{footer}",
        # Same words with different line breaks: a near-duplicate document with no duplicate lines.
        4: "\n".join(" ".join(article.split()[i : i + 20]) for i in range(0, 200, 20)),
        5: f"{random_text(40, 4)} {benchmark_text} {random_text(40, 5)}",
        6: random_text(20_000, 6),
        7: None,
        8: "",
        9: "12 34",
    }
    docs_df = make_table(
        [
            (doc_id, text, None if doc_id == 2 else "en", None, None)
            for doc_id, text in texts.items()
        ],
        SCHEMA,
    )
    store, ids_by_stage = Store(spark, output_dir), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, store.publish(
            name, stage(spark, docs_df, small_dir)
        )
        assert docs_df.dtypes == input_dtypes
        ids_by_stage[name] = [row[0] for row in rows(docs_df)]
    assert list(ids_by_stage.values()) == [
        [1, 2, 3, 4, 5, 6],
        [1, 2, 4, 5, 6],
        [1, 2, 5, 6],
        [1, 2, 6],
    ]
    assert rows(docs_df)[1] == (
        2,
        random_text(50, 3),
        None,
        None,
        len(random_text(50, 3)),
        *CONFLICTING_COLUMNS,
    )
    assert {
        chunk["doc_id"]
        for chunk in records(corpus_pipeline.pack_sequences(spark, docs_df, small_dir))
    } == {1, 2, 6}


@pytest.mark.parametrize(
    ("stage", "kept"),
    list(
        zip(
            dict(corpus_pipeline.STAGES).values(),
            [[1]] * 2 + [[1, 2, 3]] * 3,
            strict=True,
        )
    ),
)
def test_stage_handles_null_text_and_empty_input(
    spark, make_table, small_dir, stage, kept
):
    docs_df = make_table(
        [
            (1, "some words", "en", None, 10),
            (2, None, None, None, None),
            (3, " ", "en", "", 1),
        ],
        SCHEMA,
    )
    assert [row[0] for row in rows(stage(spark, docs_df, small_dir))] == kept
    assert_rows_equal(stage(spark, make_table([], SCHEMA), small_dir), [])


def test_packing_stage_preserves_tokens(spark, make_docs, small_dir):
    texts = {1: random_text(3_000, 1), 2: random_text(20, 2), 3: None}
    packed_df = corpus_pipeline.pack_sequences(spark, make_docs(texts), small_dir)
    chunks = packed_df.orderBy("piece").collect()
    expected = {
        doc_id: brute_force.token_bytes(text, 0, VOCABULARY)
        for doc_id, text in texts.items()
    }
    assert {
        doc_id: b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id)
        for doc_id in texts
    } == expected
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[chunk.sequence_id].startswith(chunk.ids, 4 * chunk.offset)
        for chunk in chunks
    )


def test_interrupted_run_resumes_from_failed_stage(spark, small_dir, output_dir):
    with stop_at_write("near_dedup"):
        corpus_pipeline.run(spark, small_dir, output_dir)
    packed_df = corpus_pipeline.run(spark, small_dir, output_dir)
    store = Store(spark, output_dir)
    assert all(store.versions(name) == [1] for name, _ in corpus_pipeline.STAGES)
    cleaned_texts = {
        row["doc_id"]: row["text"] for row in records(store.current("decontamination"))
    }
    lines = [
        line
        for text in cleaned_texts.values()
        for line in text.split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines)) and len(cleaned_texts) > 0.8 * len(
        read_table(small_dir, "documents")
    )
    assert not any(
        item["text"] in text
        for item in read_table(small_dir, "benchmark")
        for text in cleaned_texts.values()
    )
    assert {chunk["doc_id"] for chunk in records(packed_df)} == set(cleaned_texts)


def test_stages_rerun_when_input_dir_changes(
    spark, small_dir, data_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("copy", lambda spark, docs, sf_dir: docs.select("doc_id"))],
    )
    for input_dir in (small_dir, small_dir, data_dir):
        assert corpus_pipeline.run(spark, input_dir, output_dir).count() == len(
            read_table(input_dir, "documents")
        )
    assert Store(spark, output_dir).versions("copy") == [1, 2]
