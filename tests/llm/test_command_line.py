import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lumenfold.__main__ import run_job
from lumenfold.llm import queries
from lumenfold.llm.__main__ import JOBS, main
from tests.support import assert_rows_equal, rows


def test_help_lists_all_operators(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert len(JOBS) == 13 and all(job.__name__ in help_text for job in JOBS)


@pytest.mark.parametrize(
    "job", [queries.document_languages, queries.language_model_scores]
)
def test_saved_model_reproduces_predictions_on_another_table(
    spark, small_dir, small_texts, make_input, output_dir, job
):
    baseline_df = spark.read.parquet(run_job(spark, job, small_dir, output_dir, {}))
    unlabelled_dir = make_input(
        documents=[
            (doc_id, text) for doc_id, text in small_texts.items() if doc_id % 3 == 0
        ]
    )
    assert rows(job(spark, unlabelled_dir, model_from=output_dir)) == rows(
        baseline_df.where("doc_id % 3 = 0")
    )


def test_url_rules_load_from_input_table(spark, make_input):
    # These hostnames are fictitious.
    data_dir = make_input(
        pages=[(1, "http://www.good.example/a"), (2, "http://other.example/a")]
    )
    pq.write_table(
        pa.table({"verdict": ["allow"], "host": ["good.example"], "path": ["/"]}),
        f"{data_dir}/own.parquet",
    )
    verdicts_df = queries.url_verdicts(spark, data_dir, rules="own", default="block")
    assert_rows_equal(
        verdicts_df.select("page_id", "verdict"), [(1, "allow"), (2, "block")]
    )
