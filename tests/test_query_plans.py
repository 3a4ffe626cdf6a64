"""Check the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from lumenfold.images.metadata import inspect_images_by_name
from lumenfold.learning.regression import fit_trends, aggregate_by_x
from lumenfold.plans.registry import all_jobs
from lumenfold.sources.local import from_rows
from lumenfold.sources.tables import load_table
from tests.support import get_executed_plan

JOBS = all_jobs()


@pytest.mark.parametrize(
    "name",
    [
        "clean_language_records",
        "edit_tag_lists",
        "embedding_vector_math",
        "flatten_revisions",
        "image_folder_inventory",
        "polynomial_features",
        "scale_measures",
        "random_split_exact",
        "seeded_start_vectors",
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, odd_dir, name):
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(JOBS[name](spark, odd_dir))
    )


@pytest.mark.parametrize(
    "name",
    ["image_pixel_table", "channel_histograms", "top_intensities", "quantize_images"],
)
def test_pixels_are_never_shuffled(spark, odd_dir, name):
    after_decoding, _ = get_executed_plan(JOBS[name](spark, odd_dir)).split(
        "MapInArrow"
    )
    assert "Exchange" not in after_decoding


@pytest.mark.parametrize(
    ("name", "pushed", "read"),
    [
        (
            "top_ten_subjects",
            "EqualTo(topic,articles)",
            "struct<topic:string,reply_body:string>",
        ),
        (
            "selected_photos",
            "EqualTo(verdict,Favorite)",
            "struct<photo_id:bigint,verdict:string>",
        ),
        (
            "name_annotation_colors",
            "StringStartsWith(file_path,annotations/)",
            "struct<file_path:string,file_text:string>",
        ),
        (
            "language_entity_table",
            "EqualTo(pred,paradigm)",
            "struct<subj:string,pred:string,obj:string>",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, odd_dir, name, pushed, read
):
    plan = get_executed_plan(JOBS[name](spark, odd_dir))
    assert pushed in plan and f"ReadSchema: {read}" in plan


@pytest.mark.parametrize(
    ("name", "levels"),
    [("top_ten_subjects", 2), ("name_annotation_colors", 2), ("flatten_revisions", 3)],
)
def test_each_json_nesting_level_is_parsed_once(spark, odd_dir, name, levels):
    plan = get_executed_plan(JOBS[name](spark, odd_dir))
    # Only files with escaped quotes need an extra parse, to distinguish strings from objects.
    assert (
        plan.count("from_json(") - plan.count("u0022)) THEN transform(from_json(")
        == levels
    )


def test_gap_filling_uses_one_scan_and_no_joins(spark, odd_dir):
    plan = get_executed_plan(JOBS["fill_population_gaps"](spark, odd_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_linear_regression_avoids_python_udfs(spark, odd_dir):
    sums = aggregate_by_x(
        load_table(spark, odd_dir, "populations"),
        "place_label",
        "ref_year",
        "population",
    )
    assert not re.search(
        "Python|Arrow",
        get_executed_plan(fit_trends(sums, "place_label", "ref_year", [1])),
    )


def test_inspecting_images_by_name_does_not_shuffle_file_bytes(
    spark, odd_dir, without_broadcasts
):
    names = from_rows(spark, [("dot.png",)], "file_name string")
    plan = inspect_images_by_name(
        load_table(spark, odd_dir, "image_files"), names
    )._jdf.queryExecution()
    formatted_plan = spark._jvm.PythonSQLUtils.explainString(plan, "formatted")
    exchange_inputs = re.findall(r"\(\d+\) \w*Exchange\nInput.*", formatted_plan)
    assert exchange_inputs and not any(
        "file_bytes" in columns for columns in exchange_inputs
    )


@pytest.mark.parametrize(
    "name", ["csv_text_totals", "collection_facets", "image_folder_facets"]
)
def test_totals_reuse_exchange_instead_of_rescanning(spark, odd_dir, name):
    result = JOBS[name](spark, odd_dir)
    result.collect()
    assert "ReusedExchange" in get_executed_plan(result)
