"""Schemas and loaders for the jobs' input tables."""

from pyspark.sql import DataFrame, SparkSession

from lumenfold.operators.joins import prune_scan_by_keys
from lumenfold.sources.files import (
    read_blobs,
    read_named_blobs,
    read_text_parts,
    read_whole_text,
)
from lumenfold.sources.folders import Folder

MEASURES = (
    "alcohol",
    "acidity",
    "sugar",
    "minerals",
    "tannin",
    "tint",
    "density",
    "amino_acids",
)

SCHEMAS = {
    "api_replies": "reply_id bigint, topic string, fetched_at timestamp_ntz, reply_body string",
    "camera_files": "file_name string, stored_at timestamp_ntz, file_bytes binary",
    "data_files": "file_path string, file_text string",
    "digit_scans": "scan_id bigint, pixels array<int>, digit int",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "graph_triples": "subj string, pred string, obj string, lang string",
    "image_feedback": (
        "feedback_id bigint, user_id bigint, file_name string, verdict string, user_tags array<string>, "
        "rated_at timestamp_ntz"
    ),
    "image_files": "file_name string, stored_at timestamp_ntz, file_bytes binary",
    "language_records": "language_label string, paradigm_label string, release_year int",
    "lineitem": "l_orderkey bigint, l_linenumber int",
    "pages": "page_id bigint, url string, html string",
    "photo_feedback": (
        "feedback_id bigint, user_id bigint, photo_id bigint, verdict string, user_tags array<string>, "
        "rated_at timestamp_ntz"
    ),
    "photos": (
        "photo_id bigint, file_name string, colors array<string>, auto_tags array<string>, size_class string, "
        "orientation string, taken_year int, camera_model string"
    ),
    "populations": "place_label string, ref_year int, population bigint",
    "queue_messages": "message_id bigint, message_body string",
    "web_responses": "url string, http_status int, redirect_to string, body_bytes binary",
    "wine_samples": f"sample_id bigint, {', '.join(f'{name} double' for name in MEASURES)}, cultivar string",
}

FOLDER_READERS = {
    "data_files": read_whole_text,
    "image_files": read_blobs,
    "camera_files": read_blobs,
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> Folder:
    return Folder(spark, data_dir) / f"{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `data_dir/name.parquet`. Tables in `FOLDER_READERS` fall back to raw files in `data_dir/name`."""
    table = table_path(spark, data_dir, name)
    if name in FOLDER_READERS and not table.exists():
        return FOLDER_READERS[name](spark, f"{data_dir}/{name}")
    return spark.read.schema(SCHEMAS[name]).parquet(table.path)


def load_named_images(
    spark: SparkSession, data_dir: str, names: DataFrame
) -> DataFrame:
    """Load `image_files`, pruning the read to the distinct `names`. The result may include a few extra files."""
    if table_path(spark, data_dir, "image_files").exists():
        return prune_scan_by_keys(
            load_table(spark, data_dir, "image_files"), names, "file_name"
        ).drop("stored_at")
    return read_named_blobs(Folder(spark, data_dir) / "image_files", names)


def load_text_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `data_files` for line-oriented jobs. Raw files are read in chunks, so they can be of any size.

    If there is neither a `data_files` table nor a folder of that name, read the files in `data_dir` itself.
    """
    if table_path(spark, data_dir, "data_files").exists():
        return load_table(spark, data_dir, "data_files")
    folder = Folder(spark, data_dir) / "data_files"
    return read_text_parts(spark, folder.path if folder.exists() else data_dir)
