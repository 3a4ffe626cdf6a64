"""Jobs that annotate images and maintain, summarize and encode the photo catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    col,
    explode,
    get,
    lit,
    reverse,
    when,
)

from lumenfold.functions.arrays import insert_at, or_empty, replace_at, sorted_set
from lumenfold.functions.colors import from_hex, to_hex
from lumenfold.functions.draws import SEED, uniform_vector
from lumenfold.images.catalog import (
    annotate,
    annotations_to_changes,
    chart_facets,
    facet_counts,
    merge_tags,
    upsert_photos,
)
from lumenfold.images.palettes import (
    create_named_colors_df,
    extract_palettes,
    add_color_names,
)
from lumenfold.operators.aggregates import group_count
from lumenfold.operators.ranking import latest_per_key, sample_per_group
from lumenfold.operators.sizes import spread
from lumenfold.plans.registry import job
from lumenfold.recommend.feedback import encode_photos, photo_feature_columns
from lumenfold.sources.annotations import to_annotation_records, read_annotations
from lumenfold.sources.records import filter_by_glob
from lumenfold.sources.store import Store
from lumenfold.sources.tables import load_table

ANNOTATION_COLORS = 5


def _load_annotation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_annotations(
        filter_by_glob(load_table(spark, data_dir, "data_files"), "annotations/*.json")
    )


def exported_changes(store: Store, data_dir: str) -> DataFrame:
    """Build catalog changes from the latest valid annotation record for each file name."""
    valid_records = store.sift(
        "imported_annotations", _load_annotation_records(store.spark, data_dir)
    )
    return annotations_to_changes(
        latest_per_key(valid_records, ["file_name"], ["file_path", "record_no"])
    )


def build_merged_catalog(store: Store, data_dir: str, changes: DataFrame) -> DataFrame:
    """Upsert `changes` into the input photos, reusing the IDs from the last published catalog."""
    previous_catalog = store.current("catalog") if store.versions("catalog") else None
    return upsert_photos(
        load_table(store.spark, data_dir, "photos"), changes, previous_catalog
    )


def annotate_and_publish(
    store: Store, images: DataFrame, triples: DataFrame
) -> DataFrame:
    """Publish image palettes and JSON annotation records, and quarantine unreadable files."""
    annotations = annotate(
        store.sift("palettes", extract_palettes(spread(images), ANNOTATION_COLORS)),
        triples,
    )
    store.publish("annotations", to_annotation_records(annotations), "json")
    return annotations


@job
def annotate_images(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Annotate every image with its five dominant colors, automatic tags, size and orientation."""
    images = load_table(spark, data_dir, "image_files")
    triples = load_table(spark, data_dir, "graph_triples")
    return annotate_and_publish(Store(spark, output_dir), images, triples).drop(
        "user_tags"
    )


@job
def import_annotation_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the JSON annotation files into a typed table, and quarantine invalid files and records.

    A valid record has a non-empty file name and a `WxH` size with positive dimensions. Missing lists default to empty.
    """
    array_cols = ["dominant_colors", "auto_tags", "user_tags"]
    records = _load_annotation_records(spark, data_dir).withColumns(
        {name: or_empty(name) for name in array_cols}
    )
    valid_records = Store(spark, output_dir).sift("imported_annotations", records)
    return valid_records.select(
        "file_path", "file_name", "width", "height", "orientation", *array_cols
    )


@job
def upsert_photo_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the exported annotations into a new catalog version, and report each photo's merge action.

    Records are deduplicated by file name, keeping the last valid record from the annotation file whose path sorts
    last. That record sets the size class, orientation and automatic tags. The input catalog is not modified.
    IDs of inserted photos are stable across runs with the same output directory.
    """
    store = Store(spark, output_dir)
    catalog = store.publish(
        "catalog",
        build_merged_catalog(store, data_dir, exported_changes(store, data_dir)),
    )
    old_id = when(col("merge_action") != "inserted", col("photo_id")).alias(
        "old_photo_id"
    )
    return catalog.select(
        "file_name",
        "merge_action",
        old_id,
        "size_class",
        "orientation",
        "auto_tags",
        "camera_model",
    )


@job
def merge_user_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize user-entered tags, and merge them with each photo's automatic tags.

    Tags are trimmed, stripped of leading `#` and lowercased. All feedback rows are included, regardless of
    verdict or age.
    """
    tagged_photos = merge_tags(
        load_table(spark, data_dir, "photos"),
        load_table(spark, data_dir, "photo_feedback"),
    )
    return (
        Store(spark, output_dir)
        .publish("tagged_catalog", tagged_photos)
        .select("photo_id", "user_tags", "all_tags", "taggers")
    )


@job
def name_annotation_colors(
    spark: SparkSession, data_dir: str, *, palette: DataFrame | None = None
) -> DataFrame:
    """Map each color in the annotation files to the nearest named color in `palette` (`color_name, hex_color`)."""
    colors = _load_annotation_records(spark, data_dir).select(
        explode("dominant_colors").alias("color")
    )
    counts = group_count(
        colors.withColumn("color", from_hex("color")), ["color"], name="uses"
    )
    named_colors = add_color_names(
        counts.withColumn("hex_color", to_hex("color")),
        "hex_color",
        create_named_colors_df(spark) if palette is None else palette,
    )
    return named_colors.select("hex_color", "color_name", "squared_distance", "uses")


@job
def collection_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog's photos by year, size, orientation, camera and color."""
    return facet_counts(load_table(spark, data_dir, "photos"), chart_facets())


@job
def encode_photo_slots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode four colors, three tags, the size and the orientation of each photo as nine integer codes."""
    encoded_photos, codebook = encode_photos(
        load_table(spark, data_dir, "photos"), photo_feature_columns(colors=4, tags=3)
    )
    codebook.published(Store(spark, output_dir), "slot_codes")
    return encoded_photos


@job
def sample_photos_per_group(
    spark: SparkSession, data_dir: str, *, n: int = 3, seed: int = SEED
) -> DataFrame:
    """Randomly sample up to `n` photos for each combination of main color and theme."""
    features = photo_feature_columns()
    group_cols = ["main_color", "theme"]
    photos = load_table(spark, data_dir, "photos").select(
        features["colors_0"], features["auto_tags_0"], "photo_id"
    )
    photos = photos.toDF(*group_cols, "photo_id")
    sampled_photos = sample_per_group(photos, group_cols, "photo_id", n, seed=seed)
    return sampled_photos.join(
        group_count(photos, group_cols, name="group_size"), group_cols
    ).select(*group_cols, "pick_no", "group_size", "photo_id")


@job
def edit_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspect, edit and reorder each photo's tag array."""
    photos = load_table(spark, data_dir, "photos").withColumn(
        "tags", array_compact(or_empty("auto_tags"))
    )
    return photos.select(
        "photo_id",
        F.size("tags").alias("tag_count"),
        get("tags", 1).alias("second_tag"),
        array_append(
            insert_at(replace_at("tags", 0, "featured"), 2, "new"), "reviewed"
        ).alias("edited_tags"),
        sorted_set(array_remove("tags", "skyline")).alias("sorted_tags"),
        F.slice(reverse("tags"), 1, 3).alias("last_three"),
        array_min("tags").alias("min_tag"),
        array_max("tags").alias("max_tag"),
    )


@job
def seeded_start_vectors(
    spark: SparkSession, data_dir: str, *, size: int = 8, seed: int = SEED
) -> DataFrame:
    """Generate a zero vector and a reproducible random vector per photo for model initialization."""
    return load_table(spark, data_dir, "photos").select(
        "photo_id",
        array_repeat(lit(0.0), size).alias("zeros"),
        uniform_vector("photo_id", size, seed).alias("start_vector"),
    )
