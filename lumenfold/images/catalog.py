"""Annotate images and maintain the photo catalog."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    explode,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    substr,
    transform,
    when,
)

from lumenfold.functions.arrays import distinct_values, or_empty, sorted_set
from lumenfold.functions.text import clean_tag
from lumenfold.images.metadata import orientation, size_class
from lumenfold.operators.aggregates import group_count
from lumenfold.operators.joins import filter_new_rows
from lumenfold.operators.ordering import number_rows
from lumenfold.operators.rows import with_totals
from lumenfold.operators.sets import union_by_name
from lumenfold.sources.folders import materialize

FILE_PREFIX = "file:"
UNKNOWN = "unknown"


def annotate(palettes: DataFrame, triples: DataFrame) -> DataFrame:
    """Build image annotations from color palettes and the files' knowledge graph categories."""
    categories = triples.where(
        (col("pred") == "category") & col("subj").startswith(FILE_PREFIX)
    )
    tags = categories.groupBy(
        substr("subj", lit(len(FILE_PREFIX) + 1)).alias("file_name")
    ).agg(collect_set("obj").alias("auto_tags"))
    return palettes.join(tags, "file_name", "left").select(
        "file_name",
        concat_ws("x", "width", "height").alias("image_size"),
        orientation("width", "height").alias("orientation"),
        sorted_set("auto_tags").alias("auto_tags"),
        col("colors").alias("dominant_colors"),
        array().cast("array<string>").alias("user_tags"),
    )


def annotations_to_changes(annotations: DataFrame, **extra_cols: Column) -> DataFrame:
    """Convert typed annotations to catalog change records."""
    derived_cols = {"size_class": size_class("width", "height"), **extra_cols}
    return annotations.withColumns(derived_cols).select(
        "file_name", "orientation", "auto_tags", *derived_cols
    )


def apply_changes(
    photos: DataFrame, changes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `changes` on `file_name`, apply their non-null values, and flag rows with a change record as `changed`."""
    value_cols = [name for name in changes.columns if name != "file_name"]
    joined = photos.join(
        changes.select("file_name", struct(*value_cols).alias("change")),
        "file_name",
        how,
    )
    updated = joined.withColumns(
        {name: coalesce(col("change")[name], name) for name in value_cols}
    )
    return updated.select(*photos.columns, isnotnull("change").alias("changed"))


def upsert_photos(
    photos: DataFrame, changes: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    """Upsert one change record per `file_name` into the catalog, recording the outcome in `merge_action`.

    Nulls in `changes` do not overwrite existing values. Photos inserted in the `previous` result of this merge are
    retained with their IDs, unless `photos` has since reused the ID. New IDs start after the current maximum.
    """
    changes = materialize(changes)
    previous = photos.limit(0) if previous is None else previous.select(*photos.columns)
    updated = apply_changes(photos, changes).withColumn(
        "merge_action", F.expr("IF(changed, 'updated', 'kept')")
    )
    inserted = apply_changes(
        filter_new_rows(previous, photos, "file_name"),
        filter_new_rows(changes, photos, "file_name"),
        "full",
    )
    inserted = materialize(inserted.withColumn("merge_action", lit("inserted")))
    with_existing_ids = filter_new_rows(
        inserted.where("photo_id IS NOT NULL"), photos, "photo_id"
    )
    next_id = (photos.union(previous).agg(F.max("photo_id")).first()[0] or 0) + 1
    with_new_ids = number_rows(
        filter_new_rows(inserted, with_existing_ids, "file_name"),
        ["file_name"],
        "photo_id",
        next_id,
    ).rows
    return union_by_name(updated, with_existing_ids, with_new_ids).drop("changed")


def merge_tags(photos: DataFrame, feedback: DataFrame) -> DataFrame:
    """Add each photo's normalized `user_tags`, combined `all_tags` and distinct `taggers` count to the catalog.

    Tags are deduplicated map-side, so a popular photo's row grows only with its number of distinct tags.
    """
    raw_tags = feedback.select("photo_id", "user_id", explode("user_tags").alias("tag"))
    cleaned_tags = raw_tags.withColumn("tag", clean_tag("tag")).where("tag IS NOT NULL")
    tags_by_photo = cleaned_tags.groupBy("photo_id").agg(
        collect_set("tag").alias("user_tags"),
        count_distinct("user_id").alias("taggers"),
    )
    all_tags = concat(
        or_empty("user_tags"), transform(or_empty("auto_tags"), clean_tag)
    )
    return photos.join(tags_by_photo, "photo_id", "left").select(
        *photos.columns,
        sorted_set("user_tags").alias("user_tags"),
        sorted_set(all_tags).alias("all_tags"),
        coalesce("taggers", lit(0)).alias("taggers"),
    )


def facet_values(
    scalar_exprs: Mapping[str, str],
    array_exprs: Mapping[str, str],
    default: str | None = None,
) -> Column:
    """Build an array of `struct(facet, facet_value)` from scalar and array-valued SQL expressions.

    Each array contributes its distinct non-null elements. Facets without a value fall back to `default`.
    """

    def build_scalar_facet(name: str, expr: str) -> Column:
        value = coalesce(F.expr(expr).cast("string"), lit(default))
        return struct(lit(name).alias("facet"), value.alias("facet_value"))

    def build_array_facet(name: str, expr: str) -> Column:
        unique_values = distinct_values(F.expr(expr))
        values = when(size(unique_values) > 0, unique_values).otherwise(
            array(lit(default))
        )
        pairs = arrays_zip(array_repeat(lit(name), size(values)), values)
        return pairs.cast("array<struct<facet: string, facet_value: string>>")

    return concat(
        array(*(build_scalar_facet(*facet) for facet in scalar_exprs.items())),
        *(build_array_facet(*facet) for facet in array_exprs.items()),
    )


def chart_facets() -> Column:
    """Return a photo's year, size, orientation, camera and color facets."""
    scalar_exprs = {
        "year": "taken_year",
        "size": "size_class",
        "orientation": "orientation",
        "camera": "camera_model",
    }
    return facet_values(scalar_exprs, {"color": "colors"}, UNKNOWN)


def facet_counts(photos: DataFrame, facets: Column) -> DataFrame:
    """Compute the photo count and share for each entry of a `facet_values` array, which must include `size`."""
    counts = group_count(
        photos.select(inline(facets)), ["facet", "facet_value"], name="photo_count"
    )
    # Every photo has exactly one size (possibly unknown), so the size counts sum to the total number of photos.
    total_photos = F.sum(when(col("facet") == "size", col("photo_count")))
    return with_totals(counts, photo_share=total_photos).withColumn(
        "photo_share", F.expr("photo_count / photo_share")
    )
