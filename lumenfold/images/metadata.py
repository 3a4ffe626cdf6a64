"""Extract format, size and EXIF metadata from a DataFrame with `file_name` and `file_bytes` columns."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnull,
    length,
    regexp_extract,
    sha2,
    struct,
    when,
)

from lumenfold.functions.columns import ColumnOrName, as_column
from lumenfold.functions.urls import storage_names
from lumenfold.images.exif import TAGS, read_tags
from lumenfold.images.headers import BANDS_BY_MODE, UnreadableImageError, read_header
from lumenfold.operators.batches import map_row_stream
from lumenfold.operators.validation import filter_valid_rows

ORIENTATION_TAG, NO_ORIENTATION = 274, "Undefined"
THUMBNAIL_BELOW, MEDIUM_BELOW = 500, 2000

INSPECTION_SCHEMA = (
    "file_name string, file_size bigint, image_format string, width int, height int, color_mode string, "
    "bands int, bits int, exif map<string, string>, reason string"
)
RECORD_SCHEMA = (
    "Filename string, Metadata struct<`File Size`: bigint, `Image Format`: string, `Image Size`: array<int>, "
    f"{', '.join(f'{tag}: string' for tag in TAGS.values())}>"
)


def inspect_images(
    images: DataFrame, tags: Mapping[int, str] = TAGS, *, skip_cut_texts: bool = False
) -> DataFrame:
    """Return one `INSPECTION_SCHEMA` row per file, with a `reason` if it is missing, truncated or invalid.

    `exif` holds the requested `tags` present in the image, ordered by tag number; see `read_tags`.
    """
    ordered_tags = [tags[number] for number in sorted(tags)]
    defaults = (
        {tags[ORIENTATION_TAG]: NO_ORIENTATION} if ORIENTATION_TAG in tags else {}
    )

    def inspect_files(files: Iterator[tuple]) -> Iterator[tuple]:
        for name, data in files:
            if data is None:
                yield name, *(None,) * 8, "missing"
                continue
            try:
                image_format, width, height, mode, bit_depth, exif = read_header(data)
            except UnreadableImageError as error:
                yield name, len(data), *(None,) * 7, str(error)
            else:
                tag_values = defaults | read_tags(
                    exif, tags, skip_cut_texts=skip_cut_texts
                )
                tag_values = {
                    tag: tag_values[tag] for tag in ordered_tags if tag in tag_values
                }
                yield name, len(
                    data
                ), image_format, width, height, mode, BANDS_BY_MODE.get(
                    mode
                ), bit_depth, tag_values, None

    return map_row_stream(
        images.select("file_name", "file_bytes"), inspect_files, INSPECTION_SCHEMA
    )


def inspect_images_by_name(images: DataFrame, names_df: DataFrame) -> DataFrame:
    """Left join distinct `file_name`s to their `inspect_images` results without shuffling file contents."""
    inspected = names_df.join(inspect_images(images), "file_name", "left")
    return inspected.withColumn(
        "reason", when(isnull("file_size"), "missing").otherwise(col("reason"))
    )


def exif_tags(inspected: DataFrame) -> DataFrame:
    return filter_valid_rows(inspected).select(
        "file_name", explode("exif").alias("tag_name", "tag_value")
    )


def metadata_records(inspected: DataFrame) -> DataFrame:
    """Convert readable images to `RECORD_SCHEMA` records for JSON output."""
    metadata = struct(
        col("file_size").alias("File Size"),
        col("image_format").alias("Image Format"),
        array("width", "height").alias("Image Size"),
        *(col("exif")[tag].alias(tag) for tag in TAGS.values()),
    )
    return filter_valid_rows(inspected).select(
        col("file_name").alias("Filename"), metadata.alias("Metadata")
    )


def flatten_metadata(records: DataFrame) -> DataFrame:
    """Flatten the main metadata fields into top-level snake_case columns."""
    metadata = col("Metadata")
    return records.select(
        col("Filename").alias("file_name"),
        metadata["File Size"].alias("file_size"),
        metadata["Image Format"].alias("image_format"),
        metadata["Image Size"][0].alias("width"),
        metadata["Image Size"][1].alias("height"),
        metadata["Model"].alias("camera_model"),
        metadata["DateTime"].alias("taken_text"),
        metadata["Orientation"].alias("exif_orientation"),
    )


def build_inventory(images: DataFrame) -> DataFrame:
    """Return each file's size, SHA-256 digest and the storage names used to serve and record it."""
    return images.select("file_name", *content_summary("file_bytes")).withColumns(
        storage_names("file_name")
    )


def content_summary(bytes_col: str) -> list[Column]:
    return [
        length(bytes_col).cast("bigint").alias("byte_count"),
        sha2(bytes_col, 256).alias("content_sha256"),
    ]


def look_up_files(images: DataFrame, names_df: DataFrame) -> DataFrame:
    """Add `file_bytes` and `found` to a DataFrame of distinct `file_name`s."""
    # An outer join could only use the large side as its build side. Semi-join first to avoid shuffling unmatched files.
    matched_df = images.join(
        names_df.select("file_name"), "file_name", "left_semi"
    ).select("file_name", "file_bytes")
    return names_df.join(matched_df.hint("merge"), "file_name", "left").withColumn(
        "found", col("file_bytes").isNotNull()
    )


def orientation(width: ColumnOrName, height: ColumnOrName) -> Column:
    width = as_column(width)
    height = as_column(height)
    return (
        when(width > height, "landscape")
        .when(width < height, "portrait")
        .when(width == height, "square")
    )


def size_class(
    width: ColumnOrName,
    height: ColumnOrName,
    limits: tuple[int, int] = (THUMBNAIL_BELOW, MEDIUM_BELOW),
) -> Column:
    """Classify an image as `thumbnail`, `medium` or `large` by its longer side."""
    side = greatest(width, height)
    return (
        when(side < limits[0], "thumbnail")
        .when(side < limits[1], "medium")
        .when(side.isNotNull(), "large")
    )


def taken_year(exif_time: ColumnOrName) -> Column:
    """Extract the year from an EXIF timestamp. Return null for the zeros written by cameras without a clock."""
    return regexp_extract(exif_time, r"\A(?!0000)([0-9]{4}):", 1).try_cast("int")
