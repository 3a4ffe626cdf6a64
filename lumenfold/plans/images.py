"""Jobs on the image folder: properties, pixels, histograms and palettes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_distinct,
    expr,
    inline,
    lit,
    posexplode,
    transform,
)

from lumenfold.functions.colors import from_rgb, select_bands, to_hex
from lumenfold.functions.numbers import rescale
from lumenfold.images.catalog import UNKNOWN, facet_counts, facet_values
from lumenfold.images.metadata import (
    content_summary,
    exif_tags,
    inspect_images,
    build_inventory,
    orientation,
    size_class,
    taken_year,
)
from lumenfold.images.palettes import (
    ALGORITHMS,
    create_named_colors_df,
    extract_palettes,
    add_color_names,
    fit_pooled_palettes,
    pooled_pixels,
    quantize_pixels,
)
from lumenfold.images.pixels import (
    WHOLE_IMAGE,
    Region,
    band_histograms,
    top_band_levels,
    mean_colors,
    pixel_table,
)
from lumenfold.learning.kmeans import Clustering, match_centers
from lumenfold.operators.rows import with_totals
from lumenfold.operators.sets import union_by_name
from lumenfold.operators.sizes import spread
from lumenfold.operators.validation import filter_valid_rows, rejected
from lumenfold.plans.registry import job
from lumenfold.sources.files import read_file_bytes, safe_file_name, write_blobs
from lumenfold.sources.folders import Folder, materialize
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store
from lumenfold.sources.tables import load_table

IMAGE_TABLES = ("image_files", "camera_files")
MARKER_SIZES = (50.0, 2000.0)
PALETTE_SCHEMA = (
    "cluster_no int, pixel_total bigint, center_r double, center_g double, center_b double, "
    "pixel_count bigint, squared_error double"
)


def _load_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load_table(spark, data_dir, "image_files"))


def _to_palette_rows(palette: Clustering) -> list[tuple]:
    """Convert a pixel clustering to rows matching `PALETTE_SCHEMA`, largest cluster first."""
    clusters = sorted(palette.rows(), key=lambda cluster: -cluster[2])
    return [
        (rank, palette.size, *center, count, error)
        for rank, (_, center, count, error) in enumerate(clusters, 1)
    ]


@job
def image_folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file with its size, digest, fetch path and the name of its metadata record.

    Use `images.metadata.look_up_files` to fetch file contents by name and report missing files.
    """
    return build_inventory(load_table(spark, data_dir, "image_files"))


@job
def export_image_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the images as regular files for viewers and web servers, then read them back and summarize each one."""
    images = _load_images(spark, data_dir)
    folder = Store(spark, output_dir).publish_with(
        "exported_images", lambda staging: write_blobs(images, staging)
    )
    names = images.select(
        "file_name", safe_file_name("file_name").alias("exported_name")
    )
    exported = names.withColumn(
        "content", read_file_bytes(Folder(spark, folder), "exported_name")
    )
    return exported.select(*names.columns, *content_summary("content"))


@job
def image_decode_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = IMAGE_TABLES,
) -> DataFrame:
    """Decode every stored file and publish the failures, so that no image is silently dropped from the color jobs.

    `outcome` is `empty`, `not_image` (no PNG, JPEG or BMP signature), `damaged` or `decoded`. Only decoded files
    have a `pixel_total` and a `mean_color`. The `decode_failures` table records the exact reason for each failure.
    """

    def decode(table_name: str) -> DataFrame:
        return mean_colors(spread(load_table(spark, data_dir, table_name))).withColumn(
            "source_table", lit(table_name)
        )

    decoded = materialize(union_by_name(*map(decode, tables)))
    Store(spark, output_dir).publish(
        "decode_failures",
        rejected(decoded).select("source_table", "file_name", "reason"),
    )
    outcome = expr(
        "decode(reason, NULL, 'decoded', 'empty', 'empty', 'unknown_format', 'not_image', 'damaged')"
    )
    return decoded.select(
        "source_table",
        "file_name",
        outcome.alias("outcome"),
        "pixel_total",
        "mean_color",
    )


@job
def image_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every file's format, size and color mode, and flag the files that are not complete images.

    The format is detected from the content, not the file name. Dimensions are as stored, before any EXIF rotation.
    """
    return inspect_images(load_table(spark, data_dir, "image_files")).selectExpr(
        "file_name",
        "file_size",
        "reason IS NULL AS readable",
        "image_format",
        "width",
        "height",
        "color_mode",
        "bands",
        "bits",
    )


@job
def image_exif_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known EXIF tags of every image by name."""
    return exif_tags(inspect_images(load_table(spark, data_dir, "image_files")))


@job
def image_pixel_table(
    spark: SparkSession, data_dir: str, *, region: Sequence[int | None] = WHOLE_IMAGE
) -> DataFrame:
    """Decode the lossless images into one row per pixel, optionally within `[left, top, right, bottom]`."""
    return pixel_table(_load_images(spark, data_dir), Region(*region))


@job
def channel_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the red, green and blue intensity histograms of each lossless image."""
    return band_histograms(_load_images(spark, data_dir))


@job
def top_intensities(spark: SparkSession, data_dir: str, *, n: int = 20) -> DataFrame:
    """Find the `n` most frequent intensities in each band of each lossless image."""
    return top_band_levels(_load_images(spark, data_dir), n)


@job
def dominant_colors(spark: SparkSession, data_dir: str, *, k: int = 4) -> DataFrame:
    """Find the dominant colors of every image, with their pixel counts and shares, largest first.

    The colors are the k-means cluster centers of the image's pixels. An image with fewer than `k` colors has
    fewer rows.
    """
    palettes = filter_valid_rows(extract_palettes(_load_images(spark, data_dir), k))
    return palettes.select(
        "file_name", "pixel_total", posexplode(arrays_zip("colors", "pixel_counts"))
    ).selectExpr(
        "file_name",
        "pos + 1 AS color_rank",
        "pixel_total",
        "col.colors AS hex_color",
        "col.pixel_counts AS pixel_count",
        "col.pixel_counts / pixel_total AS pixel_share",
    )


@job
def quantize_images(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Quantize every pixel to its image's palette, and project the new color onto each pair of bands."""
    projections = {
        f"{bands}_color": to_hex(select_bands("new_color", bands))
        for bands in ("rg", "rb", "gb")
    }
    return quantize_pixels(_load_images(spark, data_dir), k).withColumns(
        {
            "source_color": to_hex("source_color"),
            "new_color": to_hex("new_color"),
            **projections,
        }
    )


@job
def palette_size_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    smallest: int = 2,
    largest: int = 21,
) -> DataFrame:
    """Cluster the collection's pixels for every palette size in a range, and record the fit time for each size.

    Sum `squared_error` per `k` to choose a palette size with the elbow method. Only lossless images are
    included, because JPEG pixel values vary by decoder.
    """
    with pooled_pixels(_load_images(spark, data_dir)) as pixels:
        fitted = fit_pooled_palettes(pixels, range(smallest, largest + 1))
    palettes = {
        k: palette for k, palette in fitted.items() if len(palette.centers) == k
    }
    metrics = [(k, palette.seconds, palette.cost) for k, palette in palettes.items()]
    Store(spark, output_dir).publish(
        "fit_times", from_rows(spark, metrics, "k int, seconds double, cost double")
    )
    rows = [
        (k, *cluster)
        for k, palette in palettes.items()
        for cluster in _to_palette_rows(palette)
    ]
    return from_rows(spark, rows, f"k int, {PALETTE_SCHEMA}")


@job
def minibatch_palette(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Fit a palette for the whole collection using mini-batch k-means, and add marker sizes for plotting."""
    with pooled_pixels(_load_images(spark, data_dir)) as pixels:
        fitted = fit_pooled_palettes(pixels, [k], "minibatch")[k]
    palette = from_rows(spark, _to_palette_rows(fitted), PALETTE_SCHEMA).drop(
        "squared_error"
    )
    marker_size = rescale("pixel_count", (col("fewest"), col("most")), MARKER_SIZES)
    palette_with_bounds = with_totals(
        palette, fewest=F.min("pixel_count"), most=F.max("pixel_count")
    )
    return palette_with_bounds.select(
        *palette.columns, marker_size.alias("marker_size")
    )


@job
def compare_palettes(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Measure the distances between the nearest cluster centers of mini-batch and full k-means."""
    with pooled_pixels(_load_images(spark, data_dir)) as pixels:
        palettes = {
            algorithm: fit_pooled_palettes(pixels, [k], algorithm)[k]
            for algorithm in ALGORITHMS
        }
    matched = match_centers(spark, **palettes).withColumn(
        "pixel_total", lit(palettes["full"].size).cast("bigint")
    )
    return matched.select(
        "algorithm", "cluster_no", "pixel_total", "center", "nearest_other", "distance"
    )


@job
def compare_palette_sweeps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    smallest: int = 1,
    largest: int = 19,
) -> DataFrame:
    """Compare the palettes and errors of full and mini-batch k-means at every size, and record their fit times."""
    with pooled_pixels(_load_images(spark, data_dir)) as pixels:
        rows = [
            (
                algorithm,
                k,
                palette.centers.tolist(),
                palette.cost / palette.size,
                palette.seconds,
            )
            for algorithm in ALGORITHMS
            for k, palette in fit_pooled_palettes(
                pixels, range(smallest, largest + 1), algorithm
            ).items()
            if len(palette.centers) == k
        ]
    schema = "algorithm string, k int, colors array<array<double>>, mean_squared_error double, seconds double"
    colors = transform(
        "colors", lambda center: to_hex(from_rgb(center[0], center[1], center[2]))
    )
    sweeps = from_rows(spark, rows, schema).withColumn("colors", colors)
    return Store(spark, output_dir).publish("palette_sweeps", sweeps).drop("seconds")


@job
def image_folder_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the downloaded images by format, size, orientation, and the year and camera in their EXIF data."""
    attributes = filter_valid_rows(
        inspect_images(load_table(spark, data_dir, "image_files"))
    ).select(
        col("image_format").alias("format"),
        size_class("width", "height").alias("size"),
        orientation("width", "height").alias("orientation"),
        taken_year(col("exif")["DateTime"]).alias("year"),
        col("exif")["Model"].alias("camera"),
    )
    return facet_counts(
        attributes,
        facet_values({name: name for name in attributes.columns}, {}, UNKNOWN),
    )


@job
def collection_color_shares(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Map the dominant colors of all images to color names, and count the images and pixels per name."""
    palettes = filter_valid_rows(extract_palettes(_load_images(spark, data_dir), k))
    clusters = palettes.select(
        "file_name", inline(arrays_zip("colors", "pixel_counts"))
    )
    color_counts = (
        add_color_names(clusters, "colors", create_named_colors_df(spark))
        .groupBy("color_name")
        .agg(
            count_distinct("file_name").alias("images"),
            F.sum("pixel_counts").alias("pixel_count"),
        )
    )
    totals = with_totals(materialize(color_counts), pixel_share=F.sum("pixel_count"))
    return totals.withColumn("pixel_share", expr("pixel_count / pixel_share"))
