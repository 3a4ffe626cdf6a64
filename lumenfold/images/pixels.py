"""Pixel tables and intensity histograms for lossless images.

Python returns scanlines or pre-aggregated counts, which the JVM explodes into one row per pixel or intensity.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    expr,
    inline,
    posexplode,
    sort_array,
    struct,
    transform,
)

from lumenfold.functions.colors import BAND_SHIFTS, band
from lumenfold.images.decoding import summarize_images, summarize_lossless
from lumenfold.images.pictures import (
    LEVELS,
    Picture,
    color_counts,
    level_counts,
    iter_scanline_chunks,
)
from lumenfold.operators.validation import filter_valid_rows

COLORS_PER_ROW = 65_536


class Region(NamedTuple):
    """A rectangular pixel region. `right` and `bottom` are exclusive, and `None` extends to the image edge."""

    left: int = 0
    top: int = 0
    right: int | None = None
    bottom: int | None = None


WHOLE_IMAGE = Region()


def pixel_table(images: DataFrame, region: Region = WHOLE_IMAGE) -> DataFrame:
    """Return `file_name, x, y, r, g, b` for every pixel in `region`, with the origin at the image's top left."""
    if any(edge is not None and edge < 0 for edge in region):
        raise ValueError("the edges of a region cannot be negative")

    def extract_scanlines(pixels: Picture) -> Iterator[tuple]:
        return iter_scanline_chunks(
            pixels, slice(region.top, region.bottom), slice(region.left, region.right)
        )

    chunks_df = filter_valid_rows(
        summarize_lossless(images, extract_scanlines, "y int, x int, colors array<int>")
    )
    return chunks_df.select(
        "file_name", "x", "y", posexplode("colors").alias("step", "color")
    ).select(
        "file_name",
        expr("x + step AS x"),
        "y",
        *(band("color", name).alias(name) for name in BAND_SHIFTS),
    )


def mean_colors(images: DataFrame) -> DataFrame:
    """Return `pixel_total` and `mean_color` for each file, including JPEGs, or a `reason` if decoding fails."""

    def compute_mean_color(pixels: Picture) -> Iterator[tuple]:
        num_pixels = pixels.shape[0] * pixels.shape[1]
        yield num_pixels, level_counts(pixels) @ np.arange(
            LEVELS, dtype=float
        ) / num_pixels

    return summarize_images(
        images, compute_mean_color, "pixel_total bigint, mean_color array<double>"
    )


def _level_counts(images: DataFrame) -> DataFrame:
    def count_levels(pixels: Picture) -> Iterator[tuple]:
        return zip(BAND_SHIFTS, level_counts(pixels), strict=True)

    return filter_valid_rows(
        summarize_lossless(images, count_levels, "band string, counts array<bigint>")
    )


def band_histograms(images: DataFrame) -> DataFrame:
    """Return the `pixel_count` of all 256 intensities for each image and band."""
    return _level_counts(images).select(
        "file_name", "band", posexplode("counts").alias("intensity", "pixel_count")
    )


def top_band_levels(images: DataFrame, n: int) -> DataFrame:
    """Return the `n` most frequent intensities per image and band, breaking ties by lower intensity.

    Ranking uses array functions within each row.
    """
    levels = transform(
        "counts",
        lambda count, level: struct((-count).alias("rarity"), level.alias("intensity")),
    )
    top_levels = F.slice(
        sort_array(F.filter(levels, lambda level: level.rarity < 0)), 1, n
    )
    return (
        _level_counts(images)
        .select("file_name", "band", posexplode(top_levels))
        .selectExpr(
            "file_name",
            "band",
            "pos + 1 AS intensity_rank",
            "col.intensity",
            "-col.rarity AS pixel_count",
        )
    )


def aggregate_color_counts(images: DataFrame) -> DataFrame:
    """Count `pixels` per `color` across all lossless images. The result has at most 2**24 rows for any input."""

    def count_colors(pixels: Picture) -> Iterator[tuple]:
        colors, counts = color_counts(pixels)
        split_points = range(COLORS_PER_ROW, len(colors), COLORS_PER_ROW)
        return zip(
            np.split(colors, split_points), np.split(counts, split_points), strict=True
        )

    counts_df = filter_valid_rows(
        summarize_lossless(
            images, count_colors, "color array<int>, pixels array<bigint>"
        )
    )
    return (
        counts_df.select(inline(arrays_zip("color", "pixels")))
        .groupBy("color")
        .agg(F.sum("pixels").alias("pixels"))
    )
