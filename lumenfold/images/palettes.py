"""Extract dominant colors per image, within the task that decodes it, or across a whole collection."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, col, posexplode, transform

from lumenfold.functions.colors import (
    BAND_SHIFTS,
    band,
    from_hex,
    nearest_color,
    to_hex,
)
from lumenfold.functions.draws import SEED
from lumenfold.images.decoding import summarize_images, summarize_lossless
from lumenfold.images.pictures import (
    Picture,
    color_counts,
    iter_scanline_chunks,
    pack_rgb,
    unpack_rgb,
)
from lumenfold.images.pixels import aggregate_color_counts
from lumenfold.learning.blocks import Blocks, cached_blocks
from lumenfold.learning.kmeans import Clustering, kmeans_sweep
from lumenfold.learning.lloyd import fit_with_restarts, nearest
from lumenfold.operators.validation import filter_valid_rows
from lumenfold.sources.folders import materialize_counted
from lumenfold.sources.local import collect_bounded, from_rows

KMEANS_STARTS = 2
TOLERANCE = 1e-3
MAX_PALETTE_ENTRIES = 10_000

# Batch size in pixels for each k-means variant. None means full batch.
ALGORITHMS = {"full": None, "minibatch": 4096}

# Color names used in the catalog.
NAMED_COLORS = {
    "black": "#000000",
    "blue": "#0000ff",
    "brown": "#8b4513",
    "gray": "#808080",
    "green": "#008000",
    "orange": "#ffa500",
    "red": "#ff0000",
    "white": "#ffffff",
    "yellow": "#ffff00",
}


def _cluster_colors(
    colors: np.ndarray, counts: np.ndarray, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run count-weighted k-means on an image's distinct colors and return the centers and their pixel counts."""
    points = unpack_rgb(colors).astype(float)
    weights = counts.astype(float)
    return fit_with_restarts(
        points, weights, k, KMEANS_STARTS, np.random.default_rng(seed), TOLERANCE
    )


def extract_palettes(
    images: DataFrame, k: int, key: str = "file_name", seed: int = SEED
) -> DataFrame:
    """Return each image's `width`, `height` and up to `k` `colors` with their `pixel_counts`, most frequent first.

    Each color is a cluster center with its bands rounded up. Unreadable files are kept, with a `reason`.
    """

    def extract_palette(pixels: Picture) -> Iterator[tuple]:
        centers, cluster_sizes = _cluster_colors(*color_counts(pixels), k, seed)
        colors = pack_rgb(np.ceil(centers))
        order = np.lexsort((colors, -cluster_sizes))
        yield pixels.shape[1], pixels.shape[0], colors[order], cluster_sizes[
            order
        ].astype(np.int64)

    palettes_df = summarize_images(
        images,
        extract_palette,
        "width int, height int, colors array<int>, pixel_counts array<bigint>",
        key,
    )
    return palettes_df.withColumns(
        {
            "colors": transform("colors", to_hex),
            "pixel_total": col("width").cast("bigint") * col("height"),
        }
    )


def quantize_pixels(images: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Quantize each lossless image to its own palette and return every pixel's `source_color` and `new_color`."""

    def quantize(pixels: Picture) -> Iterator[tuple]:
        colors, counts = color_counts(pixels)
        centers, _ = _cluster_colors(colors, counts, k, seed)
        replacements = pack_rgb(np.ceil(centers))[
            nearest(unpack_rgb(colors).astype(float), centers)
        ]
        return (
            (y, x, chunk, replacements[colors.searchsorted(chunk)])
            for y, x, chunk in iter_scanline_chunks(pixels)
        )

    chunks_df = filter_valid_rows(
        summarize_lossless(
            images,
            quantize,
            "y int, x int, source_color array<int>, new_color array<int>",
        )
    )
    pixels_df = chunks_df.select(
        "*", posexplode(arrays_zip("source_color", "new_color")).alias("step", "pixel")
    )
    return pixels_df.selectExpr("file_name", "x + step AS x", "y", "pixel.*")


@contextmanager
def pooled_pixels(images: DataFrame) -> Iterator[Blocks]:
    """Yield cached blocks for clustering: the distinct colors of all lossless images, weighted by pixel count."""
    colors_df, num_colors = materialize_counted(aggregate_color_counts(images))
    rgb = array(*(band("color", name) for name in BAND_SHIFTS))
    with cached_blocks(
        colors_df, ["color"], rgb, weight="pixels", size=num_colors
    ) as blocks:
        yield blocks


def fit_pooled_palettes(
    pixels: Blocks, sizes: Iterable[int], algorithm: str = "full"
) -> dict[int, Clustering]:
    """Fit a palette of each size to the output of `pooled_pixels`, using one of `ALGORITHMS`."""
    return kmeans_sweep(
        pixels,
        sizes,
        KMEANS_STARTS,
        tolerance=TOLERANCE,
        batch_size=ALGORITHMS[algorithm],
    )


def create_named_colors_df(spark: SparkSession) -> DataFrame:
    return from_rows(spark, NAMED_COLORS.items(), "color_name string, hex_color string")


def collect_palette(
    palette: DataFrame, max_entries: int = MAX_PALETTE_ENTRIES
) -> dict[str, int]:
    """Collect `color_name, hex_color` rows into a dict for `nearest_color`. Raise if they exceed `max_entries`."""
    entries = dict(
        collect_bounded(
            palette.select("color_name", from_hex("hex_color")), max_entries, "colors"
        )
    )
    if not entries or None in entries or None in entries.values():
        raise ValueError(
            "a palette needs at least one entry, each with a name and a color #rrggbb"
        )
    return entries


def add_color_names(
    df: DataFrame,
    hex_col: str,
    palette: DataFrame,
    max_entries: int = MAX_PALETTE_ENTRIES,
) -> DataFrame:
    """Add the `color_name` of the nearest palette entry and the `squared_distance` to it."""
    match = nearest_color(from_hex(hex_col), collect_palette(palette, max_entries))
    return df.withColumn("_match", match).select(
        *df.columns, "_match.color_name", "_match.squared_distance"
    )
