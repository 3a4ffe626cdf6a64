"""Helpers for colors stored as `#rrggbb` strings or packed `0xRRGGBB` integers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_min,
    ceil,
    concat,
    conv,
    get,
    lit,
    shiftleft,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

from lumenfold.functions.columns import ColumnOrName, as_column, let, nested_literal

BAND_SHIFTS = {"r": 16, "g": 8, "b": 0}


def band(color: ColumnOrName, channel: str) -> Column:
    """Extract the value of the `r`, `g` or `b` channel."""
    return shiftright(color, BAND_SHIFTS[channel]).bitwiseAND(255)


def select_bands(color: ColumnOrName, channels: str) -> Column:
    """Keep the given channels, such as `"rg"`, and zero out the others."""
    return as_column(color).bitwiseAND(
        sum(255 << BAND_SHIFTS[channel] for channel in channels)
    )


def from_rgb(red: ColumnOrName, green: ColumnOrName, blue: ColumnOrName) -> Column:
    """Pack real-valued channels, such as a cluster centroid, into a color. Each is rounded up and clamped to 0-255."""

    def clamp(value: Column) -> Column:
        return when(value < 0, 0).when(value > 255, 255).otherwise(value).cast("int")

    channel_shifts = zip((red, green, blue), BAND_SHIFTS.values(), strict=True)
    return sum(shiftleft(clamp(ceil(value)), shift) for value, shift in channel_shifts)


def to_hex(color: ColumnOrName) -> Column:
    hex_lookup = nested_literal(
        [f"{value:02x}" for value in range(256)], "array<string>"
    )
    return concat(
        lit("#"), *(get(hex_lookup, band(color, channel)) for channel in BAND_SHIFTS)
    )


def from_hex(text: ColumnOrName) -> Column:
    """Parse a `#rrggbb` string into a packed color, or return null if it is invalid."""
    is_color = as_column(text).rlike(r"\A#[0-9A-Fa-f]{6}\z")
    return when(is_color, conv(substring(text, 2, 6), 16, 10).try_cast("int"))


def nearest_color(color: ColumnOrName, palette: Mapping[str, int]) -> Column:
    """Return `struct(squared_distance, color_name)` for the nearest palette entry, breaking ties by ascending name."""
    entries = [{"name": name, "color": value} for name, value in palette.items()]

    def score_entry(rgb: Column, entry: Column) -> Column:
        diffs = [
            band(rgb, channel) - band(entry["color"], channel)
            for channel in BAND_SHIFTS
        ]
        return struct(
            sum(diff * diff for diff in diffs).alias("squared_distance"),
            entry["name"].alias("color_name"),
        )

    candidates = nested_literal(entries, "array<struct<name: string, color: int>>")
    return let(
        as_column(color),
        lambda rgb: when(
            rgb.isNotNull(),
            array_min(transform(candidates, lambda entry: score_entry(rgb, entry))),
        ),
    )
