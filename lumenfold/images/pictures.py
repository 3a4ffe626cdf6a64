"""In-memory decoded images: top-down RGB arrays indexed by `[y, x, band]`, or an equivalent sparse representation."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from lumenfold.functions.colors import BAND_SHIFTS

LEVELS = 256
PIXELS_PER_CHUNK = 65_536


@dataclass(frozen=True)
class SparsePicture:
    """A sparse indexed image whose pixels default to the first palette color.

    `strokes` maps each row to its pixel runs, each a start column and palette indexes.
    """

    shape: tuple[int, int, int]
    palette: np.ndarray
    strokes: Mapping[int, Sequence[tuple[int, bytearray]]]

    @cached_property
    def painted(self) -> np.ndarray:
        return np.frombuffer(
            b"".join(indexes for runs in self.strokes.values() for _, indexes in runs),
            np.uint8,
        )

    def filled(self, rows: range, columns: range) -> np.ndarray:
        """Return a rectangular region as a dense RGB array."""
        dense_indexes = np.zeros((len(rows), len(columns)), np.uint8)
        for scanline, y in zip(dense_indexes, rows, strict=True):
            for x, indexes in self.strokes.get(y, ()):
                clipped = np.frombuffer(indexes, np.uint8)[
                    max(columns.start - x, 0) : max(columns.stop - x, 0)
                ]
                scanline[max(x - columns.start, 0) :][: len(clipped)] = clipped
        return self.palette[dense_indexes]


Picture = np.ndarray | SparsePicture


def pack_rgb(rgb: np.ndarray) -> np.ndarray:
    """Pack the RGB values along the last axis into `0xRRGGBB` integers."""
    rgb = rgb.astype(np.int32)
    return rgb[..., 0] << 16 | rgb[..., 1] << 8 | rgb[..., 2]


def unpack_rgb(colors: np.ndarray) -> np.ndarray:
    return np.stack([colors >> shift & 255 for shift in BAND_SHIFTS.values()], axis=-1)


def color_counts(picture: Picture) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct colors in ascending order and their pixel counts."""
    if isinstance(picture, np.ndarray):
        return np.unique(pack_rgb(picture), return_counts=True)
    colors, inverse_indexes = np.unique(pack_rgb(picture.palette), return_inverse=True)
    counts = np.bincount(inverse_indexes[picture.painted], minlength=len(colors))
    counts[inverse_indexes[0]] += picture.shape[0] * picture.shape[1] - len(
        picture.painted
    )
    return colors[counts > 0], counts[counts > 0]


def level_counts(picture: Picture) -> np.ndarray:
    """Return a histogram of pixel counts indexed by `[band, intensity]`."""
    if isinstance(picture, np.ndarray):
        return np.stack(
            [
                np.bincount(picture[..., band].ravel(), minlength=LEVELS)
                for band in range(3)
            ]
        )
    (colors, counts), histogram = color_counts(picture), np.zeros((3, LEVELS), np.int64)
    np.add.at(histogram, (np.arange(3), unpack_rgb(colors)), counts[:, None])
    return histogram


def iter_scanline_chunks(
    picture: Picture, rows: slice = slice(None), columns: slice = slice(None)
) -> Iterator[tuple]:
    """Yield `y, x, colors` for the scanlines of a region, in chunks of at most `PIXELS_PER_CHUNK` pixels."""
    x_range = range(picture.shape[1])[columns]
    for y in range(picture.shape[0])[rows]:
        for x in x_range[::PIXELS_PER_CHUNK]:
            end = min(x + PIXELS_PER_CHUNK, x_range.stop)
            is_dense = isinstance(picture, np.ndarray)
            yield y, x, pack_rgb(
                picture[y, x:end]
                if is_dense
                else picture.filled(range(y, y + 1), range(x, end))[0]
            )
