"""NumPy decoders for the lossless formats, PNG and BMP, which store pixels as simply encoded arrays."""

import struct
import zlib

import numpy as np

from lumenfold.images.headers import (
    BMP_CORE_HEADER_SIZE,
    BmpLayout,
    UnreadableImageError,
    iter_png_chunks,
    read_header,
)
from lumenfold.images.pictures import Picture, SparsePicture

PNG_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
PNG_PALETTE = 3

# Default RGB bit masks by BMP bit depth, used unless the file declares its own bit fields.
BMP_MASKS = {16: (0x7C00, 0x03E0, 0x001F), 32: (0xFF0000, 0x00FF00, 0x0000FF)}
BMP_BIT_FIELDS = 3
# The (compression, depth) pairs that indicate run-length encoding (RLE).
BMP_RUN_LENGTHS = ((1, 8), (2, 4))
# A small RLE file can skip arbitrarily many pixels. Images that skip more than this limit stay sparse.
MAX_FILLED_PIXELS = 2**24

# First row, first column, row step and column step of each PNG pass, without and with Adam7 interlacing.
PNG_PASSES = (
    ((0, 0, 1, 1),),
    (
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ),
)


def _unfilter(rows: np.ndarray, bytes_per_pixel: int) -> np.ndarray:
    """Reverse the PNG scanline filters.

    Each pixel is predicted from its left, upper and upper-left neighbors, so the pixels on an
    anti-diagonal are independent and can be reconstructed in one vectorized step.
    """
    filter_types = rows[:, :1]
    deltas = rows[:, 1:].reshape(len(rows), -1, bytes_per_pixel)
    height, width = deltas.shape[:2]
    if (filter_types == filter_types[0]).all() and filter_types[0, 0] <= 2:
        unfiltered = (
            deltas.cumsum(axis=2 - filter_types[0, 0], dtype=np.uint8)
            if filter_types[0, 0]
            else deltas
        )
        return unfiltered.reshape(height, -1)

    padded = np.pad(deltas, ((1, 0), (1, 0), (0, 0))).astype(np.int16)
    flat = padded.reshape(-1, bytes_per_pixel)
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height, diagonal + 1)
        idx = np.arange(top, bottom) * width + diagonal + width + 2
        left = flat[idx - 1]
        up = flat[idx - width - 1]
        up_left = flat[idx - width - 2]
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        flat[idx] = (
            flat[idx]
            + np.choose(
                filter_types[top:bottom], (0, left, up, (left + up) >> 1, paeth)
            )
        ) & 255
    return padded[1:, 1:].astype(np.uint8).reshape(height, -1)


def _unpack_samples(rows: np.ndarray, bit_depth: int, num_samples: int) -> np.ndarray:
    """Unpack the first `num_samples` samples from each row of bytes, keeping only the high byte of 16-bit samples."""
    if bit_depth >= 8:
        return rows[:, :: bit_depth // 8][:, :num_samples]
    shifts = np.arange(8 - bit_depth, -1, -bit_depth).astype(np.uint8)
    return (rows[:, :, None] >> shifts & (2**bit_depth - 1)).reshape(len(rows), -1)[
        :, :num_samples
    ]


def _decode_png(data: bytes) -> np.ndarray:
    chunks = list(iter_png_chunks(data))
    chunk_by_type = dict(chunks)
    width, height, bit_depth, color_type, interlace = struct.unpack_from(
        ">IIBB2xB", chunk_by_type[b"IHDR"]
    )
    stream = np.frombuffer(
        zlib.decompress(
            b"".join(body for chunk_type, body in chunks if chunk_type == b"IDAT")
        ),
        np.uint8,
    )
    bands = PNG_SAMPLES[color_type]
    if len(stream) * 8 < width * height * bands * bit_depth:
        raise UnreadableImageError("cut_off")
    image = np.empty((height, width, bands), np.uint8)
    for top, left, row_step, column_step in PNG_PASSES[interlace]:
        subimage = image[top::row_step, left::column_step]
        if subimage.size:
            num_samples = subimage.shape[1] * bands
            rows, stream = np.split(
                stream, [len(subimage) * (1 + (num_samples * bit_depth + 7) // 8)]
            )
            unfiltered = _unfilter(
                rows.reshape(len(subimage), -1), max(1, bands * bit_depth // 8)
            )
            subimage[:] = _unpack_samples(unfiltered, bit_depth, num_samples).reshape(
                subimage.shape
            )
    if color_type == PNG_PALETTE:
        return np.frombuffer(
            bytes(chunk_by_type[b"PLTE"]).ljust(3 * 256, b"\0"), np.uint8
        ).reshape(-1, 3)[image[..., 0]]
    if bands < 3:
        return (image[..., :1] * np.uint8(255 // (2 ** min(bit_depth, 8) - 1))).repeat(
            3, axis=2
        )
    return image[..., :3]


def _decode_bmp_rle(data: bytes, layout: BmpLayout) -> Picture:
    """Decode a run-length encoded BMP. Skipped pixels default to the first palette color."""
    palette = _read_bmp_palette(data, layout)
    rows = range(abs(layout.height))[:: -1 if layout.height > 0 else 1]
    position = layout.offset
    x = 0
    y = 0
    runs_by_row = {}
    while (command := struct.unpack_from("BB", data, position)) != (0, 1):
        (count, value), position = command, position + 2
        if count or value > 2:
            size = 0 if count else (value * layout.depth + 15) // 16 * 2
            packed = (
                np.frombuffer(data, np.uint8, size, position)
                if size
                else np.full(count, value, np.uint8)
            )
            indexes = _unpack_samples(
                packed[None],
                layout.depth,
                max(min(count or value, layout.width - x), 0),
            ).tobytes()
            runs = runs_by_row.setdefault(rows[y], [])
            if not runs or runs[-1][0] + len(runs[-1][1]) != x:
                runs.append((x, bytearray()))
            runs[-1][1].extend(indexes)
            position, x = position + size, x + len(indexes)
        elif value == 2:
            position, x, y = position + 2, x + data[position], y + data[position + 1]
        else:
            x, y = 0, y + 1
    picture = SparsePicture((len(rows), layout.width, 3), palette, runs_by_row)
    if picture.painted.max(initial=0) >= len(palette):
        raise UnreadableImageError("damaged")
    is_sparse = len(rows) * layout.width - len(picture.painted) > MAX_FILLED_PIXELS
    return (
        picture if is_sparse else picture.filled(range(len(rows)), range(layout.width))
    )


def _read_bmp_palette(data: bytes, layout: BmpLayout) -> np.ndarray:
    entry_bytes = 3 if layout.header_size == BMP_CORE_HEADER_SIZE else 4
    return np.frombuffer(
        data[14 + layout.header_size : layout.offset], np.uint8
    ).reshape(-1, entry_bytes)[:, 2::-1]


def _decode_bmp(data: bytes) -> Picture:
    layout = BmpLayout.read(data)
    if (layout.compression, layout.depth) in BMP_RUN_LENGTHS:
        return _decode_bmp_rle(data, layout)
    if layout.compression not in (0, BMP_BIT_FIELDS):
        raise UnreadableImageError("unsupported_variant")
    rows = np.frombuffer(
        data, np.uint8, layout.stride * abs(layout.height), layout.offset
    ).reshape(-1, layout.stride)
    rows = rows[::-1] if layout.height > 0 else rows
    if layout.depth <= 8:
        return _read_bmp_palette(data, layout)[
            _unpack_samples(rows, layout.depth, layout.width)
        ]
    if layout.depth == 24:
        return rows[:, : 3 * layout.width].reshape(len(rows), -1, 3)[..., ::-1]
    masks = np.array(
        struct.unpack_from("<3I", data, 54)
        if layout.compression
        else BMP_MASKS[layout.depth]
    )
    packed_pixels = rows.view(f"<u{layout.depth // 8}")[:, : layout.width, None]
    return ((packed_pixels & masks) * 255 // np.maximum(masks, 1)).astype(np.uint8)


def lossless_pixels(data: bytes) -> Picture:
    """Decode a PNG or BMP file, or raise `UnreadableImageError`."""
    decode_fn = {"PNG": _decode_png, "BMP": _decode_bmp}[read_header(data).image_format]
    try:
        return decode_fn(data)
    except (zlib.error, struct.error, ValueError, LookupError, ZeroDivisionError):
        raise UnreadableImageError("damaged") from None
