"""Minimal encoders for building test images with known pixel values and EXIF tags."""

import struct
import zlib

import numpy as np

INTERLACE_PATTERN = [
    "16462646",
    "77777777",
    "56565656",
    "77777777",
    "36463646",
    "77777777",
    "56565656",
    "77777777",
]


def noise(
    height: int, width: int, channels: int = 3, levels: int = 256, seed: int = 0
) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, levels, (height, width, channels))


def exif(tags: list[tuple], byte_order: str = "<") -> bytes:
    """Encode `(tag_id, value)` pairs as EXIF. Each value is bytes (ASCII), an int (SHORT) or a pair (RATIONAL)."""
    entries, data_area = b"", b""
    for tag_id, value in tags:
        if isinstance(value, bytes):
            field_type, count, data = 2, len(value), value
        elif isinstance(value, int):
            field_type = 3
            count = 1
            data = struct.pack(f"{byte_order}H", value)
        else:
            field_type = 5
            count = 1
            data = struct.pack(f"{byte_order}II", *value)
        if len(data) > 4:
            data, data_area = (
                struct.pack(f"{byte_order}I", 14 + 12 * len(tags) + len(data_area)),
                data_area + data,
            )
        entries += struct.pack(f"{byte_order}HHI4s", tag_id, field_type, count, data)
    return (
        (b"II" if byte_order == "<" else b"MM")
        + struct.pack(f"{byte_order}HIH", 42, 8, len(tags))
        + entries
        + bytes(4)
        + data_area
    )


def _pack_samples(samples: np.ndarray, bits: int) -> bytes:
    bit_string = "".join(f"{sample:0{bits}b}" for sample in samples.ravel())
    return bytes(
        int(bit_string[i : i + 8].ljust(8, "0"), 2)
        for i in range(0, len(bit_string), 8)
    )


def _filter_scanline(
    row: bytes, prev_row: bytes, filter_type: int, pixel_bytes: int
) -> bytes:
    def predict_byte(i: int) -> int:
        left = row[i - pixel_bytes] if i >= pixel_bytes else 0
        up = prev_row[i]
        upper_left = prev_row[i - pixel_bytes] if i >= pixel_bytes else 0
        paeth = min(
            (left, up, upper_left),
            key=lambda value: abs(left + up - upper_left - value),
        )
        return (0, left, up, (left + up) // 2, paeth)[filter_type]

    return bytes(
        [filter_type, *((value - predict_byte(i)) % 256 for i, value in enumerate(row))]
    )


def build_png_chunk(chunk_type: bytes, body: bytes) -> bytes:
    return (
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
    )


def png(
    samples: np.ndarray,
    *,
    bits=8,
    filters=(0,),
    palette=None,
    tags=None,
    interlaced=False,
) -> bytes:
    height, width, channels = samples.shape
    pattern = INTERLACE_PATTERN if interlaced else ["1" * 8] * 8
    stream = b""
    for interlace_pass in "1234567":
        prev_row = None
        for y in range(height):
            if row := _pack_samples(
                samples[
                    y,
                    [
                        x
                        for x in range(width)
                        if pattern[y % 8][x % 8] == interlace_pass
                    ],
                ],
                bits,
            ):
                stream += _filter_scanline(
                    row,
                    prev_row or bytes(len(row)),
                    filters[y % len(filters)],
                    max(1, channels * bits // 8),
                )
                prev_row = row
    color_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    compressed = zlib.compress(stream)
    chunks = [
        (
            b"IHDR",
            struct.pack(">IIBBBBB", width, height, bits, color_type, 0, 0, interlaced),
        ),
        *([(b"PLTE", _pack_samples(palette, 8))] if palette is not None else []),
        *([(b"eXIf", tags)] if tags else []),
        (b"IDAT", compressed[:5]),
        (b"IDAT", compressed[5:]),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(build_png_chunk(*chunk) for chunk in chunks)


def bmp(samples: np.ndarray, *, top_down=False, palette=None, bits=8) -> bytes:
    height, width, channels = samples.shape
    color_table = (
        b""
        if palette is None
        else b"".join(_pack_samples(color[::-1], 8) + b"\0" for color in palette)
    )
    pixels = samples if palette is not None else samples[..., [2, 1, 0, 3][:channels]]
    scanlines = [
        _pack_samples(row, bits) for row in (pixels if top_down else pixels[::-1])
    ]
    pixel_data = b"".join(
        scanline + bytes(-len(scanline) % 4) for scanline in scanlines
    )
    info_header = struct.pack(
        "<IiiHHI20x", 40, width, -height if top_down else height, 1, channels * bits, 0
    )
    return (
        struct.pack(
            "<2sI4xI", b"BM", 54 + len(color_table + pixel_data), 54 + len(color_table)
        )
        + info_header
        + color_table
        + pixel_data
    )


def build_rle_bmp(width: int, height: int, bits: int, commands: bytes) -> bytes:
    """Build a BMP from raw RLE commands. Palette index `n` maps to a red channel value of `10 * n`."""
    color_table = b"".join(bytes([0, 0, 10 * i, 0]) for i in range(4))
    info_header = struct.pack("<IiiHHI20x", 40, width, height, 1, bits, 8 // bits)
    return (
        struct.pack(
            "<2sI4xI", b"BM", 54 + len(color_table + commands), 54 + len(color_table)
        )
        + info_header
        + color_table
        + commands
    )


def build_grayscale_jpeg(
    block_levels: list[int], *, tags: bytes | None = None
) -> bytes:
    """Build a JPEG with one row of uniform 8x8 blocks at the given gray levels, which any decoder reproduces exactly."""

    def build_segment(marker: int, body: bytes) -> bytes:
        return struct.pack(">BBH", 0xFF, marker, len(body) + 2) + body

    bit_string = ""
    for dc_diff in (8 * np.diff([128, *block_levels])).tolist():
        size = abs(dc_diff).bit_length()
        bit_string += (
            f"{size:04b}"
            + (
                f"{dc_diff if dc_diff > 0 else dc_diff + 2**size - 1:0{size}b}"
                if size
                else ""
            )
            + "0"
        )
    scan_data = bytes(
        int(bit_string[i : i + 8].ljust(8, "1"), 2)
        for i in range(0, len(bit_string), 8)
    )
    return b"".join(
        [
            b"\xff\xd8",
            build_segment(0xE1, b"Exif\0\0" + tags) if tags else b"",
            build_segment(0xDB, b"\0" + b"\1" * 64),
            build_segment(
                0xC0,
                struct.pack(">BHHBBBB", 8, 8, 8 * len(block_levels), 1, 1, 0x11, 0),
            ),
            build_segment(0xC4, bytes([0x00, 0, 0, 0, 12, *[0] * 12, *range(12)])),
            build_segment(0xC4, bytes([0x10, 1, *[0] * 15, 0])),
            build_segment(0xDA, bytes([1, 1, 0, 0, 63, 0])),
            scan_data.replace(b"\xff", b"\xff\0"),
            b"\xff\xd9",
        ]
    )
