"""Parse PNG, JPEG and BMP headers and detect truncated files without decoding pixels."""

import re
import struct
from collections.abc import Iterator
from typing import NamedTuple

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
PNG_MODES = {0: "L", 2: "RGB", 3: "P", 6: "RGBA"}
JPEG_MODES = {1: "L", 3: "RGB"}
BANDS_BY_MODE = {"L": 1, "P": 1, "RGB": 3, "RGBA": 4}

# Matches end-of-image and segment markers, excluding stuffed bytes, restart markers and padding.
JPEG_MARKER = re.compile(rb"\xff([^\x00\x01\xd0-\xd8\xff])")
JPEG_FRAMES = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
JPEG_END, JPEG_SCAN, JPEG_APP1 = 0xD9, 0xDA, 0xE1
EXIF_PREFIX = b"Exif\0\0"
# Size of the legacy BITMAPCOREHEADER, which has 16-bit dimensions, no compression and three bytes per palette entry.
BMP_CORE_HEADER_SIZE = 12


class UnreadableImageError(Exception):
    """Raised when bytes cannot be read as an image. The message is a short reason code."""


class Header(NamedTuple):
    image_format: str
    width: int
    height: int
    color_mode: str
    bits: int
    exif: bytes = b""


def iter_png_chunks(data: bytes) -> Iterator[tuple[bytes, memoryview]]:
    position, chunk_type = len(PNG_SIGNATURE), None
    while chunk_type != b"IEND":
        length, chunk_type = struct.unpack_from(">I4s", data, position)
        start = position + 8
        position = position + length + 12
        if position > len(data):
            raise UnreadableImageError("cut_off")
        yield chunk_type, memoryview(data)[start : start + length]


def _read_png_header(data: bytes) -> Header:
    chunks = dict(iter_png_chunks(data))
    if b"IHDR" not in chunks or b"IDAT" not in chunks:
        raise UnreadableImageError("damaged")
    width, height, bit_depth, color_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    exif = bytes(chunks.get(b"eXIf", b"")).removeprefix(EXIF_PREFIX)
    return Header(
        "PNG", width, height, PNG_MODES.get(color_type, "other"), bit_depth, exif
    )


def _read_jpeg_header(data: bytes) -> Header:
    position = 2
    frame = None
    exif = b""
    has_scan = False
    while match := JPEG_MARKER.search(data, position):
        marker = match[1][0]
        if marker == JPEG_END:
            if not (frame and has_scan):
                raise UnreadableImageError("damaged")
            bit_depth, height, width, bands = frame
            return Header(
                "JPEG", width, height, JPEG_MODES.get(bands, "other"), bit_depth, exif
            )
        start = match.end() + 2
        position = match.end() + struct.unpack_from(">H", data, match.end())[0]
        has_scan |= marker == JPEG_SCAN
        if marker in JPEG_FRAMES and not frame:
            frame = struct.unpack_from(">BHHB", data, start)
        elif marker == JPEG_APP1 and not exif and data.startswith(EXIF_PREFIX, start):
            exif = data[start + len(EXIF_PREFIX) : position]
    raise UnreadableImageError("cut_off")


class BmpLayout(NamedTuple):
    """The leading header fields of a BMP file. A negative height indicates top-down row order."""

    file_size: int
    offset: int
    header_size: int
    width: int
    height: int
    depth: int
    compression: int

    @classmethod
    def read(cls, data: bytes) -> "BmpLayout":
        core = cls(*struct.unpack_from("<2xI4xIIHH2xH", data), compression=0)
        return (
            core
            if core.header_size == BMP_CORE_HEADER_SIZE
            else cls(*struct.unpack_from("<2xI4xIIii2xHI", data))
        )

    @property
    def stride(self) -> int:
        return (self.width * self.depth + 31) // 32 * 4


def _read_bmp_header(data: bytes) -> Header:
    layout = BmpLayout.read(data)
    if layout.header_size not in (
        BMP_CORE_HEADER_SIZE,
        *range(40, 125),
    ) or layout.depth not in (1, 4, 8, 16, 24, 32):
        raise UnreadableImageError("damaged")
    raster_size = 0 if layout.compression else layout.stride * abs(layout.height)
    if len(data) < max(layout.file_size, layout.offset + raster_size):
        raise UnreadableImageError("cut_off")
    has_alpha = layout.compression and layout.header_size >= 56 and any(data[66:70])
    modes = {16: ("RGB", 5), 24: ("RGB", 8), 32: ("RGBA" if has_alpha else "RGB", 8)}
    return Header(
        "BMP",
        layout.width,
        abs(layout.height),
        *modes.get(layout.depth, ("P", layout.depth)),
    )


SIGNATURES = {"PNG": PNG_SIGNATURE, "JPEG": b"\xff\xd8\xff", "BMP": b"BM"}
_READERS = {"PNG": _read_png_header, "JPEG": _read_jpeg_header, "BMP": _read_bmp_header}


def read_header(data: bytes) -> Header:
    """Detect the format from the file signature and parse the header, or raise `UnreadableImageError`."""
    image_format = next(
        (name for name, signature in SIGNATURES.items() if data.startswith(signature)),
        None,
    )
    if image_format is None:
        raise UnreadableImageError("unknown_format" if data else "empty")
    try:
        header = _READERS[image_format](data)
    except struct.error:
        raise UnreadableImageError("cut_off") from None
    if not (0 < header.width < 2**31 and 0 < header.height < 2**31):
        raise UnreadableImageError("damaged")
    return header
