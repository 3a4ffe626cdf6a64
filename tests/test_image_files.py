"""Test header parsing, EXIF parsing and pixel decoding against known files and Spark's image data source."""

import struct
from collections import Counter
from contextlib import suppress
from itertools import product

import numpy as np
import pytest

from lumenfold.images import decoding
from lumenfold.images.exif import read_tags
from lumenfold.images.headers import UnreadableImageError, read_header
from lumenfold.images.jpeg import is_jpeg
from lumenfold.images.metadata import look_up_files
from lumenfold.images.palettes import extract_palettes
from lumenfold.images.pixels import Region, pixel_table
from lumenfold.images.rasters import lossless_pixels
from lumenfold.plans import images
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store
from lumenfold.sources.tables import load_table
from tests.odd_tables import (
    IMAGE_FILES,
    SAMPLE_TIMESTAMP,
    RED_PIXEL_PNG,
    NOISE_BMP,
    STRIPED_JPEG,
)
from tests.pictures import (
    bmp,
    exif,
    build_grayscale_jpeg,
    noise,
    png,
    build_png_chunk,
    build_rle_bmp,
)
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    read_table,
    records,
    rows,
)

SPECIAL_CHARS_FILENAME = 'a "b" +%é/*~🌄.png'
TAGGED_PNG = png(noise(5, 4), filters=(4,), tags=exif([(271, b"maker\0")]))
# Rows are stored bottom-up: a run and three literal pixels, then a delta that skips three pixels and another run.
RLE_BMP = build_rle_bmp(
    5, 2, 8, bytes([2, 1, 0, 3, 2, 3, 1, 0, 0, 0, 0, 2, 3, 0, 2, 3, 0, 1])
)

parametrize_image_formats = pytest.mark.parametrize(
    "data",
    [TAGGED_PNG, STRIPED_JPEG, NOISE_BMP, RLE_BMP],
    ids=["png", "jpeg", "bmp", "run lengths"],
)


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (4, 3, 2, 1, 0)])
@pytest.mark.parametrize(
    "shape", [(1, 1, 3), (1, 9, 4), (9, 1, 1), (11, 13, 3), (6, 5, 2)]
)
def test_png_round_trip(shape, filters, interlaced):
    samples = noise(*shape)
    expected = samples[..., :3] if shape[2] >= 3 else samples[..., [0, 0, 0]]
    assert np.array_equal(
        lossless_pixels(png(samples, filters=filters, interlaced=interlaced)), expected
    )


@pytest.mark.parametrize("bits", [1, 4, 8])
def test_indexed_and_low_bit_depth_grayscale_images_decode_to_rgb(bits):
    samples = noise(7, 11, 1, 2**bits)
    palette = noise(1, 2**bits)[0]
    assert np.array_equal(
        lossless_pixels(png(samples, bits=bits, palette=palette, filters=(4, 1))),
        palette[samples[..., 0]],
    )
    assert np.array_equal(
        lossless_pixels(bmp(samples, bits=bits, palette=palette)),
        palette[samples[..., 0]],
    )
    assert np.array_equal(
        lossless_pixels(png(samples, bits=bits)),
        samples[..., [0, 0, 0]] * 255 // (2**bits - 1),
    )


def test_16_bit_png_keeps_high_byte():
    samples = noise(4, 5, 3, 2**16)
    assert np.array_equal(
        lossless_pixels(png(samples, bits=16, filters=(4, 3))), samples >> 8
    )


@pytest.mark.parametrize("top_down", [False, True])
@pytest.mark.parametrize("shape", [(1, 1, 3), (4, 7, 3), (3, 2, 4)])
def test_bmp_round_trip(shape, top_down):
    assert np.array_equal(
        lossless_pixels(bmp(noise(*shape), top_down=top_down)), noise(*shape)[..., :3]
    )


def test_decodes_bmp_with_custom_bit_fields():
    info_header = struct.pack(
        "<IiiHHI20x3I", 40, 3, 1, 1, 16, 3, 0xF800, 0x07E0, 0x001F
    )
    data = (
        struct.pack("<2sI4xI", b"BM", 74, 66)
        + info_header
        + struct.pack("<4H", 0xF800, 0x07FF, 0x0010, 0)
    )
    assert lossless_pixels(data).tolist() == [[[255, 0, 0], [0, 255, 255], [0, 0, 131]]]


def test_decodes_rle_bmp():
    assert lossless_pixels(RLE_BMP)[..., 0].tolist() == [
        [0, 0, 0, 30, 30],
        [10, 10, 20, 30, 10],
    ]
    rle4_bmp = build_rle_bmp(6, 1, 4, bytes([3, 0x12, 0, 3, 0x32, 0x10, 0, 1]))
    assert lossless_pixels(rle4_bmp)[..., 0].tolist() == [[10, 20, 10, 30, 20, 10]]


def test_decodes_sparse_rle_bmp(spark, make_input):
    # Two pixels, a delta of 200 right and 100 up, one more pixel, and the end-of-bitmap marker.
    commands = bytes([2, 1, 0, 2, 200, 100, 1, 3, 0, 1])
    sparse_bmp = build_rle_bmp(1000, 1000, 8, commands)
    expected = np.zeros((1000, 1000, 3))
    expected[999, :2, 0], expected[899, 202, 0] = 10, 30
    assert np.array_equal(lossless_pixels(sparse_bmp), expected)
    report_df = images.image_decode_report(
        spark,
        make_input(camera_files=[("a", SAMPLE_TIMESTAMP, sparse_bmp)]),
        tables=["camera_files"],
    )
    assert [row[:4] for row in rows(report_df)] == [
        ("camera_files", "a", "decoded", 10**6)
    ]


def test_processes_sparse_bmp_larger_than_memory(spark, make_input):
    side = 600_000
    commands = bytes([2, 1, 0, 2, 200, 100, 1, 3, 0, 1])
    data_dir = make_input(
        image_files=[("a", SAMPLE_TIMESTAMP, build_rle_bmp(side, side, 8, commands))]
    )
    assert rows(images.image_decode_report(spark, data_dir, tables=["image_files"]))[0][
        2:4
    ] == ("decoded", side**2)
    red_histogram_df = images.channel_histograms(spark, data_dir).where(
        "band = 'r' AND pixel_count > 0"
    )
    assert_rows_equal(
        red_histogram_df.select("intensity", "pixel_count"),
        [(0, side**2 - 3), (10, 2), (30, 1)],
    )
    files_df = load_table(spark, data_dir, "image_files")
    assert_rows_equal(
        extract_palettes(files_df, 4).select("pixel_counts"), [([side**2 - 3, 2, 1],)]
    )
    scanline_df = pixel_table(
        files_df, Region(left=1, top=side - 101, bottom=side - 100)
    )
    assert_rows_equal(
        scanline_df.selectExpr("count(DISTINCT x)", "max(x)", "max_by(x, r)", "sum(r)"),
        [(side - 1, side - 1, 202, 30)],
    )


def test_decodes_bmp_with_core_header():
    def build_core_bmp(bit_depth: int, palette: bytes, body: bytes) -> bytes:
        pixel_offset = 26 + len(palette)
        return (
            struct.pack(
                "<2sI4xIIHHHH",
                b"BM",
                pixel_offset + len(body),
                pixel_offset,
                12,
                1,
                len(body) // 4,
                1,
                bit_depth,
            )
            + palette
            + body
        )

    assert read_header(build_core_bmp(24, b"", bytes([1, 2, 3, 0])))[:4] == (
        "BMP",
        1,
        1,
        "RGB",
    )
    assert lossless_pixels(build_core_bmp(24, b"", bytes([1, 2, 3, 0]))).tolist() == [
        [[3, 2, 1]]
    ]
    two_row_bmp = build_core_bmp(
        1, bytes([1, 2, 3, 4, 5, 6]), bytes([128, 0, 0, 0, 0, 0, 0, 0])
    )
    assert lossless_pixels(two_row_bmp).tolist() == [[[3, 2, 1]], [[6, 5, 4]]]


def test_every_file_is_decoded_or_recorded_as_a_failure(spark, make_input, output_dir):
    # Synthetic input: a small JPEG whose header declares 60,000 by 60,000 pixels.
    oversized_jpeg = build_grayscale_jpeg([9]).replace(
        struct.pack(">BHH", 8, 8, 8), struct.pack(">BHH", 8, 60_000, 60_000)
    )
    assert read_header(oversized_jpeg).width == 60_000
    files_by_table = {
        "image_files": [RED_PIXEL_PNG, b"", b"<html>", STRIPED_JPEG[:-1]],
        "camera_files": [RLE_BMP, build_grayscale_jpeg([10, 30]), oversized_jpeg],
    }
    tables = {
        table: [(str(i), SAMPLE_TIMESTAMP, data) for i, data in enumerate(files)]
        for table, files in files_by_table.items()
    }
    data_dir = make_input(**tables)
    for _ in range(2):
        report_df = images.image_decode_report(spark, data_dir, output_dir)
    expected = [
        ("image_files", "0", "decoded", 1, [255.0, 0.0, 0.0]),
        ("image_files", "1", "empty", None, None),
        ("image_files", "2", "not_image", None, None),
        ("image_files", "3", "damaged", None, None),
        ("camera_files", "0", "decoded", 10, [14.0, 0.0, 0.0]),
        ("camera_files", "1", "decoded", 128, [20.0, 20.0, 20.0]),
        ("camera_files", "2", "damaged", None, None),
    ]
    assert_rows_equal(report_df, expected)
    failures_df = Store(spark, output_dir).current("decode_failures").drop("reason")
    assert_rows_equal(failures_df, [row[:2] for row in expected if row[2] != "decoded"])


def test_camera_file_mean_colors_match_spark_image_source(spark, data_dir, tmp_path):
    report_df = images.image_decode_report(spark, data_dir, tables=["camera_files"])
    results = {row["file_name"]: row for row in records(report_df)}
    files = [
        file
        for file in read_table(data_dir, "camera_files")
        if results[file["file_name"]]["outcome"] == "decoded"
    ]
    assert len(files) > 0.8 * len(results) and any(
        file["file_bytes"].startswith(b"BM") for file in files
    )
    for i, file in enumerate(files):
        (tmp_path / str(i)).write_bytes(file["file_bytes"])
    for (image,) in spark.read.format("image").load(str(tmp_path)).collect():
        means = (
            np.frombuffer(image.data, np.uint8)
            .reshape(-1, image.nChannels)
            .mean(axis=0)[2::-1]
        )
        assert np.allclose(
            results[files[int(image.origin.rpartition("/")[2])]["file_name"]][
                "mean_color"
            ],
            means,
        )


@parametrize_image_formats
def test_corrupt_byte_raises_no_unexpected_error(data):
    # Simulate corruption by replacing each byte in turn.
    for position, value in product(range(len(data)), (0, 1, 3, 16, 127, 255)):
        corrupted = data[:position] + bytes([value]) + data[position + 1 :]
        with suppress(UnreadableImageError):
            header = read_header(corrupted)
            assert max(header.width, header.height) < 2**31 and isinstance(
                read_tags(header.exif), dict
            )
            assert header.image_format == "JPEG" or lossless_pixels(
                corrupted
            ).shape == (header.height, header.width, 3)


@parametrize_image_formats
def test_file_truncated_at_any_offset_is_unreadable(data):
    assert read_header(data + b"trailing") == read_header(data)
    for length in range(len(data)):
        with pytest.raises(UnreadableImageError):
            read_header(data[:length])


def test_thumbnail_eoi_marker_is_not_treated_as_end_of_file():
    data = build_grayscale_jpeg([1, 2], tags=exif([]) + build_grayscale_jpeg([9]))
    assert read_header(data).width == 16
    with pytest.raises(UnreadableImageError):
        read_header(data[: data.index(b"\xff\xd9") + 2])


@pytest.mark.parametrize("order", "<>")
def test_reads_known_string_and_integer_exif_tags(order):
    block = exif(
        [
            (271, b"abc\0"),
            (272, b"first\0"),
            (272, b" L\xe4st \0rest"),
            (274, 8),
            (296, (1, 2)),
            (64999, b"x\0"),
        ],
        order,
    )
    assert read_tags(block) == {"Make": "abc", "Model": " Läst ", "Orientation": "8"}
    # Simulate corruption: an invalid byte order mark, a truncated directory and a truncated string.
    assert (
        read_tags(b"XX" + block[2:])
        == read_tags(block[:30])
        == read_tags(block[:-10])
        == {}
    )


def test_image_properties(spark, odd_dir):
    unreadable = (False, *[None] * 6)
    expected = {
        "dot.png": (True, "PNG", 1, 1, "RGB", 3, 8),
        "": (True, "PNG", 1, 1, "RGB", 3, 8),
        SPECIAL_CHARS_FILENAME: (True, "JPEG", 24, 8, "L", 1, 8),
        "speckles.v1.jpg": (True, "BMP", 3, 5, "RGB", 3, 8),
    }
    assert_rows_equal(
        images.image_properties(spark, odd_dir),
        [
            (name, len(data), *expected.get(name, unreadable))
            for name, data in IMAGE_FILES.items()
        ],
    )


def test_image_exif_tags(spark, odd_dir):
    assert_rows_equal(
        images.image_exif_tags(spark, odd_dir),
        [
            *(
                (name, "Orientation", "Undefined")
                for name in ("", "dot.png", "speckles.v1.jpg")
            ),
            *(
                (SPECIAL_CHARS_FILENAME, *tag)
                for tag in [
                    ("Model", "Cam é "),
                    ("Orientation", "6"),
                    ("DateTime", "2021:01:02"),
                ]
            ),
        ],
    )


def test_image_folder_facets(spark, odd_dir):
    counts = {
        "format": {"PNG": 2, "JPEG": 1, "BMP": 1},
        "size": {"thumbnail": 4},
        "orientation": {"square": 2, "landscape": 1, "portrait": 1},
        "year": {"2021": 1, "unknown": 3},
        "camera": {"Cam é ": 1, "unknown": 3},
    }
    expected = [
        (facet, value, count, count / 4)
        for facet, values in counts.items()
        for value, count in values.items()
    ]
    assert_rows_equal(images.image_folder_facets(spark, odd_dir), expected)


def test_look_up_files_reports_missing_names(spark, odd_dir):
    names_df = from_rows(
        spark, [("dot.png",), ("empty.jpg",), ("DOT.png",)], "file_name string"
    )
    result_df = look_up_files(load_table(spark, odd_dir, "image_files"), names_df)
    assert_rows_equal(
        result_df,
        [
            ("dot.png", RED_PIXEL_PNG, True),
            ("empty.jpg", b"", True),
            ("DOT.png", None, False),
        ],
    )


def test_pixel_table_with_and_without_region(spark, odd_dir):
    noise_pixels = [
        ("speckles.v1.jpg", x, y, *noise(5, 3)[y, x].tolist())
        for y in range(5)
        for x in range(3)
    ]
    assert_rows_equal(
        images.image_pixel_table(spark, odd_dir),
        [*noise_pixels, ("", 0, 0, 255, 0, 0), ("dot.png", 0, 0, 255, 0, 0)],
    )
    region_pixels = [
        pixel for pixel in noise_pixels if pixel[1] >= 1 and 2 <= pixel[2] < 4
    ]
    assert_rows_equal(
        images.image_pixel_table(spark, odd_dir, region=[1, 2, 99, 4]), region_pixels
    )


def test_summarize_images_decodes_mixed_formats_and_returns_failures_as_rows(
    spark, make_input
):
    # Two files are deliberately corrupt: their containers are intact but their payloads cannot be decoded.
    files = {
        **{f"j{i}": build_grayscale_jpeg([i // 2, 255]) for i in range(9)},
        "png": RED_PIXEL_PNG,
        "cut": STRIPED_JPEG[:-1],
        "no tables": STRIPED_JPEG.replace(b"\xff\xdb", b"\xff\xfe"),
        "no stream": RED_PIXEL_PNG[:33]
        + build_png_chunk(b"IDAT", b"junk")
        + build_png_chunk(b"IEND", b""),
    }
    files_df = load_table(
        spark,
        make_input(
            image_files=[(name, SAMPLE_TIMESTAMP, data) for name, data in files.items()]
        ),
        "image_files",
    )
    corners_df = decoding.summarize_images(
        files_df, lambda pixels: [(pixels[0, 0].tolist(),)], "corner array<int>"
    )
    assert_rows_equal(
        corners_df,
        [
            *((f"j{i}", [i // 2] * 3, None) for i in range(9)),
            ("png", [255, 0, 0], None),
            ("cut", None, "cut_off"),
            ("no tables", None, "damaged"),
            ("no stream", None, "damaged"),
        ],
    )


def test_decodes_jpegs_from_directory_regardless_of_file_name(spark, tmp_path):
    regular_names = [
        "a.jpg",
        "a b+c%20#é,'.jpg",
        "e\u0301\u2000\n ",
        "no ending",
        "year=2024/b.jpg",
        "_raw/c.jpg",
        "1:2/d.gz",
    ]
    special_names = [
        "_DSC0001.jpg",
        ".hidden",
        "12:30.jpg",
        "[1].jpg",
        "a*.jpg",
        "back\\slash",
        "e._COPYING_",
    ]
    data_dir = tmp_path / "100% photos"
    for level, name in enumerate(regular_names + special_names):
        file = data_dir / "image_files" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(build_grayscale_jpeg([level, 255]))
    files_df = load_table(spark, str(data_dir), "image_files")
    corners_df = decoding.summarize_images(
        files_df, lambda pixels: [(int(pixels[0, 0, 0]),)], "level int"
    )
    assert_rows_equal(
        corners_df,
        [
            (name, level, None)
            for level, name in enumerate(regular_names + special_names)
        ],
    )


def test_decoding_uses_single_scan_without_shuffle_or_temp_files(spark, data_dir):
    files_df = load_table(spark, data_dir, "image_files")
    palettes_df = extract_palettes(files_df, 2)
    assert palettes_df.inputFiles() == files_df.inputFiles()
    assert get_executed_plan(palettes_df).count(
        "FileScan"
    ) == 1 and "Exchange" not in get_executed_plan(palettes_df)


@pytest.mark.parametrize("name", ["image_files", "camera_files"])
def test_jpeg_pixels_match_spark_image_source(spark, data_dir, tmp_path, name):
    files = {
        file["file_name"]: file["file_bytes"] for file in read_table(data_dir, name)
    }
    jpeg_names = [
        key
        for key, data in files.items()
        if data.startswith(b"\xff\xd8") and data.endswith(b"\xff\xd9")
    ]
    for i, key in enumerate(jpeg_names):
        (tmp_path / str(i)).write_bytes(files[key])
    expected = {}
    for (image,) in (
        spark.read.format("image").load(str(tmp_path), dropInvalid=True).collect()
    ):
        pixels = np.frombuffer(image.data, np.uint8).reshape(-1, image.nChannels)
        expected[jpeg_names[int(image.origin.rsplit("/", 1)[1])]] = (
            pixels[:, ::-1].repeat(3 // image.nChannels, 1).tobytes()
        )
    # Use a new session, which has no functions registered yet.
    files_df = load_table(spark.newSession(), data_dir, name)
    result_df = decoding.summarize_images(
        files_df.where(is_jpeg("file_bytes")),
        lambda rgb: [(rgb.tobytes(),)],
        "rgb binary",
    )
    assert (
        expected
        and {key: bytes(rgb) for key, rgb, reason in result_df.collect() if not reason}
        == expected
    )


def test_rejects_jpeg_with_dimensions_too_large_for_its_data(spark):
    # Corrupt the frame header so that it declares 60,000 by 60,000 pixels.
    offset = STRIPED_JPEG.index(b"\xff\xc0") + 5
    oversized_jpeg = (
        STRIPED_JPEG[:offset]
        + struct.pack(">HH", 60_000, 60_000)
        + STRIPED_JPEG[offset + 4 :]
    )
    files_df = from_rows(
        spark,
        [("huge", oversized_jpeg), ("absent", None)],
        "file_name string, file_bytes binary",
    )
    assert_rows_equal(
        extract_palettes(files_df, 2).select("file_name", "reason"),
        [("huge", "undecodable")],
    )


def test_sample_pixels_match_spark_image_source(spark, data_dir, sample_pixels):
    pixels_pdf = (
        images.image_pixel_table(spark, data_dir).toPandas().sort_values(["y", "x"])
    )
    expected = sample_pixels(lossless=True)
    assert set(pixels_pdf["file_name"]) == set(expected)
    for name, pixels in pixels_pdf.groupby("file_name"):
        assert np.array_equal(pixels[["r", "g", "b"]], expected[name].reshape(-1, 3))


def test_sample_dimensions_match_spark_image_source(spark, data_dir, sample_pixels):
    properties = records(images.image_properties(spark, data_dir))
    assert len(properties) == len(read_table(data_dir, "image_files"))
    shapes = {
        image["file_name"]: (image["height"], image["width"], 3)
        for image in properties
        if image["readable"]
    }
    assert shapes == {name: pixels.shape for name, pixels in sample_pixels().items()}


def test_channel_histograms_and_top_intensities(spark, data_dir, sample_pixels):
    counts = {
        (name, band): Counter(pixels[..., i].ravel().tolist())
        for name, pixels in sample_pixels(lossless=True).items()
        for i, band in enumerate("rgb")
    }
    histograms = [
        (*key, level, counter[level])
        for key, counter in counts.items()
        for level in range(256)
    ]
    assert rows(images.channel_histograms(spark, data_dir)) == sorted(histograms)
    top_levels = {
        key: sorted(counter.items(), key=lambda item: (-item[1], item[0]))[:20]
        for key, counter in counts.items()
    }
    assert_rows_equal(
        images.top_intensities(spark, data_dir),
        [
            (*key, rank, *level)
            for key, levels in top_levels.items()
            for rank, level in enumerate(levels, 1)
        ],
    )
