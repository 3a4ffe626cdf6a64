"""Decode and summarize each image in the task that reads it, so pixel data is never shuffled.

PNG and BMP are decoded in Python and JPEG in the JVM, all in a single table scan.
"""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame

from lumenfold.images.headers import SIGNATURES, UnreadableImageError
from lumenfold.images.jpeg import decode_jpeg, is_jpeg, jpeg_pixels
from lumenfold.images.pictures import Picture
from lumenfold.images.rasters import lossless_pixels
from lumenfold.operators.batches import arrow_schema, map_row_stream

Summary = Callable[[Picture], Iterable[tuple]]


def _summarize(
    df: DataFrame, decode_fn: Callable[..., Picture], summary_fn: Summary, schema: str
) -> DataFrame:
    """Decode and summarize each row. `df` must have a string key followed by the arguments of `decode_fn`."""
    null_values = (None,) * len(arrow_schema(schema))

    def summarize_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, *decode_args in rows:
            try:
                pixels = decode_fn(*decode_args)
            except UnreadableImageError as error:
                yield key, *null_values, str(error)
            else:
                yield from ((key, *values, None) for values in summary_fn(pixels))

    return map_row_stream(
        df, summarize_rows, f"{df.columns[0]} string, {schema}, reason string"
    )


def _decode_pixels(data: bytes, decoded: dict | None) -> Picture:
    return (
        jpeg_pixels(data, decoded)
        if data.startswith(SIGNATURES["JPEG"])
        else lossless_pixels(data)
    )


def summarize_lossless(
    images: DataFrame, summary_fn: Summary, schema: str, key: str = "file_name"
) -> DataFrame:
    """Like `summarize_images`, but skip JPEG files, whose exact pixel values depend on the decoder."""
    return _summarize(
        images.where(~is_jpeg("file_bytes")).select(key, "file_bytes"),
        lossless_pixels,
        summary_fn,
        schema,
    )


def summarize_images(
    images: DataFrame, summary_fn: Summary, schema: str, key: str = "file_name"
) -> DataFrame:
    """Apply `summary_fn` to each decoded `Picture` and return its rows, matching `schema`, with the image key.

    Alpha is ignored, and grayscale and indexed images are expanded to RGB. A file that cannot be
    decoded produces one row with a `reason`. Rows with null bytes are dropped.
    """
    decoded = decode_jpeg(images.sparkSession, "file_bytes").alias("decoded")
    files_df = images.where("file_bytes IS NOT NULL").select(key, "file_bytes", decoded)
    return _summarize(files_df, _decode_pixels, summary_fn, schema)
