"""Decode JPEG images from a binary column using the JVM codec on the executors.

Spark's `image` data source uses the same codec and returns the same pixel values, but only reads files it has listed.
"""

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, startswith, when

from lumenfold.functions.java import JavaFunction
from lumenfold.images.headers import SIGNATURES, UnreadableImageError, read_header

# The codec only supports Huffman-coded JPEGs, where even a uniform 64-pixel block takes at least one bit.
HUFFMAN_PIXELS_PER_BYTE = 8 * 64

_DECODER_SOURCE = """
import java.awt.color.ColorSpace;
import java.awt.image.BufferedImage;
import java.io.ByteArrayInputStream;
import javax.imageio.ImageIO;
import javax.imageio.ImageReader;
import javax.imageio.stream.MemoryCacheImageInputStream;
import org.apache.spark.sql.RowFactory;
import org.apache.spark.sql.api.java.UDF2;

public class LumenfoldJpegLevels implements UDF2 {
    public Object call(Object fileBytes, Object pixelsPerByte) {
        byte[] file = (byte[]) fileBytes;
        ImageReader reader = (ImageReader) ImageIO.getImageReadersByFormatName("jpeg").next();
        try {
            reader.setInput(new MemoryCacheImageInputStream(new ByteArrayInputStream(file)), true, true);
            int height = reader.getHeight(0), width = reader.getWidth(0);
            // The codec would reserve memory for all claimed pixels before it fails on a file too short for them.
            if ((long) height * width > ((Number) pixelsPerByte).longValue() * file.length) return null;
            return RowFactory.create(new Object[] {height, width, levels(reader.read(0))});
        } catch (Exception damaged) {
            return null;
        } finally {
            reader.dispose();
        }
    }

    private static byte[] levels(BufferedImage image) {
        boolean isGray = image.getColorModel().getColorSpace().getType() == ColorSpace.TYPE_GRAY;
        int width = image.getWidth(), bands = isGray ? 1 : 3, filled = 0;
        byte[] levels = new byte[image.getHeight() * width * bands];
        int[] row = new int[width];
        for (int y = 0; y < image.getHeight(); y++) {
            // For gray pixels, getRGB would apply a gamma curve.
            if (isGray) image.getRaster().getSamples(0, y, width, 1, 0, row);
            else image.getRGB(0, y, width, 1, row, 0, width);
            for (int x = 0; x < width; x++) {
                for (int band = bands - 1; band >= 0; band--) levels[filled++] = (byte) (row[x] >> 8 * band);
            }
        }
        return levels;
    }
}
"""
_DECODE_UDF = JavaFunction(
    "LumenfoldJpegLevels", _DECODER_SOURCE, "height int, width int, levels binary"
)


def is_jpeg(bytes_col: str) -> Column:
    return startswith(bytes_col, lit(SIGNATURES["JPEG"]))


def decode_jpeg(spark: SparkSession, bytes_col: str) -> Column:
    """Decode JPEG bytes to a struct of `height`, `width` and row-major gray or RGB `levels`, or null on failure."""
    return when(
        is_jpeg(bytes_col), _DECODE_UDF(spark, bytes_col, lit(HUFFMAN_PIXELS_PER_BYTE))
    )


def jpeg_pixels(data: bytes, decoded: dict | None) -> np.ndarray:
    """Convert a file's `decode_jpeg` result to an RGB array. Reject truncated files, which the codec would pad."""
    header = read_header(data)
    if header.width * header.height > HUFFMAN_PIXELS_PER_BYTE * len(data):
        raise UnreadableImageError("undecodable")
    if decoded is None:
        raise UnreadableImageError("damaged")
    pixels = np.frombuffer(decoded["levels"], np.uint8).reshape(
        decoded["height"], decoded["width"], -1
    )
    return pixels if pixels.shape[2] == 3 else pixels.repeat(3, axis=2)
