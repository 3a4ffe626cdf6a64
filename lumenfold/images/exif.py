"""Parse scalar tags from the first image file directory (IFD) of an EXIF block."""

import struct
from collections.abc import Mapping

# Tag numbers and names from the TIFF 6.0 specification.
TAGS = {
    270: "ImageDescription",
    271: "Make",
    272: "Model",
    274: "Orientation",
    296: "ResolutionUnit",
    305: "Software",
    306: "DateTime",
    315: "Artist",
}
BYTE_ORDERS = {b"II*\0": "<", b"MM\0*": ">"}
TEXT_TYPE = 2
INTEGER_TYPES = {1: "B", 3: "H", 4: "I", 6: "b", 8: "h", 9: "i"}


def read_tags(
    block: bytes, tag_names: Mapping[int, str] = TAGS, *, skip_cut_texts: bool = False
) -> dict[str, str]:
    """Return the string and scalar integer values of the tags whose numbers are in `tag_names`.

    A corrupt block returns no tags. A string that extends past the end of the block counts as corruption,
    unless `skip_cut_texts` is set, in which case only that tag is skipped.
    """
    byte_order = BYTE_ORDERS.get(block[:4])
    if byte_order is None:
        return {}

    def read_int(format_char: str, position: int) -> int:
        return struct.unpack_from(byte_order + format_char, block, position)[0]

    tags = {}
    try:
        ifd_offset = read_int("I", 4)
        for entry_offset in range(
            ifd_offset + 2, ifd_offset + 2 + 12 * read_int("H", ifd_offset), 12
        ):
            tag, field_type, count, offset = struct.unpack_from(
                byte_order + "HHII", block, entry_offset
            )
            start = offset if count > 4 else entry_offset + 8
            if (
                tag in tag_names
                and field_type == TEXT_TYPE
                and not (skip_cut_texts and start + count > len(block))
            ):
                (text,) = struct.unpack_from(f"{count}s", block, start)
                tags[tag_names[tag]] = text.partition(b"\0")[0].decode("latin-1")
            elif tag in tag_names and field_type in INTEGER_TYPES and count == 1:
                tags[tag_names[tag]] = str(read_int(INTEGER_TYPES[field_type], start))
    except struct.error:
        return {}
    return tags
