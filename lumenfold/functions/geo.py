"""Geographic coordinate parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, struct, when

from lumenfold.functions.columns import ColumnOrName

_NUMBER = r"([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
POINT = rf"\A(?i:point) ?\({_NUMBER} {_NUMBER}\)\z"


def parse_geo_point(text: ColumnOrName) -> Column:
    """Parse a WKT `Point(lon lat)` into `struct(lat, lon)`, or return null if it is malformed or out of range."""
    lon, lat = (
        regexp_extract(text, POINT, group).try_cast("double") for group in (1, 2)
    )
    return when(
        (F.abs(lon) <= 180) & (F.abs(lat) <= 90),
        struct(lat.alias("lat"), lon.alias("lon")),
    )
