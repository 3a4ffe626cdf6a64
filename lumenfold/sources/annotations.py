"""Read and write image annotations in their JSON exchange format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_extract

from lumenfold.operators.validation import apply_validation_rules
from lumenfold.sources.records import parse_json_records

# Maps each JSON key of an annotation record to its column name and data type.
FIELDS = {
    "Filename": ("file_name", "string"),
    "Dominant Colors": ("dominant_colors", "array<string>"),
    "Auto Tags": ("auto_tags", "array<string>"),
    "User Tags": ("user_tags", "array<string>"),
    "Image Size": ("image_size", "string"),
    "Orientation": ("orientation", "string"),
}
RECORD_SCHEMA = ", ".join(
    f"`{key}` {data_type}" for key, (_, data_type) in FIELDS.items()
)
IMAGE_SIZE_PATTERN = r"\A([0-9]{1,9})x([0-9]{1,9})\z"


def parse_annotations(records: DataFrame) -> DataFrame:
    """Normalize column names, parse `width` and `height`, and flag invalid records with a `reason`."""
    df = records.withColumnsRenamed({key: name for key, (name, _) in FIELDS.items()})
    capture_groups = {"width": 1, "height": 2}
    df = df.withColumns(
        {
            name: regexp_extract("image_size", IMAGE_SIZE_PATTERN, i).try_cast("int")
            for name, i in capture_groups.items()
        }
    )
    return apply_validation_rules(
        df.drop("image_size"),
        missing_name=col("file_name") != "",
        invalid_size=expr("width > 0 AND height > 0"),
    )


def read_annotations(files: DataFrame) -> DataFrame:
    """Parse typed annotations from files that each contain a JSON array of records."""
    return parse_annotations(parse_json_records(files, RECORD_SCHEMA))


def to_annotation_records(annotations: DataFrame) -> DataFrame:
    """Cast and rename annotation columns to match the exchange format's schema."""
    return annotations.select(
        *(
            col(name).cast(data_type).alias(key)
            for key, (name, data_type) in FIELDS.items()
        )
    )
