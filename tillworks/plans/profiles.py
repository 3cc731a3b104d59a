"""Transformations for nested person profiles and their images. Only the summary needs a shuffle."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count_if,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode_outer,
    size,
    struct,
    substr,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tillworks.functions.evaluation import evaluate_once
from tillworks.functions.pictures import (
    decode_base64,
    parse_header_metadata,
    extract_header_text,
    tokenize_header,
)
from tillworks.functions.thumbnails import make_thumbnail

# Upper bounds on the dimensions and sample value in a valid image header.
_MAX_IMAGE_DIMENSION = 100_000
_MAX_SAMPLE_VALUE = 65_535


def _with_header(profiles: DataFrame) -> DataFrame:
    """Decode each image once, adding ``_picture`` bytes, ``_header`` text and parsed ``_metadata``."""
    return (
        profiles.withColumn("_picture", evaluate_once(decode_base64(col("image.data"))))
        .withColumn("_header", evaluate_once(extract_header_text(col("_picture"))))
        .withColumn("_tokens", tokenize_header(col("_header")))
        .withColumn("_metadata", evaluate_once(parse_header_metadata(col("_tokens"))))
    )


def _has_valid_header(*magic_numbers: str) -> Column:
    header = col("_metadata")
    has_valid_size = header.width.between(
        1, _MAX_IMAGE_DIMENSION
    ) & header.height.between(1, _MAX_IMAGE_DIMENSION)
    return (
        header.magic.isin(*magic_numbers)
        & has_valid_size
        & header.max_value.between(1, _MAX_SAMPLE_VALUE)
    )


def with_image_metadata(profiles: DataFrame) -> DataFrame:
    """Parse each image header into ``image.metadata``, recording any failure in ``parse_error``.

    The error codes are 'no_image', 'bad_base64', 'short_header' and 'bad_number'. No rows are dropped.
    """
    parse_error = (
        when(isnull("image.data"), "no_image")
        .when(isnull("_picture"), "bad_base64")
        .when(col("_header") == "", "short_header")
        .when(isnull("_metadata"), "bad_number")
    )
    image = col("image").withField("metadata", col("_metadata"))
    parsed = _with_header(profiles).withColumns(
        {"image": image, "parse_error": parse_error}
    )
    return parsed.select(*profiles.columns, "parse_error")


def with_thumbnails(profiles: DataFrame) -> DataFrame:
    """Replace ``image`` with ``status``, ``brightness`` and an 8x8 ``thumbnail``.

    The status is 'unreadable' if there is no valid greyscale or colour header, 'bad_pixels' if the
    samples do not match the header, and 'ok' otherwise. Brightness and thumbnail are null unless the
    status is 'ok'. No rows are dropped.
    """
    is_valid = _has_valid_header("P2", "P3", "P5", "P6")
    raster = when(is_valid, substr("_picture", length("_header") + 2))
    status = (
        when(isnotnull("_shrunk"), "ok")
        .when(is_valid, "bad_pixels")
        .otherwise("unreadable")
    )
    resized = _with_header(profiles).withColumn(
        "_shrunk", make_thumbnail(col("_metadata"), raster)
    )
    return resized.select(
        *profiles.drop("image").columns, status.alias("status"), "_shrunk.*"
    )


def image_format_summary(profiles: DataFrame) -> DataFrame:
    """Aggregate image counts and sizes by state and format. Unreadable images have a null ``magic``."""
    headers = _with_header(profiles).select("address.state", "_metadata.*")
    return headers.groupBy("state", "magic").agg(
        F.count("*").alias("profile_count"),
        F.max("width").alias("max_width"),
        F.max("height").alias("max_height"),
        avg(col("width").cast("double") * col("height")).alias("mean_pixels"),
        count_if(col("max_value") > 255).alias("deep_count"),
    )


def image_payload_check(profiles: DataFrame) -> DataFrame:
    """Compare the expected and actual payload size of each binary image with a valid header."""
    actual_bytes = greatest(length("_picture") - length("_header") - 1, lit(0))
    binary_images = _with_header(profiles).filter(_has_valid_header("P5", "P6"))
    images = binary_images.select(
        "record_id", "_metadata.*", actual_bytes.cast("bigint").alias("found_bytes")
    )
    channels = when(col("magic") == "P6", 3).otherwise(1)
    bytes_per_sample = when(col("max_value") > 255, 2).otherwise(1)
    expected_bytes = col("width") * col("height") * channels * bytes_per_sample
    status = (
        when(col("found_bytes") == expected_bytes, "complete")
        .when(col("found_bytes") < expected_bytes, "truncated")
        .otherwise("oversized")
    )
    return images.select(
        "record_id",
        "magic",
        expected_bytes.alias("expected_bytes"),
        "found_bytes",
        status.alias("status"),
    )


def find_missing_fields(records: DataFrame, key: str = "record_id") -> DataFrame:
    """List the paths of each record's null fields, including nested fields.

    A null parent is reported without its children. ``missing_count`` exceeds 1 only inside an array,
    whose elements have the path ``<array>[]``.
    """
    checks = [
        struct(lit(path).alias("field_path"), count.alias("missing_count"))
        for field in records.schema
        if field.name != key
        for path, count in _null_counts(field.name, array(field.name), field.dataType)
    ]
    return records.select(key, inline(array(*checks))).filter(col("missing_count") > 0)


def _null_counts(
    path: str, values: Column, data_type: DataType
) -> Iterator[tuple[str, Column]]:
    """Yield the path and null count of a record's ``values``, then recurse into nested types."""
    non_null = array_compact(values)
    yield path, size(values) - size(non_null)
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _null_counts(
                f"{path}.{field.name}", non_null[field.name], field.dataType
            )
    elif isinstance(data_type, ArrayType):
        yield from _null_counts(f"{path}[]", flatten(non_null), data_type.elementType)


def explode_phones(profiles: DataFrame) -> DataFrame:
    """Return one flat row per phone entry. ``phone_no`` starts at 1, or is 0 if a profile has none."""
    exploded = profiles.select(
        "*", posexplode_outer("phone_numbers").alias("position", "phone")
    )
    return exploded.select(
        "record_id",
        zeroifnull(col("position") + 1).alias("phone_no"),
        "first_name",
        "last_name",
        "address.city",
        "address.state",
        "address.postal_code",
        col("phone.type").alias("phone_type"),
        col("phone.number").alias("phone_number"),
    )
