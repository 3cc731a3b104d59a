"""Parse raw order and profile lines and validate them against their declared schemas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, isnotnull, isnull, when

from tillworks.functions.evaluation import evaluate_once
from tillworks.functions.times import parse_time
from tillworks.sources import schemas
from tillworks.sources.json_lines import (
    BAD_TYPE,
    OK,
    STRICT_JSON_OPTIONS,
    parse_lines,
    parse_object,
)

BAD_TIME = "bad_time"


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse order lines into ``record``, with a typed ``ordered_at``, and add a ``status`` column.

    Extends :func:`~tillworks.sources.json_lines.parse_lines`: a line whose timestamp is present but
    invalid gets the status 'bad_time' and a null record.
    """
    parsed_df = parse_lines(lines, schemas.ORDER_FEED).withColumn(
        "_time", evaluate_once(parse_time(col("record.timestamp")))
    )
    has_invalid_time = isnotnull("record.timestamp") & isnull("_time")
    order = col("record").withField("ordered_at", col("_time")).dropFields("timestamp")
    validated_columns = {
        "record": when(~has_invalid_time, order),
        "status": when(has_invalid_time, BAD_TIME).otherwise(col("status")),
    }
    return parsed_df.withColumns(validated_columns).drop("_time")


def parse_profile_lines_permissive(lines: DataFrame) -> DataFrame:
    """Parse profile lines, keeping the valid fields in ``record`` when a line has a type mismatch.

    Spark can misparse the fields that follow a type mismatch inside an array, so the image field of
    such a line is parsed separately.
    """
    line, status = col("raw_line"), col("status")
    image = parse_object(line, "image struct<data: string>")["image"]
    partial_record = from_json(
        line, schemas.PROFILE_FEED, STRICT_JSON_OPTIONS
    ).withField("image", image)
    record = when(status == OK, col("record")).when(status == BAD_TYPE, partial_record)
    return parse_lines(lines, schemas.PROFILE_FEED).withColumn(
        "record", evaluate_once(record)
    )
