"""Enrich nested profiles with image header metadata."""

from pyspark.sql import SparkSession

from tillworks.plans.profiles import with_image_metadata
from tillworks.sinks.attempts import Attempt, IfExists
from tillworks.sinks.files import write_json
from tillworks.sources import schemas
from tillworks.sources.deliveries import sound_copy
from tillworks.sources.files import read_delivery

PROFILE_FILE_GLOB = "*.{json,jsonl,json.gz,jsonl.gz}"


def run(
    spark: SparkSession,
    profiles: str,
    output: str,
    attempt: int,
    *,
    pattern: str = PROFILE_FILE_GLOB,
    if_exists: IfExists = IfExists.REFUSE,
) -> Attempt:
    """Write the profiles as nested JSON, with ``image.metadata`` or the reason it is missing.

    Field names may be snake_case (``first_name``) or camelCase (``firstName``), and are preserved.
    """
    raw_profiles = read_delivery(spark, profiles, schemas.ANY_PROFILE, pattern)
    with (
        Attempt(spark, output, attempt, if_exists) as reports,
        sound_copy(raw_profiles, reports.folder, "profiles") as valid_profiles,
    ):
        reports.write("profiles", with_image_metadata(valid_profiles), write_json)
    return reports
