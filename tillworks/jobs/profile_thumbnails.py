"""Replace each profile image with a greyscale thumbnail and its brightness."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs.profile_images import PROFILE_FILE_GLOB
from tillworks.plans.profiles import with_thumbnails
from tillworks.sinks.files import write_json
from tillworks.sources import schemas
from tillworks.sources.deliveries import sound_copy
from tillworks.sources.files import read_delivery


def run(
    spark: SparkSession, profiles: str, output: str, *, pattern: str = PROFILE_FILE_GLOB
) -> DataFrame:
    """Write the profiles as nested JSON, with a thumbnail and brightness in place of each image."""
    raw_profiles = read_delivery(spark, profiles, schemas.ANY_PROFILE, pattern)
    with sound_copy(raw_profiles, output, "profiles") as valid_profiles:
        return write_thumbnails(valid_profiles, output)


def write_thumbnails(profiles: DataFrame, output: str) -> DataFrame:
    """Write every profile regardless of image ``status``, and return the data read back."""
    thumbnails_df = with_thumbnails(profiles)
    write_json(thumbnails_df, output)
    return profiles.sparkSession.read.schema(thumbnails_df.schema).json(output)
