"""Stage delivered files so they are decompressed only once, and quarantine corrupt records."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from tillworks import filesystem
from tillworks.sources.files import CORRUPT_RECORD_COLUMN
from tillworks.workspace import cached, columnar_copy

log = logging.getLogger(__name__)

# The leading underscore makes readers of a job's output skip this directory.
QUARANTINE_DIR = "_set_aside"


@contextmanager
def sound_copy(records: DataFrame, output: str, name: str) -> Iterator[DataFrame]:
    """Yield the valid rows from ``read_delivery``, staged as Parquet for reuse in a ``with`` block.

    Any corrupt records are written to ``<output>/_set_aside/<name>`` if the block succeeds.
    """
    with columnar_copy(records) as staged_df:
        yield sound_rows(staged_df)
        # Parquet statistics answer this check without a data scan.
        if staged_df.filter(isnotnull(CORRUPT_RECORD_COLUMN)).count():
            quarantine_corrupt_records(staged_df, output, name)


def sound_rows(records: DataFrame) -> DataFrame:
    """Return the rows from ``read_delivery`` that match the schema."""
    return records.filter(isnull(CORRUPT_RECORD_COLUMN)).drop(CORRUPT_RECORD_COLUMN)


def quarantine_corrupt_records(records: DataFrame, output: str, name: str) -> None:
    """Write any corrupt records verbatim to ``<output>/_set_aside/<name>``."""
    # Spark disallows JSON queries that reference only the corrupt record column. Caching forces it
    # to parse the other columns too.
    with cached(records.filter(isnotnull(CORRUPT_RECORD_COLUMN))) as corrupt_df:
        if count := corrupt_df.count():
            path = f"{output}/{QUARANTINE_DIR}/{name}"
            filesystem.prepare_output_path(records.sparkSession, path, overwrite=True)
            corrupt_df.select(CORRUPT_RECORD_COLUMN).write.text(path)
            log.warning(
                "%d broken line(s) do not count, and are kept in %s", count, path
            )
