"""Numbered attempts: each run of a job writes its reports under ``<output>/attempt-<number>``."""

import logging
import time
from collections.abc import Callable
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from tillworks import filesystem
from tillworks.sinks.files import write_csv

log = logging.getLogger(__name__)


class IfExists(StrEnum):
    """What to do when an attempt's directory already exists."""

    REFUSE = "refuse"
    RESUME = "resume"
    OVERWRITE = "overwrite"


class Attempt:
    """Context manager that writes one attempt's reports and marks it complete on success.

    Resuming an interrupted attempt skips its completed reports and rewrites the rest. A completed
    attempt can only be rerun in overwrite mode. Other attempts are never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        number: int,
        if_exists: IfExists = IfExists.REFUSE,
    ):
        self.spark = spark
        self.folder = f"{output}/attempt-{number}"
        self.if_exists = IfExists(if_exists)
        self.written: list[str] = []

    def __enter__(self) -> "Attempt":
        if self.if_exists is not IfExists.RESUME:
            filesystem.prepare_output_path(
                self.spark, self.folder, self.if_exists is IfExists.OVERWRITE
            )
        elif filesystem.is_complete(self.spark, self.folder):
            raise FileExistsError(f"{self.folder} is complete already")
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            filesystem.mark_complete(self.spark, self.folder)

    def path(self, report_name: str) -> str:
        """Return the output directory for a report."""
        return f"{self.folder}/{report_name}"

    def write(
        self,
        report_name: str,
        df: DataFrame,
        writer: Callable[..., None] = write_csv,
        **options,
    ) -> None:
        """Call ``writer(df, path, **options)``, unless a previous run completed the report."""
        path = self.path(report_name)
        if filesystem.is_complete(self.spark, path):
            log.info("kept %s from an earlier start", path)
            return
        start_time = time.perf_counter()
        filesystem.prepare_output_path(self.spark, path, overwrite=True)
        writer(df, path, **options)
        filesystem.mark_complete(self.spark, path)
        self.written.append(report_name)
        log.info("wrote %s in %.1f s", path, time.perf_counter() - start_time)
