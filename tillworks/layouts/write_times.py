"""Benchmark table write time across output file counts."""

import math
import statistics
import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillworks import filesystem
from tillworks.sinks.files import write_csv
from tillworks.sources.files import create_local_dataframe
from tillworks.workspace import scratch_folder

# File counts compared by the write benchmarks.
FILE_COUNTS = (10, 150, 800)

# Larger files are slow for a single task to write, retry and read back.
_MAX_FILE_BYTES = 1 << 30

_RECOMMENDATION_SCHEMA = (
    "files int, trials int, median_millis bigint, fastest_millis bigint, slowest_millis bigint, "
    "mean_file_bytes bigint, recommended boolean"
)


def timed_write(df: DataFrame, path: str, num_files: int) -> int:
    """Write up to ``num_files`` evenly sized CSV files and return the scan-to-commit time in ms."""
    start_time = time.perf_counter()
    write_csv(df.repartition(num_files), path)
    return math.ceil((time.perf_counter() - start_time) * 1000)


def min_file_count(table_bytes: int, cores: int) -> int:
    """Return the starting file count: a quarter of the cores, or more to avoid oversized files."""
    return max(1, cores // 4, math.ceil(table_bytes / _MAX_FILE_BYTES))


def search_file_counts(
    time_write: Callable[[int], int], min_files: int, trials: int, tolerance: float
) -> dict[int, list[int]]:
    """Search for the fastest file count using few writes, and return the timings for each count.

    The count doubles until the write time regresses significantly or fails to improve significantly
    twice in a row. Counts close to the best are then rerun in alternating order, so transient cluster
    load affects them equally. If only one candidate remains, it is rerun at most once.
    """
    timings = {min_files: [time_write(min_files)]}
    num_files = min_files
    stalled_steps = 0
    while stalled_steps < 2:
        (best,), num_files = min(timings.values()), 2 * num_files
        timings[num_files] = [elapsed := time_write(num_files)]
        if elapsed > best * (1 + 2 * tolerance):
            break
        stalled_steps = 0 if elapsed * (1 + tolerance) < best else stalled_steps + 1

    (best,) = min(timings.values())
    candidates = [
        n for n, (elapsed,) in timings.items() if elapsed <= best * (1 + 2 * tolerance)
    ]
    for trial in range(1, trials if len(candidates) > 1 else min(trials, 2)):
        for num_files in sorted(candidates, reverse=trial % 2 == 1):
            timings[num_files].append(time_write(num_files))
    return timings


def choose_file_count(medians: dict[int, float], tolerance: float) -> int:
    """Return the lowest count within ``tolerance`` of the best time; fewer files are cheaper to read."""
    max_millis = min(medians.values()) * (1 + tolerance)
    return min(
        num_files for num_files, millis in medians.items() if millis <= max_millis
    )


def recommend_file_count(
    df: DataFrame, trials: int = 3, tolerance: float = 0.1
) -> DataFrame:
    """Benchmark full-table writes with :func:`search_file_counts` and recommend a file count.

    An initial untimed write warms up the cluster and measures the table size. Each trial's output is
    deleted before the next trial starts.
    """
    spark = df.sparkSession
    with scratch_folder(spark, "write-trial") as temp_dir:
        write_csv(df, f"{temp_dir}/rows")
        table_bytes = filesystem.size_in_bytes(spark, temp_dir)

    def time_write(num_files: int) -> int:
        with scratch_folder(spark, "write-trial") as temp_dir:
            return timed_write(df, f"{temp_dir}/rows", num_files)

    min_files = min_file_count(table_bytes, spark.sparkContext.defaultParallelism)
    timings = search_file_counts(time_write, min_files, trials, tolerance)
    medians = {
        num_files: statistics.median_low(times) for num_files, times in timings.items()
    }
    max_trials = max(map(len, timings.values()))
    recommended_count = choose_file_count(
        {n: medians[n] for n in timings if len(timings[n]) == max_trials}, tolerance
    )
    report_rows = (
        (
            num_files,
            len(times),
            medians[num_files],
            min(times),
            max(times),
            table_bytes // num_files,
            num_files == recommended_count,
        )
        for num_files, times in timings.items()
    )
    return create_local_dataframe(spark, report_rows, _RECOMMENDATION_SCHEMA)
