"""Multiply two matrices that are stored as headerless CSV."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.functions import asc

from tillworks import filesystem
from tillworks.matrices import lines
from tillworks.sinks.files import write_sorted
from tillworks.sources.deliveries import QUARANTINE_DIR
from tillworks.workspace import cached


def run(
    spark: SparkSession,
    left: str,
    right: str,
    output: str,
    *,
    left_width: int | None = None,
    right_width: int | None = None,
    in_parts: bool = False,
) -> None:
    """Multiply two CSV matrices, and write the product, including zero rows, as one sorted file.

    Each width defaults to the most common one in its file. Malformed or wrong-width lines are
    quarantined in ``_set_aside/left`` and ``_set_aside/right``. Incompatible shapes raise ValueError
    before anything is written. ``in_parts`` writes ordered part files in parallel instead of one file.
    """
    filesystem.prepare_output_path(spark, output)
    with (
        _cached_matrix_file(spark, left, left_width) as left_file,
        _cached_matrix_file(spark, right, right_width) as right_file,
    ):
        product = lines.multiply(left_file, right_file).to_columns()
        write_sorted(
            product,
            output,
            [asc("index")],
            "csv",
            in_parts=in_parts,
            mark_complete=False,
        )
        left_file.bad_lines().write.text(f"{output}/{QUARANTINE_DIR}/left")
        right_file.bad_lines().write.text(f"{output}/{QUARANTINE_DIR}/right")
    filesystem.mark_complete(spark, output)


@contextmanager
def _cached_matrix_file(
    spark: SparkSession, path: str, width: int | None
) -> Iterator[lines.MatrixFile]:
    raw_lines = spark.read.text(path).toDF("raw_line")
    width = width or lines.infer_width(raw_lines)
    with cached(
        lines.MatrixFile(lines.parse_lines(raw_lines), width).without_good_text()
    ) as parsed:
        yield lines.MatrixFile(parsed, width)
