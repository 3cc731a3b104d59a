"""Matrices stored as headerless CSV: each line is a row index followed by that row's cells."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    max_by,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from tillworks.functions.evaluation import evaluate_once
from tillworks.matrices import dense
from tillworks.workspace import stored

# An index of up to nine digits, then only commas and numeric characters. The cast validates the rest.
_LINE_PATTERN = r"^\d{1,9}(?:,[\d,.eE+-]*+)?\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into ``width`` and, if all values are finite, ``row_index`` and ``cells``.

    The width is the number of fields after the first, or null for an empty line.
    """
    line = col("raw_line")
    numbers = col("numbers")
    parsed = when(line.rlike(_LINE_PATTERN), split(line, ",").try_cast("array<double>"))
    # arrays_overlap returns null rather than false when a cell failed the cast.
    is_finite = ~arrays_overlap(numbers, lit([float("inf"), float("-inf")]))
    columns = {
        "width": when(
            line != "", coalesce(array_size(numbers) - 1, _count_commas(line))
        ),
        "row_index": when(is_finite, numbers[0].cast("bigint")),
        "cells": when(is_finite, F.slice(numbers, 2, size(numbers))),
    }
    return (
        lines.withColumn("numbers", evaluate_once(parsed))
        .withColumns(columns)
        .drop("numbers")
    )


def _count_commas(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(",")))


def infer_width(lines: DataFrame) -> int:
    """Return the most common ``raw_line`` width (the largest on ties), or 0 if all lines are empty."""
    widths = (
        lines.filter("raw_line != ''")
        .groupBy(_count_commas(col("raw_line")).alias("width"))
        .count()
    )
    return widths.agg(max_by("width", struct("count", "width"))).first()[0] or 0


@dataclass(frozen=True)
class MatrixFile:
    """A parsed matrix file. A valid line has a row index and exactly ``width`` cells."""

    parsed: DataFrame
    width: int

    def matrix(self) -> dense.DenseMatrix:
        """Build a matrix from the valid lines, summing lines with the same row index."""
        return dense.DenseMatrix.from_addends(
            self.parsed.filter(self._is_good()), self.width
        )

    def height(self) -> int:
        """Return the highest valid row index plus one."""
        return (
            self.parsed.filter(self._is_good()).agg(F.max("row_index") + 1).first()[0]
            or 0
        )

    def without_good_text(self) -> DataFrame:
        """Return the parsed lines with ``raw_line`` set to null where valid, halving the cache size."""
        return self.parsed.withColumn(
            "raw_line", when(~self._is_good(), col("raw_line"))
        )

    def bad_lines(self) -> DataFrame:
        """Return the ``raw_line`` of each invalid line."""
        return self.parsed.filter(~self._is_good()).select("raw_line")

    def _is_good(self) -> Column:
        return isnotnull("row_index") & col("width").eqNullSafe(self.width)


def multiply(left: MatrixFile, right: MatrixFile) -> dense.DenseMatrix:
    """Return the matrix product, including zero rows. Fail fast with ValueError on a shape mismatch."""
    right_height = right.height()
    if left.width != right_height:
        raise ValueError(
            f"the left matrix has {left.width} columns, but the right {right_height} rows"
        )
    # The product has the left matrix's indices, so storing it avoids reparsing that file for its height.
    rows = stored(dense.multiply(left.matrix(), right.matrix()).rows, "product")
    (height,) = rows.agg(zeroifnull(F.max("row_index") + 1)).first()
    return dense.DenseMatrix(rows, right.width).with_zero_rows(height)


def check_files(left_lines: DataFrame, right_lines: DataFrame) -> DataFrame:
    """Report two files' shapes, invalid lines, duplicate and missing rows, and shape compatibility."""
    profiles = _profile_file(left_lines, "left").union(
        _profile_file(right_lines, "right")
    )
    shapes = col("shapes")
    return profiles.agg(sort_array(collect_list(struct("*"))).alias("shapes")).select(
        inline(shapes),
        (shapes[0]["col_count"] == shapes[1]["row_count"]).alias("shapes_fit"),
    )


def _profile_file(lines: DataFrame, name: str) -> DataFrame:
    """Profile a file in one pass: compute statistics per width, then select the most common width."""
    has_index = isnotnull("row_index")
    stats_by_width = (
        parse_lines(lines)
        .groupBy("width", "row_index")
        .agg(count("*").alias("lines"))
        .groupBy("width")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(when(has_index, col("lines"))).alias("good_lines"),
            (F.max("row_index") + 1).alias("row_count"),
            count("row_index").alias("present_rows"),
            count_if(has_index & (col("lines") > 1)).alias("repeated_rows"),
        )
    )
    frequency_key = when(isnotnull("width"), struct("lines", "width"))
    summary = stats_by_width.agg(
        zeroifnull(F.sum("lines")).alias("line_count"),
        max_by(struct("*"), frequency_key).alias("usual"),
    )

    def get_stat(field: str) -> Column:
        return zeroifnull(col("usual")[field])

    return summary.select(
        lit(name).alias("matrix"),
        "line_count",
        (col("line_count") - get_stat("good_lines")).alias("bad_lines"),
        get_stat("row_count").alias("row_count"),
        get_stat("width").alias("col_count"),
        get_stat("repeated_rows").alias("repeated_rows"),
        (get_stat("row_count") - get_stat("present_rows")).alias("absent_rows"),
    )
