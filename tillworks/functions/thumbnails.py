"""Greyscale thumbnails of PGM and PPM images, computed with NumPy on Arrow batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def make_thumbnail(metadata: Column, raster: Column, size: int = 8) -> Column:
    """Return a struct of an image's ``brightness`` (0 to 1) and greyscale ``thumbnail`` (0 to 255).

    The thumbnail is a ``size`` by ``size`` grid of equal cells in row-major order. Each value is the
    unweighted mean of all pixels that overlap the cell, rounded down.

    ``raster`` holds the bytes that follow a valid header. The result is null if it is null, has too
    few samples, or has samples that are non-numeric or exceed the header's maximum value.
    """
    result_type = pa.struct(
        {"brightness": pa.float64(), "thumbnail": pa.list_(pa.int32())}
    )

    def read_samples(
        raster: bytes, is_ascii: bool, sample_count: int, max_value: int
    ) -> np.ndarray:
        if not is_ascii:
            bytes_per_sample = 1 + (max_value > 255)
            return np.frombuffer(
                raster,
                f">u{bytes_per_sample}",
                min(sample_count, len(raster) // bytes_per_sample),
            )
        tokens = raster.split(None, sample_count)[:sample_count]
        # Six significant digits are enough to detect an out-of-range sample.
        return np.array(
            [int(b"0" + token.lstrip(b"0")[:6]) for token in tokens if token.isdigit()],
            int,
        )

    def split_axis(length: int) -> Iterator[slice]:
        return (
            slice(i * length // size, -(-(i + 1) * length // size)) for i in range(size)
        )

    def process_image(
        raster: bytes, magic: str, width: int, height: int, max_value: int
    ) -> tuple | None:
        sample_count = width * height * (3 if magic in ("P3", "P6") else 1)
        samples = read_samples(raster, magic in ("P2", "P3"), sample_count, max_value)
        if len(samples) < sample_count or samples.max() > max_value:
            return None
        pixels = samples.reshape(height, width, -1)
        cells = (
            pixels[rows, columns]
            for rows in split_axis(height)
            for columns in split_axis(width)
        )
        grey_levels = [
            255 * int(cell.sum()) // (cell.size * max_value) for cell in cells
        ]
        return int(samples.sum()) / (sample_count * max_value), grey_levels

    @arrow_udf("brightness double, thumbnail array<int>")
    def process_batch(headers: pa.Array, rasters: pa.Array) -> pa.Array:
        images = zip(headers.to_pylist(), rasters)
        return pa.array(
            [
                process_image(data.as_py(), **header) if data.is_valid else None
                for header, data in images
            ],
            result_type,
        )

    return process_batch(metadata, raster)
