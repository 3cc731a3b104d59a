"""Test helpers for building inputs and comparing results."""

import csv
import gzip
import json
import math
from collections.abc import Iterable
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillworks.sources import schemas
from tillworks.sources.files import create_local_dataframe


def make_order(**overrides) -> dict:
    """Build an order record from valid defaults and the given overrides."""
    return {
        "id": "o1",
        "client_id": "c1",
        "product_id": "p1",
        "quantity": 1,
        "total": 1.0,
        "ordered_at": "2024-01-01T10:00:00",
        "delivered_on": date(2024, 1, 2),
    } | overrides


def make_client(**overrides) -> dict:
    """Build a client record from valid defaults and the given overrides."""
    return {
        "id": "c1",
        "name": "Ada",
        "gender": "other",
        "country": "Peru",
        "registration_date": "2023-01-01",
        "delivered_on": date(2023, 1, 2),
    } | overrides


def orders_table(spark: SparkSession, *orders: dict) -> DataFrame:
    return create_local_dataframe(
        spark, (row.values() for row in orders), schemas.CLIENT_ORDERS
    )


def clients_table(spark: SparkSession, *clients: dict) -> DataFrame:
    return create_local_dataframe(
        spark, (row.values() for row in clients), schemas.SHOP_CLIENTS
    )


def read_records(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table as a list of dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file, gzipped if it has a ``.gz`` suffix, and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if ".gz" in path.suffixes else content)
    return str(path.parent)


def write_json_shards(
    folder: Path, rows: list[dict], prefix: str = "drop", shards: int = 2
) -> str:
    """Write rows as a batch of gzipped JSON Lines shards and return the directory."""
    for shard in range(shards):
        lines = (json.dumps(row, default=str) for row in rows[shard::shards])
        write_lines(folder / f"{prefix}-{shard:05d}.jsonl.gz", lines)
    return str(folder)


def write_feed_files(folder: Path, feed: list[dict]) -> str:
    """Write each ``raw_line`` to its ``file_name`` and return the directory."""
    folder.mkdir(exist_ok=True)
    for name in {line["file_name"] for line in feed}:
        write_lines(
            folder / name,
            (line["raw_line"] for line in feed if line["file_name"] == name),
        )
    return str(folder)


def list_part_files(folder: str | Path) -> list[Path]:
    return sorted(Path(folder).glob("part-*"))


def read_csv_records(folder: str | Path) -> list[dict]:
    """Read CSV part files with headers in file name order, without Spark."""
    records = []
    for path in list_part_files(folder):
        with path.open(newline="", encoding="utf-8") as file:
            records.extend(csv.DictReader(file))
    return records


def read_json_records(folder: str | Path) -> list[dict]:
    return [
        json.loads(line)
        for path in list_part_files(folder)
        for line in path.read_bytes().splitlines()
    ]


def snapshot(folder: str | Path) -> dict[Path, int]:
    """Map every file under a directory to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def plan(df: DataFrame) -> str:
    """Return the full, formatted physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written."""

    def count_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_subtree(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_subtree(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def to_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order. Floats may differ by ``tolerance`` (absolute) or 1e-12 (relative)."""
    actual_rows, expected_rows = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    differences = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not _is_close(*pair, tolerance)
    ]
    assert not differences, f"found and wanted: {differences[:3]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows and wanted {len(expected_rows)}"


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert_same_rows(df, expected)


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-12, abs_tol=tolerance
        )
    return actual == expected
