"""Pure-Python reference implementations of the scalar rules, used to verify the Spark expressions."""

import base64
import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

import numpy as np

from tests.support import read_records

# JSON types declared by the feed schemas. String fields accept any value.
ORDER_TYPES = {"quantity": int, "total": float}
PROFILE_TYPES = {
    "isAlive": bool,
    "age": int,
    "address": {"postalCode": int},
    "phoneNumbers": [{}],
    "image": {},
}


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def nulls_first_key(*values) -> list[tuple]:
    return [(value is not None, value) for value in values]


def sum_or_null(values: Iterable) -> int | None:
    """Sum the non-null values, or return None if there are none."""
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def parse_timestamp(text: str | None) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?", text or "", re.A
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def amount_to_cents(amount: float | None) -> int | None:
    if amount is None or not math.isfinite(amount):
        return None
    return int((Decimal(repr(amount)) * 100).to_integral_value(ROUND_HALF_UP))


def read_orders_with_valid_time(data_dir: str, *required_cols: str) -> list[dict]:
    """Return the orders with a valid ``time`` and no nulls in ``required_cols``."""
    orders = (
        row | {"time": parse_timestamp(row["ordered_at"])}
        for row in read_records(data_dir, "client_orders")
    )
    return [
        row
        for row in orders
        if all(row[name] is not None for name in ("time", *required_cols))
    ]


def month_of(row: dict) -> int:
    return row["time"].year * 12 + row["time"].month


class ParsedImage(NamedTuple):
    error: str | None
    header: tuple = (None, None, None, None)
    payload: bytes = b""


def parse_image(data: str | None) -> ParsedImage:
    if data is None:
        return ParsedImage("no_image")
    encoded = re.sub("[\r\n]", "", data)
    try:
        content = base64.b64decode(encoded + "=" * (-len(encoded) % 4), validate=True)
    except ValueError:
        return ParsedImage("bad_base64")
    ascii_prefix = re.match(rb"[\x00-\x7f]*", content)[0]
    without_comments = re.sub(
        rb"#[^\n]*", lambda comment: b" " * len(comment[0]), ascii_prefix
    )
    tokens = list(re.finditer(rb"\S+", without_comments))[:4]
    if len(tokens) < 4:
        return ParsedImage("short_header")
    magic, *numbers = (token[0].decode() for token in tokens)
    if not all(
        re.fullmatch(r"[+-]?\d+", number) and matches_type(int(number), int)
        for number in numbers
    ):
        return ParsedImage("bad_number")
    return ParsedImage(
        None, (magic, *map(int, numbers)), content[tokens[3].end() + 1 :]
    )


def parse_json_object(line: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def matches_type(value, schema) -> bool:
    if value is None:
        return True
    if isinstance(schema, dict):
        return type(value) is dict and all(
            matches_type(value.get(name), schema[name]) for name in schema
        )
    if isinstance(schema, list):
        return type(value) is list and all(
            matches_type(item, schema[0]) for item in value
        )
    if schema is int:
        return type(value) is int and -(2**63) <= value < 2**63
    return type(value) in ((int, float) if schema is float else (schema,))


def get_parse_status(line: str, schema: dict) -> str:
    record = parse_json_object(line)
    return (
        "malformed"
        if record is None
        else "ok" if matches_type(record, schema) else "bad_type"
    )


def to_json_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def expected_feed_totals(feed: list[dict], suffix: str) -> list[tuple]:
    """Return units, line count and file count per product for valid lines in files ending in ``suffix``."""
    valid_records = [
        parse_json_object(line["raw_line"]) | {"file": line["file_name"]}
        for line in feed
        if line["file_name"].endswith(suffix)
        and get_parse_status(line["raw_line"], ORDER_TYPES) == "ok"
    ]
    totals = []
    for product, lines in group_by(
        valid_records, lambda line: to_json_text(line.get("product_id"))
    ).items():
        units = [line["quantity"] for line in lines if line.get("quantity") is not None]
        files = {line["file"] for line in lines}
        totals.append((product, sum(units) if units else None, len(lines), len(files)))
    return totals


def expected_order_lines(feed: list[dict]) -> list[tuple]:
    """Return the file name, status, six typed fields and rejected text per non-blank ``.jsonl.gz`` line."""
    parsed_rows = []
    for file_name, line in ((row["file_name"], row["raw_line"]) for row in feed):
        if not file_name.endswith(".jsonl.gz") or not line.strip():
            continue
        status, record = (
            get_parse_status(line, ORDER_TYPES),
            parse_json_object(line) or {},
        )
        raw_timestamp = to_json_text(record.get("timestamp"))
        if (
            status == "ok"
            and raw_timestamp is not None
            and parse_timestamp(raw_timestamp) is None
        ):
            status = "bad_time"
        keys = (
            to_json_text(record.get(key)) for key in ("id", "client_id", "product_id")
        )
        values = (
            *keys,
            record.get("quantity"),
            record.get("total"),
            parse_timestamp(raw_timestamp),
            None,
        )
        parsed_rows.append(
            (file_name, status, *(values if status == "ok" else [None] * 6 + [line]))
        )
    return parsed_rows


def expected_feed_images(feed: list[dict]) -> list[tuple]:
    """Return the line id, image header and parse error for each non-blank profile line."""
    image_rows = []
    for line in (line for line in feed if line["raw_line"].strip()):
        record = parse_json_object(line["raw_line"])
        image = (record or {}).get("image")
        data = to_json_text(image.get("data")) if isinstance(image, dict) else None
        parsed_image = ParsedImage("malformed") if record is None else parse_image(data)
        image_rows.append((line["line_id"], *parsed_image.header, parsed_image.error))
    return image_rows


def read_matrix_rows(data_dir: str, table: str, width: int) -> dict[int, np.ndarray]:
    rows = defaultdict(lambda: np.zeros(width))
    row_pattern = re.compile(
        rf"\d{{1,9}}(,[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?){{{width}}}"
    )
    for line in (row["raw_line"] for row in read_records(data_dir, table)):
        if row_pattern.fullmatch(line):
            index, *cells = map(float, line.split(","))
            if np.isfinite(cells).all():
                rows[int(index)] += cells
    return dict(rows)


def read_sparse_cells(data_dir: str) -> dict[tuple[int, int], float]:
    cells = defaultdict(float)
    for row, column, value in (
        entry.values() for entry in read_records(data_dir, "matrix_entries")
    ):
        if None not in (row, column, value) and math.isfinite(value):
            cells[row, column] += value
    return {cell: value for cell, value in cells.items() if value}
