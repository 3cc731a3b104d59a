"""Small edge-case versions of all tables. All values, including corrupt ones, are synthetic test data.

The data is heavily skewed towards one client, one product, one duplicated order and one matrix column.
"""

import base64
import json
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.sources import schemas

NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_KEYS = [
    None,
    "",
    " ",
    "k1",
    "K1",
    "k1 ",
    "é",
    "\uff5e",
    "\U0001f600",
    'a,"b"',
    "null",
]

EDGE_CASE_TEXTS = [
    *EDGE_CASE_KEYS,
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    '""',
    "#hash",
    "name",
    "\ttab",
]

EDGE_CASE_TOTALS = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -0.0,
    2.345,
    2.355,
    0.125,
    -0.125,
    1.005,
    0.004,
]

INVALID_TIMESTAMPS = [
    "",
    "unknown",
    "2023-02-30T10:00:00",
    "2023-02-29T10:00:00",
    "2023-13-01T10:00:00",
    "2023-05-01T24:00:00",
    "2023-05-01T10:60:00",
    "2023-05-01T10:00:60",
    "2023-05-01 10:00:00",
    "2023-05-01T10:00",
    "2023-05-01",
    "2023-5-1T1:2:3.45678",
    "2023-05-01T10:00:00.",
    "2023-05-01T10:00:00.1234567",
    "2023-05-01T10:00:00Z",
    "2023-05-01T10:00:00.5Z",
    "2023-05-01T10:00:00.5+01",
    "2023-05-01T10:00:00+01:00",
    "2023-05-01T10:00:00\n",
    " 2023-05-01T10:00:00",
    "٢٠٢٣-05-01T10:00:00",
    "2999-99-99T00:00:00",
]

# Includes the latest timestamp, both sides of the six-month cutoff before it, and a time in a DST gap.
EDGE_CASE_TIMESTAMPS = [
    "2024-08-31T05:00:00.500",
    "2024-02-29T05:00:00.5",
    "2024-02-29T05:00:00.500000",
    "2024-02-29T05:00:00.499999",
    "2024-03-10T02:30:00",
    "1969-12-31T23:59:59.9",
]


def encoded(picture: bytes) -> str:
    return base64.b64encode(picture).decode()


ENCODED_IMAGES = [
    encoded(b"P6\n2 3\n255\n" + b"\xff" * 18),
    encoded(b"P6 2 3 255\n" + b"a b #\n" * 3),
    encoded(b"P5 # remark\n#\n4\t1\r\n65535 " + b"\x00" * 7),
    encoded(b"P5#tight\n1#\n1 +07\n" + b"\x80\x81"),
    encoded(b"P5 1 1 255#no separator but this"),
    encoded(b"P5 1 1 255\xfe\xff"),
    encoded(b"P5\x0b1\x0c1 255"),
    encoded(b"P6\n#" + b"long " * 3000 + b"\n100000 100000 256\n"),
    encoded(b"P6 0 1 255\n"),
    encoded(b"anything -1 9223372036854775807 0"),
    encoded(b"P6 9223372036854775807 9223372036854775807 255\n"),
    encoded(b"P6 1 9223372036854775808 255"),
    encoded(b"P6 1.0 1 255"),
    encoded(b"P6 wide 1 255"),
    encoded(b"P6 1\x00 1 255"),
    encoded(b"P1 2 2"),
    encoded("P6 # caf\xe9\n1 1 255\n".encode()),
    encoded(b"P3 1 1 255\n1 2").rstrip("="),
    "UDYg\r\nMSAx\nIDI1NQphYmM=\n",
    "UDYg MSAxIDI1NQphYmM=",
    "UDYgMSAxIDI1NQphYmM=UDYg",
    "UDYgMSAxIDI1NQph-_8=",
    "UDYgM",
    "@@@",
    "ü===",
    "",
    None,
]

_VALID_ORDER_PREFIX = '{"id": "o1", "product_id": "p1", "quantity": 2, "total": 3.5'

ORDER_LINES = [
    _VALID_ORDER_PREFIX
    + ', "client_id": " c ", "timestamp": "2024-03-10T02:30:00.25"}',
    _VALID_ORDER_PREFIX + "}",
    _VALID_ORDER_PREFIX + "}",
    _VALID_ORDER_PREFIX + ', "timestamp": "2023-02-30T00:00:00"}',
    _VALID_ORDER_PREFIX + ', "timestamp": ""}',
    _VALID_ORDER_PREFIX + ', "timestamp": 17}',
    _VALID_ORDER_PREFIX
    + ', "gift": true, "tags": [], "box": {}, "note": null, "mixed": 1, "ID": 1}',
    _VALID_ORDER_PREFIX
    + ', "gift": false, "tags": [1, "a"], "box": {"a": [1]}, "mixed": [1]}',
    '{"weight": 1, "points": -9223372036854775808, "huge": 9223372036854775808, "whole": 2.0}',
    '{"weight": 1e2, "points": 0}',
    '{"id":"b","quantity":"x","extra":{"k":1,"k":2}}',
    '{"quoted": "1", "braces": "{}", "word": "true", "a.b": 1e999, "": [], "`": "\\"\\\\"}',
    '  {"id": 7, "product_id": 70, "client_id": true, "total": 4}\t',
    '{"product_id": {"a":[1,2]}, "quantity": -1}',
    '{"product_id": "", "quantity": null, "total": null}',
    '{"product_id": "first", "product_id": "\\u00e9\\n"}',
    "{}",
    '{"quantity": "2"}',
    '{"quantity": ""}',
    '{"quantity": 2.0}',
    '{"quantity": 9223372036854775808}',
    '{"quantity": [1], "product_id": "p1"}',
    '{"total": "3.5"}',
    '{"total": "NaN"}',
    '{"total": true}',
    '{"total": NaN}',
    _VALID_ORDER_PREFIX,
    _VALID_ORDER_PREFIX + "}" + _VALID_ORDER_PREFIX + "}",
    _VALID_ORDER_PREFIX + "}," + _VALID_ORDER_PREFIX + "}",
    _VALID_ORDER_PREFIX + "} trailing",
    _VALID_ORDER_PREFIX + "}]}",
    '{"id":"a"},{"_tillworks_end_of_line":true}]} junk',
    '{"id":"a"}],"items":[{"id":"b"}',
    "[" + _VALID_ORDER_PREFIX + "}]",
    "{'id': 'o1'}",
    '{"quantity": 01}',
    "upload interrupted",
    "null",
    "12",
    '"text"',
    " \t",
    "",
]

EDGE_CASE_PROFILE_LINES = [
    '{"firstName": 5, "lastName": [1], "address": {"city": false}, "phoneNumbers": [null, {}]}',
    '{"address": null, "phoneNumbers": [], "image": {}, "FirstName": "x", "extra": {"age": "x"}}',
    '{"image": {"data": 1234}}',
    '{"image": "UDYg"}',
    '{"image": [{"data": "UDYg"}]}',
    *(
        f'{{{mistyped_field}, "image": {{"data": "{ENCODED_IMAGES[0]}"}}}}'
        for mistyped_field in (
            '"age": "41"',
            '"age": 4.5',
            '"isAlive": "true"',
            '"isAlive": 1',
            '"address": "Mill Lane"',
            '"address": ""',
            '"address": {"postalCode": "123", "city": "Ely"}',
            '"phoneNumbers": {"type": "home"}',
            '"phoneNumbers": ["555", {"type": "home"}]',
            '"phoneNumbers": [[{}], 1]',
        )
    ),
    '{"firstName": "cut',
    "{} {}",
    "[]",
    "plain text",
    "  ",
    "",
]


def mutate_texts(
    rng: random.Random, texts: list[str], insertions: Iterable[str], count: int
) -> list:
    """Sample ``count`` texts and corrupt each with a random insertion, substitution or deletion."""
    fragments, corrupted = ["", *insertions], []
    for text in rng.choices(texts, k=count):
        pos = rng.randint(0, len(text))
        corrupted.append(
            text[:pos] + rng.choice(fragments) + text[pos + rng.randint(0, 1) :]
        )
    return corrupted


def write(data_dir: Path, empty: bool = False) -> str:
    """Write every table to ``data_dir`` as Parquet, with no rows if ``empty`` is set."""
    rng = random.Random(7)
    line_schema = "line_id bigint, raw_line string"
    tables = {
        "client_orders": (
            schemas.CLIENT_ORDERS,
            _make_orders(rng, 1200, products=range(30)),
        ),
        "stock_orders": (
            schemas.STOCK_ORDERS,
            _make_orders(rng, 600, products=range(3, 34)),
        ),
        "shop_clients": (schemas.SHOP_CLIENTS, _make_clients(rng)),
        "order_feed": (f"{line_schema}, file_name string", _make_order_feed()),
        "person_profiles": (schemas.PERSON_PROFILES, _make_profiles(rng)),
        "profile_feed": (line_schema, _make_profile_feed()),
        "matrix_left": (
            line_schema,
            _make_matrix_lines(rng, [*range(2, 60), 5, 5, 70], 32),
        ),
        "matrix_right": (line_schema, _make_matrix_lines(rng, [*range(1, 32), 9], 16)),
        "matrix_entries": (
            "row_index bigint, col_index bigint, cell_value double",
            _make_sparse_entries(rng),
        ),
    }
    for name, (schema, rows) in tables.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        table = pa.Table.from_pylist([] if empty else rows, arrow_schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _maybe_edge_case(rng: random.Random, default, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < 0.15 else default


def _make_orders(rng: random.Random, count: int, products: range) -> list[dict]:
    rows = []
    for i in range(count):
        ordered_at = datetime(2023, 1, 1) + timedelta(
            seconds=rng.randrange(600 * 86_400)
        )
        client_id = rng.choice(["c0", f"c{rng.randrange(60)}", f"c{rng.randrange(60)}"])
        product_id = rng.choice(["p5", *(f"p{n}" for n in rng.sample(products, 2))])
        rows.append(
            {
                "id": _maybe_edge_case(rng, f"o{i}", EDGE_CASE_KEYS),
                "client_id": _maybe_edge_case(rng, client_id, EDGE_CASE_KEYS),
                "product_id": _maybe_edge_case(rng, product_id, EDGE_CASE_KEYS),
                "quantity": _maybe_edge_case(rng, rng.randint(1, 4), [None, 0, -1, -3]),
                "total": _maybe_edge_case(
                    rng, rng.randrange(1, 2000) / 100, EDGE_CASE_TOTALS
                ),
                "ordered_at": _maybe_edge_case(
                    rng,
                    ordered_at.isoformat(),
                    [None, *INVALID_TIMESTAMPS, *EDGE_CASE_TIMESTAMPS * 3],
                ),
                "delivered_on": ordered_at.date()
                + timedelta(_maybe_edge_case(rng, 1, [0, 7, 8, 170])),
            }
        )
    later_delivery = {"delivered_on": date(2025, 3, 1)}
    redelivered = [row | later_delivery for row in rows[:40]]
    corrected = [
        row | overrides | {"quantity": 9}
        for row in rows[30:60]
        for overrides in ({}, later_delivery)
    ]
    product_changed = [
        rows[0] | {"id": "moved", "product_id": "gone"},
        rows[0] | later_delivery | {"id": "moved"},
    ]
    minimal_order = (
        dict.fromkeys(rows[0])
        | later_delivery
        | {"ordered_at": EDGE_CASE_TIMESTAMPS[0]}
    )
    edge_cases = [
        minimal_order | {"product_id": "no figures", "client_id": "c1"},
        minimal_order | {"product_id": "no units", "quantity": 0, "total": 5.0},
        minimal_order
        | {"product_id": "bulk", "quantity": 3_000_000_000, "total": 9e10},
    ]
    return (
        rows
        + redelivered
        + corrected
        + product_changed
        + edge_cases
        + [rows[1]] * (count // 3)
    )


def _make_clients(rng: random.Random) -> list[dict]:
    invalid_dates = [
        None,
        "",
        "2023-02-30",
        "2023-1-5",
        "05/01/2023",
        "2023-01-05T00:00:00",
    ]
    rows = [
        {
            "id": _maybe_edge_case(
                rng, rng.choice(["c1", f"c{i // 3}"]), EDGE_CASE_KEYS[:6]
            ),
            "name": rng.choice(EDGE_CASE_TEXTS),
            "gender": rng.choice(["female", "Female ", "MALE", "other", "", " ", None]),
            "country": rng.choice(
                ["Österreich", " ÖSTERREICH ", "peru", "\tperu", "", None]
            ),
            "registration_date": _maybe_edge_case(
                rng, f"2023-{rng.randint(1, 9):02d}-15", invalid_dates
            ),
            "delivered_on": date(2023, 1, 1) + timedelta(100 * rng.randrange(7)),
        }
        for i in range(3, 220)
    ]
    return rows + rows[:10]


def _make_order_feed() -> list[dict]:
    file_names = [
        "a-00000.jsonl.gz",
        "a-00001.jsonl.gz",
        "b +%-00000.jsonl.gz",
        "c-00000.jsonl.gz.tmp",
    ]
    lines = _add_line_ids(ORDER_LINES * len(file_names))
    return [
        line | {"file_name": file_names[line["line_id"] // len(ORDER_LINES)]}
        for line in lines
    ]


def _make_profiles(rng: random.Random) -> list[dict]:
    home_phone = {"type": "home", "number": "555-0100"}
    phone_lists = [
        None,
        [],
        [home_phone],
        [home_phone, None, home_phone, None],
        [{"type": ""}, {"number": " 1,2"}, {}],
    ]
    addresses = [
        None,
        {},
        {
            "street_address": "1 Mill Lane",
            "city": "Ely",
            "state": "North",
            "postal_code": 12,
        },
        {"city": "", "state": "north"},
    ]
    images = [None, *({"data": image_data} for image_data in ENCODED_IMAGES)]
    return [
        {
            "record_id": record_id,
            "first_name": rng.choice(EDGE_CASE_TEXTS),
            "last_name": rng.choice(EDGE_CASE_TEXTS),
            "is_alive": rng.choice([True, False, None]),
            "age": rng.choice([-1, 30, None]),
            "address": rng.choice(addresses),
            "phone_numbers": rng.choice(phone_lists),
            "image": image,
        }
        for record_id, image in enumerate(images * 2)
    ]


def _make_profile_feed() -> list[dict]:
    person = {
        "firstName": "Zoë",
        "isAlive": True,
        "age": 41,
        "address": {"postalCode": 12},
    }
    valid_lines = [
        json.dumps(person | {"image": {"data": image_data}})
        for image_data in ENCODED_IMAGES
    ]
    return _add_line_ids(valid_lines + EDGE_CASE_PROFILE_LINES)


def _make_matrix_lines(
    rng: random.Random, indices: list[int], width: int
) -> list[dict]:
    def make_line(index, first_cell="0", length=width) -> str:
        formats = ("{:.0f}", "{:.3f}", "{:+.2E}")
        cells = (
            rng.choice(formats).format(rng.gauss(0, 9 / i)) for i in range(1, length)
        )
        return ",".join([str(index), first_cell, *cells])

    valid_lines = [make_line(index) for index in indices]
    invalid_cells = [
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        " 1",
        "1d",
        "0x1p1",
        "1e",
        "-",
        "1.2.3",
    ]
    invalid_indices = ["", "-1", "+99", "99.0", "1234567890"]
    invalid_lines = [
        *(make_line(99, cell) for cell in invalid_cells),
        *(make_line(index) for index in invalid_indices),
        make_line(99, length=width - 1),
        make_line(99, length=width + 1),
        make_line(99) + ",",
        "99",
        "",
    ]
    return _add_line_ids(
        [*valid_lines, valid_lines[0], make_line("007"), *invalid_lines]
    )


def _make_sparse_entries(rng: random.Random) -> list[dict]:
    random_entries = [
        (rng.randrange(40), rng.choice([0, *rng.sample(range(40), 2)]), value / 4)
        for value in rng.choices(range(-4, 9), k=200)
    ]
    dense_row = [(0, column, 0.5) for column in range(40)]
    chain = [(index + 1, index, 1.0) for index in range(100, 160)]
    cancelling_entries = [
        (50, 100, 1.5),
        (50, 100, -1.5),
        (60, 61, 1.0),
        (60, 62, 1.0),
        (61, 63, 2.0),
    ]
    edge_cases = [
        (62, 63, -2.0),
        (70, 70, 3.0),
        (-5, 2**40, 1.0),
        (None, 1, 1.0),
        (1, None, 1.0),
    ]
    invalid_or_zero = [(80, 1, value) for value in (None, NAN, INFINITY, 0.0)]
    entries = (
        random_entries
        + dense_row
        + chain
        + cancelling_entries
        + edge_cases
        + invalid_or_zero
    )
    return [
        dict(zip(("row_index", "col_index", "cell_value"), entry)) for entry in entries
    ]


def _add_line_ids(lines: list[str]) -> list[dict]:
    return [
        {"line_id": line_id, "raw_line": line} for line_id, line in enumerate(lines)
    ]
