"""Tests for parsing raw order and profile feeds, using Python's JSON parser as the reference."""

import random

import pytest

from tests import brute_force
from tests.brute_force import (
    matches_type,
    parse_json_object,
    get_parse_status,
    to_json_text,
)
from tests.odd_tables import EDGE_CASE_PROFILE_LINES, ORDER_LINES, mutate_texts
from tests.support import assert_same_rows, write_feed_files, read_records, write_lines
from tillworks import queries
from tillworks.jobs import product_ranking
from tillworks.loads import feeds
from tillworks.sources import schemas
from tillworks.sources.files import create_local_dataframe
from tillworks.sources.json_lines import parse_lines


@pytest.mark.parametrize(
    ("samples", "schema", "types"),
    [
        (ORDER_LINES, schemas.ORDER_FEED, brute_force.ORDER_TYPES),
        (EDGE_CASE_PROFILE_LINES, schemas.PROFILE_FEED, brute_force.PROFILE_TYPES),
    ],
    ids=["orders", "profiles"],
)
def test_corrupted_lines_get_expected_parse_status(spark, samples, schema, types):
    insertions = [*'{}[]",:\\-+.e0 \t\x00/', '""', "[]", "{}", "null", "},{", "/**/"]
    lines = mutate_texts(random.Random(6), samples, insertions, 20_000)
    parsed_df = parse_lines(
        create_local_dataframe(spark, zip(lines), "raw_line string"), schema
    )
    expected = [(line, get_parse_status(line, types)) for line in lines if line.strip()]
    assert_same_rows(parsed_df.select("raw_line", "status"), expected)


def test_numbers_in_string_fields_keep_original_formatting(spark):
    orders = [
        '{"id": 1.50, "client_id": "1.50 \\" 2", "product_id": [1e2,{"id":-0.10}], "total": 1.50}'
    ]
    parsed_df = parse_lines(
        create_local_dataframe(spark, zip(orders), "raw_line string"),
        schemas.ORDER_FEED,
    )
    assert parsed_df.first().record == (
        "1.50",
        '1.50 " 2',
        '[1e2,{"id":-0.10}]',
        None,
        1.5,
        None,
    )

    profiles = [
        '{"age": 7, "address": {"c\\u0069ty": 1E2}, "phoneNumbers": [null, {"number": 555.0100}]}'
    ]
    parsed_df = parse_lines(
        create_local_dataframe(spark, zip(profiles), "raw_line string"),
        schemas.PROFILE_FEED,
    )
    assert parsed_df.first().record[3:] == (
        7,
        (None, "1E2", None, None),
        [None, (None, "555.0100")],
        None,
    )


def test_every_order_line_is_loaded_or_quarantined(spark, data_dir, tmp_path):
    feed = read_records(data_dir, "order_feed")
    result = feeds.load_order_files(
        spark, write_feed_files(tmp_path / "in", feed), f"{tmp_path}/out"
    )
    assert_same_rows(result.all_lines(), brute_force.expected_order_lines(feed))
    assert result.quarantined.columns == ["file_name", "status", "raw_line"]


def test_preview_reads_only_first_shards(spark, data_dir, tmp_path):
    feed = read_records(data_dir, "order_feed")
    # Deliberately corrupt shard: reading it would fail the job.
    (tmp_path / "z-00001.jsonl.gz").write_bytes(b"not gzip")
    preview_df = product_ranking.preview_ranking(
        spark, write_feed_files(tmp_path, feed)
    )
    assert_same_rows(
        preview_df, brute_force.expected_feed_totals(feed, "00000.jsonl.gz")
    )


def test_schema_is_inferred_from_all_lines(spark, data_dir):
    completed_file_rows = (
        row
        for row in read_records(data_dir, "order_feed")
        if row["file_name"].endswith(".gz")
    )
    fields = (
        field
        for row in completed_file_rows
        for field in (parse_json_object(row["raw_line"]) or {}).items()
    )
    type_checks = {
        "bigint": lambda value: matches_type(value, int),
        "double": lambda value: matches_type(value, float),
        "boolean": lambda value: isinstance(value, bool),
        "array": lambda value: isinstance(value, list),
        "struct": lambda value: isinstance(value, dict),
    }
    known_fields = {"id", "client_id", "product_id", "quantity", "total", "timestamp"}
    expected = []
    for name, occurrences in brute_force.group_by(
        fields, lambda field: field[0]
    ).items():
        values = [value for _, value in occurrences if value is not None]
        matching_types = (
            type_name
            for type_name, check in type_checks.items()
            if values and all(map(check, values))
        )
        expected.append(
            (name, next(matching_types, "string"), len(values), name in known_fields)
        )
    assert_same_rows(queries.order_feed_schema(spark, data_dir), expected)


def test_every_profile_line_is_loaded_or_quarantined(spark, data_dir):
    def len_or_none(value):
        return None if value is None else len(value)

    def build_expected_row(line_id, raw_line):
        status = get_parse_status(raw_line, brute_force.PROFILE_TYPES)
        person = parse_json_object(raw_line) if status == "ok" else {}
        address = person.get("address") or {}
        image = person.get("image") or {}
        return (
            line_id,
            status,
            to_json_text(person.get("firstName")),
            to_json_text(person.get("lastName")),
            person.get("isAlive"),
            person.get("age"),
            to_json_text(address.get("city")),
            address.get("postalCode"),
            len_or_none(person.get("phoneNumbers")),
            len_or_none(to_json_text(image.get("data"))),
        )

    lines = [
        row for row in read_records(data_dir, "profile_feed") if row["raw_line"].strip()
    ]
    assert_same_rows(
        queries.profile_feed_load(spark, data_dir),
        [build_expected_row(**row) for row in lines],
    )


def test_profile_load_preserves_nested_fields(spark, tmp_path):
    lines = [
        '{"address": {"city": "Ely"}, "phoneNumbers": [{"type": "home"}]}',
        '{"age": "x"}',
    ]
    input_dir = write_lines(tmp_path / "in" / "a.jsonl.gz", lines)
    accepted_df, quarantined_df = feeds.load_profile_files(
        spark, input_dir, f"{tmp_path}/out"
    )
    assert_same_rows(
        accepted_df.select("address.city", "phoneNumbers.type"), [("Ely", ["home"])]
    )
    assert_same_rows(quarantined_df, [("a.jsonl.gz", "bad_type", lines[1])])
