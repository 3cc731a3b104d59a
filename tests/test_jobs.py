"""End-to-end tests for the batch jobs, from input files to output file contents."""

import json
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.odd_tables import ENCODED_IMAGES
from tests.support import (
    assert_same_rows,
    make_client,
    read_csv_records,
    write_json_shards,
    read_json_records,
    make_order,
    list_part_files,
    read_records,
    snapshot,
    write_lines,
)
from tillworks.jobs import (
    calendar_top_ten,
    client_stock_audit,
    exports,
    matrix_product,
    partition_study,
    product_ranking,
    profile_images,
    profile_thumbnails,
    sales_mart,
    spending_reports,
    unit_reports,
)
from tillworks.sinks.files import write_csv
from tillworks.sources import schemas
from tillworks.sources.files import read_csv, read_parquet_table


def read_output_lines(output_dir) -> list[str]:
    return [
        line
        for path in list_part_files(output_dir)
        for line in path.read_text().splitlines()
    ]


def test_ranking_writes_single_sorted_file(spark, as_if_large, tmp_path):
    sales = [("a", 2), ("a", 2), ("A", 9), ("A", -1), (None, 5), ("b", None), ("c", -3)]
    orders_dir = write_json_shards(
        tmp_path / "in",
        [make_order(product_id=key, quantity=units) for key, units in sales],
    )
    product_ranking.run(spark, orders_dir, f"{tmp_path}/out")
    records = read_json_records(tmp_path / "out")
    ranking = [(row.get("product_id"), row.get("orders_count")) for row in records]
    assert ranking == [("A", 8), (None, 5), ("a", 4), ("c", -3), ("b", None)]
    assert len(list_part_files(tmp_path / "out")) == 1
    with pytest.raises(FileExistsError):
        product_ranking.run(spark, orders_dir, f"{tmp_path}/out")


def test_calendar_top_ten_writes_all_38_partitions(spark, tmp_path):
    mondays = ("2024-01-01T10:00:00", "2023-01-02T10:00:00")
    tied_orders = [
        make_order(product_id=f"p{i:02d}", ordered_at=mondays[0]) for i in range(12)
    ]
    top_order = make_order(
        id=None, product_id="p11", client_id="c2", total=20.005, ordered_at=mondays[1]
    )
    orders_dir = write_json_shards(
        tmp_path / "in",
        [*tied_orders, top_order, make_order(quantity=99, ordered_at="soon")],
    )
    attempt = calendar_top_ten.run(spark, orders_dir, f"{tmp_path}/out", 5)

    def read_ranking(report, bucket):
        return read_output_lines(f"{attempt.path(report)}/bucket={bucket}")

    assert len(list(tmp_path.glob("out/attempt-5/*/bucket=*"))) == 38
    assert read_ranking("weekday_total_items", "Monday") == [
        "product_id,weekday,total_items",
        "p11,Monday,2",
        *(f"p{i:02d},Monday,1" for i in range(9)),
    ]
    assert read_ranking("weekday_total_orders", "Sunday") == [
        "product_id,weekday,total_orders"
    ]
    assert read_ranking("month_total_orders", "January")[1:] == [
        "c1,January,12",
        "c2,January,0",
    ]
    assert read_ranking("month_total_spent", "January")[1:] == [
        "c2,January,20.01",
        "c1,January,12.0",
    ]


def test_spending_reports_are_rounded_and_sorted(spark, tmp_path):
    orders = [
        make_order(total=2.34, ordered_at="2024-08-31T05:00:00"),
        make_order(total=2.35, ordered_at="2024-02-29T05:00:00"),
        make_order(
            client_id="c2",
            total=0.5,
            quantity=50,
            ordered_at="2024-02-29T04:59:59.999999",
        ),
        make_order(
            client_id="c3",
            product_id="p2",
            quantity=0,
            ordered_at="2024-05-01T23:00:00",
        ),
    ]
    attempt = spending_reports.run(
        spark, write_json_shards(tmp_path / "in", orders), f"{tmp_path}/out", 1
    )
    assert read_output_lines(attempt.path("hours")) == [
        "hour,average_spending,min_spending,max_spending",
        "04,0.5,0.5,0.5",
        "23,1.0,1.0,1.0",
        "05,2.34,2.34,2.35",
    ]
    assert read_output_lines(attempt.path("discount"))[1:] == [
        "p2,0,1,,",
        "p1,2,2,2.34,2.11",
    ]
    assert read_output_lines(attempt.path("distribution")) == [
        "purchases_count,clients_count",
        "2,1",
        "1,2",
    ]


def test_audit_writes_three_reports(spark, tmp_path):
    orders = [
        make_order(),
        make_order(id="o2", client_id="c2", total=5.0),
        make_order(id="o3", client_id="C1"),
    ]
    attempt = client_stock_audit.run(
        spark,
        write_json_shards(tmp_path / "orders", orders),
        write_json_shards(
            tmp_path / "stock",
            [make_order(quantity=3), make_order(product_id="never sold")],
        ),
        write_json_shards(
            tmp_path / "clients", [make_client(), make_client(id="c2", name="Bo, Jr.")]
        ),
        f"{tmp_path}/out",
        1,
    )
    assert read_output_lines(attempt.path("best_clients"))[1:] == [
        'c2,"Bo, Jr.",other,Peru,2023-01-01,1,5.0,1',
        "c1,Ada,other,Peru,2023-01-01,1,1.0,1",
    ]
    assert read_output_lines(attempt.path("invalid_clients"))[-2:] == [
        "invalid_client_id,order_id",
        "C1,o3",
    ]
    assert len(read_csv_records(attempt.path("invalid_clients"))) == 1
    assert read_output_lines(attempt.path("product_stats"))[1:] == ["p1,3,3,true"]


def test_unit_reports_reject_rerun_of_completed_attempt(spark, tmp_path):
    orders_dir = write_json_shards(
        tmp_path / "orders", [make_order(), make_order(client_id=None, quantity=2)]
    )
    args = (
        orders_dir,
        write_json_shards(tmp_path / "clients", [make_client()]),
        f"{tmp_path}/out",
        1,
    )
    attempt = unit_reports.run(spark, *args)
    assert read_csv_records(attempt.path("by_product")) == [
        {"product_id": "p1", "quantity": "3"}
    ]
    assert [
        row["quantity"] for row in read_csv_records(attempt.path("unknown_clients"))
    ] == ["2"]
    with pytest.raises(FileExistsError):
        unit_reports.run(spark, *args)


@pytest.mark.parametrize("infer", [False, True])
def test_partition_study_accounts_for_every_row(spark, odd_dir, tmp_path, infer):
    orders, stock = read_records(odd_dir, "client_orders"), read_records(
        odd_dir, "stock_orders"
    )
    # Schema inference accepts only standard JSON, which does not allow NaN.
    stock = [row | {"total": str(row["total"])} if infer else row for row in stock]
    stock[0]["supplier"] = "Mill"
    input_dirs = write_json_shards(tmp_path / "orders", orders), write_json_shards(
        tmp_path / "stock", stock
    )
    output_dir = f"{tmp_path}/out"
    attempt = partition_study.run(
        spark, *input_dirs, output_dir, 1, file_counts=[2, 8], infer_schema=infer
    )
    summary = read_csv(
        spark, attempt.path("summary"), partition_study.SUMMARY_SCHEMA
    ).collect()
    layouts = {row.study: row for row in summary[:5]}
    writes = summary[5:]

    for study, row in layouts.items():
        sizes = [
            int(record["partition_size"])
            for record in read_csv_records(attempt.path(study))
        ]
        assert sizes == sorted(sizes, reverse=True) and sum(sizes) == len(orders)
        assert row[2:] == (len(orders), len(sizes), sizes[0], sizes[-1], None)
        # With a hot key, Spark creates fewer range partitions than requested. Only the last can be empty.
        assert row.pieces <= (row.asked or 2) and sizes.count(0) <= 1
    assert (layouts["default"].pieces, layouts["even_15"].pieces) == (2, 15)
    assert layouts["even_15"].largest <= 1.2 * len(orders) / 15
    assert layouts["client_range_15"].largest >= sum(
        row["client_id"] == "c0" for row in orders
    )
    assert [row[:4] for row in writes] == [
        (f"write_{n}", n, len(stock), n) for n in (2, 8)
    ]
    for row in writes:
        assert (
            row.millis > 0
            and len(list_part_files(attempt.path(row.study))) == row.asked
        )
        assert (
            sum(
                record.get("supplier") == "Mill"
                for record in read_csv_records(attempt.path(row.study))
            )
            == infer
        )


def test_matrix_product_writes_dense_sorted_output_and_quarantines_bad_lines(
    spark, odd_dir, tmp_path
):
    input_dirs, matrices = [], []
    for table, shape in (("matrix_left", (71, 32)), ("matrix_right", (32, 16))):
        lines = (row["raw_line"] for row in read_records(odd_dir, table))
        input_dirs.append(write_lines(tmp_path / table / "rows.csv", lines))
        rows = brute_force.read_matrix_rows(odd_dir, table, shape[1])
        matrices.append(
            np.array([rows.get(i, np.zeros(shape[1])) for i in range(shape[0])])
        )
    matrix_product.run(spark, *input_dirs, f"{tmp_path}/out")

    (part_file,) = list_part_files(tmp_path / "out")
    expected = np.column_stack([np.arange(71), matrices[0] @ matrices[1]])
    np.testing.assert_allclose(
        np.loadtxt(part_file, delimiter=","), expected, atol=1e-10
    )
    assert len(read_output_lines(tmp_path / "out" / "_set_aside" / "left")) == 21


def test_matrix_dimension_mismatch_raises_without_writing_output(spark, tmp_path):
    left_dir = write_lines(tmp_path / "left" / "rows.csv", ["0,1,2,3"])
    right_dir = write_lines(tmp_path / "right" / "rows.csv", ["0,1", "1,2"])
    with pytest.raises(ValueError, match="3 columns"):
        matrix_product.run(spark, left_dir, right_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "names",
    [
        "firstName lastName isAlive streetAddress postalCode phoneNumbers",
        "first_name last_name is_alive street_address postal_code phone_numbers",
    ],
)
def test_profile_images_preserves_fields_and_adds_metadata(spark, tmp_path, names):
    first, last, alive, street, postal_code, phones = names.split()
    address = {street: "1 Mill Lane", "city": "Ely", "state": "North", postal_code: 1}
    person = {
        first: "Zoë",
        last: "Li",
        alive: True,
        "age": 4,
        "address": address,
        phones: [{"type": "home"}],
    }
    valid_profile, invalid_profile = (
        person | {"image": {"data": data}} for data in (ENCODED_IMAGES[0], "@@@")
    )
    input_dir = write_json_shards(
        tmp_path / "in", [valid_profile, invalid_profile, person], shards=1
    )
    attempt = profile_images.run(spark, input_dir, f"{tmp_path}/out", 0)
    metadata = {"magic": "P6", "width": 2, "height": 3, "max_value": 255}
    assert read_json_records(attempt.path("profiles")) == [
        person | {"image": {"data": ENCODED_IMAGES[0], "metadata": metadata}},
        invalid_profile | {"parse_error": "bad_base64"},
        person | {"parse_error": "no_image"},
    ]


@pytest.mark.parametrize(
    ("job", "inputs", "options"),
    [
        (product_ranking, ["orders"], {}),
        (calendar_top_ten, ["orders"], {"attempt": 1}),
        (spending_reports, ["orders"], {"attempt": 1}),
        (client_stock_audit, ["orders", "stock", "clients"], {"attempt": 1}),
        (unit_reports, ["orders", "clients"], {"attempt": 1}),
        (partition_study, ["orders", "stock"], {"attempt": 1, "file_counts": [1]}),
        (profile_images, ["profiles"], {"attempt": 1}),
        (profile_thumbnails, ["profiles"], {}),
        (sales_mart, ["orders", "clients"], {}),
    ],
)
def test_malformed_lines_are_quarantined(spark, tmp_path, job, inputs, options):
    # Deliberately malformed input: a truncated line and a non-JSON line.
    malformed = ['{"id": "o2", "product_id": "cut', "upload interrupted"]
    input_dir = write_lines(
        tmp_path / "in" / "a.jsonl.gz",
        [json.dumps(make_order(), default=str), *malformed],
    )
    job.run(spark, *[input_dir] * len(inputs), f"{tmp_path}/out", **options)
    quarantined = {
        path.name: read_output_lines(path)
        for path in tmp_path.glob("out/**/_set_aside/*")
    }
    assert quarantined == dict.fromkeys(inputs, malformed)


def test_ranking_excludes_malformed_lines_and_type_mismatches(spark, tmp_path):
    lines = [
        '{"product_id": "a", "quantity": 2}',
        '{"product_id": "b", "quantity": "x"}',
        '{"product_id": ',
    ]
    product_ranking.run(
        spark, write_lines(tmp_path / "in" / "a.jsonl.gz", lines), f"{tmp_path}/out"
    )
    assert read_json_records(tmp_path / "out") == [
        {"product_id": "a", "orders_count": 2}
    ]
    assert read_output_lines(tmp_path / "out" / "_set_aside" / "orders") == lines[1:]


def test_compaction_preserves_rows_and_leaves_source_unchanged(
    spark, odd_dir, tmp_path
):
    stock_df = read_parquet_table(spark, odd_dir, "stock_orders")
    input_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    write_csv(stock_df, input_dir, files=40)
    before = snapshot(input_dir)
    exports.run_stock_compaction(spark, input_dir, output_dir)
    assert_same_rows(read_csv(spark, output_dir, schemas.STOCK_ORDERS), stock_df)
    assert (
        len(list_part_files(output_dir)) == 10 and Path(output_dir, "_SUCCESS").exists()
    )
    assert snapshot(input_dir) == before


def test_compaction_omits_success_marker_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    def write_with_missing_row(df, path, **options):
        write_csv(df.filter("id > 1"), path, **options)

    monkeypatch.setattr(exports, "write_csv", write_with_missing_row)
    input_dir = write_lines(tmp_path / "in" / "a.csv", ["id", "1", "2"])
    with pytest.raises(RuntimeError, match="has 2 rows"):
        exports.compact_csv(spark, input_dir, f"{tmp_path}/out", "id int", files=1)
    assert not (tmp_path / "out" / "_SUCCESS").exists()
