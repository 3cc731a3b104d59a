"""Loads are atomic and idempotent, regardless of batching, ordering or interruptions."""

import random
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from tests.brute_force import amount_to_cents, group_by, nulls_first_key
from tests.support import (
    assert_same_rows,
    clients_table,
    make_order,
    orders_table,
    read_records,
    snapshot,
)
from tillworks import filesystem
from tillworks.loads import current_clients, current_orders, month_folders
from tillworks.sinks import store
from tillworks.sinks.store import LoadTransaction, Store, Table, apply_load
from tillworks.sources.files import create_local_dataframe

COUNTS = Table("counts", "key string, total bigint", key=("key",), max_versions=2)


def add_counts(spark, root, load_id, *rows):
    counts_df = create_local_dataframe(spark, rows, COUNTS.schema)
    return apply_load(
        counts_df, str(root), load_id, lambda txn, df: txn.accumulate(COUNTS, df)
    )


def stop(*arguments):
    raise InterruptedError


def split_into_loads(rows):
    rows = random.Random(5).sample(rows, len(rows))
    return {f"load/{i}.x": rows[i::3] for i in range(3)}


def test_versions_are_compacted_and_loads_are_idempotent(spark, tmp_path):
    for i in range(4):
        assert add_counts(
            spark, tmp_path, f"load-{i}", (None, 1), (None, 1), (str(i), 1)
        )
    assert not add_counts(spark, tmp_path, "load-0", (None, 1))
    table_store = Store(spark, str(tmp_path))
    assert_same_rows(
        table_store.read(COUNTS), [(None, 8), *((str(i), 1) for i in range(4))]
    )
    assert [
        folder.split("=")[-1][:8] for folder in table_store.unused_folders(COUNTS)
    ] == ["00000001", "00000002", "00000003"]


def test_single_key_load_reads_one_bucket_and_rewrites_none(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "BUCKET_BYTES", 20_000)
    add_counts(spark, tmp_path, "history", *((str(i), i) for i in range(30_000)))
    initial_snapshot = snapshot(tmp_path / "counts")
    keys_df = create_local_dataframe(spark, [("7",)], "key string")
    (scanned_file,) = (
        Store(spark, str(tmp_path)).read(COUNTS, matching=keys_df).inputFiles()
    )
    pruned_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("counts/*/bucket=*/part-*")
        if str(path) not in scanned_file
    }
    assert len(pruned_files) >= 7

    # Deliberately corrupt the other buckets so the load fails if it reads any of them.
    for path, content in pruned_files.items():
        path.write_bytes(bytes(len(content)))
    for i in range(4):
        add_counts(spark, tmp_path, f"day-{i}", ("7", 1))
    for path, content in pruned_files.items():
        path.write_bytes(content)

    new_files = snapshot(tmp_path / "counts").keys() - initial_snapshot.keys()
    assert sum(path.stat().st_size for path in new_files) < 10_000
    totals_df = Store(spark, str(tmp_path)).read(COUNTS)
    assert_same_rows(totals_df, ((str(i), i + 4 * (i == 7)) for i in range(30_000)))


def test_append_compacts_only_small_versions(spark, tmp_path):
    table = Table("log", "id bigint", max_versions=3)
    for start, end in pairwise([0, *range(50_000, 50_008)]):
        apply_load(
            spark.range(start, end, 1, 1),
            str(tmp_path),
            str(start),
            lambda txn, df: txn.add(table, df),
        )
    stored_df = Store(spark, str(tmp_path)).read(table)
    assert_same_rows(stored_df, zip(range(50_007)))
    assert len(stored_df.inputFiles()) <= 3 and any(
        "version=00000001" in path for path in stored_df.inputFiles()
    )


def test_partial_compaction_preserves_tombstones(spark, tmp_path):
    def upsert(txn, df):
        txn.add(COUNTS, df, retain=col("total") > 0)

    loads = [[(str(i), 1) for i in range(20_000)], [("0", 0)], [("1", 2)]]
    for i, rows in enumerate(loads):
        apply_load(
            create_local_dataframe(spark, rows, COUNTS.schema),
            str(tmp_path),
            str(i),
            upsert,
        )
    assert_same_rows(
        Store(spark, str(tmp_path)).read(COUNTS).filter("key IN ('0', '1')"),
        [("0", 0), ("1", 2)],
    )


def test_interrupted_load_is_not_visible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    add_counts(spark, tmp_path, "first", ("a", 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LoadTransaction, "commit", stop)
        add_counts(spark, tmp_path, "second", ("a", 10))
    assert_same_rows(Store(spark, str(tmp_path)).read(COUNTS), [("a", 1)])
    add_counts(spark, tmp_path, "second", ("a", 10))
    assert_same_rows(Store(spark, str(tmp_path)).read(COUNTS), [("a", 11)])


def test_commit_fails_after_concurrent_commit(spark, tmp_path):
    stale_txn = LoadTransaction(spark, str(tmp_path), "slow")
    stale_txn.accumulate(
        COUNTS, create_local_dataframe(spark, [("a", 10)], COUNTS.schema)
    )
    add_counts(spark, tmp_path, "fast", ("a", 1))
    with pytest.raises(RuntimeError, match="another load"):
        stale_txn.commit()
    assert_same_rows(Store(spark, str(tmp_path)).read(COUNTS), [("a", 1)])


def test_keeps_latest_client_record_regardless_of_load_order(spark, odd_dir, tmp_path):
    rows = read_records(odd_dir, "shop_clients")
    root = str(tmp_path)
    loads = split_into_loads(rows) | {"same rows again": rows[:50]}
    for load_id, batch in loads.items():
        current_clients.add_load(clients_table(spark, *batch), root, load_id)

    loaded_rows = (tuple(row.values()) for batch in loads.values() for row in batch)
    rows_by_id = group_by(loaded_rows, lambda row: row[0])
    assert_same_rows(
        Store(spark, root).read(current_clients.CLIENTS_WITHOUT_ID),
        rows_by_id.pop(None),
    )
    expected = []
    for versions in rows_by_id.values():
        *record, last_delivery_date = max(
            versions, key=lambda row: nulls_first_key(row[-1], *row)
        )
        expected.append((*record, min(row[-1] for row in versions), last_delivery_date))
    assert_same_rows(current_clients.read_clients(spark, root), expected)


@pytest.mark.parametrize("bucket_bytes", [store.BUCKET_BYTES, 2000])
def test_product_totals_match_latest_order_versions(
    spark, odd_dir, tmp_path, monkeypatch, bucket_bytes
):
    def precedence_key(row):
        cents = amount_to_cents(row["total"])
        return nulls_first_key(
            row["delivered_on"], row["quantity"], cents, row["product_id"]
        )

    monkeypatch.setattr(store, "BUCKET_BYTES", bucket_bytes)
    rows = read_records(odd_dir, "client_orders")
    root = str(tmp_path)
    for load_id, batch in split_into_loads(rows).items():
        assert current_orders.add_load(orders_table(spark, *batch), root, load_id)
        assert not current_orders.add_load(orders_table(spark, *batch), root, load_id)

    rows_by_id = group_by(rows, lambda row: row["id"])
    assert Store(spark, root).read(current_orders.ORDERS_WITHOUT_ID).count() == len(
        rows_by_id.pop(None)
    )
    latest_orders = (
        max(versions, key=precedence_key) for versions in rows_by_id.values()
    )
    expected = [
        (
            product,
            len(orders),
            sum(row["quantity"] or 0 for row in orders),
            sum(amount_to_cents(row["total"]) or 0 for row in orders) / 100,
        )
        for product, orders in group_by(
            latest_orders, lambda row: row["product_id"]
        ).items()
    ]
    assert_same_rows(current_orders.read_product_totals(spark, root), expected)


def test_product_is_removed_from_totals_when_its_only_order_is_reassigned(
    spark, tmp_path
):
    correction = make_order(product_id="p2", delivered_on=date(2024, 2, 1))
    for load_id, row in (("first", make_order()), ("second", correction)):
        current_orders.add_load(orders_table(spark, row), str(tmp_path), load_id)
    assert_same_rows(
        current_orders.read_product_totals(spark, str(tmp_path)), [("p2", 1, 1, 1.0)]
    )


def test_late_orders_are_written_once_to_affected_partitions_only(
    spark, tmp_path, monkeypatch
):
    root = str(tmp_path)
    february_order = make_order(ordered_at="2024-02-01T00:00:00")
    month_folders.add_load(
        orders_table(spark, make_order(), february_order), root, "first"
    )
    january_snapshot = snapshot(tmp_path / "order_month=2024-01")

    late_df = orders_table(
        spark,
        february_order,
        february_order,
        make_order(ordered_at="2024-01-32T00:00:00"),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "create_marker", stop)
        month_folders.add_load(late_df, root, "second")
    assert month_folders.add_load(late_df, root, "second")
    assert not month_folders.add_load(late_df, root, "second")

    assert snapshot(tmp_path / "order_month=2024-01") == january_snapshot
    summary_df = month_folders.summarize_months(spark, root, "second")
    assert_same_rows(
        summary_df, [("2024-01", 1, 1, 0), ("2024-02", 3, 3, 2), ("unknown", 1, 1, 1)]
    )
    january_df = month_folders.read_orders(spark, root, "2024-01")
    assert_same_rows(january_df, [(*make_order().values(), "2024-01", "first")])
    assert all("order_month=2024-01" in path for path in january_df.inputFiles())


def test_rejects_path_traversal_in_load_id(spark, tmp_path):
    with pytest.raises(ValueError, match="folder name"):
        month_folders.add_load(orders_table(spark), str(tmp_path), "../elsewhere")
