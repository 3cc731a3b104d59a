"""Tests for file readers, writers, job attempts and the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc,
    lit,
    spark_partition_id,
    struct,
    to_json,
)

from tests.odd_tables import EDGE_CASE_TEXTS, EDGE_CASE_TOTALS
from tests.support import (
    assert_same_rows,
    read_csv_records,
    list_part_files,
    snapshot,
    write_lines,
)
from tillworks import filesystem, workspace
from tillworks.jobs.exports import export_csv
from tillworks.sinks.attempts import Attempt, IfExists
from tillworks.sinks.files import write_csv, write_json, write_parquet, write_sorted
from tillworks.sources import files, schemas
from tillworks.sources.files import (
    FIRST_SHARDS_GLOB,
    read_csv,
    read_lines,
    read_parquet_table,
    read_records,
    create_local_dataframe,
)


def test_read_records_filters_by_glob_and_infers_schema(spark, tmp_path):
    for number, name in enumerate(
        ["a-00000.jsonl.gz", "a-00001.jsonl.gz", "b-00000.jsonl.gz.tmp"]
    ):
        input_dir = write_lines(tmp_path / name, [f'{{"number": {number}}}'])
    assert_same_rows(read_records(spark, input_dir), [(0,), (1,)])
    assert_same_rows(read_records(spark, input_dir, pattern=FIRST_SHARDS_GLOB), [(0,)])


def test_read_records_raises_when_no_files_match(spark, tmp_path):
    input_dir = write_lines(tmp_path / "a.json", ["{}"])
    with pytest.raises(FileNotFoundError):
        read_records(spark, input_dir, schemas.SHOP_CLIENTS)
    write_lines(tmp_path / "empty.jsonl.gz", [])
    assert read_records(spark, input_dir, schemas.SHOP_CLIENTS).isEmpty()


def test_read_records_accepts_timestamp_as_alias_for_ordered_at(spark, tmp_path):
    input_dir = write_lines(
        tmp_path / "a.jsonl.gz", ['{"timestamp": "a"}', '{"ordered_at": "b"}']
    )
    orders_df = read_records(spark, input_dir, schemas.CLIENT_ORDERS)
    assert_same_rows(orders_df.select("ordered_at"), [("a",), ("b",)])


def test_read_lines_repartitions_large_files(spark, as_if_large, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "LARGE_FILE_BYTES", 500)
    write_lines(tmp_path / "small.jsonl.gz", ["a", "b", "c"])
    lines_df = read_lines(
        spark, write_lines(tmp_path / "large.jsonl.gz", map(str, range(1000)))
    )
    lines_by_file = lines_df.withColumn("task", spark_partition_id()).groupBy(
        "file_name"
    )
    counts_df = lines_by_file.agg(count("raw_line"), count_distinct("task"))
    assert_same_rows(counts_df, [("small.jsonl.gz", 3, 1), ("large.jsonl.gz", 1000, 8)])


def test_read_csv_infers_types_without_header(spark, tmp_path):
    input_dir = write_lines(tmp_path / "matrix.csv", ["0,1.5,2", "1,-3E0,4"])
    assert read_csv(spark, input_dir, header=False).collect() == [
        (0, 1.5, 2),
        (1, -3.0, 4),
    ]


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r",
        "\n",
        '"',
        "\\",
        "\ufeffmark",
        "a\x00b",
        " ",
        "long " * 20_000,
    ]
    rows = [(text, total, text) for text in texts for total in EDGE_CASE_TOTALS]
    df = create_local_dataframe(spark, rows, "name string, total double, again string")
    assert_same_rows(export_csv(df, f"{tmp_path}/out", files=3), rows)


def test_write_csv_produces_requested_file_count_for_small_input(spark, tmp_path):
    write_csv(spark.range(1), f"{tmp_path}/out", files=4)
    contents = sorted(path.read_text() for path in list_part_files(tmp_path / "out"))
    assert contents == ["id\n", "id\n", "id\n", "id\n0\n"]


def test_json_round_trip_preserves_nested_rows(spark, odd_dir, tmp_path):
    profiles_df = read_parquet_table(spark, odd_dir, "person_profiles")
    write_json(profiles_df, f"{tmp_path}/out")
    reloaded_df = read_records(
        spark, f"{tmp_path}/out", schemas.PERSON_PROFILES, "*.json"
    )
    assert_same_rows(
        *(df.select(to_json(struct("*"))) for df in (reloaded_df, profiles_df))
    )


@pytest.mark.parametrize("in_parts", [False, True])
@pytest.mark.parametrize(
    ("file_format", "line"), [("csv", "%d, a"), ("json", '{"id":%d,"text":" a"}')]
)
def test_write_sorted_produces_globally_ordered_output(
    spark, as_if_large, tmp_path, in_parts, file_format, line
):
    df = spark.range(5000).repartition(5).withColumn("text", lit(" a"))
    write_sorted(df, f"{tmp_path}/out", [desc("id")], file_format, in_parts=in_parts)
    part_files = list_part_files(tmp_path / "out")
    output_lines = "".join(path.read_text() for path in part_files).splitlines()
    assert output_lines == [line % row_id for row_id in reversed(range(5000))]
    assert (len(part_files) > 1) == in_parts and {
        path.suffix for path in part_files
    } == {f".{file_format}"}
    assert (tmp_path / "out" / "_SUCCESS").exists()


@pytest.mark.parametrize("write", [write_csv, write_json, write_parquet])
def test_existing_output_requires_overwrite_and_is_backed_up(spark, tmp_path, write):
    output_dir = write_lines(tmp_path / "out" / "earlier.txt", ["kept"])
    with pytest.raises(FileExistsError):
        write(spark.range(1), output_dir)
    write(spark.range(1), output_dir, overwrite=True)
    assert list_part_files(output_dir) and not Path(output_dir, "earlier.txt").exists()
    assert [path.read_text() for path in tmp_path.glob("_replaced-*/out/*")] == [
        "kept\n"
    ]


def test_resumed_attempt_skips_completed_reports(spark, tmp_path):
    output_dir, df = str(tmp_path), spark.range(3)

    def write_and_interrupt(df, path):
        write_csv(df, path, mark_complete=False)
        raise InterruptedError

    with pytest.raises(InterruptedError), Attempt(spark, output_dir, 1) as interrupted:
        interrupted.write("first", df)
        interrupted.write("second", df, write_and_interrupt)
    before = snapshot(interrupted.path("first"))

    with pytest.raises(FileExistsError), Attempt(spark, output_dir, 1):
        pass
    with Attempt(spark, output_dir, 1, IfExists.RESUME) as resumed:
        for report in ("first", "second", "third"):
            resumed.write(report, df)
    assert resumed.written == ["second", "third"]
    assert snapshot(resumed.path("first")) == before
    assert len(read_csv_records(resumed.path("second"))) == 3


def test_rerunning_completed_attempt_requires_overwrite(spark, tmp_path):
    def run_attempt(attempt_number, row_count, if_exists=IfExists.RESUME):
        with Attempt(spark, str(tmp_path), attempt_number, if_exists) as attempt:
            attempt.write("report", spark.range(row_count))
        return attempt.path("report")

    first_report_dir = run_attempt(1, row_count=1)
    before = snapshot(first_report_dir)
    run_attempt(2, row_count=1)
    with pytest.raises(FileExistsError):
        run_attempt(2, row_count=2)
    assert (
        len(read_csv_records(run_attempt(2, row_count=2, if_exists=IfExists.OVERWRITE)))
        == 2
    )
    assert snapshot(first_report_dir) == before


def test_list_names_returns_literal_names_and_skips_hidden_files(spark, tmp_path):
    assert filesystem.list_names(spark, str(tmp_path)) == []
    assert filesystem.list_names(spark, f"{tmp_path}/absent") == []
    for name in ("b=1", "a, %20+", "_hidden", ".hidden"):
        (tmp_path / name).touch()
    assert filesystem.list_names(spark, str(tmp_path)) == ["a, %20+", "b=1"]


def test_checkpoint_writes_to_shared_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    before = snapshot(checkpoint_dir)
    workspace.checkpoint(spark.range(3))
    assert snapshot(checkpoint_dir).keys() > before.keys()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_folder_is_removed_on_error(spark):
    with pytest.raises(InterruptedError), workspace.scratch_folder(
        spark, "trial"
    ) as scratch_dir:
        write_lines(Path(scratch_dir, "file.txt"), ["text"])
        raise InterruptedError
    assert Path(scratch_dir).parent.exists() and not Path(scratch_dir).exists()


@pytest.mark.parametrize(("rows", "file_count"), [(0, 1), (99, 1), (250, 3), (5000, 8)])
def test_compacted_file_count_scales_with_row_count(
    spark, tmp_path, monkeypatch, as_if_large, rows, file_count
):
    monkeypatch.setattr(workspace, "ROWS_PER_FILE", 100)
    shuffled_df = spark.range(rows).selectExpr("-id AS value").distinct()
    compacted_df = workspace.written(shuffled_df, f"{tmp_path}/table", compact=True)
    assert_same_rows(compacted_df, [(-value,) for value in range(rows)])
    assert len(list_part_files(tmp_path / "table")) == file_count
    assert not shuffled_df.storageLevel.useDisk
