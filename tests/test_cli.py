"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_client,
    read_csv_records,
    write_json_shards,
    read_json_records,
    make_order,
    orders_table,
    list_part_files,
    to_tuples,
    write_lines,
)
from tillworks import cli, commands
from tillworks.commands import COMMANDS, COMMAND_GROUPS
from tillworks.streaming import distinct_orders, supply_check


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    help_text = capsys.readouterr().out
    assert f"usage: tillworks {command}" in help_text
    assert all(f"\n{name} " in help_text for name in COMMAND_GROUPS.get(command, {}))


def test_readme_lists_all_commands_and_subcommands():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    names = [*COMMANDS, *(name for group in COMMAND_GROUPS.values() for name in group)]
    assert [name for name in names if f"`{name}`" not in readme] == []


def test_job_rejects_existing_attempt_without_overwrite(run, tmp_path, capsys):
    args = (
        "spending-reports",
        write_json_shards(tmp_path / "in", [make_order()]),
        tmp_path / "out",
        3,
    )
    assert run(*args) == 0
    assert run(*args) == 1
    assert "attempt-3 exists already" in capsys.readouterr().err
    assert run(*args, "--if-exists", "overwrite") == 0


def test_report_prints_plan_and_writes_output(run, small_dir, tmp_path, capsys):
    options = ("--output", tmp_path / "out", "--file-format", "csv", "--explain")
    assert run("report", "discount_list", small_dir, *options) == 0
    assert "Physical Plan" in capsys.readouterr().out
    assert len(read_csv_records(tmp_path / "out")) == 10


def test_preview_is_written_in_rank_order(run, tmp_path):
    rows = [
        make_order(),
        make_order(product_id="second shard"),
        make_order(product_id="p2", quantity=3),
    ]
    assert (
        run(
            "ranking-preview",
            write_json_shards(tmp_path / "in", rows),
            tmp_path / "out",
        )
        == 0
    )
    assert [row["product_id"] for row in read_json_records(tmp_path / "out")] == [
        "p2",
        "p1",
    ]


def test_export_writes_requested_number_of_files(run, tmp_path):
    args = (
        "export-clients",
        write_json_shards(tmp_path / "in", [make_client()]),
        tmp_path / "out",
    )
    assert (run(*args), run(*args), run(*args, "--files", 2, "--overwrite")) == (
        0,
        1,
        0,
    )
    assert (
        len(list_part_files(tmp_path / "out")) == 2
        and len(read_csv_records(tmp_path / "out")) == 1
    )


def test_repeated_load_is_skipped_and_reported(run, tmp_path, capsys):
    input_dir = write_json_shards(tmp_path / "in", [make_client()])
    for _ in range(2):
        assert (
            run("load", "current-clients", input_dir, tmp_path / "table", "monday") == 0
        )
    assert (
        capsys.readouterr().out
        == "monday: loaded\nmonday: loaded before, nothing to do\n"
    )
    assert run("read", "current-clients", tmp_path / "table") == 0
    assert capsys.readouterr().out.count("Ada") == 1


def test_stream_requires_all_input_directories(run, tmp_path):
    orders_dir, stock_dir = (
        write_json_shards(tmp_path / name, [make_order()])
        for name in ("orders", "stock")
    )
    assert run("stream", "supply-check", orders_dir, tmp_path / "out") == 1
    assert run("stream", "supply-check", orders_dir, stock_dir, tmp_path / "out") == 0
    options = ("--output", tmp_path / "copy", "--file-format", "csv")
    assert run("read", "supply-check", tmp_path / "out", *options) == 0
    assert [[*row.values()] for row in read_csv_records(tmp_path / "copy")] == [
        ["p1", "1", "1", "true"]
    ]


def test_stream_quarantines_malformed_lines_once_and_excludes_them_from_output(
    spark, run, tmp_path
):
    # These malformed lines are synthetic test data.
    malformed_lines = [
        '{"id": "cut',
        "plain text",
        "[1]",
        json.dumps({"id": "o9", "quantity": "many"}),
    ]
    valid_lines = [
        json.dumps({"id": f"o{n}", "timestamp": "2024-01-01T10:00:00"}) for n in (0, 1)
    ]
    for day in (0, 1):
        write_lines(
            tmp_path / "in" / f"{day}.jsonl.gz",
            [valid_lines[day], "", " ", *malformed_lines[day::2]],
        )
        assert run("stream", "distinct-orders", tmp_path / "in", tmp_path / "out") == 0
    valid_df = distinct_orders.read(spark, str(tmp_path / "out")).select(
        "id", "ordered_at"
    )
    assert sorted(to_tuples(valid_df)) == [
        (f"o{n}", "2024-01-01T10:00:00") for n in (0, 1)
    ]
    quarantined_df = spark.read.text(f"{tmp_path}/out/_set_aside/input-1/lines")
    assert sorted(line for (line,) in to_tuples(quarantined_df)) == sorted(
        malformed_lines
    )


def test_stream_reads_parquet_input(spark, run, tmp_path):
    orders_table(spark, make_order()).write.parquet(str(tmp_path / "in"))
    dirs = tmp_path / "in", tmp_path / "out"
    assert run("stream", "distinct-orders", *dirs, "--pattern", "*.parquet") == 0
    assert distinct_orders.read(spark, str(tmp_path / "out")).count() == 1


def test_failed_stream_leaves_no_active_queries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(supply_check, "_upsert", lambda load, updates_df: 1 / 0)
    input_dirs = [
        write_json_shards(tmp_path / name, [make_order()])
        for name in ("orders", "stock")
    ]
    with pytest.raises(StreamingQueryException):
        commands.stream(
            spark, "supply-check", input_dirs, str(tmp_path / "out"), interval="1 hour"
        )
    assert spark.streams.active == []
