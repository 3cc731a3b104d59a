"""Tests for the training-data CLI commands."""

import pyarrow.parquet as pq
import pytest

from tillworks import cli
from tillworks.llm.commands import COMMANDS, COMMAND_GROUPS
from tillworks.llm.queries import SENTENCEPIECE_VOCABULARY
from tillworks.llm.tokenizer import resolve_vocabulary_path


@pytest.mark.parametrize(
    ("line", "table", "column"),
    [
        ("query sampled_pieces {tables} {out}", "", "piece_ids"),
        (
            "count-tokens {tables}/documents.parquet {out} {vocabulary} {out}-cache",
            "",
            "n_tokens",
        ),
        (
            "pack {tables}/documents.parquet {out} {vocabulary} --length 512",
            "sequences",
            "input_ids",
        ),
        ("shard {tables}/documents.parquet {out} 3 --by lang", "", "slot"),
    ],
)
def test_command_writes_output_and_fails_on_rerun(
    spark, small_dir, tmp_path, monkeypatch, line, table, column
):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)
    paths = {"tables": small_dir, "out": tmp_path / "out"}
    args = line.format(
        vocabulary=resolve_vocabulary_path(SENTENCEPIECE_VOCABULARY), **paths
    ).split()
    assert [cli.main(args, COMMANDS, COMMAND_GROUPS) for _ in range(2)] == [0, 1]
    assert len(pq.read_table(tmp_path / "out" / table)[column]) >= 200
