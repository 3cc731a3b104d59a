"""Tests that shards are balanced, have contiguous slots and preserve the source mixture throughout."""

import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import (
    assert_same_rows,
    list_part_files,
    plan,
    read_records,
    to_tuples,
)
from tillworks.llm import queries, sharding
from tillworks.llm.sharding import assign_shards, write_shards
from tillworks.sources.files import create_local_dataframe
from tillworks.workspace import stored

MIXTURE = {"web": 1500, "books": 600, None: 250, "code": 147, "law": 6}


def make_mixture_df(spark, mixture, partitions=3):
    sources = Counter(mixture).elements()
    return create_local_dataframe(
        spark, enumerate(sources), "doc_id bigint, source string"
    ).repartition(partitions)


def assert_balanced_and_contiguous(assignments, num_shards):
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_every_prefix_preserves_source_mixture(spark, as_if_large):
    rows = sorted(
        to_tuples(
            assign_shards(make_mixture_df(spark, MIXTURE), 7).select(
                "shard", "slot", "source"
            )
        )
    )
    assert_balanced_and_contiguous([row[:2] for row in rows], 7)
    source_counts = Counter()
    for prefix_length, (_, _, source) in enumerate(rows, 1):
        source_counts[source] += 1
        for name, size in MIXTURE.items():
            share = size / len(rows)
            assert abs(source_counts[name] - prefix_length * share) <= 1 + share * len(
                MIXTURE
            )


def test_single_row_sources_are_distributed_across_shards(spark):
    sharded_df = assign_shards(
        make_mixture_df(spark, {"web": 800} | {f"site{n}": 1 for n in range(200)}), 4
    )
    assert all(
        25 < count < 75
        for _, count in to_tuples(
            sharded_df.where("source != 'web'").groupBy("shard").count()
        )
    )


@pytest.mark.parametrize("partitions", [1, 3])
def test_handles_source_sizes_below_and_above_band_count(spark, configured, partitions):
    mixture = {f"site{size}": size for size in (1, 2, 15, 16, 17, 32, 47, 48, 49, 97)}
    with configured({"spark.sql.shuffle.partitions": str(partitions)}):
        assignments = to_tuples(
            assign_shards(make_mixture_df(spark, mixture), 5).select("shard", "slot")
        )
    assert len(assignments) == sum(mixture.values())
    assert_balanced_and_contiguous(assignments, 5)


def test_assignment_depends_on_seed_not_partitioning(spark, configured):
    baseline = set(to_tuples(assign_shards(make_mixture_df(spark, MIXTURE), 4)))
    with configured({"spark.sql.shuffle.partitions": "3"}):
        assert (
            set(
                to_tuples(
                    assign_shards(make_mixture_df(spark, MIXTURE, partitions=1), 4)
                )
            )
            == baseline
        )
    assert (
        len(
            baseline
            & set(to_tuples(assign_shards(make_mixture_df(spark, MIXTURE), 4, seed=1)))
        )
        < 50
    )


@pytest.mark.parametrize("shards", [3, 40])
def test_assigns_slot_to_every_edge_case_row(spark, shards):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS + [(9, "again")] * 10).withColumn(
        "source", expr("string(doc_id % 3)")
    )
    sharded_df = assign_shards(docs_df.withColumn("slot", lit("mine")), shards)
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df)
    assert_balanced_and_contiguous(
        to_tuples(sharded_df.select("shard", "slot")), shards
    )


def test_output_files_are_sorted_by_slot(spark, tmp_path, as_if_large):
    docs_df = make_mixture_df(spark, MIXTURE).union(make_mixture_df(spark, {"web": 5}))
    write_shards(docs_df, f"{tmp_path}/shards", 3)
    for shard in range(3):
        files = list_part_files(tmp_path / f"shards/shard={shard}")
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(836))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").select(*docs_df.columns), docs_df
    )


def test_empty_table(spark):
    assert assign_shards(make_mixture_df(spark, {}), 8).isEmpty()


def test_shards_full_table_without_python_udfs(spark, medium_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        sharding,
        "stored",
        lambda df, label: plans.append(plan(df)) or stored(df, label),
    )
    result_df = queries.interleaved_shards(spark, medium_dir)
    assert not re.search("Python|Pandas|Arrow|RDD", "".join([*plans, plan(result_df)]))
    texts = (
        (row["doc_id"], row["text"].encode())
        for row in read_records(medium_dir, "documents")
    )
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_same_rows(result_df.drop("shard", "slot", "source"), expected)
    assert_balanced_and_contiguous(to_tuples(result_df.select("shard", "slot")), 8)
