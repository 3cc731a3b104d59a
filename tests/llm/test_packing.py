"""Tests that sequence packing preserves every token and matches a naive best-fit decreasing packer."""

import json
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, list_part_files, read_records
from tillworks.llm import queries
from tillworks.llm.packing import (
    best_fit_decreasing,
    pack_documents,
    read_packed,
    to_matrix,
    write_packed,
)
from tillworks.llm.tokenizer import Tokenizer, resolve_vocabulary_path

END_OF_TEXT_ID = 50256


def expected_segments(rows, length):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        resolve_vocabulary_path("byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    encoded = (
        (doc_id, [*reference_tokenizer.encode(text or "").ids, END_OF_TEXT_ID])
        for doc_id, text in rows
    )
    return Counter(
        (doc_id, offset, tuple(ids[offset : offset + length]))
        for doc_id, ids in encoded
        for offset in range(0, len(ids), length)
    )


def unpack_segments(packed, length):
    segments = Counter()
    matrices = (
        to_matrix(packed[name].combine_chunks(), length)
        for name in ("input_ids", "position_ids")
    )
    for row, ids, positions in zip(packed.to_pylist(), *matrices, strict=True):
        bounds = row["cu_seqlens"]
        assert (
            bounds[0] == 0
            and set(ids[bounds[-1] :]) <= {END_OF_TEXT_ID}
            and not positions[bounds[-1] :].any()
        )
        for doc_id, offset, (start, end) in zip(
            row["doc_ids"], row["doc_offsets"], pairwise(bounds), strict=True
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            segments[doc_id, offset, tuple(ids[start:end].tolist())] += 1
    return segments


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark, resolve_vocabulary_path(queries.PACKING_VOCABULARY))


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.lists(st.integers(1, n)), st.just(n))
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    sizes, length = case
    assigned_bins = best_fit_decreasing(sizes, length)
    free_space = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_fit = min(
            (space for space in free_space if space >= sizes[item]), default=None
        )
        if best_fit is None:
            assert assigned_bins[item] == len(free_space)
            free_space.append(length)
        else:
            assert free_space[assigned_bins[item]] == best_fit
        free_space[assigned_bins[item]] -= sizes[item]


def test_edge_case_rows_round_trip(spark, tokenizer):
    packed = pack_documents(
        make_documents_df(spark, EDGE_CASE_ROWS),
        tokenizer,
        length=96,
        pool_bytes=600_000,
    ).toArrow()
    assert len(packed["pool"].unique()) > 1
    assert unpack_segments(packed, 96) == expected_segments(EDGE_CASE_ROWS, 96)
    assert (
        packed.group_by(["pool", "sequence"]).aggregate([]).num_rows == packed.num_rows
    )


@pytest.mark.parametrize("length", [1, 2, 70_000])
def test_extreme_sequence_lengths(spark, tokenizer, length):
    rows = [(1, "a"), (2, "a b c"), (3, generate_text(30_000 if length > 2 else 9))]
    packed = pack_documents(make_documents_df(spark, rows), tokenizer, length).toArrow()
    assert unpack_segments(packed, length) == expected_segments(rows, length)


def test_million_repeated_characters_round_trip(spark, tokenizer):
    rows = [(1, "a" * 1_100_000 + "'s  \n 12"), (2, " " * 1_100_000 + "x")]
    packed = pack_documents(make_documents_df(spark, rows), tokenizer).toArrow()
    assert unpack_segments(packed, 2048) == expected_segments(rows, 2048)


def test_output_is_independent_of_partitioning(spark, tokenizer):
    rows = [(doc_id, generate_text(doc_id % 7, doc_id)) for doc_id in range(200)]
    assert_same_rows(
        *(
            pack_documents(
                make_documents_df(spark, rows, partitions), tokenizer, 32, 5000
            )
            for partitions in (1, 5)
        )
    )


def test_heavily_duplicated_row_is_distributed_across_pools(spark, tokenizer):
    packed = pack_documents(
        make_documents_df(spark, [(1, "again")] * 30_000, 8), tokenizer, 64, 100_000
    ).toArrow()
    assert len(packed["pool"].unique()) > 3
    assert sum(unpack_segments(packed, 64).values()) == 30_000


def test_writes_full_corpus_with_minimal_padding(spark, medium_dir, tmp_path):
    num_sequences = queries.packed_sequences(
        spark, medium_dir, f"{tmp_path}/packed"
    ).count()
    expected = expected_segments(
        ((row["doc_id"], row["text"]) for row in read_records(medium_dir, "documents")),
        2048,
    )
    assert (
        unpack_segments(pq.read_table(tmp_path / "packed/sequences"), 2048) == expected
    )
    assert num_sequences * 2048 < 1.005 * sum(len(ids) for _, _, ids in expected)
    metadata = json.loads(
        "".join(
            path.read_text() for path in list_part_files(tmp_path / "packed/format")
        )
    )
    assert (metadata["length"], metadata["dtype"], metadata["end_id"]) == (
        2048,
        "<u2",
        END_OF_TEXT_ID,
    )


def test_empty_table_and_existing_output(spark, tmp_path):
    args = (
        make_documents_df(spark, []),
        f"{tmp_path}/packed",
        resolve_vocabulary_path(queries.SENTENCEPIECE_VOCABULARY),
    )
    write_packed(*args)
    assert read_packed(spark, f"{tmp_path}/packed").isEmpty()
    with pytest.raises(FileExistsError):
        write_packed(*args)
