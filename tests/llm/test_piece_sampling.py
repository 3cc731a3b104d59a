"""Tests that sampled segmentations follow the exact distribution, are reproducible and round-trip."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, plan, read_records, to_tuples
from tillworks.llm import queries
from tillworks.llm.piece_lattice import SentencePieceModel
from tillworks.llm.piece_sampling import ALPHA, decode_pieces, encode_pieces
from tillworks.llm.tokenizer import resolve_vocabulary_path
from tillworks.sources.files import create_local_dataframe


@pytest.fixture(scope="module")
def model_path():
    return resolve_vocabulary_path(queries.SENTENCEPIECE_VOCABULARY)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def pieces(model_path):
    return SentencePieceModel(model_path, ALPHA)


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        head = (processor.piece_to_id(text[:end].replace(" ", "▁")),)
        if end == 1 and head == (processor.unk_id(),):
            head = tuple(
                processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            )
        if head != (processor.unk_id(),):
            yield from (
                head + tail for tail in enumerate_segmentations(processor, text[end:])
            )


@pytest.mark.parametrize(
    ("text", "alpha"),
    [("there", 0), ("unto  it", 0.2), ("été\n𝔸b", 0.2), ("nowhere", 1)],
)
def test_samples_follow_exact_distribution(model_path, library, text, alpha):
    model = SentencePieceModel(model_path, alpha)
    num_samples = 40_000
    weights = {
        ids: math.exp(model.log_weights[list(ids)].sum())
        for ids in enumerate_segmentations(library, f" {text}")
    }
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63, num_samples)
    observed_counts = Counter(
        map(tuple, model.sample(pa.array([text] * num_samples), seeds).to_pylist())
    )
    assert observed_counts.keys() <= weights.keys()
    for ids, weight in weights.items():
        expected_count = num_samples * weight / sum(weights.values())
        assert (
            abs(observed_counts[ids] - expected_count)
            <= 5 * math.sqrt(expected_count) + 2
        )


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from(" ▁\nthe語") | st.characters(codec="utf-8")),
        min_size=1,
        max_size=6,
    )
)
def test_any_text_round_trips_and_is_independent_of_batch(pieces, library, texts):
    seeds = np.arange(len(texts))
    batch_ids = pieces.sample(pa.array(texts), seeds)
    assert pieces.decode(batch_ids).to_pylist() == [text.encode() for text in texts]
    assert [library.decode(ids) for ids in batch_ids.to_pylist()] == texts
    assert pieces.sample(pa.array(texts[-1:]), seeds[-1:])[0] == batch_ids[-1]


def test_each_word_occurrence_is_sampled_independently(pieces):
    (ids,) = pieces.sample(
        pa.array([" ".join(["nowhere"] * 200)]), np.array([1])
    ).to_pylist()
    assert len(set(ids)) > 12


@pytest.mark.parametrize("character", "a —")
def test_million_repeated_characters_round_trip(pieces, character):
    texts = pa.array([character * 1_000_000])
    assert pieces.decode(pieces.sample(texts, np.array([1]))) == texts.cast(pa.binary())


def test_edge_case_rows_round_trip(spark, model_path):
    encoded_df = encode_pieces(make_documents_df(spark, EDGE_CASE_ROWS), model_path)
    assert encoded_df.filter("NOT round_trip OR n_pieces != size(piece_ids)").isEmpty()
    assert_same_rows(
        decode_pieces(encoded_df, model_path),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )


def test_sampling_is_determined_by_doc_id_and_seed(spark, model_path):
    rows = [(doc_id, generate_text(40)) for doc_id in (1, 1, 2, 3, None, None)]
    baseline, repartitioned, reseeded = (
        set(
            to_tuples(
                encode_pieces(
                    make_documents_df(spark, rows, partitions), model_path, seed=seed
                ).selectExpr("doc_id", "string(piece_ids)")
            )
        )
        for partitions, seed in ((1, 0), (4, 0), (1, 1))
    )
    assert (
        baseline == repartitioned and len({ids for _, ids in baseline | reseeded}) == 8
    )


def test_decodes_edge_case_ids(spark, model_path, library):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    encoded_df = create_local_dataframe(
        spark,
        enumerate([None, [], [1, word_id, None, 2], [invalid_byte_id]]),
        "doc_id int, piece_ids array<int>",
    )
    assert_same_rows(
        decode_pieces(encoded_df, model_path), enumerate(["", "", "the", "�"])
    )


def test_empty_table(spark, model_path):
    assert decode_pieces(
        encode_pieces(make_documents_df(spark, []), model_path), model_path
    ).isEmpty()


def test_encodes_full_table_in_single_pass(spark, medium_dir, library):
    encoded_df = queries.sampled_pieces(spark, medium_dir)
    assert (
        "Exchange" not in plan(encoded_df)
        and plan(encoded_df).count("over_slices(") == 1
    )
    decoded = [
        (row.doc_id, library.decode(row.piece_ids)) for row in encoded_df.collect()
    ]
    assert_same_rows(
        decoded,
        [(row["doc_id"], row["text"]) for row in read_records(medium_dir, "documents")],
    )


def test_many_distinct_words_use_bounded_memory_and_are_independent_of_batch(pieces):
    letters = np.random.default_rng(0).choice(list("etaoinsr"), (200, 500, 9))
    texts = [" ".join(map("".join, words)) for words in letters]
    seeds = np.arange(200)
    single_text_ids = pieces.sample(pa.array(texts[-1:]), seeds[-1:])
    tracemalloc.start()
    batch_ids = pieces.sample(pa.array(texts), seeds)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 50 * sum(map(len, texts))
    assert batch_ids[-1] == single_text_ids[0]
    assert pieces.decode(batch_ids).to_pylist() == [text.encode() for text in texts]
