"""Tests that token IDs and counts match the tokenizer libraries and that the cache avoids recomputation."""

import base64
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_same_rows, read_records, snapshot
from tillworks.llm import queries
from tillworks.llm.token_counts import count_tokens
from tillworks.llm.tokenizer import (
    BYTE_LEVEL_SPLIT_PATTERN,
    Tokenizer,
    resolve_vocabulary_path,
)

FRAGMENTS = st.sampled_from(
    [*" \n\t\x1c\x85\xa0　a'sZ1.é́Σ日", "  ", "<|endoftext|>"]
) | st.characters(codec="utf-8")


def load_reference_encoder(path):
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    if path.endswith(".json"):
        hf_tokenizer = tokenizers.Tokenizer.from_file(path)
        return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    ).encode


def expected_counts(rows, path):
    encode = load_reference_encoder(path)
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_vocabulary_path(queries.TOKEN_COUNT_VOCABULARY)


@pytest.mark.parametrize(
    "name",
    [
        "word_bpe_49k.json",
        "byte_bpe_50k.json",
        "byte_bpe_multi_50k.tiktoken",
        "piece_bpe_32k.model",
    ],
)
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    tokenizer = Tokenizer(spark, resolve_vocabulary_path(name))
    reference_encoder = load_reference_encoder(resolve_vocabulary_path(name))

    @settings(deadline=None, max_examples=300)
    @example(EDGE_CASE_TEXTS[1:])
    @given(
        st.lists(st.lists(FRAGMENTS, max_size=20).map("".join), min_size=1, max_size=5)
    )
    def assert_matches_reference(texts):
        assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
            map(reference_encoder, texts)
        )

    assert_matches_reference()


def test_handles_multi_word_special_token(spark, vocabulary, tmp_path):
    hf_tokenizer = tokenizers.Tokenizer.from_file(vocabulary)
    hf_tokenizer.add_special_tokens(["New  York"])
    hf_tokenizer.save(path := f"{tmp_path}/cities.json")
    rows = [(1, "in New  York"), (2, "in New York")]
    assert_same_rows(
        count_tokens(make_documents_df(spark, rows), path, f"{tmp_path}/cache"),
        expected_counts(rows, path),
    )


def test_handles_edge_case_rows(spark, vocabulary, tmp_path, as_if_large):
    counts_df = count_tokens(
        make_documents_df(spark, EDGE_CASE_ROWS), vocabulary, str(tmp_path)
    )
    assert_same_rows(counts_df, expected_counts(EDGE_CASE_ROWS, vocabulary))


def test_appends_only_distinct_cache_misses(spark, vocabulary, tmp_path):
    first_batch = [
        (1, "a cat"),
        (2, "a cat"),
        (3, " a \n cat "),
        (4, "a dog"),
        (5, None),
        (6, ""),
    ]
    second_batch = [*first_batch, (7, "a\tdog"), (8, "two birds")]
    for rows, expected_cache_size in ((first_batch, 3), (second_batch, 4)):
        counts_df = count_tokens(
            make_documents_df(spark, rows), vocabulary, str(tmp_path)
        )
        assert_same_rows(counts_df, expected_counts(rows, vocabulary))
        assert pq.read_table(tmp_path).num_rows == expected_cache_size
    before = snapshot(tmp_path)
    assert count_tokens(
        make_documents_df(spark, second_batch), vocabulary, str(tmp_path)
    ).count() == len(second_batch)
    assert count_tokens(
        make_documents_df(spark, []), vocabulary, str(tmp_path)
    ).isEmpty()
    assert snapshot(tmp_path) == before


def test_cache_is_scoped_to_tokenizer_version(spark, vocabulary, tmp_path):
    docs_df = make_documents_df(spark, [(1, "a cat")])
    cache_dir = tmp_path / "cache"
    count_tokens(docs_df, vocabulary, str(cache_dir))
    (version_dir,) = cache_dir.iterdir()
    # Add a fake second entry for the same text to verify that the count is read from the cache.
    digest = pq.read_table(version_dir)["content_digest"]
    pq.write_table(
        pa.table({"content_digest": digest, "n_tokens": [1]}),
        version_dir / "more.parquet",
    )
    assert_same_rows(count_tokens(docs_df, vocabulary, str(cache_dir)), [(1, 5, 1)])

    other_vocabulary = tmp_path / "other.json"
    other_vocabulary.write_text(
        json.dumps(json.loads(Path(vocabulary).read_text()) | {"added_tokens": []})
    )
    assert_same_rows(
        count_tokens(docs_df, str(other_vocabulary), str(cache_dir)), [(1, 5, 2)]
    )


def test_full_table_matches_reference(spark, medium_dir, vocabulary):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(medium_dir, "documents")
    ]
    expected = [(*row, row[2] > 2048) for row in expected_counts(rows, vocabulary)]
    assert_same_rows(queries.token_counts(spark, medium_dir), expected)
