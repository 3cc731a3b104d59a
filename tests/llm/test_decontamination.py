"""Tests that the filtered decontamination join matches a brute-force sliding-window search."""

import math
import random
import re

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_matches_sql, assert_same_rows
from tillworks.definitions import load_sql_definitions
from tillworks.llm import decontamination, queries
from tillworks.llm.decontamination import (
    SHINGLE_WORDS,
    drop_contaminated,
    find_contamination,
)
from tillworks.sources.files import create_local_dataframe

QUESTION = "which of these three rivers flows north through the old salt plain and ends in a cold lake"


def make_items_df(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def matches_window(window, span, containment):
    if containment == 1:
        return window == span
    shingle_size = min(SHINGLE_WORDS, len(window))
    shingle_matches = [
        window[i : i + shingle_size] == span[i : i + shingle_size]
        for i in range(len(window) - shingle_size + 1)
    ]
    return sum(shingle_matches) >= math.ceil(containment * len(shingle_matches))


def expected_contamination(rows, items, window_words=13, containment=1):
    windows = []
    for item_id, text in items:
        words = split_words(text)
        size = min(window_words or len(words), len(words))
        windows += [
            (item_id, words[start : start + size])
            for start in range(len(words) - size + 1)
            if words
        ]
    for doc_id, text in rows:
        words, hit_positions, matched_item_ids = split_words(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if matches_window(
                    window, words[start : start + len(window)], containment
                ):
                    hit_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), bool(hit_positions) and 20 * len(
            hit_positions
        ) >= len(words), sorted(matched_item_ids - {None})


def test_edge_case_documents_and_benchmark_items(spark, as_if_large):
    long_text_suffix = " ".join(dict(EDGE_CASE_ROWS)[100].split()[-14:])
    items = [
        (1, long_text_suffix),
        (2, None),
        (3, "?!"),
        (4, "ONE"),
        (4, "two, words"),
        (5, "One"),
        (None, "straße"),
    ]
    result_df = find_contamination(
        make_documents_df(spark, EDGE_CASE_ROWS), make_items_df(spark, items)
    )
    assert_same_rows(
        result_df.drop("passages"), expected_contamination(EDGE_CASE_ROWS, items)
    )


@pytest.mark.parametrize(
    ("window_words", "containment"), [(13, 1), (7, 1), (3, 1), (13, 0.4), (None, 0.5)]
)
def test_repeated_shingles_from_two_word_vocabulary(spark, window_words, containment):
    rng = random.Random(window_words)

    def random_text(min_words, max_words):
        return " ".join(rng.choices(["a", "b"], k=rng.randint(min_words, max_words)))

    rows = [(n, random_text(0, 60)) for n in range(60)]
    items = [(n, random_text(4, 18)) for n in range(14)]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_items_df(spark, items),
        window_words,
        containment,
    )
    assert_same_rows(
        result_df.drop("passages"),
        expected_contamination(rows, items, window_words, containment),
    )


def test_benchmark_exceeding_broadcast_limit(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", 8)
    items = [
        (item_id, generate_text(3 + item_id % 4, item_id)) for item_id in range(20)
    ] + [(20, QUESTION)]
    rows = [
        (item_id, f"{generate_text(9, 50 + item_id)} {text}") for item_id, text in items
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_items_df(spark, items)
    )
    assert_same_rows(result_df.drop("passages"), expected_contamination(rows, items))


def test_window_and_threshold_boundaries(spark):
    words = QUESTION.split()
    items_df = make_items_df(spark, [(1, QUESTION)])
    rows = [
        (1, " ".join(words[:12])),
        (2, " ".join(words[12:])),
        (3, " ".join(words[:13] + ["x"] * 247)),
        (4, " ".join(words[:13] + ["x"] * 248)),
        (5, f"x {QUESTION.upper()}; y z " + "-\n".join(words[2:15])),
    ]
    docs = make_documents_df(spark, rows, partitions=1)
    result_df = find_contamination(docs, items_df).selectExpr(
        "doc_id", "contaminated", "passages.start", "passages.end"
    )
    expected = [
        (1, False, [], []),
        (2, False, [], []),
        (3, True, [0], [13]),
        (4, False, [0], [13]),
    ]
    assert_same_rows(result_df, [*expected, (5, True, [1, 21], [19, 34])])


def test_drops_only_contaminated_rows(spark, as_if_large):
    clean_rows = [
        (1, generate_text(50)),
        (1, generate_text(50)),
        (None, generate_text(40)),
        (2, None),
        (3, ""),
    ]
    docs = make_documents_df(
        spark,
        [*clean_rows, (1, QUESTION), (None, QUESTION), (4, QUESTION), (4, QUESTION)],
    )
    result_df = drop_contaminated(docs, make_items_df(spark, [(1, QUESTION)]))
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(result_df, make_documents_df(spark, clean_rows))


def test_empty_tables(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_items_df(spark, [(1, QUESTION)])
    ).isEmpty()
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_items_df(spark, [])
    )
    assert_same_rows(result_df, [(1, 2, 0, False, [], [])])


def test_full_table_matches_sql_definition(spark, medium_dir):
    result_df = queries.benchmark_overlap(spark, medium_dir)
    assert not result_df.filter("contaminated").isEmpty()
    assert_matches_sql(
        result_df,
        load_sql_definitions(["tillworks.llm"])["benchmark_overlap"],
        medium_dir,
    )
