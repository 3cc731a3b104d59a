"""Tests that the per-class models are valid distributions and classify held-out texts. Insults are fake."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, read_records, to_tuples
from tillworks.llm import queries, toxicity
from tillworks.llm.kneser_ney import (
    DISCOUNT,
    START_TOKEN_ID,
    fit_class_models,
    word_ids,
)
from tillworks.sources.files import create_local_dataframe

INSULTS = ["grubnik", "Snarfle!", "vanish forever"]


def make_text_with_phrases(phrases, seed):
    """Shuffle ``phrases`` into filler text. Both classes use 'vanish' and 'forever', but only toxic texts have the bigram."""
    words = [
        *generate_text(60, seed).split(),
        *phrases,
        "vanish slowly",
        "love forever",
    ]
    random.Random(seed).shuffle(words)
    return " ".join(words)


def make_labelled_texts(doc_ids):
    return [
        (n, make_text_with_phrases([INSULTS[n % 3]] * 2 if n % 5 == 0 else [], n))
        for n in doc_ids
    ]


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [
        (5 * n, "grubnik says the kettle is boiling") for n in range(1000, 1300)
    ]
    rows = make_labelled_texts(range(600)) + duplicates
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (0, 0),
        (-1, 1),
    ]
    return toxicity.fit(
        make_documents_df(spark, [*rows, (-1, None), (None, "x")]),
        make_labels_df(spark, labels),
    )


def test_detects_toxic_words_and_phrases_in_held_out_texts(spark, model):
    scores = to_tuples(
        model.score(make_documents_df(spark, make_labelled_texts(range(600, 900))))
    )
    assert all((score >= 0.5) == (doc_id % 5 == 0) for doc_id, score, _ in scores)


def test_matches_unseen_word_form_by_stem(spark, model):
    assert (
        model.score(
            make_documents_df(spark, [(1, make_text_with_phrases(["grubniks"] * 3, 1))])
        )
        .first()
        .score
        > 0.5
    )


def test_duplicate_toxic_texts_do_not_bias_neutral_words(spark, model):
    assert (
        model.score(make_documents_df(spark, [(1, "the kettle is boiling")]))
        .first()
        .score
        < 0.5
    )


def test_probabilities_are_positive_and_sum_to_one_per_context_and_class(model):
    words = np.arange(len(model.models.words) + 1)
    for previous in [*words[::25], words[-1]]:
        probabilities = model.models.probabilities(np.full_like(words, previous), words)
        assert probabilities.min() > 0
        assert probabilities.sum(axis=1) == pytest.approx([1, 1])


def test_identical_class_counts_match_standard_kneser_ney(spark):
    texts = word_ids(
        pa.array([generate_text(40, seed) for seed in range(30)])
    ).to_pylist()
    examples_df = create_local_dataframe(
        spark,
        [(text, label) for text in texts for label in (0, 1)],
        "words array<int>, label int",
    )
    models = fit_class_models(examples_df)
    bigrams = Counter(
        pair for text in texts * 2 for pair in pairwise([START_TOKEN_ID, *text])
    )
    vocabulary = set(models.words.tolist())
    continuation_counts = Counter(
        word if word in vocabulary else None for _, word in bigrams
    )

    def reference_probability(previous, word):
        pooled_prob = (continuation_counts[word] + 1) / (
            len(bigrams) + len(vocabulary) + 1
        )
        unigram_prob = (
            continuation_counts[word]
            - DISCOUNT
            + DISCOUNT * len(continuation_counts) * pooled_prob
        ) / len(bigrams)
        successor_counts = {
            second: n for (first, second), n in bigrams.items() if first == previous
        }
        backoff_mass = sum(
            DISCOUNT if second in vocabulary else n
            for second, n in successor_counts.items()
        )
        return (
            max(bigrams[previous, word] - DISCOUNT, 0) + backoff_mass * unigram_prob
        ) / sum(successor_counts.values())

    pairs = [*pairwise([START_TOKEN_ID, *texts[0][:-1]]), *zip(texts[1][:-1], texts[2])]
    actual = models.probabilities(
        *(models.index(np.array(token_ids)) for token_ids in zip(*pairs))
    )
    assert actual == pytest.approx(
        np.array([[reference_probability(*pair) for pair in pairs]] * 2)
    )

    pruned = fit_class_models(examples_df, max_words=20, max_bigrams=30)
    assert 0 < len(pruned.words) <= 20 and 0 < len(pruned.bigrams) <= 30


def test_handles_edge_case_rows(spark, model):
    scores = to_tuples(model.score(make_documents_df(spark, EDGE_CASE_ROWS)))
    assert Counter(row[0] for row in scores) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= score < 0.5 for _, score, _ in scores)
    scores_by_id = {doc_id: rest for doc_id, *rest in scores}
    assert (
        scores_by_id[0] == scores_by_id[1] == [0, None]
        and scores_by_id[-7] == scores_by_id[101]
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_rows = [(1, None), (None, ""), (2, generate_text(50)), (2, generate_text(50))]
    docs_df = make_documents_df(
        spark,
        [
            *clean_rows,
            (2, generate_text(100_000) + " grubnik" * 4000),
            (None, "GRUBNIK"),
        ],
    )
    assert_same_rows(model.drop_toxic(docs_df), make_documents_df(spark, clean_rows))


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(0, 0), (1, 0)]])
def test_scores_are_zero_with_fewer_than_two_classes(spark, labels):
    docs_df = make_documents_df(spark, make_labelled_texts(range(3)))
    model = toxicity.fit(docs_df, make_labels_df(spark, labels))
    assert model.threshold == math.inf
    assert [row.score for row in model.score(docs_df).collect()] == [0, 0, 0]
    assert model.score(make_documents_df(spark, [])).isEmpty()


def test_downsamples_majority_class_with_shuffle_join(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(toxicity, "_MAX_BROADCAST_LABELS", 0)
    rows = [(n, f"w{n} w{n} w{n}") for n in range(1000)]
    labels_df = make_labels_df(spark, [(n, int(n < 20)) for n in range(1000)])
    assert (
        90
        < len(
            toxicity.fit(
                make_documents_df(spark, rows), labels_df, examples_per_class=100
            ).models.words
        )
        < 150
    )


def test_held_out_accuracy_on_full_table(spark, large_dir):
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, large_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    held_out = [
        label
        for label in read_records(large_dir, "labels")
        if scores[label["doc_id"]].held_out
    ]
    confusion_matrix = Counter(
        (label["toxic"], scores[label["doc_id"]].predicted) for label in held_out
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 199 * confusion_matrix[0, 1]
    )
