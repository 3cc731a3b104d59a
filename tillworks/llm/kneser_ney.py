"""Two interpolated Kneser-Ney bigram models, one per text class, fitted on shared counts.

For class ``c``, with discount ``D`` (Chen and Goodman, 1999)::

    P_c(w | v) = max(count_c(v, w) - D, 0) / count_c(v) + backoff_c(v) * P_c(w)
    P_c(w)     = max(predecessors_c(w) - D, 0) / predecessors_c + backoff_c * P_shared(w)

Independently fitted models differ by chance on every rare n-gram, and that noise masks the few
informative words. An n-gram therefore uses per-class counts only if it is distinctive: several times
more frequent in one class, with statistical significance. All other n-grams use counts pooled across
both classes. Significance is tested on distinct preceding contexts, so duplicate documents add no
evidence.

All counting runs in Spark. Only the most frequent words and bigrams are collected to the driver; the
remaining probability mass goes to a single unknown token and to the backoff weights.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    shiftleft,
    zeroifnull,
)

from tillworks.llm.batches import lengths_to_offsets, to_list_array, concat_ranges
from tillworks.llm.counts import collect_most_frequent
from tillworks.llm.words import hash_strings, split_unicode_words
from tillworks.workspace import columnar_copy

DISCOUNT = 0.75
STEM_LETTERS = 4

# These limits cap the size of the two models at about 20 MB.
MAX_WORDS = 200_000
MAX_BIGRAMS = 500_000

# Minimum rate ratio and G statistic (p < 0.00001) for an n-gram to be distinctive.
MIN_RATIO = 4.0
MIN_EVIDENCE = 20.0

# Start-of-sequence token that precedes every text.
START_TOKEN_ID = 0

_CLASSES = (0, 1)


def word_ids(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text into 32-bit hashes of its lowercased words.

    Words longer than ``STEM_LETTERS`` are split into two tokens, a stem and a suffix. Inflected forms
    then share counts, and unseen forms are still recognised by their stem.
    """
    words = split_unicode_words(texts)
    encoded = words.values.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.string())
    stems = pc.utf8_slice_codeunits(distinct_words, 0, STEM_LETTERS)
    suffixes = pc.utf8_replace_slice(distinct_words, 0, STEM_LETTERS, "-")
    ids = (
        np.column_stack([hash_strings(stems), hash_strings(suffixes)])
        .astype(np.int32)
        .ravel()
    )
    word_idx = encoded.indices.to_numpy()
    token_counts = (
        1 + (pc.utf8_length(distinct_words).to_numpy() > STEM_LETTERS)[word_idx]
    )
    return to_list_array(
        ids[concat_ranges(2 * word_idx, token_counts)],
        lengths_to_offsets(token_counts)[words.bounds],
    )


@dataclass(frozen=True)
class ClassModels:
    """Probability tables with one row per class. The unknown token is indexed after the sorted ``words``."""

    words: np.ndarray
    unigram: np.ndarray
    backoff: np.ndarray
    bigrams: np.ndarray
    discounted: np.ndarray

    def probabilities(self, prev_idx: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        """Return ``P_c(word | previous)`` for both classes, given indices from :meth:`index`."""
        bigram_idx = _find(self.bigrams, prev_idx << 32 | word_idx)
        lower_order = self.backoff.take(prev_idx, axis=1) * self.unigram.take(
            word_idx, axis=1
        )
        return self.discounted.take(bigram_idx, axis=1) + lower_order

    def index(self, ids: np.ndarray) -> np.ndarray:
        """Map word IDs to vocabulary indices."""
        return _find(self.words, ids)

    def mean_log_ratios(self, texts: pa.ListArray) -> pa.Array:
        """Return each text's mean per-token log-likelihood ratio of class 1 to class 0, or null if empty."""
        lengths = texts.value_lengths().to_numpy()
        word_idx = self.index(texts.flatten().to_numpy())
        prev_idx = np.roll(word_idx, 1)
        prev_idx[(lengths.cumsum() - lengths)[lengths > 0]] = self.index(
            np.array([START_TOKEN_ID])
        )
        class_0_probs, class_1_probs = self.probabilities(prev_idx, word_idx)
        text_idx = np.repeat(np.arange(len(lengths)), lengths)
        log_ratio_sums = np.bincount(
            text_idx, np.log(class_1_probs / class_0_probs), len(lengths)
        )
        return pa.array(log_ratio_sums / np.maximum(lengths, 1), mask=lengths == 0)


def fit_class_models(
    examples_df: DataFrame, max_words: int = MAX_WORDS, max_bigrams: int = MAX_BIGRAMS
) -> ClassModels:
    """Fit both models on all rows, using the columns ``words`` (from :func:`word_ids`) and ``label`` (0 or 1)."""
    with (
        columnar_copy(_count_bigrams(examples_df)) as bigrams_df,
        columnar_copy(_count_word_contexts(bigrams_df), compact=True) as words_df,
    ):
        totals = bigrams_df.agg(
            count("*").alias("types"),
            array(*(count_if(col(f"count_{c}") > 0) for c in _CLASSES)).alias(
                "class_types"
            ),
            array(*(zeroifnull(F.sum(f"count_{c}")) for c in _CLASSES)).alias(
                "class_tokens"
            ),
        ).first()
        top_words = collect_most_frequent(
            words_df, greatest("predecessors", "as_context"), max_words
        )
        top_bigrams = collect_most_frequent(
            bigrams_df, col("count_0") + col("count_1"), max_bigrams
        )
    return _estimate_probabilities(
        top_words.sort_by("word"), top_bigrams, *map(np.array, totals)
    )


def _count_bigrams(examples_df: DataFrame) -> DataFrame:
    """Count each bigram by class and estimate its number of distinct preceding contexts."""

    def lag_word(offset: int) -> Column:
        return coalesce(get("words", col("place") - offset), lit(START_TOKEN_ID))

    # Pack both IDs into one bigint, which shrinks the largest shuffle by 20%.
    bigram_key = shiftleft(lag_word(1).cast("bigint"), 32) + pmod("word", lit(1 << 32))
    # A suffix always follows its stem, so the context must cover the two tokens before the bigram.
    context_hash = F.hash(lag_word(2), lag_word(3))
    exploded_df = examples_df.select(
        "label", "words", posexplode("words").alias("place", "word")
    )
    tokens_df = exploded_df.select(
        "label", bigram_key.alias("bigram"), context_hash.alias("before")
    )
    counts_df = tokens_df.groupBy("bigram").agg(
        *(count_if(col("label") == c).alias(f"count_{c}") for c in _CLASSES),
        *(
            expr(f"bit_or(if(label = {c}, shiftleft(1L, before & 63), 0L)) AS seen_{c}")
            for c in _CLASSES
        ),
    )

    def estimate_distinct_contexts(c: int) -> Column:
        # Linear counting on a 64-bit bitmap. When it saturates, the log is null and the raw count is used.
        estimate = -64 * log(1 - bit_count(f"seen_{c}") / 64)
        return least(f"count_{c}", F.round(estimate).cast("bigint"))

    return counts_df.select(
        expr("int(shiftright(bigram, 32)) AS previous"),
        expr("int(shiftright(shiftleft(bigram, 32), 32)) AS word"),
        *(f"count_{c}" for c in _CLASSES),
        *(estimate_distinct_contexts(c).alias(f"seen_{c}") for c in _CLASSES),
    )


def _count_word_contexts(bigrams_df: DataFrame) -> DataFrame:
    """Count each word's distinct predecessors (overall and per class) and its occurrences as a context."""
    word_exprs = "word, 1, least(count_0, 1), least(count_1, 1), 0L"
    context_exprs = "previous, 0, 0L, 0L, count_0 + count_1"
    stacked_df = bigrams_df.selectExpr(f"stack(2, {word_exprs}, {context_exprs})").toDF(
        "word", "predecessors", "predecessors_0", "predecessors_1", "as_context"
    )
    return stacked_df.groupBy("word").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in stacked_df.columns[1:])
    )


def _estimate_probabilities(
    words: pa.Table,
    bigrams: pa.Table,
    total_types: np.ndarray,
    class_types: np.ndarray,
    class_tokens: np.ndarray,
) -> ClassModels:
    vocabulary = words["word"].to_numpy()
    vocab_size = len(words) + 1

    pooled = words["predecessors"].to_numpy()
    pooled = np.append(pooled, total_types - pooled.sum())
    per_class = np.pad(_stack_class_columns(words, "predecessors"), ((0, 0), (0, 1)))
    is_distinctive = _is_distinctive(per_class, class_types)
    is_class_exclusive = is_distinctive & ~per_class.all(axis=0)
    counts = np.where(
        is_distinctive,
        per_class * total_types / np.maximum(class_types, 1)[:, None],
        pooled,
    )
    discounted_unigram = np.maximum(counts - DISCOUNT, 0) / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    )
    shared_unigram = (pooled + 1) / (total_types + vocab_size)
    unigram = (
        discounted_unigram
        + (1 - discounted_unigram.sum(axis=1, keepdims=True)) * shared_unigram
    )

    bigrams = bigrams.sort_by([("previous", "ascending"), ("word", "ascending")])
    prev_idx, word_idx = (
        _find(vocabulary, bigrams[name].to_numpy()) for name in ("previous", "word")
    )
    in_vocab = np.maximum(prev_idx, word_idx) < len(words)
    bigrams, prev_idx, word_idx = (
        bigrams.filter(in_vocab),
        prev_idx[in_vocab],
        word_idx[in_vocab],
    )
    per_class = _stack_class_columns(bigrams, "count")
    pooled = per_class.sum(axis=0)
    use_per_class = is_distinctive[word_idx] | _is_distinctive(
        _stack_class_columns(bigrams, "seen"), class_types
    )
    # A class has no data on what follows a word it never contains, so pool those counts too.
    use_per_class &= ~is_class_exclusive[prev_idx]
    counts = np.where(
        use_per_class,
        per_class * class_tokens.sum() / np.maximum(class_tokens, 1)[:, None],
        pooled,
    )

    def sum_by_context(values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(prev_idx, row, vocab_size) for row in values])

    context_counts = np.append(words["as_context"].to_numpy(), 0) + sum_by_context(
        counts - pooled
    )
    discounted_bigram = np.maximum(counts - DISCOUNT, 0) / np.maximum(
        context_counts[:, prev_idx], 1
    )
    return ClassModels(
        words=vocabulary,
        unigram=unigram,
        backoff=1 - sum_by_context(discounted_bigram),
        bigrams=prev_idx << 32 | word_idx,
        discounted=np.ascontiguousarray(np.pad(discounted_bigram, ((0, 0), (0, 1)))),
    )


def _stack_class_columns(table: pa.Table, prefix: str) -> np.ndarray:
    return np.stack([table[f"{prefix}_{c}"].to_numpy() for c in _CLASSES]).astype(float)


def _is_distinctive(observed: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Flag the columns of counts that meet the G-test and rate ratio thresholds, given the class sizes."""
    if not class_sizes.all():
        return np.zeros(observed.shape[1], bool)
    expected = (
        np.maximum(observed.sum(axis=0), 1) * (class_sizes / class_sizes.sum())[:, None]
    )
    rates = observed / expected
    g_statistic = 2 * (observed * np.log(np.where(observed > 0, rates, 1))).sum(axis=0)
    return (g_statistic >= MIN_EVIDENCE) & (
        rates.max(axis=0) >= MIN_RATIO * rates.min(axis=0)
    )


def _find(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the unique ``keys``, or ``len(keys)`` if it is missing."""
    return (
        pc.index_in(values, pa.array(keys))
        .fill_null(len(keys))
        .to_numpy()
        .astype(np.int64)
    )
