"""Detect benchmark contamination with a prefix-filtered set similarity join (Xiao et al., 2008).

Each benchmark item is split into sliding windows of words, each represented as a set of shingles with
their offsets. A document span containing ``needed`` of a window's ``n`` shingles must contain at least
one of any ``n - needed + 1`` of them. Shingles are therefore sorted by ascending corpus frequency, and
only that prefix of each window is joined. Each match aligns the window with the document. Candidates
are dropped if the document is too short or the window is out of bounds; the rest are verified word by
word.

The corpus is scanned twice and never shuffled: tasks emit only shingles that pass a broadcast hash
filter. If the benchmark has too many hashes for one broadcast, they are split into parts, with one
pass per part. Hashes are used only for candidate generation, never to confirm a match.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
)

from tillworks.functions.evaluation import evaluate_once
from tillworks.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    map_texts,
    concat_ranges,
    iter_slices,
    sanitize_text,
)
from tillworks.llm.rows import drop_keys, salted_lookup_join, row_key
from tillworks.llm.words import WordBatch, split_ascii_words
from tillworks.workspace import stored

WINDOW_WORDS = 13
SHINGLE_WORDS = 5

# A document is contaminated if at least 1 / WORDS_PER_HIT of its words match the benchmark.
WORDS_PER_HIT = 20

# Limits each broadcast to 32 MB.
MAX_BROADCAST_HASHES = 4_000_000

_PROBES_PER_BATCH = 20_000
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int | None = WINDOW_WORDS,
    min_containment: float = 1.0,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """For each row of ``docs``, find the words that match a window of the benchmark ``items``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item forms a
    single window if it is shorter than ``window_words`` or ``window_words`` is None. A window matches
    a document span of the same length that has at least ``min_containment`` of its shingles at the
    same offsets; 1.0 requires the same words in the same order.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, the sorted matching ``item_ids``,
    and the matched ``passages`` as word offsets (``start`` inclusive, ``end`` exclusive).

    Null and empty texts in either input have no words, and long texts are not truncated. Duplicate
    rows and rows with null ids are preserved. A duplicate ``item_id`` is listed once; items with a
    null id can match but are not listed. Empty ``docs`` yields no rows, and empty ``items`` no matches.
    """
    results = _find(docs, items, window_words, min_containment, words_per_hit)
    return results.select(
        "key.doc_id", "n_words", "n_hit", "contaminated", "item_ids", "passages"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int | None = WINDOW_WORDS,
    min_containment: float = 1.0,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving all other rows unchanged."""
    results = _find(docs, items, window_words, min_containment, words_per_hit)
    contaminated = stored(
        results.where("contaminated").select("key"), "contaminated", compact=True
    )
    return drop_keys(docs, row_key(), contaminated)


def _find(
    docs: DataFrame,
    items: DataFrame,
    window_words: int | None,
    containment: float,
    words_per_hit: int,
) -> DataFrame:
    if not 0 < containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    texts = docs.select(row_key(), sanitize_text().alias("text"))
    windows = stored(_build_item_windows(items, window_words), "windows", compact=True)
    width = least("length", lit(SHINGLE_WORDS))
    widths, max_length = windows.agg(collect_set(width), F.max("length")).first()

    shingle_filters = _wanted(
        windows.select(explode("shingles").alias("shingle")), widths
    )
    frequencies = _union(_count_shingles(texts, part) for part in shingle_filters)
    prefixes = stored(
        _select_prefix_shingles(windows, frequencies, containment),
        "prefixes",
        compact=True,
    )
    probes = _union(
        _build_probes(texts, part, max_length or 0)
        for part in _wanted(prefixes, widths)
    )
    probes = stored(probes, "probes")
    occurrences = stored(
        _verify_candidates(probes, prefixes), "occurrences", compact=True
    )

    span = struct("start", (col("start") + col("length")).alias("end"))
    passages = occurrences.groupBy("key").agg(
        sort_array(collect_set(span)).alias("spans")
    )
    matched_items = (
        salted_lookup_join(occurrences, windows.select("window", "item_id"), "window")
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    n_hit = aggregate(
        "passages", lit(0).cast("bigint"), lambda acc, x: acc + x.end - x.start
    )
    hits = _merge_spans(passages).join(matched_items, "key")
    return (
        salted_lookup_join(
            probes.where(isnull("shingle")).select("key", "n_words"),
            hits,
            "key",
            "left",
        )
        .withColumns(
            {name: coalesce(name, array()) for name in ("passages", "item_ids")}
        )
        .withColumn("n_hit", n_hit)
        .withColumn(
            "contaminated", expr(f"n_hit > 0 AND {words_per_hit} * n_hit >= n_words")
        )
    )


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every shingle of ``width`` consecutive words."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes = hashes * _HASH_STEP + word_hashes[offset : offset + len(hashes)]
    return hashes.view(np.int64)


def _union(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, tables)


@dataclass(frozen=True)
class _ShingleFilter:
    """Filter that matches shingles of the given ``widths`` against one ``part`` of the target hashes."""

    part: int
    hashes: Broadcast[pd.Index]
    widths: Sequence[int]

    def search(
        self, words: WordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matching shingles as (row indices, start word indices, hashes)."""
        word_hashes = words.hashes()
        for width in self.widths:
            hashes = _hash_shingles(word_hashes, width)
            matches = np.flatnonzero(self.hashes.value.get_indexer(hashes) >= 0)
            for offset in range(0, len(matches), _PROBES_PER_BATCH):
                starts = matches[offset : offset + _PROBES_PER_BATCH]
                rows = np.searchsorted(words.bounds, starts, "right") - 1
                in_bounds = starts + width <= words.bounds[rows + 1]
                yield rows[in_bounds], starts[in_bounds], hashes[starts[in_bounds]]


def _wanted(shingles: DataFrame, widths: Sequence[int]) -> Iterator[_ShingleFilter]:
    """Broadcast the distinct ``shingle`` hashes in size-limited parts and yield a filter for each."""
    unique_shingles = shingles.select("shingle").distinct()
    num_parts = max(math.ceil(unique_shingles.count() / MAX_BROADCAST_HASHES), 1)
    for part in range(num_parts):
        hashes = unique_shingles.where(
            pmod("shingle", lit(num_parts)) == part
        ).toArrow()["shingle"]
        broadcast_hashes = shingles.sparkSession.sparkContext.broadcast(
            pd.Index(hashes.to_numpy())
        )
        yield _ShingleFilter(part, broadcast_hashes, widths)


def _build_item_windows(items: DataFrame, window_words: int | None) -> DataFrame:
    """Return each item's distinct windows with their text, word count and shingle hashes."""
    width = min(window_words or SHINGLE_WORDS, SHINGLE_WORDS)

    def tokenize(texts: pa.Array) -> pa.Array:
        words = split_ascii_words(texts)
        shingles = [
            _hash_shingles(hashes, min(len(hashes), width))
            for hashes in np.split(words.hashes(), words.bounds[1:-1])
        ]
        columns = [
            to_list_array(words.values.cast(pa.string()), words.bounds),
            pa.array(shingles),
        ]
        return pa.StructArray.from_arrays(columns, ["words", "shingles"])

    tokenized = map_texts(
        tokenize, "words array<string>, shingles array<bigint>", sanitize_text()
    )
    return (
        items.select("item_id", inline(array(tokenized)))
        .where("size(words) > 0")
        .withColumn("length", least(F.size("words"), lit(window_words)))
        .withColumn("first", expr("explode(sequence(1, size(words) - length + 1))"))
        .selectExpr(
            "item_id",
            "array_join(slice(words, first, length), ' ') AS window",
            "length",
            f"slice(shingles, first, greatest(length - {SHINGLE_WORDS} + 1, 1)) AS shingles",
        )
        .distinct()
    )


def _count_shingles(texts: DataFrame, shingle_filter: _ShingleFilter) -> DataFrame:
    """Compute the corpus frequency of each shingle that passes the filter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                for _, _, hashes in shingle_filter.search(
                    split_ascii_words(batch["text"][row_slice])
                ):
                    yield pa.record_batch(
                        list(np.unique(hashes, return_counts=True)), ["shingle", "n"]
                    )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "shingle bigint, n bigint"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))


def _select_prefix_shingles(
    windows: DataFrame, frequencies: DataFrame, containment: float
) -> DataFrame:
    """Select each distinct window's rarest shingles, at least one of which must appear in any match."""
    min_overlap = ceil(
        F.size("shingles") * lit(containment).cast("decimal(10,9)")
    ).alias("needed")
    window_shingles = windows.dropDuplicates(["window"]).select(
        "window",
        "length",
        F.size("shingles").alias("size"),
        min_overlap,
        posexplode("shingles").alias("offset", "shingle"),
    )
    # Shingles absent from the corpus have a null frequency. They sort first and need no lookup.
    by_frequency = Window.partitionBy("window").orderBy(
        "frequency", "shingle", "offset"
    )
    return (
        salted_lookup_join(window_shingles, frequencies, "shingle", "left")
        .withColumn("place", row_number().over(by_frequency))
        .where("place <= size - needed + 1 AND frequency > 0")
        .drop("place", "frequency")
    )


def _build_probes(
    texts: DataFrame, shingle_filter: _ShingleFilter, reach: int
) -> DataFrame:
    """Emit one row per matching shingle, with the surrounding words that a window could cover.

    Each text also emits one row with a null shingle, so its word count need not be recomputed.
    """

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "n_words", "shingle", "position", "context_start", "context"]
        null_column_types = [pa.int64()] * 3 + [pa.list_(pa.string())]
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                keys, words = batch["key"][row_slice], split_ascii_words(
                    batch["text"][row_slice]
                )
                n_words = np.diff(words.bounds)
                if shingle_filter.part == 0:
                    null_columns = (
                        pa.nulls(len(keys), dtype) for dtype in null_column_types
                    )
                    yield pa.record_batch([keys, n_words, *null_columns], names)
                for rows, shingle_start, hashes in shingle_filter.search(words):
                    text_start = words.bounds[rows]
                    start = np.maximum(shingle_start - reach + 1, text_start)
                    size = (
                        np.minimum(shingle_start + reach, words.bounds[rows + 1])
                        - start
                    )
                    context = words.values.take(concat_ranges(start, size)).cast(
                        pa.string()
                    )
                    context_columns = [
                        shingle_start - text_start,
                        start - text_start,
                        to_list_array(context, lengths_to_offsets(size)),
                    ]
                    yield pa.record_batch(
                        [keys.take(rows), n_words[rows], hashes, *context_columns],
                        names,
                    )

    schema = (
        f"key {dict(texts.dtypes)['key']}, n_words bigint, shingle bigint, position bigint,"
        " context_start bigint, context array<string>"
    )
    return texts.mapInArrow(probe_partition, schema)


def _verify_candidates(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on the prefix shingles, apply the length and position filters, and compare the words."""
    width = col("length") - col("size") + 1

    def shingle_matches(start: Column) -> Column:
        return F.slice("stretch", start, width) == F.slice("words", start, width)

    return (
        salted_lookup_join(probes.dropna(subset="shingle"), prefixes, "shingle")
        .withColumn("start", col("position") - col("offset"))
        .where("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .withColumn(
            "stretch",
            evaluate_once(
                expr("slice(context, int(start - context_start) + 1, length)")
            ),
        )
        .withColumn("words", evaluate_once(split("window", " ")))
        .where(
            F.size(F.filter(sequence(lit(1), "size"), shingle_matches)) >= col("needed")
        )
        .select("key", "window", "start", "length")
    )


def _merge_spans(df: DataFrame) -> DataFrame:
    """Merge each row's sorted, overlapping ``spans`` into disjoint ``passages``."""
    positions = flatten(
        transform("spans", lambda span: sequence(span.start, span.end - 1))
    )
    hits = df.withColumn("hit", evaluate_once(array_distinct(positions)))
    next_positions = transform("hit", lambda position: position + 1)
    starts = array_except("hit", next_positions)
    ends = array_except(next_positions, "hit")
    return hits.select(
        "key", arrays_zip(starts.alias("start"), ends.alias("end")).alias("passages")
    )
