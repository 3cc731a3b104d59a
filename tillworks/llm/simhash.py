"""Near-duplicate detection with SimHash (Charikar, 2002) and a meet-in-the-middle Hamming ball join.

Two fingerprints are within Hamming distance ``r`` if and only if their balls of radius ``r / 2``
intersect. Each distinct fingerprint is exploded into the variants in its ball, and fingerprints that
share a variant become candidate pairs, which are deduplicated and verified.

Skew is bounded: exact duplicates share one fingerprint, and the number of distinct fingerprints per
variant cannot exceed the ball size. Each fingerprint is paired only with the one nearest to the shared
variant, which yields the same connected components without a quadratic number of pairs.
"""

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    explode,
    expr,
    first,
    from_json,
    isnull,
    lit,
    lower,
    lpad,
    struct,
)

from tillworks.llm.batches import SLICE_BYTES, map_texts, sanitize_text
from tillworks.llm.rows import salted_lookup_join, keep_one_per_key, row_key
from tillworks.operators.components import connected_components
from tillworks.operators.skew import get_shuffle_partitions
from tillworks.workspace import stored

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42

# Long texts are split into words one chunk at a time. Chunks end on a word boundary.
_CHUNK_PATTERN = re.compile(rb".{1,%d}\S*" % SLICE_BYTES, re.DOTALL)


def fingerprint(text: Column, shingle_size: int = SHINGLE_SIZE) -> Column:
    """Compute the 64-bit SimHash of a text as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A-Z is lowercased, words
    are split on ASCII whitespace, and repeated shingles count every time. A text with fewer than
    ``shingle_size`` words forms a single shingle, and a text without words hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        hashes = (
            _compute_fingerprint(text, shingle_size)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(b"".join(hashes), "<i8"))

    return map_texts(fingerprint_batch, "bigint", text)


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return edges that transitively connect any two fingerprints within ``max_distance`` bits.

    Every returned (``fingerprint``, ``partner``) pair is itself within that Hamming distance.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError(
            "the distance must be from 0 to 4; a larger ball has 43,745 points or more"
        )
    masks = explode(
        from_json(lit(str(_hamming_masks((max_distance + 1) // 2))), "array<bigint>")
    )
    variants = (
        fingerprints.select("fingerprint")
        .distinct()
        # Spark would otherwise size partitions for the input, not the much larger exploded output.
        .repartition(get_shuffle_partitions(fingerprints.sparkSession), "fingerprint")
        .withColumn("mask", masks)
        .selectExpr("fingerprint ^ mask AS variant", "mask")
    )
    nearest = first("mask").over(
        Window.partitionBy("variant").orderBy(bit_count("mask"), "mask")
    )
    return (
        variants.withColumn("nearest", nearest)
        .filter("mask != nearest")
        .selectExpr("variant ^ mask AS fingerprint", "variant ^ nearest AS partner")
        .distinct()
        .filter(expr("bit_count(fingerprint ^ partner)") <= max_distance)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    ``component_id`` is the smallest ID reachable through edges of at most ``max_distance`` bits. Null
    and empty texts have fingerprint 0 and are matched like any other. Long texts are not truncated,
    and duplicate rows are preserved. A row with a null ID is matched but never supplies the component
    ID. Empty input returns no rows.
    """
    members = stored(_members(docs, shingle_size, max_distance), "members")
    component_ids = members.groupBy("label").agg(
        F.min("key.doc_id").alias("component_id")
    )
    hex_hash = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return salted_lookup_join(members, component_ids, "label").select(
        "key.doc_id", hex_hash, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ID is kept (nulls last). Ties are broken by a hash of the text, and then
    arbitrarily.
    """
    members = _members(docs, shingle_size, max_distance)
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"].alias("key")
    canonical_keys = stored(
        members.groupBy("label").agg(min_key).select("key"), "keepers", compact=True
    )
    return keep_one_per_key(docs, row_key(), canonical_keys)


def _members(docs: DataFrame, shingle_size: int, max_distance: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and connected component ``label``."""
    fingerprint_col = fingerprint(sanitize_text(), shingle_size).alias("fingerprint")
    fingerprints = stored(docs.select(row_key(), fingerprint_col), "fingerprints")
    labels = connected_components(find_similar_pairs(fingerprints, max_distance))
    labelled = salted_lookup_join(
        fingerprints, labels.toDF("fingerprint", "label"), "fingerprint", "left"
    )
    return labelled.withColumn("label", coalesce("label", "fingerprint"))


def _compute_fingerprint(text: bytes, shingle_size: int) -> bytes:
    bit_counts = np.zeros(64, np.uint32)
    shingle_count = 0
    for shingles in _iter_shingle_batches(text, shingle_size):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        shingle_count += len(hashes)
    return np.packbits(bit_counts > shingle_count // 2).tobytes()


def _iter_shingle_batches(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    words, word_count = [], 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        new_words = chunk[0].lower().split()
        words, word_count = words[
            max(len(words) - size + 1, 0) :
        ] + new_words, word_count + len(new_words)
        yield map(b" ".join, zip(*(words[start:] for start in range(size))))
    if 0 < word_count < size:
        yield iter([b" ".join(words)])


def _hamming_masks(radius: int) -> list[int]:
    """Return all signed 64-bit integers with at most ``radius`` bits set."""
    bits = [1 << position for position in range(63)] + [-(1 << 63)]
    return [
        sum(subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    ]
