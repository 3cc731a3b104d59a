"""Pack token ids into fixed-length training sequences using best-fit decreasing bin packing.

Concatenating documents and chunking at sequence boundaries splits many documents that would have fit.
Best-fit packing (Ding et al., 2024) splits only those longer than a sequence, with negligible extra
padding. Documents are hash-partitioned into pools of bounded size, and each pool is tokenized and
packed by a single task.

A packed table has one row per sequence:

``pool``, ``sequence``
    The pool (one token matrix) that the row belongs to, and its zero-based index in that pool.
``input_ids``, ``position_ids``
    One little-endian unsigned integer per position: 16 bits if all values fit, otherwise 32. Position
    ids restart at 0 for each segment. Padding uses the end-of-text id and position id 0.
``cu_seqlens``
    Cumulative segment lengths starting at 0, as attention kernels expect. Padding follows the last
    segment.
``doc_ids``, ``doc_offsets``
    Each segment's document id and its token offset within that document.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tillworks import filesystem
from tillworks.llm.batches import (
    lengths_to_offsets,
    unflatten,
    flatten,
    to_list_array,
    concat_ranges,
    iter_slices,
    sanitize_text,
)
from tillworks.llm.tokenizer import Tokenizer
from tillworks.operators.skew import HotKeys
from tillworks.sinks.files import write_json, write_parquet
from tillworks.sources.files import create_local_dataframe

POOL_BYTES = 16 << 20

_TOKENS_PER_BATCH = 1 << 19

# With more pools than this, a task packs multiple pools sequentially.
_MAX_TASKS = 100_000


class OpenSequences:
    """Open sequences indexed by remaining capacity, with a segment tree for best-fit lookup.

    Leaf ``r`` stores ``r`` if some sequence has exactly that capacity left, otherwise 0. Each internal
    node stores the maximum of its children, so a lookup is O(log length) regardless of the number of
    open sequences.
    """

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room = defaultdict(list)

    def put(self, sequence_id: int, capacity: int) -> None:
        """Register a sequence with space for ``capacity`` more tokens."""
        self._by_room[capacity].append(sequence_id)
        self._set(capacity, capacity)

    def take(self, min_capacity: int) -> tuple[int, int] | None:
        """Pop the best-fitting sequence as ``(sequence_id, capacity)``, or return None if none fits."""
        if self._tree[1] < min_capacity:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < min_capacity)
        capacity = node - self._leaves
        sequence_id = self._by_room[capacity].pop()
        if not self._by_room[capacity]:
            self._set(capacity, 0)
        return sequence_id, capacity

    def _set(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        self._tree[node] = value
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def best_fit_decreasing(sizes: Sequence[int], length: int) -> np.ndarray:
    """Assign a sequence id to each item. Sizes must be in [1, ``length``]; ties keep input order."""
    open_sequences = OpenSequences(length)
    num_sequences = 0
    assignments = np.empty(len(sizes), np.int64)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        sequence_id, capacity = open_sequences.take(sizes[item]) or (
            num_sequences,
            length,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        open_sequences.put(sequence_id, capacity - sizes[item])
        assignments[item] = sequence_id
    return assignments


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    length: int = 2048,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each document, append the end-of-text id, and pack into sequences of ``length`` tokens.

    Longer documents are split into full sequences plus a remainder, without truncation. Null or empty
    text yields only the end-of-text id. Duplicate rows and rows with null ids are all packed. Empty
    input returns no rows. Ties are broken by ascending id, and the result is independent of input
    partitioning unless thousands of rows share an id.
    """
    if length < 1:
        raise ValueError("a sequence needs at least one place")
    texts_df = docs.select("doc_id", sanitize_text().alias("text"))
    # Add per-row overhead for the id and working arrays, which is significant for short texts.
    (estimated_bytes,) = texts_df.agg(F.sum(octet_length("text") + 64)).first()
    num_pools = math.ceil((estimated_bytes or 1) / pool_bytes)
    salted_df = HotKeys.find(texts_df, "doc_id").salt(texts_df)
    pool_id = (
        pmod(xxhash64(*salted_df.columns), lit(num_pools)).cast("int").alias("pool")
    )

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        yield from _pack_pool(table, tokenizer, length)

    schema = (
        "pool int, sequence bigint, input_ids binary, position_ids binary, cu_seqlens array<int>,"
        f" doc_ids array<{dict(texts_df.dtypes)['doc_id']}>, doc_offsets array<bigint>"
    )
    # Assign pools to tasks round-robin. Hash partitioning would give some tasks several and others none.
    num_tasks = min(num_pools, _MAX_TASKS)
    partitioned_df = salted_df.select(pool_id, "doc_id", "text").repartitionById(
        num_tasks, "pool"
    )
    return partitioned_df.groupBy("pool").applyInArrow(pack_group, schema)


def write_packed(
    docs: DataFrame, path: str, tokenizer_path: str, length: int = 2048
) -> None:
    """Write the packed ``sequences`` as Parquet, along with a ``format`` metadata record."""
    spark = docs.sparkSession
    filesystem.prepare_output_path(spark, path)
    tokenizer = Tokenizer(spark, tokenizer_path)
    write_parquet(pack_documents(docs, tokenizer, length), f"{path}/sequences")
    metadata = (
        length,
        _select_token_dtype(tokenizer, length).str,
        tokenizer.end_id,
        tokenizer.digest,
    )
    schema = "length int, dtype string, end_id int, tokenizer_digest string"
    write_json(create_local_dataframe(spark, [metadata], schema), f"{path}/format")
    filesystem.mark_complete(spark, path)


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """Read the sequences written by :func:`write_packed`."""
    return spark.read.parquet(f"{path}/sequences")


def to_matrix(column: pa.Array, length: int) -> np.ndarray:
    """Return a zero-copy matrix view of an ``input_ids`` or ``position_ids`` column."""
    data, _ = flatten(column)
    itemsize = len(data) // (len(column) * length) if len(column) else 2
    return data.view(f"<u{itemsize}").reshape(-1, length)


def _select_token_dtype(tokenizer: Tokenizer, length: int) -> np.dtype:
    return np.dtype("<u2" if max(tokenizer.id_count, length) <= 1 << 16 else "<u4")


def _encode_pool(
    texts: pa.Array, tokenizer: Tokenizer, dtype: np.dtype
) -> tuple[np.ndarray, ...]:
    """Return concatenated token ids and per-text token counts, including each end-of-text id."""
    tokens, token_counts = [], []
    for row_slice in iter_slices(texts):
        ids = tokenizer.encode(texts[row_slice])
        sizes = ids.value_lengths().to_numpy()
        tokens.append(
            np.insert(
                ids.flatten().to_numpy(), sizes.cumsum(), tokenizer.end_id
            ).astype(dtype)
        )
        token_counts.append(sizes + 1)
    return np.concatenate(tokens), np.concatenate(token_counts)


def _pack_pool(
    table: pa.Table, tokenizer: Tokenizer, length: int
) -> Iterator[pa.RecordBatch]:
    dtype = _select_token_dtype(tokenizer, length)
    tokens, token_counts = _encode_pool(
        table["text"].combine_chunks(), tokenizer, dtype
    )
    doc_ids = table["doc_id"].combine_chunks()
    # Release the memory Arrow retains from the word tables so NumPy can use it for the matrices.
    pa.default_memory_pool().release_unused()

    segment_counts = -(-token_counts // length)
    doc_indices = np.repeat(np.arange(len(token_counts)), segment_counts)
    doc_offsets = concat_ranges(0, segment_counts) * length
    segment_sizes = np.minimum(token_counts[doc_indices] - doc_offsets, length)
    segment_starts = lengths_to_offsets(token_counts)[doc_indices] + doc_offsets
    sequence_ids = best_fit_decreasing(segment_sizes.tolist(), length)
    sort_order = np.lexsort((-segment_sizes, sequence_ids))
    sequence_offsets = lengths_to_offsets(np.bincount(sequence_ids))

    batch_size = max(1, _TOKENS_PER_BATCH // length)
    for batch_start in range(0, len(sequence_offsets) - 1, batch_size):
        offsets = sequence_offsets[batch_start : batch_start + batch_size + 1]
        segments, offsets = sort_order[offsets[0] : offsets[-1]], offsets - offsets[0]
        cu_seqlens = [
            lengths_to_offsets(sizes)
            for sizes in np.split(segment_sizes[segments], offsets[1:-1])
        ]
        token_mask = np.arange(length) < np.array([[ends[-1]] for ends in cu_seqlens])
        ids = tokens[concat_ranges(segment_starts[segments], segment_sizes[segments])]
        yield pa.record_batch(
            {
                "pool": pa.repeat(table["pool"][0], len(cu_seqlens)),
                "sequence": batch_start + np.arange(len(cu_seqlens)),
                "input_ids": _pad_rows(ids, token_mask, tokenizer.end_id, dtype),
                "position_ids": _pad_rows(
                    concat_ranges(0, segment_sizes[segments]), token_mask, 0, dtype
                ),
                "cu_seqlens": pa.array(cu_seqlens).cast(pa.list_(pa.int32())),
                "doc_ids": to_list_array(doc_ids.take(doc_indices[segments]), offsets),
                "doc_offsets": to_list_array(doc_offsets[segments], offsets),
            }
        )


def _pad_rows(
    values: np.ndarray, token_mask: np.ndarray, pad_value: int, dtype: np.dtype
) -> pa.Array:
    matrix = np.full(token_mask.shape, pad_value, dtype)
    matrix[token_mask] = values
    row_offsets = np.arange(len(matrix) + 1) * matrix[0].nbytes
    return unflatten(matrix.view(np.uint8).ravel(), row_offsets).cast(pa.binary())
