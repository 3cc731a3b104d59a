"""Find near-duplicate embeddings with sorted LSH keys (Charikar, 2002; Ravichandran et al., 2005).

1. Identical vectors are deduplicated into a single node with a count of its copies.
2. Each pass builds a key from the sign bits of 128 random projections, sorts all nodes by that key, and
   compares each node with at least the next ``window`` nodes. Keys are compared first, since their
   Hamming distance estimates the angle. Only nodes with a similar neighbour are joined back to their
   vectors and verified by exact cosine similarity.
3. Verified pairs from all passes are merged into connected components.
4. A group larger than the window is now connected, but not all of its links have been found, so they
   are counted exactly in a separate step. Core members, those within half the threshold angle of the
   component centroid, all link to each other by the triangle inequality, so a tight cluster of any
   size needs no comparisons. Only non-core members are compared with the rest, in tiles of bounded
   size that emit counts rather than pairs.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.batches import unflatten, flatten, to_list_array, map_texts
from tillworks.llm.rows import salted_lookup_join
from tillworks.operators.components import connected_components
from tillworks.workspace import stored

MIN_COSINE = 0.95
WINDOW = 256
RECALL = 0.99

_KEY_BITS = 128
_WINDOWS_PER_BLOCK = 4

# Per-pass false negative rate of the key filter for a pair exactly at the cosine threshold.
_KEY_MISS_PROBABILITY = 1e-4

# Each pass shuffles one key per vector, so this limits the size of a single shuffle.
_PASSES_PER_SHUFFLE = 8


def embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    window: int = WINDOW,
    recall: float = RECALL,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Rows are linked if their ``embedding`` cosine similarity is at least ``min_cosine``, in double
    precision. The number of passes grows with table size and observed vector density, so an isolated
    pair is found with probability at least ``recall``. Each component is labelled with its smallest id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Neither are vectors of different lengths. Duplicate rows are preserved and linked to each other.
    Rows with a null id can be linked but never supply the component id. Empty input yields no rows.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "the cosine and the recall must lie between 0 and 1, and the window above 0"
        )
    hashed = embeddings.select(
        "vec_id", col("embedding").alias("vector"), _vector_digest().alias("digest")
    )
    deduplicated = (
        hashed.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            first("vector").alias("vector"),
            count("*").alias("copies"),
            F.min("vec_id").alias("id"),
        )
    )
    nodes = stored(
        deduplicated.withColumn("node", monotonically_increasing_id()), "vectors"
    )
    links = _find_links(nodes, min_cosine, window, recall, seed)
    members = nodes.join(connected_components(links), "node")
    link_counts = _count_links(
        stored(members, "members"), min_cosine, tile_rows=window * _WINDOWS_PER_BLOCK
    )

    node_stats = nodes.join(link_counts, "node", "left").select(
        "digest",
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        coalesce("component_id", "id").alias("component_id"),
    )
    component_id = coalesce("component_id", "vec_id")
    return salted_lookup_join(
        hashed.drop("vector"), node_stats, "digest", "left"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def estimate_pass_count(
    num_vectors: int, min_cosine: float, window: int, recall: float
) -> int:
    """Estimate the passes needed to reach ``recall``, assuming uniformly distributed vectors."""
    if num_vectors <= window + 1:
        return 1
    bit_match_probability = 1 - math.acos(min_cosine) / math.pi
    recall_per_pass = bit_match_probability ** (math.log2(num_vectors / window) + 1)
    return math.ceil(math.log1p(-recall) / math.log1p(-recall_per_pass))


def max_hamming_distance(min_cosine: float) -> int:
    """Return the Hamming distance threshold for keys of linked vectors, as a binomial quantile."""
    p_mismatch = math.acos(min_cosine) / math.pi
    tail = 0.0
    for bits in range(_KEY_BITS, 0, -1):
        tail += (
            math.comb(_KEY_BITS, bits)
            * p_mismatch**bits
            * (1 - p_mismatch) ** (_KEY_BITS - bits)
        )
        if tail > _KEY_MISS_PROBABILITY:
            return bits
    return 0


def _vector_digest() -> Column:
    """Return a 128-bit digest of the embedding, or null if the vector is invalid."""
    values = col("embedding").cast("array<double>")
    is_valid = forall(values, lambda x: F.abs(x) < math.inf) & exists(
        values, lambda x: x != 0
    )
    hashes = (F.hex(xxhash64(lit(salt), values)) for salt in (0, 1))
    return when(is_valid, concat_ws(":", *hashes))


def _find_links(
    nodes: DataFrame, min_cosine: float, window: int, recall: float, seed: int
) -> DataFrame:
    """Run the passes needed for uniform data, then add more until estimated recall meets the target."""
    node_count, link_dfs = nodes.count(), []
    passes = range(estimate_pass_count(node_count, min_cosine, window, recall))
    while True:
        for start in passes[::_PASSES_PER_SHUFFLE]:
            pass_batch = range(start, min(start + _PASSES_PER_SHUFFLE, passes.stop))
            link_dfs.append(
                stored(
                    _find_window_links(nodes, pass_batch, min_cosine, window, seed),
                    "links",
                )
            )
        links = reduce(DataFrame.union, link_dfs)
        if node_count <= window + 1 or _estimated_recall(links) >= recall:
            return links.drop("pass")
        passes = range(passes.stop, passes.stop + _PASSES_PER_SHUFFLE)


def _estimated_recall(links: DataFrame) -> float:
    """Estimate recall from the number of nodes linked in only one or two passes (Chao, 1987)."""
    observations = links.select(explode(array("node", "root")).alias("node"), "pass")
    observed, singletons, doubletons = (
        observations.groupBy("node")
        .agg(count_distinct("pass").alias("passes"))
        .selectExpr("count(*)", "count_if(passes = 1)", "count_if(passes = 2)")
        .first()
    )
    unobserved = singletons * (singletons - 1) / (2 * (doubletons + 1))
    return observed / (observed + unobserved) if observed else 1.0


def _find_window_links(
    nodes: DataFrame, passes: range, min_cosine: float, window: int, seed: int
) -> DataFrame:
    """Sort the nodes once per pass and link neighbours that meet the cosine threshold.

    Sorted nodes are split into windows, each compared with itself and the next. Windows are grouped
    into overlapping blocks. Each block merges its verified pairs and emits at most one link per node.
    """

    def link_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        unit_vectors = _normalize_vectors(block["vector"].combine_chunks())
        roots = np.arange(len(block))
        window_ids = block["place"].to_numpy() // window
        for window_id in np.unique(window_ids):
            start, middle, end = np.searchsorted(window_ids, window_id + np.arange(3))
            cosines = unit_vectors[start:middle] @ unit_vectors[start:end].T
            roots = _union_sets(
                roots,
                *(start + indices for indices in np.nonzero(cosines >= min_cosine)),
            )
        non_roots = np.flatnonzero(roots != np.arange(len(block)))
        links = block.select(["pass", "node"]).take(non_roots)
        return links.append_column("root", block["node"].take(roots[non_roots]))

    sort_keys = _compute_sort_keys(nodes, passes, seed)
    block_rows = window * _WINDOWS_PER_BLOCK
    blocks = expr(
        f"explode(sequence((place - {window}) div {block_rows}, place div {block_rows}))"
    )
    return (
        _find_candidates(sort_keys, max_hamming_distance(min_cosine), reach=2 * window)
        .join(nodes.select("node", "vector"), "node")
        .select("pass", "length", blocks.alias("block"), "place", "node", "vector")
        .groupBy("pass", "length", "block")
        .applyInArrow(link_block, "pass int, node bigint, root bigint")
    )


def _compute_sort_keys(nodes: DataFrame, passes: range, seed: int) -> DataFrame:
    """Return each ``node`` with its vector ``length`` and one binary LSH ``key`` per ``pass``."""

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        keys = np.zeros((len(vectors), len(passes), _KEY_BITS // 8), np.uint8)
        for rows, length in _group_by_length(vectors):
            unit_vectors = _normalize_vectors(vectors.take(rows))
            for column, pass_id in enumerate(passes):
                hyperplanes = np.random.default_rng([seed, pass_id]).standard_normal(
                    (length, _KEY_BITS)
                )
                keys[rows, column] = np.packbits(unit_vectors @ hyperplanes > 0, axis=1)
        values = unflatten(
            keys.ravel(), np.arange(0, keys.size + 1, _KEY_BITS // 8)
        ).cast(pa.binary())
        return to_list_array(values, np.arange(len(vectors) + 1) * len(passes))

    keys = posexplode(map_texts(hash_vectors, "array<binary>", col("vector"))).alias(
        "pass", "key"
    )
    sort_keys = nodes.select("node", size("vector").alias("length"), keys)
    return sort_keys.withColumn("pass", col("pass") + passes.start)


def _find_candidates(sort_keys: DataFrame, max_distance: int, reach: int) -> DataFrame:
    """Return the sort position (``place``) of each key that has a similar key within ``reach`` rows.

    Each task streams one range partition. Rows near either end may have neighbours in another
    partition, so they are emitted unfiltered to avoid losing pairs across partition boundaries.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        is_candidate = np.zeros(0, bool)
        offset = 0
        for batch in batches:
            positions = offset + np.arange(len(batch))
            rows = pa.concat_batches(
                [*buffered, batch.append_column("place", pa.array(positions))]
            )
            is_candidate = np.append(is_candidate, positions < reach)
            is_candidate |= _has_similar_neighbour(rows["key"], max_distance, reach)
            cutoff = max(len(rows) - reach, 0)
            yield rows[:cutoff].filter(is_candidate[:cutoff])
            buffered = [rows[cutoff:]]
            is_candidate = is_candidate[cutoff:]
            offset = offset + len(batch)
        yield from buffered

    sort_cols = ["pass", "length", "key", "node"]
    sorted_df = (
        sort_keys.select(sort_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    candidates = sorted_df.mapInArrow(
        scan_partition, "pass int, length int, key binary, node bigint, place bigint"
    )
    candidates = stored(
        candidates.drop("key").withColumn("range", spark_partition_id()), "candidates"
    )

    # The last row of each partition is always a candidate, so its position gives the partition size.
    sizes = candidates.groupBy("range").agg((F.max("place") + 1).alias("size"))
    cumulative_size = F.sum("size").over(
        Window.partitionBy(struct(lit(0))).orderBy("range")
    )
    offsets = sizes.select("range", (cumulative_size - col("size")).alias("offset"))
    return candidates.join(broadcast(offsets), "range").withColumn(
        "place", expr("offset + place")
    )


def _has_similar_neighbour(keys: pa.Array, max_distance: int, reach: int) -> np.ndarray:
    words = flatten(keys)[0].view(np.uint64).reshape(-1, _KEY_BITS // 64).T.copy()
    has_match = np.zeros(len(keys), bool)
    for lag in range(1, min(reach + 1, len(keys))):
        is_similar = (
            sum(np.bitwise_count(word[lag:] ^ word[:-lag]) for word in words)
            <= max_distance
        )
        has_match[lag:] |= is_similar
        has_match[:-lag] |= is_similar
    return has_match


def _count_links(members: DataFrame, min_cosine: float, tile_rows: int) -> DataFrame:
    """Return each ``node`` with its ``component_id`` and count of ``links`` to non-identical rows."""
    flagged = stored(_with_core_flag(members, min_cosine), "cores")
    components = flagged.groupBy("label").agg(
        F.min("id").alias("component_id"),
        F.sum(when(col("is_core"), col("copies"))).alias("core_rows"),
        ceil(count_if(~col("is_core")) / tile_rows).alias("rim_tiles"),
        ceil(count_if("is_core") / tile_rows).alias("core_tiles"),
    )
    flagged = salted_lookup_join(flagged, components, "label")

    def count_tile_links(rows: pa.Table) -> pa.Table:
        unit_vectors = _normalize_vectors(rows["vector"].combine_chunks())
        copies = rows["copies"].to_numpy()
        low, high = (
            np.flatnonzero(rows["tile"].to_numpy() == rows[side][0].as_py())
            for side in ("low", "high")
        )
        is_link = unit_vectors[low] @ unit_vectors[high].T >= min_cosine
        if rows["low"][0] == rows["high"][0]:
            is_link = np.triu(is_link, 1)
        link_counts = np.zeros(len(rows), np.int64)
        link_counts[low] += is_link @ copies[high]
        link_counts[high] += copies[low] @ is_link
        return pa.table({"node": rows["node"], "links": link_counts}).filter(
            link_counts > 0
        )

    # Non-core (rim) tiles are numbered first and compared with all tiles. Core-core pairs are skipped.
    tile_expr = "if(is_core, rim_tiles + pmod(xxhash64(node), core_tiles), pmod(xxhash64(node), rim_tiles))"
    tile_links = (
        flagged.filter("rim_tiles > 0")
        .withColumn("tile", expr(tile_expr))
        .withColumn(
            "other",
            expr("explode(sequence(0, rim_tiles - 1 + if(is_core, 0, core_tiles)))"),
        )
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        .select("label", "low", "high", "tile", "node", "copies", "vector")
        .groupBy("label", "low", "high")
        .applyInArrow(count_tile_links, "node bigint, links bigint")
    )
    core_links = flagged.selectExpr(
        "node", "if(is_core, core_rows - copies, 0) AS links", "component_id"
    )
    return (
        core_links.unionByName(tile_links, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("links").alias("links"), F.min("component_id").alias("component_id"))
    )


def _with_core_flag(members: DataFrame, min_cosine: float) -> DataFrame:
    """Add ``is_core``: whether a member is safely within half the threshold angle of the centroid."""
    axis_sums = (
        members.select("label", posexplode("vector").alias("axis", "value"))
        .groupBy("label", "axis")
        .agg(F.sum(col("value").cast("double")).alias("value"))
    )
    centroid = sort_array(collect_list(struct("axis", "value")))["value"].alias(
        "centre"
    )
    min_core_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9

    def is_core(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        cosines = np.zeros(len(vectors))
        for rows, _ in _group_by_length(vectors):
            products = _normalize_vectors(vectors.take(rows)) * _normalize_vectors(
                centroids.take(rows)
            )
            cosines[rows] = products.sum(axis=1)
        return pa.array(cosines >= min_core_cosine)

    return (
        salted_lookup_join(members, axis_sums.groupBy("label").agg(centroid), "label")
        .withColumn(
            "is_core", map_texts(is_core, "boolean", col("vector"), col("centre"))
        )
        .drop("centre")
    )


def _group_by_length(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, int]]:
    lengths = vectors.value_lengths().to_numpy()
    return (
        (np.flatnonzero(lengths == length), length) for length in np.unique(lengths)
    )


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension, rescaling first to avoid overflow and underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    with np.errstate(invalid="ignore"):
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). ``roots`` maps each member to its set's smallest index."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
