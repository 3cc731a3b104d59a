"""Tests that similarity links and connected components match a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import COLLIDING_COLUMNS
from tests.support import assert_same_rows, read_records, to_tuples
from tillworks.llm import queries
from tillworks.llm.embedding_dedup import (
    _find_candidates,
    embedding_groups,
    max_hamming_distance,
    estimate_pass_count,
)
from tillworks.sources.files import create_local_dataframe


def make_embeddings_df(spark, rows):
    df = create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)
    return df.withColumns({name: lit(0) for name in COLLIDING_COLUMNS})


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def expected_groups(vectors):
    adjacency = normalize(vectors) @ normalize(vectors).T >= 0.95
    component_ids = np.arange(len(vectors))
    while (
        component_ids
        != (min_ids := np.where(adjacency, component_ids, len(vectors)).min(axis=1))
    ).any():
        component_ids = min_ids
    return [
        (n, int(adjacency[n].sum()) - 1, int(component_ids[n]), component_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_groups_much_larger_than_window(spark, as_if_large):
    rng = np.random.default_rng(0)
    base_vectors = normalize(rng.standard_normal((300, 32)))
    tight_cluster, loose_cluster = (
        rotate_to_cosine(np.tile(base_vectors[n], (200, 1)), cosine, rng)
        for n, cosine in enumerate((0.995, 0.977))
    )
    loose_cluster_core = rotate_to_cosine(
        np.tile(base_vectors[1], (100, 1)), 0.998, rng
    )
    chain = [base_vectors[2]]
    for _ in range(30):
        chain.append(rotate_to_cosine(chain[-1], 0.985, rng))
    vectors = np.vstack(
        [
            base_vectors,
            tight_cluster,
            loose_cluster,
            loose_cluster_core,
            chain,
            loose_cluster[:20],
            3 * tight_cluster[:20],
            [base_vectors[3]] * 400,
        ]
    )
    vectors = rng.permutation(vectors)
    assert_same_rows(
        embedding_groups(
            make_embeddings_df(spark, enumerate(vectors.tolist())), window=16
        ),
        expected_groups(vectors),
    )


def test_recall_of_isolated_pairs_at_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize(rng.standard_normal((3000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_to_cosine(base_vectors[:500], 0.950001, rng),
            rotate_to_cosine(base_vectors[500:1000], 0.949999, rng),
        ]
    )
    duplicates_df = embedding_groups(
        make_embeddings_df(spark, enumerate(vectors.tolist())), window=8
    ).filter("NOT kept")
    pairs = set(to_tuples(duplicates_df.select("component_id", "vec_id")))
    assert pairs <= {(n, 3000 + n) for n in range(500)} and len(pairs) >= 485


def test_recall_with_anisotropic_embeddings(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize(rng.standard_normal((3000, 64)) + 2)
    vectors = np.vstack(
        [base_vectors, rotate_to_cosine(base_vectors[:500], 0.951, rng)]
    )
    result_df = embedding_groups(
        make_embeddings_df(spark, enumerate(vectors.tolist())), window=8, recall=0.97
    )
    assert result_df.filter("vec_id = component_id + 3000").count() >= 470


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_candidates_are_limited_to_similar_neighbours_and_partition_boundaries(
    spark, as_if_large, configured, batch_rows
):
    rng = np.random.default_rng(3)
    window = 5
    num_partitions = 8
    bits = rng.random((3000, 128)) < 0.5
    bits = np.vstack([bits, bits[:400] ^ (rng.random((400, 128)) < 0.08)])
    keys = [np.packbits(row).tobytes() for row in bits]
    sorted_nodes = sorted(range(len(keys)), key=keys.__getitem__)
    similar_nodes = {
        node
        for position, node in enumerate(sorted_nodes)
        for neighbour in sorted_nodes[max(position - window, 0) : position + window + 1]
        if neighbour != node and (bits[node] != bits[neighbour]).sum() <= 12
    }
    rows = [(node, 4, 0, key) for node, key in enumerate(keys)]
    keys_df = create_local_dataframe(
        spark, rows, "node bigint, length int, pass int, key binary"
    )
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        positions = dict(
            to_tuples(_find_candidates(keys_df, 12, window).select("node", "place"))
        )
    assert all(sorted_nodes[position] == node for node, position in positions.items())
    assert len(similar_nodes) > 200 and similar_nodes <= positions.keys()
    assert len(positions) <= len(similar_nodes) + 2 * window * num_partitions


def test_linked_vectors_rarely_exceed_max_hamming_distance():
    rng = np.random.default_rng(4)
    for cosine in (0.5, 0.95, 0.999):
        distances = rng.binomial(128, math.acos(cosine) / math.pi, 1_000_000)
        max_distance = max_hamming_distance(cosine)
        assert (distances > max_distance).mean() < 1.5e-4 and (
            distances >= max_distance
        ).mean() > 0.5e-4


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[
            (20, [1.0, 0.0]),
            (20, [1.0, 0.0]),
            (21, [1e300, 1e298]),
            (None, [1e-300, -0.0]),
        ],
        *[(22, [-1.0, 0.0]), (23, [1.0, 0.0, 0.0]), (None, [0.0, 1.0]), (None, None)],
    ]
    expected = [
        (n, 0, n, True) for n in (*range(len(invalid_vectors)), 22, 23, None, None)
    ]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert_same_rows(embedding_groups(make_embeddings_df(spark, rows)), expected)


def test_empty_table_and_invalid_recall(spark):
    assert embedding_groups(make_embeddings_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        embedding_groups(make_embeddings_df(spark, []), recall=1)


def test_pass_count_grows_slowly_with_row_count():
    assert [
        estimate_pass_count(10**power, 0.95, 256, 0.99) for power in (2, 4, 6, 9)
    ] == [1, 7, 16, 51]


def test_full_table_matches_brute_force(spark, large_dir):
    rows = sorted(read_records(large_dir, "embeddings"), key=lambda row: row["vec_id"])
    assert_same_rows(
        queries.embedding_duplicates(spark, large_dir),
        expected_groups(np.array([r["embedding"] for r in rows])),
    )
