"""Tests that SimHash fingerprints and groups match a brute-force, all-pairs reference implementation."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, read_records, to_tuples
from tillworks.llm import queries
from tillworks.llm.simhash import (
    drop_near_duplicates,
    find_similar_pairs,
    find_near_duplicate_groups,
)
from tillworks.sources.files import create_local_dataframe


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 2)
    )

    def get_min_doc_id(fingerprint):
        return min(
            (
                i
                for i, other in doc_fingerprints
                if other in components[fingerprint] and i is not None
            ),
            default=None,
        )

    return [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_similar_pairs_yield_same_components_as_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, -1, -(2**63)]
    for _ in range(120):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(
                [0, 1, 2, 3, 17, 31, 32, 33, 45, 50, 61, 62], rng.randint(0, 6)
            )
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    pairs = to_tuples(
        find_similar_pairs(
            create_local_dataframe(spark, zip(fingerprints), "fingerprint bigint"),
            distance,
        )
    )
    reference_pairs = find_close_pairs(fingerprints, distance)
    assert set(map(frozenset, pairs)) <= set(map(frozenset, reference_pairs))
    assert find_connected_components(fingerprints, pairs) == find_connected_components(
        fingerprints, reference_pairs
    )


def test_groups_edge_case_rows_and_near_duplicates(spark, as_if_large):
    near_duplicates = [
        (200 + i, f"{generate_text(900, 5)} {generate_text(i, 6)}") for i in range(25)
    ]
    expected = expected_groups(EDGE_CASE_ROWS + near_duplicates)
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == 200})
        > 2
    )
    assert_same_rows(
        find_near_duplicate_groups(
            make_documents_df(spark, EDGE_CASE_ROWS + near_duplicates)
        ),
        expected,
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark, as_if_large):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    expected = {
        row
        for row, (_, _, group_id) in zip(
            EDGE_CASE_ROWS, expected_groups(EDGE_CASE_ROWS)
        )
        if group_id == row[0]
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(deduplicated_df, make_documents_df(spark, expected))


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_full_table_matches_reference(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(medium_dir, "documents")
    ]
    assert_same_rows(queries.simhash_groups(spark, medium_dir), expected_groups(rows))
