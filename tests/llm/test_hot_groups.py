"""Data skew tests in which a third of the rows share one text or vector.

Results must be complete, and no task may be overloaded.
"""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.llm.test_decontamination import QUESTION, make_items_df
from tests.support import plan, to_tuples
from tests.test_physical_plans import count
from tillworks.llm.decontamination import find_contamination
from tillworks.llm.embedding_dedup import embedding_groups
from tillworks.llm.queries import SENTENCEPIECE_VOCABULARY
from tillworks.llm.rows import keep_one_per_key, row_key
from tillworks.llm.sharding import assign_shards
from tillworks.llm.simhash import find_near_duplicate_groups
from tillworks.llm.token_counts import count_tokens
from tillworks.llm.tokenizer import resolve_vocabulary_path
from tillworks.workspace import stored

NUM_ROWS = 45_000


@pytest.fixture
def docs(spark, as_if_large):
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id AS doc_id",
        f"if(id % 3 = 0, '{QUESTION}', concat('note ', id)) AS text",
        "if(id % 3 = 0, 0, id % 1000) AS source",
    )


def assert_no_skew(result_df, hot_group_predicate):
    rows = to_tuples(result_df.select(spark_partition_id(), expr(hot_group_predicate)))
    assert (len(rows), sum(in_hot_group for _, in_hot_group in rows)) == (
        NUM_ROWS,
        NUM_ROWS // 3,
    )
    assert (
        max(Counter(partition_id for partition_id, _ in rows).values()) < NUM_ROWS / 4
    )


def test_simhash_handles_skew(docs):
    assert_no_skew(find_near_duplicate_groups(docs), "component_id = 0")


def test_token_counting_handles_skew(docs, tmp_path):
    assert_no_skew(
        count_tokens(
            docs, resolve_vocabulary_path(SENTENCEPIECE_VOCABULARY), str(tmp_path)
        ),
        "n_tokens > 15",
    )


def test_decontamination_handles_skew(spark, docs):
    assert_no_skew(
        find_contamination(docs, make_items_df(spark, [(1, QUESTION)])), "contaminated"
    )


@pytest.mark.parametrize("columns", [["doc_id", "source"], ["text", "source"]])
def test_sharding_handles_skew(docs, columns):
    assert_no_skew(assign_shards(docs.select(columns), 3), "shard = 0")


def test_embedding_dedup_handles_skew(docs):
    near_duplicate_expr = "if(doc_id % 5 > 0, array(1D, 0D), array(1D, doc_id / 1e6))"
    embeddings_df = docs.selectExpr(
        "doc_id AS vec_id",
        f"if(doc_id % 3 = 0, {near_duplicate_expr}, NULL) AS embedding",
    )
    assert_no_skew(
        embedding_groups(embeddings_df),
        f"n_links = {NUM_ROWS // 3 - 1} AND component_id = 0",
    )


def test_keep_one_per_key_shuffles_rows_once(docs):
    keys_df = stored(docs.select(row_key()), "wanted")
    assert count("Exchange", plan(keep_one_per_key(docs, row_key(), keys_df))) == 2
