"""What ``python -m tillworks.llm`` can run. All inputs and outputs are Parquet."""

from typing import Literal

from pyspark.sql import SparkSession

from tillworks import filesystem
from tillworks.llm import packing, queries, sharding, token_counts
from tillworks.sinks.files import write_parquet

QUERIES = {
    function.__name__: function
    for function in (
        queries.page_texts,
        queries.toxicity_scores,
        queries.simhash_groups,
        queries.embedding_duplicates,
        queries.benchmark_overlap,
        queries.secret_spans,
        queries.token_counts,
        queries.sampled_pieces,
        queries.packed_sequences,
        queries.interleaved_shards,
    )
}


def query(
    spark: SparkSession, name: Literal[*QUERIES], data_dir: str, output: str
) -> None:
    """Run one operator with its default settings on a directory of tables."""
    filesystem.prepare_output_path(spark, output)
    write_parquet(QUERIES[name](spark, data_dir), output)


def count_tokens(
    spark: SparkSession, documents: str, output: str, tokenizer: str, cache: str
) -> None:
    """Count tokens per document, tokenizing only texts that are missing from the cache directory."""
    filesystem.prepare_output_path(spark, output)
    write_parquet(
        token_counts.count_tokens(spark.read.parquet(documents), tokenizer, cache),
        output,
    )


def pack(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str,
    *,
    length: int = 2048,
) -> None:
    """Tokenize the documents and pack them into fixed-length training sequences."""
    packing.write_packed(spark.read.parquet(documents), output, tokenizer, length)


def shard(
    spark: SparkSession,
    documents: str,
    output: str,
    shards: int,
    *,
    by: str = "source",
    seed: int = 0,
) -> None:
    """Write the documents as shuffled shards, stratified by one column."""
    sharding.write_shards(spark.read.parquet(documents), output, shards, by, seed)


COMMANDS = {"query": query, "count-tokens": count_tokens, "pack": pack, "shard": shard}
COMMAND_GROUPS = {"query": QUERIES}
