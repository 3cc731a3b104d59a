"""Token counting with a cache keyed by content digest, so the same content is only tokenized once.

The cache is a Parquet table of ``content_digest`` and ``n_tokens``, partitioned by
``tokenizer_digest``, a hash of the vocabulary file and its library version. The table is append-only
and tolerates duplicate rows, so an interrupted run needs no cleanup.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, regexp_replace, sha2, trim, unhex

from tillworks import filesystem
from tillworks.llm.batches import map_texts, sanitize_text
from tillworks.llm.rows import salted_lookup_join, keep_one_per_key
from tillworks.llm.tokenizer import Tokenizer
from tillworks.sources.files import create_local_dataframe
from tillworks.workspace import stored

CACHE_SCHEMA = "content_digest binary, n_tokens bigint"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, appending new counts to the cache.

    The first pass shuffles only digests. Texts are reread only if there are cache misses, and are
    deduplicated before tokenization.

    Null texts are treated as empty, and long texts are not truncated. Duplicate rows and rows with
    null IDs are preserved. Empty input returns no rows and leaves the cache unchanged.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer(spark, tokenizer_path)
    partition_path = f"{cache_path}/tokenizer_digest={tokenizer.digest}"
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    digest = _content_digest(tokenizer).alias("content_digest")
    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")
    digests = stored(texts.select("doc_id", n_bytes, digest), "digests")

    cache_keys = digests.select("content_digest").distinct()
    misses = stored(
        cache_keys.join(
            _read_cache(spark, partition_path), "content_digest", "left_anti"
        ),
        "misses",
    )
    if not misses.isEmpty():
        uncached = keep_one_per_key(
            texts.select(digest, "text"), col("content_digest"), misses
        )
        uncached.select("content_digest", _token_count(tokenizer)).write.parquet(
            partition_path, mode="append"
        )

    hits = _read_cache(spark, partition_path).join(
        cache_keys, "content_digest", "left_semi"
    )
    counts = hits.groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))
    return salted_lookup_join(digests, counts, "content_digest", "left").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _content_digest(tokenizer: Tokenizer) -> Column:
    """Hash the text, applying only normalization that cannot change its tokens.

    Case is preserved even for lowercasing tokenizers, as special tokens are matched before lowercasing.
    """
    content = col("text")
    if tokenizer.drops_spaces:
        content = trim(regexp_replace(content, r"[\t-\r ]{2,}|[\t-\r]", " "))
    return unhex(sha2(content, 256))


def _token_count(tokenizer: Tokenizer) -> Column:
    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts).value_lengths().cast(pa.int64())

    return map_texts(count_batch_tokens, "bigint", col("text")).alias("n_tokens")


def _read_cache(spark: SparkSession, partition_path: str) -> DataFrame:
    if filesystem.exists(spark, partition_path):
        return spark.read.schema(CACHE_SCHEMA).parquet(partition_path)
    return create_local_dataframe(spark, [], CACHE_SCHEMA)
