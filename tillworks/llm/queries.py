"""Queries that run each operator with production settings on a directory of Parquet tables.

Each query takes ``(spark, data_dir)``. The directory contains ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet``, ``embeddings.parquet`` and ``pages.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from tillworks.llm import (
    decontamination,
    packing,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from tillworks.llm.batches import sanitize_text
from tillworks.llm.embedding_dedup import embedding_groups
from tillworks.llm.html_text import extract_text
from tillworks.llm.piece_sampling import encode_pieces
from tillworks.llm.token_counts import count_tokens
from tillworks.llm.tokenizer import resolve_vocabulary_path
from tillworks.sources.files import read_parquet_table
from tillworks.workspace import make_unique_dir_path

# Vocabulary file names, relative to TOKENIZER_DIR.
PACKING_VOCABULARY = "byte_bpe_50k.tiktoken"
TOKEN_COUNT_VOCABULARY = "word_bpe_49k.json"
SENTENCEPIECE_VOCABULARY = "piece_bpe_32k.model"

CONTEXT_LENGTH = 2048
NUM_SHARDS = 8


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "documents")


def _is_holdout() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are reserved for testing."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labeled documents, excluding the holdout set."""
    labels_df = read_parquet_table(spark, data_dir, "labels").filter(~_is_holdout())
    return toxicity.fit(_read_documents(spark, data_dir), labels_df)


def packed_sequences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as packed matrices of token ids, and return the written sequences."""
    output = output or make_unique_dir_path(spark, "packed")
    vocabulary_path = resolve_vocabulary_path(PACKING_VOCABULARY)
    packing.write_packed(
        _read_documents(spark, data_dir), output, vocabulary_path, CONTEXT_LENGTH
    )
    return packing.read_packed(spark, output)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts per known format, and maximum guess cost."""

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda secret: secret.kind == kind)).cast(
            "bigint"
        )

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return array_join(spans, ",")

    pattern_kinds = ["assign", "access", "hex"]
    pattern_matches = F.filter(
        "secrets", lambda secret: secret.kind.isin(pattern_kinds)
    )
    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_secrets(kind).alias(f"n_{kind}") for kind in pattern_kinds),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        array_max("secrets.bits").alias("max_guess_bits"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and hash of the matched items."""
    benchmark_df = read_parquet_table(spark, data_dir, "benchmark")
    contamination_df = decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark_df
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return byte and token counts per document, using the cache at ``output`` or a new one."""
    cache_path = output or make_unique_dir_path(spark, "token-counts")
    counts_df = count_tokens(
        _read_documents(spark, data_dir),
        resolve_vocabulary_path(TOKEN_COUNT_VOCABULARY),
        cache_path,
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_LENGTH)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using models trained without the holdout labels."""
    scores_df = train_toxicity_model(spark, data_dir).score(
        _read_documents(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted, "log_ratio"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether deduplication keeps it."""
    return embedding_groups(read_parquet_table(spark, data_dir, "embeddings"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sampled SentencePiece encoding of each document, with a round-trip check."""
    return encode_pieces(
        _read_documents(spark, data_dir),
        resolve_vocabulary_path(SENTENCEPIECE_VOCABULARY),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's title and visible text, preserving layout."""
    return extract_text(read_parquet_table(spark, data_dir, "pages"))


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in eight shards, balanced by row count and stratified by source."""
    text_bytes = sanitize_text().cast("binary")
    manifest_df = _read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        (octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(manifest_df, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    return simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
