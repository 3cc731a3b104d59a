"""Helpers for joining operator results back to full documents, whose ids may be null or duplicated.

Operators work on narrow tables that identify each document by its :func:`row_key`. While filtering by
those results, the original columns are nested in a struct to avoid name collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import first, struct, xxhash64

from tillworks.operators.skew import SALT_COLUMN, HotKeys


def row_key() -> Column:
    """Build a null-safe join key from the document id and a hash of its text."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized ``df`` to ``lookup_df`` on a key of any type, salting hot keys.

    The join always includes the key's hash. This forces a freshly aggregated lookup table to be
    reshuffled, which lets Spark split skewed groups that fall below the salting threshold.
    """
    hashed_df, hashed_lookup_df = (
        side.withColumn("_hash", xxhash64(key)) for side in (df, lookup_df)
    )
    hot_keys = HotKeys.find(hashed_df, "_hash")
    joined_df = hot_keys.salt(hashed_df).join(
        hot_keys.copy(hashed_lookup_df), [key, *hot_keys.join_columns], how
    )
    return joined_df.drop("_hash", SALT_COLUMN)


def keep_one_per_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Keep one row for each key in the single-column ``keys_df``.

    Rows are deduplicated map-side before the only shuffle, so hot keys do not cause skew. If
    ``keys_df`` is materialized and small, Spark filters by it first and shuffles only matching rows.
    """
    # Any key type mismatch, even in field nullability, would add another shuffle for the join.
    keyed_df = df.select(
        key.cast(keys_df.schema[0].dataType).alias("key"), struct("*").alias("row")
    )
    deduplicated_df = keyed_df.groupBy("key").agg(first("row").alias("row"))
    return deduplicated_df.join(keys_df.toDF("key"), "key", "left_semi").select("row.*")


def drop_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Drop every row whose key is in the single-column ``keys_df``."""
    keyed_df = df.select(key.alias("key"), struct("*").alias("row"))
    return keyed_df.join(keys_df.toDF("key"), "key", "left_anti").select("row.*")
