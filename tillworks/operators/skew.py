"""Salted joins for skewed join keys.

Spark's automatic skew join handling applies only when both sides come directly from a shuffle. A
freshly aggregated lookup side does not, so this module detects and salts hot keys instead.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tillworks.operators.sketches import find_frequent_values
from tillworks.workspace import cached

log = logging.getLogger(__name__)

SALT_COLUMN = "_salt"

# Keys with fewer rows do not slow a task enough to be worth salting.
MIN_HOT_ROWS = 10_000

# Bounds the number of hot keys and the size of the detection sketch, regardless of cluster size.
_MIN_HOT_SHARE = 0.0005

# Fraction of rows sampled to detect hot keys. Sampling error affects balance, never correctness.
_SAMPLE_FRACTION = 0.02

# Salt buckets hash to arbitrary partitions, so several small ones balance better than one large one.
_SALTS_PER_PARTITION = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a join key and the number of salt buckets for each."""

    key: str
    salts: Mapping[Hashable, int]

    @classmethod
    def find(cls, rows: DataFrame, key: str) -> "HotKeys":
        """Detect key values that would fill more than half of an average partition, in one scan."""
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        min_share = max(0.5 / num_partitions, _MIN_HOT_SHARE)
        sample = rows.select(key).sample(_SAMPLE_FRACTION, seed=0)
        frequent_values = find_frequent_values(
            sample, [key], min_share, error=min_share / 4
        )
        salts = {}
        for hot_key in frequent_values.filter(
            col("estimated_rows") >= MIN_HOT_ROWS * _SAMPLE_FRACTION
        ).collect():
            target_salt_count = (
                hot_key.estimated_rows
                / hot_key.table_rows
                * num_partitions
                * _SALTS_PER_PARTITION
            )
            salts[hot_key.value] = 2 ** math.ceil(math.log2(target_salt_count))
        if salts:
            log.info(
                "%d hot value(s) of %s get %d salts",
                len(salts),
                key,
                sum(salts.values()),
            )
        return cls(key, salts)

    @property
    def join_columns(self) -> list[str]:
        """The join key, plus the salt column if there are hot keys."""
        return [self.key, SALT_COLUMN] if self.salts else [self.key]

    def salt_count(self) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        values_by_count = defaultdict(list)
        for value, count in self.salts.items():
            if value is not None:
                values_by_count[count].append(value)
        result = when(isnull(self.key), self.salts.get(None, 1))
        for count, values in values_by_count.items():
            result = result.when(col(self.key).isin(values), count)
        return result.otherwise(1)

    def salt(self, rows: DataFrame) -> DataFrame:
        """Distribute each hot key's rows across its salt buckets.

        The row hash is offset by the input partition id to spread duplicate rows. The salt does
        not depend on row order, so it is deterministic across task retries.
        """
        if not self.salts:
            return rows
        salt_hash = F.hash(*rows.columns).cast("bigint") + spark_partition_id()
        return rows.withColumn(
            SALT_COLUMN, pmod(salt_hash, self.salt_count()).cast("int")
        )

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup rows once per salt bucket."""
        if not self.salts:
            return lookup
        return lookup.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self.salt_count() - 1))
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Salt ``rows`` and join to ``lookup``. Supports inner, left, left_semi and left_anti."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted {how} join would repeat lookup rows")
        return (
            self.salt(rows)
            .join(self.copy(lookup), self.join_columns, how)
            .drop(SALT_COLUMN)
        )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose key may be skewed, to a ``lookup`` of any size with few rows per key.

    Equivalent to ``rows.join(lookup, key, how)``. Hot key detection eagerly reads the key column
    of ``rows``, so pass a plain scan or a cached or checkpointed DataFrame.
    """
    return HotKeys.find(rows, key).join(rows, lookup, how)


@dataclass(frozen=True)
class SaltedTable:
    """Cached ``rows`` that are salted, partitioned and sorted for joins on one key."""

    rows: DataFrame
    hot: HotKeys
    partitions: int

    def join(self, lookup: DataFrame) -> DataFrame:
        """Perform an inner :func:`lookup_join` that shuffles only the lookup side."""
        # Match the partition count: if the lookup had more, Spark would shuffle the cached rows instead.
        partitioned_lookup = self.hot.copy(lookup).repartition(
            self.partitions, *self.hot.join_columns
        )
        return self.rows.join(
            partitioned_lookup.hint("merge"), self.hot.join_columns
        ).drop(SALT_COLUMN)


@contextmanager
def laid_out(rows: DataFrame, key: str) -> Iterator[SaltedTable]:
    """Shuffle and cache checkpointed ``rows`` once for all joins on ``key`` in a ``with`` block."""
    hot_keys = HotKeys.find(rows, key)
    num_partitions = max(
        rows.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism
    )
    partitioned_df = hot_keys.salt(rows).repartition(
        num_partitions, *hot_keys.join_columns
    )
    with cached(
        partitioned_df.sortWithinPartitions(*hot_keys.join_columns)
    ) as cached_df:
        # Spark uses a cache's partitioning and sort order only after it is materialized.
        cached_df.count()
        yield SaltedTable(cached_df, hot_keys, num_partitions)
