"""Versioned Parquet tables with atomic, idempotent loads.

A load writes its changed rows to a new version directory under each table, then creates a single
commit marker::

    <root>/<table>/version=00000007-<token>/...
    <root>/_loads/00000007-<token>.<load id>

Readers only see committed versions, so an interrupted load leaves every table unchanged. The marker
also identifies a replayed load. A store supports only one writer process at a time.

The cost of a load scales with the data it changes. Large versions are hash-partitioned by key into
``bucket=<n>`` directories, so a lookup reads only the buckets for its keys. As versions accumulate,
only the newest small ones are compacted; a large version is not rewritten until the combined size
of the later ones approaches its own.
"""

import logging
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillworks import filesystem
from tillworks.operators.ranking import top_k_per_group
from tillworks.sources.files import create_local_dataframe
from tillworks.workspace import columnar_copy

log = logging.getLogger(__name__)

BUCKET_BYTES = 128 << 20

# Caps the number of directories per version and of bucket IDs that a lookup collects to the driver.
_MAX_BUCKETS = 1 << 16

_VERSION_FOLDER_PATTERN = re.compile(
    r"version=(\d+-\w+)(?:(-whole)|-from(\d+)-in(\d+))?"
)


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. If ``key`` is set, rows are upserted on that key.

    Lookups use the first key column, or ``index`` if there is no key. Readers never have to merge
    more than ``max_versions`` versions.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    index: str | None = None
    max_versions: int = 32

    @property
    def lookup(self) -> str | None:
        """The column used for bucketing and lookups."""
        return self.key[0] if self.key else self.index

    def bucket(self, buckets: int) -> Column:
        """Return an expression for a row's bucket ID.

        Bucket counts are powers of two, so the ID for a smaller count is this ID modulo that count.
        """
        lookup_value = col(self.lookup).cast(
            StructType.fromDDL(self.schema)[self.lookup].dataType
        )
        return pmod(xxhash64(lookup_value), lit(buckets))


class _Version(NamedTuple):
    """A version ``folder`` written by the load ``name``. Supersedes all versions from ``first`` on."""

    folder: str
    name: str
    first: str
    buckets: int

    @classmethod
    def parse(cls, folder: str) -> "_Version":
        name, is_full_snapshot, first_version, buckets = (
            _VERSION_FOLDER_PATTERN.fullmatch(folder).groups()
        )
        return cls(
            folder,
            name,
            "0" if is_full_snapshot else first_version or name.partition("-")[0],
            int(buckets or 1),
        )


class Store:
    """A snapshot of the tables under a root directory, taken when this object is created."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        markers = (
            name.partition(".")
            for name in filesystem.list_names(spark, f"{root}/_loads")
        )
        self._load_ids = {version: unquote(load_id) for version, _, load_id in markers}

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally only those whose lookup key is in ``matching``.

        Keys are compared with null-safe equality.
        """
        versions = self._live_versions(table)
        rows = self._scan(table, versions, matching)
        if matching is not None:
            lookup_keys = matching.select(col(table.lookup).alias("_wanted"))
            rows = rows.join(
                lookup_keys, col(table.lookup).eqNullSafe(col("_wanted")), "left_semi"
            )
        return (
            _get_current_rows(table, rows)
            if len(versions) > 1
            else rows.drop("version")
        )

    def unused_folders(self, table: Table) -> list[str]:
        """List superseded and uncommitted version directories. Delete them only while no load runs."""
        live_dirs = {version.folder for version in self._live_versions(table)}
        names = filesystem.list_names(self.spark, f"{self.root}/{table.name}")
        return [
            f"{self.root}/{table.name}/{name}"
            for name in names
            if name not in live_dirs
        ]

    def _live_versions(self, table: Table) -> list[_Version]:
        live_versions = []
        for version in map(
            _Version.parse,
            filesystem.list_names(self.spark, f"{self.root}/{table.name}"),
        ):
            if version.name in self._load_ids:
                live_versions = [
                    *(older for older in live_versions if older.name < version.first),
                    version,
                ]
        return live_versions

    def _scan(
        self, table: Table, versions: list[_Version], matching: DataFrame | None = None
    ) -> DataFrame:
        base_path = f"{self.root}/{table.name}"
        schema = f"{table.schema}, version string"
        max_buckets = max((version.buckets for version in versions), default=1)
        bucket_ids = range(max_buckets)
        if matching is not None and max_buckets > 1:
            bucket_ids = [
                bucket
                for (bucket,) in matching.select(table.bucket(max_buckets))
                .distinct()
                .collect()
            ]

        unbucketed_paths, bucket_paths = [], []
        for version in versions:
            version_path = f"{base_path}/{version.folder}"
            if version.buckets == 1:
                unbucketed_paths.append(version_path)
            else:
                bucket_dirs = {
                    f"bucket={bucket % version.buckets}" for bucket in bucket_ids
                }
                existing_dirs = bucket_dirs.intersection(
                    filesystem.list_names(self.spark, version_path)
                )
                bucket_paths += (f"{version_path}/{name}" for name in existing_dirs)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        scans = [
            reader.parquet(*paths).drop("bucket")
            for paths in (unbucketed_paths, bucket_paths)
            if paths
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_local_dataframe(self.spark, [], schema)
        )


class LoadTransaction(Store):
    """An in-progress load. It can write each table once and read its own uncommitted writes."""

    def __init__(self, spark: SparkSession, root: str, load_id: str):
        super().__init__(spark, root)
        self.id = load_id
        self.is_repeat = load_id in self._load_ids.values()
        self._version = f"{len(self._load_ids) + 1:08d}-{uuid.uuid4().hex[:12]}"
        self._load_ids[self._version] = load_id

    def add(self, table: Table, rows: DataFrame, retain: Column | None = None) -> None:
        """Append ``rows``, or upsert them if the table has a key, which must be unique in ``rows``.

        Stored rows that fail the ``retain`` predicate have expired and may be dropped on compaction.
        """
        self._write(table, rows)
        versions = self._live_versions(table)
        to_compact = [versions.pop()]
        total_bytes = self._size(table, to_compact[0])
        if len(versions) >= table.max_versions:
            while versions and (
                len(to_compact) == 1
                or self._size(table, versions[-1]) <= 2 * total_bytes
            ):
                to_compact.insert(0, versions.pop())
                total_bytes += self._size(table, to_compact[0])
        buckets = (
            min(1 << (total_bytes // BUCKET_BYTES).bit_length(), _MAX_BUCKETS)
            if table.lookup
            else 1
        )
        if len(to_compact) > 1 or buckets > 1:
            rows = self._scan(table, to_compact)
            rows = _get_current_rows(table, rows) if len(to_compact) > 1 else rows
            # A keyed row may supersede an older one, so only drop it when no older versions remain.
            if retain is not None and not (table.key and versions):
                rows = rows.filter(retain)
            self._write(table, rows, f"-from{to_compact[0].first}-in{buckets}", buckets)

    def accumulate(
        self, table: Table, rows: DataFrame, **agg_functions: Callable[..., Column]
    ) -> None:
        """Merge by key, summing each non-key column unless ``agg_functions`` overrides its aggregate."""
        measure_columns = [
            name
            for name in StructType.fromDDL(table.schema).names
            if name not in table.key
        ]
        aggregates = [
            agg_functions.get(name, F.sum)(name).alias(name) for name in measure_columns
        ]
        self.merge(table, rows, lambda df: df.groupBy(*table.key).agg(*aggregates))

    def merge(
        self, table: Table, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Combine ``rows`` with the stored rows that share their keys, and upsert the result.

        ``combine`` reduces rows with the table's schema to one row per key.
        """
        if not self._live_versions(table):
            self.add(table, combine(rows))
            return
        with columnar_copy(combine(rows)) as incoming_df:
            self.add(
                table,
                combine(
                    self.read(table, matching=incoming_df).unionByName(incoming_df)
                ),
            )

    def added(self, table: Table) -> DataFrame:
        """Read only the rows that this load inserted or updated in a table."""
        version_path = f"{self.root}/{table.name}/version={self._version}"
        return self.spark.read.schema(table.schema).parquet(version_path)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(table, rows, "-whole")

    def commit(self) -> None:
        """Make this load's writes visible to readers. Fails if a concurrent load committed first."""
        if len(filesystem.list_names(self.spark, f"{self.root}/_loads")) >= len(
            self._load_ids
        ):
            raise RuntimeError(
                f"{self.root} took another load while {self.id} ran; run it again"
            )
        marker = f"{self._version}.{quote(self.id, safe='')}"
        filesystem.create_marker(self.spark, f"{self.root}/_loads/{marker}")

    def _size(self, table: Table, version: _Version) -> int:
        return filesystem.size_in_bytes(
            self.spark, f"{self.root}/{table.name}/{version.folder}"
        )

    def _write(
        self, table: Table, rows: DataFrame, suffix: str = "", buckets: int = 0
    ) -> None:
        """Write with the existing partitioning, or rebalance into ``buckets`` of evenly sized files."""
        typed_df = rows.to(StructType.fromDDL(table.schema))
        writer = (typed_df.hint("rebalance") if buckets else typed_df).write
        if buckets > 1:
            bucketed_df = typed_df.withColumn("bucket", table.bucket(buckets)).hint(
                "rebalance", "bucket"
            )
            writer = bucketed_df.sortWithinPartitions(
                "bucket", table.lookup
            ).write.partitionBy("bucket")
        writer.parquet(f"{self.root}/{table.name}/version={self._version}{suffix}")


def apply_load(
    rows: DataFrame,
    root: str,
    load_id: str,
    update: Callable[[LoadTransaction, DataFrame], None],
) -> bool:
    """Run ``update(load, rows)`` and commit; return False if ``load_id`` was already committed."""
    load = LoadTransaction(rows.sparkSession, root, load_id)
    if load.is_repeat:
        log.info("%s has load %s already", root, load_id)
        return False
    update(load, rows)
    load.commit()
    log.info("committed load %s to %s", load_id, root)
    return True


def _get_current_rows(table: Table, rows: DataFrame) -> DataFrame:
    if table.key:
        rows = top_k_per_group(rows, table.key, [desc("version")], 1).drop("place")
    return rows.drop("version")
