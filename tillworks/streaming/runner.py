"""Helpers for running streaming queries with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillworks.sinks.store import LoadTransaction, apply_load
from tillworks.sources.deliveries import QUARANTINE_DIR, sound_rows
from tillworks.sources.files import CORRUPT_RECORD_COLUMN

# State grows with products, clients or orders, so keep it off-heap in RocksDB with changelog
# checkpointing. Row count tracking is disabled because it costs an extra lookup per write.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def write_stream_to_store(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[LoadTransaction, DataFrame], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Apply each batch to the tables under ``output`` in one transaction, using ``process_batch``.

    With a trigger ``interval``, such as '5 minutes', the query runs until it is stopped. Without
    one, it processes all available data and terminates.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not apply_load(batch, output, f"batch-{batch_id}", process_batch):
            # The batch is already committed, but Spark's state store only advances if it is computed.
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return _start_query(stream.sparkSession, writer, output, interval)


def write_stream_to_files(
    stream: DataFrame,
    output: str,
    table_name: str,
    file_format: str,
    interval: str | None,
) -> StreamingQuery:
    """Append each batch to ``<output>/<table_name>``; see :func:`write_stream_to_store`."""
    writer = stream.writeStream.format(file_format).option(
        "path", f"{output}/{table_name}"
    )
    return _start_query(stream.sparkSession, writer, output, interval)


def run_on_deliveries(
    start_stream: Callable[..., StreamingQuery],
    deliveries: Sequence[DataFrame],
    output: str,
    interval: str | None,
) -> None:
    """Run a streaming query on the valid rows of each ``stream_delivery`` and await termination.

    A separate query per input quarantines corrupt records in ``<output>/_set_aside/input-<n>/lines``,
    so every file is read twice. If any query fails, all of them are stopped.
    """
    with ExitStack() as stack:
        active_queries = [start_stream(*map(sound_rows, deliveries), output, interval)]
        stack.callback(active_queries[0].stop)
        for input_number, delivery in enumerate(deliveries, 1):
            corrupt_records, quarantine_dir = (
                delivery.select(CORRUPT_RECORD_COLUMN).dropna(),
                f"{output}/{QUARANTINE_DIR}",
            )
            active_queries.append(
                write_stream_to_files(
                    corrupt_records,
                    f"{quarantine_dir}/input-{input_number}",
                    "lines",
                    "text",
                    interval,
                )
            )
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _apply_state_store_defaults(spark):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output}/_checkpoint"
        )


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies on start."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
