"""Shared helpers for starting streaming queries and deduplicating streams."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, suppress
from threading import Lock, Thread

import numpy as np
import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoreloom.matrices import to_column, to_vector
from scoreloom.runtime import is_local_mode, persisted
from scoreloom.sources.folders import Folder

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would cost an extra lookup for every row written.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
# For infrequent, large batches: unload each task's state store on commit to free disk and memory.
UNLOAD_STATE_SETTINGS = {f"{_STATE_STORE}.unloadOnCommit": "true"}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_START_LOCK = Lock()


def start(
    writer: DataStreamWriter,
    out: Folder,
    interval: str | None,
    growing_state: bool = False,
    more_defaults: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, such as ``"1 minute"``.

    Without an interval, the query processes all available data and stops. With ``growing_state``,
    state is stored in RocksDB on the executors' disks rather than on their heaps.

    Settings made by the caller take precedence. A query copies the session config at startup, so
    the defaults are unset again as soon as it has started.
    """
    spark, defaults = out.spark, dict(_ROCKSDB_SETTINGS) if growing_state else {}
    defaults |= {
        _SHUFFLE_PARTITIONS_KEY: str(_get_state_partition_count(spark)),
        **(more_defaults or {}),
    }

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", (out / "checkpoint").path).trigger(
        **trigger
    )
    with _START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start_with_lookup(
    lookup_df: DataFrame, start_query: Callable[[DataFrame], StreamingQuery]
) -> StreamingQuery:
    """Start a query that joins each micro-batch to a static lookup table on ``id``.

    The table is partitioned, sorted and cached once, so batches neither reread nor reshuffle it.
    It is unpersisted when the query terminates.
    """
    partitioned_df = lookup_df.repartition(
        _get_state_partition_count(lookup_df.sparkSession), "id"
    ).sortWithinPartitions("id")
    with ExitStack() as startup_stack:
        startup_stack.enter_context(persisted(partitioned_df)).count()
        query = start_query(partitioned_df)
        cleanup_stack = startup_stack.pop_all()

    def unpersist_on_termination() -> None:
        # Query failures are still raised to any other caller awaiting termination.
        with cleanup_stack, suppress(StreamingQueryException):
            query.awaitTermination()

    Thread(target=unpersist_on_termination, daemon=True).start()
    return query


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row to arrive for each key.

    Streaming ``dropDuplicates`` shuffles every row, so a hot key would cause skew in one task.
    To limit this, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_codes = [
                to_vector(batch[key].dictionary_encode("encode").indices)
                for key in keys
            ]
            composite_keys = np.ravel_multi_index(key_codes, [len(batch)] * len(keys))
            yield batch.take(to_column(np.unique(composite_keys, return_index=True)[1]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions for a stateful query.

    State partitions are never coalesced, so local mode avoids Spark's default of 200.
    """
    if is_local_mode(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
