"""Read a directory as a stream and run streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# State grows with the number of distinct keys, so keep it on disk and use changelog checkpointing.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, directory: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, oldest first."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.load(
        directory, "parquet", schema, recursiveFileLookup=True, **options
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query. It triggers every ``interval`` if given, or else stops once caught up.

    State is stored in RocksDB unless the session configures another provider.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> None:
    """Process all data that has arrived since the last run, then stop."""
    start(spark, writer, checkpoint).awaitTermination()
