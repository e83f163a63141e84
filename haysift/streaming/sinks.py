"""Exactly-once Parquet sinks that process all available data and then stop."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from haysift.outputs import find_latest_output, exists, publishing

# These streams have no watermark, so deduplication state grows without bound and should be stored on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_rows(
    stream: DataFrame, output_dir: str, name: str, *partition_by: str
) -> DataFrame:
    """Append the stream to the table ``name`` and return the table. The sink's metadata log hides partial writes."""
    path = f"{output_dir}/{name}"
    _process_available_data(
        stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path),
        output_dir,
        name,
    )
    return _read_sink(stream, path if exists(stream.sparkSession, path) else None)


def publish_snapshots(aggregate: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Publish snapshots of a low-cardinality streaming aggregate as the table ``name``, and return the latest one.

    Each micro-batch writes the full table as a new version, so replaying a batch after a restart does not double-count.
    Use ``find_latest_output`` to locate the latest version.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with publishing(batch_df.sparkSession, name, output_dir) as version_dir:
            batch_df.write.parquet(f"{version_dir}/{name}")

    _process_available_data(
        aggregate.writeStream.outputMode("complete").foreachBatch(publish_batch),
        output_dir,
        name,
    )
    version_dir = find_latest_output(aggregate.sparkSession, output_dir)
    return _read_sink(aggregate, version_dir and f"{version_dir}/{name}")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context. Existing session settings take precedence."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _read_sink(stream: DataFrame, path: str | None) -> DataFrame:
    """Read the stream's output from ``path``, or return an empty DataFrame if ``path`` is None (no input yet)."""
    if path is None:
        return stream.sparkSession.createDataFrame([], stream.schema)
    return (
        stream.sparkSession.read.schema(stream.schema)
        .parquet(path)
        .select(*stream.columns)
    )


def _process_available_data(
    writer: DataStreamWriter, output_dir: str, name: str
) -> None:
    query = (
        writer.option("checkpointLocation", f"{output_dir}/progress/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
