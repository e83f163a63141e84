"""Checkpointing of intermediate tables to shared storage, so that losing an executor only reruns its own tasks."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from haysift.cluster import get_checkpoint_dir, shuffle_width

MAX_BUCKETS = 100_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A unique directory for a job's intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark = spark
        self._folder = f"{get_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)

    def new_path(self) -> str:
        """Return an unused path in the scratch directory."""
        return f"{self._folder}/{next(self._numbers)}"

    def table(self, df: DataFrame, bucket_by: str | None = None) -> DataFrame:
        """Write ``df`` to the scratch directory and read it back."""
        return store(df, self.new_path(), bucket_by)


def bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets for a new table under the current session settings."""
    return min(shuffle_width(spark), MAX_BUCKETS)


def store(df: DataFrame, path: str, bucket_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. Grouping the result by ``bucket_by`` requires no shuffle."""
    spark = df.sparkSession
    writer = (
        df.write.format("parquet").option("compression", "zstd").option("path", path)
    )
    with _shuffle_cleanup_enabled(spark):
        if bucket_by is None:
            writer.save()
            return spark.read.schema(df.schema).parquet(path)
        with _temp_table_name(spark) as table_name:
            writer.bucketBy(bucket_count(spark), bucket_by).saveAsTable(table_name)
            return spark.table(table_name)


def read_bucketed(
    spark: SparkSession, path: str, bucket_by: str, n_buckets: int
) -> DataFrame:
    """Read a bucketed table written by an earlier session."""
    schema_ddl = spark.read.parquet(path).schema.toDDL()
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet"
            f" CLUSTERED BY ({bucket_by}) INTO {n_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only reads bucketing metadata from the catalog. Existing DataFrames and data files stay valid after the drop.
    """
    table_name = f"haysift_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup.

    Shuffle files are not needed once a table is written, but by default Spark keeps them until garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
