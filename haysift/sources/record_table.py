"""An append-only, deduplicated Parquet table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from haysift.cluster import BROADCAST_BYTES, materialize
from haysift.functions.values import quoted
from haysift.operators.duplicates import canonical_records
from haysift.outputs import exists, is_complete, mark_complete


class RecordTable:
    """A deduplicated table at ``path`` with the given ``schema``. Concurrent writers are not supported.

    Inserts are idempotent: incoming records are checked against the table, and existing files are never modified.
    An interrupted write needs no cleanup, because a retry appends only the missing records.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def create_if_absent(self, initial_df: DataFrame) -> None:
        """Initialise the table with the distinct records of ``initial_df``, unless it is already marked complete."""
        if is_complete(self.spark, self.path):
            return
        records = canonical_records(initial_df, self.schema.names).distinct()
        self._append(
            self._lacking(records) if exists(self.spark, self.path) else records
        )
        mark_complete(self.spark, self.path)

    def insert_unseen(self, df: DataFrame, origin_col: str) -> DataFrame:
        """Append records not yet in the table, and return each with its minimum ``origin_col`` value."""
        columns = self.schema.names
        incoming = (
            canonical_records(df, columns, [origin_col])
            .groupBy(*columns)
            .agg(F.min(origin_col).alias(origin_col))
        )
        new_records = self._lacking(incoming)
        self._append(new_records)
        return new_records

    def _append(self, records: DataFrame) -> None:
        records.select(*self.schema.names).write.mode("append").parquet(self.path)

    def _lacking(self, incoming: DataFrame) -> DataFrame:
        """Anti-join ``incoming`` against the table. The result is checkpointed so later writes cannot change it."""
        columns = ", ".join(map(quoted, self.schema.names))
        join_keys = (f"xxhash64({columns}) AS _digest", f"struct({columns}) AS _record")
        incoming = materialize(incoming)
        existing = self.read().selectExpr(*join_keys)
        # For a small batch, broadcast its hashes to filter out nearly all existing records before the shuffle.
        if 16 * incoming.count() <= BROADCAST_BYTES:
            existing = existing.join(
                broadcast(incoming.selectExpr(join_keys[0])), "_digest", "left_semi"
            )
        new_records = incoming.selectExpr("*", *join_keys).join(
            existing, ["_digest", "_record"], "left_anti"
        )
        return materialize(new_records.select(*incoming.columns))
