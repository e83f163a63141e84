"""Save and load fitted encoders, scalers and models.

All writes go through Spark, so any file system it supports can be used. Parameters and arrays go to a small Parquet
table; components that grow with the training data remain distributed tables. No executable code is stored.
"""

import importlib
import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, fields, is_dataclass
from itertools import count
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haysift.cluster import create_literal_df
from haysift.errors import DataError

_CONTENTS_SCHEMA = "description string, arrays array<binary>"


@dataclass(frozen=True, eq=False)
class TableSlice:
    """The rows of ``table`` whose ``column`` equals ``value``. Models that were fitted together share one table."""

    table: DataFrame
    column: str
    value: int

    @staticmethod
    def by_table(
        items: Mapping[int, Any], get_slice: Callable[[Any], "TableSlice"]
    ) -> Iterator[tuple[DataFrame, dict]]:
        """Group ``items`` by the underlying table of their slices."""
        for table in {
            id(get_slice(item).table): get_slice(item).table for item in items.values()
        }.values():
            yield table, {
                key: item
                for key, item in items.items()
                if get_slice(item).table is table
            }


def save(spark: SparkSession, fitted: Any, path: str) -> None:
    """Save a fitted haysift object to a new directory."""
    arrays: list[bytes] = []
    subdirs = (f"part_{index}" for index in count())

    def serialize(value: Any) -> Any:
        if isinstance(value, TableSlice):
            value = TableSlice(
                value.table.where(col(value.column) == value.value),
                value.column,
                value.value,
            )
        if isinstance(value, DataFrame):
            value.write.parquet(f"{path}/{(subdir := next(subdirs))}")
            return {"table": subdir}
        if isinstance(value, PipelineModel):
            value.save(f"{path}/{(subdir := next(subdirs))}")
            return {"mllib": subdir}
        if isinstance(value, np.ndarray):
            arrays.append(value.tobytes())
            return {
                "array": len(arrays) - 1,
                "dtype": value.dtype.str,
                "shape": value.shape,
            }
        if is_dataclass(value):
            serialized_fields = {
                field.name: serialize(getattr(value, field.name))
                for field in fields(value)
            }
            return {
                "module": type(value).__module__,
                "class": type(value).__name__,
                "fields": serialized_fields,
            }
        return (
            [serialize(item) for item in value]
            if isinstance(value, (list, tuple))
            else value
        )

    metadata_json = json.dumps(serialize(fitted))
    create_literal_df(spark, [(metadata_json, arrays)], _CONTENTS_SCHEMA).write.parquet(
        f"{path}/contents"
    )


def load(spark: SparkSession, path: str) -> Any:
    """Load an object written by ``save``."""
    metadata_json, arrays = (
        spark.read.schema(_CONTENTS_SCHEMA).parquet(f"{path}/contents").first()
    )

    def deserialize(value: Any) -> Any:
        match value:
            case {"module": module, "class": name, "fields": serialized_fields}:
                cls = (
                    getattr(importlib.import_module(module), name)
                    if module.startswith("haysift.")
                    else None
                )
                if not is_dataclass(cls):
                    raise DataError(
                        f"{path} holds a {module}.{name}, which this library does not save"
                    )
                return cls(
                    **{
                        field: deserialize(field_value)
                        for field, field_value in serialized_fields.items()
                    }
                )
            case {"array": index, "dtype": dtype, "shape": shape}:
                return np.frombuffer(arrays[index], dtype).reshape(shape)
            case {"table": subdir}:
                return spark.read.parquet(f"{path}/{subdir}")
            case {"mllib": subdir}:
                return PipelineModel.load(f"{path}/{subdir}")
            case list():
                return tuple(map(deserialize, value))
        return value

    return deserialize(json.loads(metadata_json))
