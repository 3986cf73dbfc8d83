"""Persistence for fitted stages, without pickle.

A stage is a dataclass. Its parameters are saved as JSON, its NumPy arrays as one ``.npz`` file and its DataFrames as
Parquet. The layout follows Spark ML's, so a stage can also be saved inside a ``pyspark.ml.PipelineModel``.
"""

from __future__ import annotations

import dataclasses
import datetime
import decimal
import importlib
import io
from typing import Any

import numpy as np
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from foldwright import storage

_METADATA_FILE = "metadata/part-00000"
_ARRAYS_FILE = "arrays.npz"


def _serialize(value: Any, arrays: list[np.ndarray], dfs: list[DataFrame]) -> Any:
    """Make a value JSON-serializable, replacing arrays and DataFrames with references into ``arrays`` and ``dfs``."""
    if isinstance(value, np.ndarray):
        arrays.append(value)
        return {"array": f"arr_{len(arrays) - 1}"}
    if isinstance(value, DataFrame):
        dfs.append(value)
        return {"frame": f"frame_{len(dfs) - 1}"}
    if isinstance(value, (list, tuple)):
        return [_serialize(item, arrays, dfs) for item in value]
    if isinstance(value, dict):
        return {
            "entries": {
                str(key): _serialize(item, arrays, dfs) for key, item in value.items()
            }
        }
    if dataclasses.is_dataclass(value):
        fields = {
            field.name: getattr(value, field.name)
            for field in dataclasses.fields(value)
        }
        return {
            "class": f"{type(value).__module__}.{type(value).__name__}",
            **_serialize(fields, arrays, dfs),
        }
    if isinstance(value, (datetime.date, decimal.Decimal)):
        return str(value)
    return value.item() if isinstance(value, np.generic) else value


def _resolve_library_class(qualified_name: str) -> type:
    module_name, _, class_name = qualified_name.rpartition(".")
    if module_name.startswith(f"{__package__}."):
        cls = getattr(importlib.import_module(module_name), class_name, None)
        if isinstance(cls, type) and dataclasses.is_dataclass(cls):
            return cls
    raise ValueError(f"{qualified_name} is not a class that this library saves")


class _Writer(MLWriter):
    def __init__(self, stage: Persistable):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        arrays, dfs = [], []
        metadata = _serialize(self._stage, arrays, dfs)
        for index, df in enumerate(dfs):
            df.write.parquet(storage.join(path, f"frame_{index}"))
        if arrays:
            buffer = io.BytesIO()
            np.savez_compressed(buffer, *arrays)
            storage.write_bytes(
                self.sparkSession, storage.join(path, _ARRAYS_FILE), buffer.getvalue()
            )
        # Write the metadata last so that a partially saved stage cannot be loaded.
        storage.write_json(
            self.sparkSession, storage.join(path, _METADATA_FILE), metadata, indent=None
        )


class _Reader(MLReader):
    def __init__(self, expected_type: type):
        super().__init__()
        self._expected = expected_type

    def load(self, path: str) -> Any:
        spark, arrays = self.sparkSession, {}
        metadata = storage.read_json(spark, storage.join(path, _METADATA_FILE))
        if storage.exists(spark, storage.join(path, _ARRAYS_FILE)):
            arrays = np.load(
                io.BytesIO(storage.read_bytes(spark, storage.join(path, _ARRAYS_FILE)))
            )

        def deserialize(value: Any) -> Any:
            match value:
                case {"array": name}:
                    return arrays[name]
                case {"frame": name}:
                    return spark.read.parquet(storage.join(path, name))
                case {"entries": entries}:
                    fields = {key: deserialize(item) for key, item in entries.items()}
                    return (
                        _resolve_library_class(value["class"])(**fields)
                        if "class" in value
                        else fields
                    )
                case list():
                    return [deserialize(item) for item in value]
            return value

        stage = deserialize(metadata)
        if not isinstance(stage, self._expected):
            raise ValueError(
                f"{path} holds a {type(stage).__name__}, not a {self._expected.__name__}"
            )
        return stage


class Persistable(MLReadable, MLWritable):
    """Mixin that adds ``save(path)`` and ``load(path)`` to a Spark ML stage defined as a dataclass."""

    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)
