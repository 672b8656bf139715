"""Base class for custom MLlib pipeline stages that are saved and loaded alongside the built-in ones."""

import io
from dataclasses import fields

import numpy as np
from pyspark.ml.param import Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from ringplan.filesystem import Location


class Stage(Params, MLWritable, MLReadable):
    """Persistence mixin for an Estimator, Transformer or Model defined as a dataclass.

    The fields hold the stage's parameters and fitted state. DataFrames are saved as Parquet, so they can be any size.
    Arrays are saved in NumPy format, and all other fields as JSON in the standard MLlib metadata.
    """

    def __post_init__(self) -> None:
        Params.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        params = {
            field.name: getattr(self._stage, field.name)
            for field in fields(self._stage)
        }
        dataframes, arrays = (
            {
                name: params.pop(name)
                for name, value in list(params.items())
                if isinstance(value, field_type)
            }
            for field_type in (DataFrame, np.ndarray)
        )
        for name, df in dataframes.items():
            df.write.parquet(f"{path}/{name}")
        for name, array in arrays.items():
            np.save(buffer := io.BytesIO(), array, allow_pickle=False)
            Location(self.sparkSession, f"{path}/{name}.npy").write_bytes(
                buffer.getvalue()
            )
        # Write the metadata last so that a partial save can't be loaded.
        extra_metadata = {"tables": list(dataframes), "arrays": list(arrays)}
        DefaultParamsWriter.saveMetadata(
            self._stage, path, self.sparkSession, extra_metadata, params
        )


class _StageReader(MLReader):
    def __init__(self, stage_class: type[Stage]):
        super().__init__()
        self._stage_class = stage_class

    def load(self, path: str) -> Stage:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        dataframes = {
            name: spark.read.parquet(f"{path}/{name}") for name in metadata["tables"]
        }
        array_files = {
            name: Location(spark, f"{path}/{name}.npy") for name in metadata["arrays"]
        }
        arrays = {
            name: np.load(io.BytesIO(file.read_bytes()))
            for name, file in array_files.items()
        }
        return self._stage_class(**metadata["paramMap"], **dataframes, **arrays)
