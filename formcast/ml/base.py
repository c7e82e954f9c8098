"""Optional convenience base classes for models. Any Spark ML estimator also works.

An estimator is fitted on feature rows with a ``target`` column. Its model adds a ``prediction``
column and leaves the rows and all other columns unchanged.
"""

from abc import abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from formcast.ml.folds import ALL_ROWS, Fold


class FoldEstimator(Estimator):
    """An estimator that fits multiple folds in shared passes over the data."""

    @abstractmethod
    def fit_folds(self, dataset: DataFrame, folds: Sequence[Fold]) -> dict[Fold, Model]:
        """Fit one model per fold on that fold's training rows."""

    def _fit(self, dataset: DataFrame) -> Model:
        return self.fit_folds(dataset, [ALL_ROWS])[ALL_ROWS]


class StoredModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A model that is saved and loaded through its JSON-serialisable constructor arguments."""

    state = Param(Params._dummy(), "state", "the values found by fitting")

    def __init__(self, **fitted_params: Any):
        super().__init__()
        self._set(state=fitted_params)

    @property
    def learned(self) -> dict[str, Any]:
        """The fitted parameters."""
        return self.getOrDefault(self.state)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/{self.instance.table_name}")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> "TableModel":
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(f"{path}/{model.table_name}")
        return model


class TableModel(StoredModel):
    """A model that also holds a fitted ``table`` of any size, saved as Parquet in ``table_name``."""

    table_name: str

    def __init__(self, table: DataFrame | None = None, **fitted_params: Any):
        super().__init__(**fitted_params)
        self.table = table

    def write(self) -> _TableWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> _TableReader:
        return _TableReader(cls)
