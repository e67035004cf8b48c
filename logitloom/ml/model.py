"""The fitted model as a ``pyspark.ml`` transformer."""

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logitloom.functions.logistic import probability
from logitloom.ml.params import ColumnParams
from logitloom.operators.scoring import score_wide_rows
from logitloom.sources.model_text import export_state


class SparseLogisticModel(Model, ColumnParams, MLReadable, MLWritable):
    """Appends margin, positive-class probability and 0/1 prediction columns, all of type double.

    Attributes:
        state: one row per ``feature``, with its weight ``w`` and the optimizer's two accumulators.
        history: one row per ``iteration``, with ``features_kept`` and, if it was tracked, the ``mean_loss``.
    """

    def __init__(self, state: DataFrame, history: DataFrame):
        super().__init__()
        self.state = state
        self.history = history

    def export(self) -> DataFrame:
        """Return the model in export format: ``feature`` and a ``state`` string of three comma-separated values."""
        return export_state(self.state)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fields = self._fields()
        if self.getHandleInvalid() == "error":
            fields = F.coalesce(
                fields,
                F.raise_error(
                    "a row has null features; handleInvalid='skip' would drop it"
                ),
            )
        margin = F.col("margin")
        return score_wide_rows(dataset, fields, self.state).select(
            "row.*",
            margin.alias(self.getRawPredictionCol()),
            probability(margin).alias(self.getProbabilityCol()),
            (margin > 0).cast("double").alias(self.getPredictionCol()),
        )


class _ModelWriter(MLWriter):
    def __init__(self, model: SparseLogisticModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        self._model.state.write.parquet(f"{path}/state")
        self._model.history.write.parquet(f"{path}/history")
        DefaultParamsWriter.saveMetadata(self._model, path, self.sparkSession)


class _ModelReader(MLReader):
    def load(self, path: str) -> SparseLogisticModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        state, history = (
            self.sparkSession.read.parquet(f"{path}/{subdir}")
            for subdir in ("state", "history")
        )
        model = SparseLogisticModel(state, history)._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
