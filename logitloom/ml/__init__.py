"""``pyspark.ml`` estimators that wrap the trainers, for pipelines, hyperparameter tuning and model persistence."""

from logitloom.ml.estimators import AdadeltaClassifier, FtrlClassifier
from logitloom.ml.model import SparseLogisticModel

__all__ = ["AdadeltaClassifier", "FtrlClassifier", "SparseLogisticModel"]
