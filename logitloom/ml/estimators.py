"""Estimators. Params can be given as keywords or with chained setters::

model = FtrlClassifier(inputCols=["sku", "brand"]).setAlpha(0.5).setMaxIter(10).fit(views)
"""

from dataclasses import fields
from typing import Any, ClassVar, Self

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logitloom.ml.model import SparseLogisticModel
from logitloom.ml.params import ColumnParams, make_range_param, make_optimizer_param
from logitloom.operators.admission import Admission
from logitloom.operators.example_set import CachedExamples
from logitloom.operators.training import train
from logitloom.optimizers import Adadelta, Ftrl, Optimizer
from logitloom.settings import POSITIVE_INT

# The settings whose params go by the names that are usual in pyspark.ml.
_PARAM_NAMES = {"positive_weight": "positiveWeight", "rounds": "maxIter"}


class _BaseClassifier(
    Estimator,
    ColumnParams,
    HasLabelCol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    _kind: ClassVar[type[Optimizer]]

    l1 = make_optimizer_param("l1", Optimizer)
    l2 = make_optimizer_param("l2", Optimizer)
    positiveWeight = make_optimizer_param(
        "positiveWeight", Optimizer, "positive_weight"
    )
    truncation = make_optimizer_param("truncation", Optimizer)
    tolerance = make_optimizer_param("tolerance", Optimizer)
    maxIter = make_optimizer_param("maxIter", Optimizer, "rounds")
    numPartitions = make_range_param(
        "numPartitions",
        "blocks of examples; by default set by their size",
        POSITIVE_INT,
        int,
    )
    trackLoss = Param(
        Params._dummy(),
        "trackLoss",
        "record the mean loss of every pass",
        TypeConverters.toBoolean,
    )
    admissionRates = Param(
        Params._dummy(),
        "admissionRates",
        "per feature prefix, such as '1#', the probability that an occurrence of an unknown feature counts",
        lambda rates: Admission(dict(rates)).rates,
    )

    def __init__(self, **params: Any):
        super().__init__()
        defaults = {
            _to_param_name(setting.name): setting.default
            for setting in fields(self._kind)
        }
        self._setDefault(trackLoss=False, admissionRates={}, seed=0, **defaults)
        self._set(**params)

    def setLabelCol(self, value: str) -> Self:
        return self._set(labelCol=value)

    def setL1(self, value: float) -> Self:
        return self._set(l1=value)

    def setL2(self, value: float) -> Self:
        return self._set(l2=value)

    def setPositiveWeight(self, value: float) -> Self:
        return self._set(positiveWeight=value)

    def setTruncation(self, value: float) -> Self:
        return self._set(truncation=value)

    def setMaxIter(self, value: int) -> Self:
        return self._set(maxIter=value)

    def setNumPartitions(self, value: int) -> Self:
        return self._set(numPartitions=value)

    def setTrackLoss(self, value: bool) -> Self:
        return self._set(trackLoss=value)

    def setAdmissionRates(self, value: dict[str, float]) -> Self:
        return self._set(admissionRates=value)

    def getOptimizer(self) -> Optimizer:
        """The optimizer that the params describe, with all its settings."""
        return self._kind(
            **{
                field.name: self.getOrDefault(_to_param_name(field.name))
                for field in fields(self._kind)
            }
        )

    def _fit(self, dataset: DataFrame) -> SparseLogisticModel:
        label = F.col(self.getLabelCol()).cast("double")
        examples = dataset.select(
            label.alias("label"), self._fields().alias("features")
        )
        rates = self.getOrDefault(self.admissionRates)
        admission = Admission(rates, self.getSeed()) if rates else None
        partitions = (
            self.getOrDefault(self.numPartitions)
            if self.isSet(self.numPartitions)
            else None
        )
        with CachedExamples(
            examples, admission=admission, partitions=partitions
        ) as cached:
            if cached.census.skipped and self.getHandleInvalid() == "error":
                raise ValueError(
                    f"{cached.census.skipped} rows have null features or a label that is not finite; "
                    "set handleInvalid to 'skip' to train without them"
                )
            trained = train(
                cached,
                self.getOptimizer(),
                track_loss=self.getOrDefault(self.trackLoss),
            )
        return self._copyValues(SparseLogisticModel(trained.model, trained.history))


class FtrlClassifier(_BaseClassifier):
    """Binary logistic regression on categorical fields, trained with FTRL-Proximal."""

    _kind = Ftrl

    alpha = make_optimizer_param("alpha", Ftrl)
    beta = make_optimizer_param("beta", Ftrl)

    def setAlpha(self, value: float) -> Self:
        return self._set(alpha=value)

    def setBeta(self, value: float) -> Self:
        return self._set(beta=value)


class AdadeltaClassifier(_BaseClassifier):
    """Binary logistic regression on categorical fields, trained with Adadelta."""

    _kind = Adadelta

    rho = make_optimizer_param("rho", Adadelta)
    epsilon = make_optimizer_param("epsilon", Adadelta)

    def setRho(self, value: float) -> Self:
        return self._set(rho=value)

    def setEpsilon(self, value: float) -> Self:
        return self._set(epsilon=value)


def _to_param_name(setting: str) -> str:
    return _PARAM_NAMES.get(setting, setting)
