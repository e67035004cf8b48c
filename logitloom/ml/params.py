"""Params shared by the estimators and the model."""

from dataclasses import fields
from typing import Any, Self

from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasHandleInvalid,
    HasInputCols,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
)
from pyspark.sql import Column
from pyspark.sql import functions as F

from logitloom.functions.encoding import field_array
from logitloom.optimizers import Optimizer
from logitloom.settings import InvalidSettings, Range


def make_range_param(
    name: str, description: str, valid_range: Range, value_type: type
) -> Param:
    """Create a numeric param that rejects out-of-range values when set."""

    def convert(value: Any) -> Any:
        valid_range.check(name, value)
        return value_type(value)

    return Param(
        Params._dummy(), name, f"{description}; {valid_range.wording}", convert
    )


def make_optimizer_param(
    name: str, optimizer_cls: type[Optimizer], setting_name: str | None = None
) -> Param:
    """Create a param for an optimizer setting, reusing its description and valid range."""
    setting = next(
        field for field in fields(optimizer_cls) if field.name == (setting_name or name)
    )
    return make_range_param(
        name, setting.metadata["meaning"], setting.metadata["allowed"], setting.type
    )


def _validate_invalid_row_policy(value: Any) -> str:
    if value not in ("error", "skip"):
        raise InvalidSettings(f"handleInvalid must be 'error' or 'skip', not {value!r}")
    return value


class ColumnParams(
    HasFeaturesCol,
    HasInputCols,
    HasRawPredictionCol,
    HasProbabilityCol,
    HasPredictionCol,
    HasHandleInvalid,
):
    """Params for the input and output columns.

    Fields are read either from ``featuresCol``, a single column holding a delimited string or an array of strings,
    or from ``inputCols``, a list of columns of any primitive type.
    """

    handleInvalid = Param(
        Params._dummy(),
        "handleInvalid",
        "'error' or 'skip': what to do with null features and, in training, labels that are not finite",
        _validate_invalid_row_policy,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(handleInvalid="error")

    def setParams(self, **params: Any) -> Self:
        """Set any params by name."""
        return self._set(**params)

    def setFeaturesCol(self, value: str) -> Self:
        return self._set(featuresCol=value)

    def setInputCols(self, value: list[str]) -> Self:
        return self._set(inputCols=value)

    def setHandleInvalid(self, value: str) -> Self:
        return self._set(handleInvalid=value)

    def _fields(self) -> Column:
        if self.isSet(self.inputCols):
            return field_array(*map(F.col, self.getInputCols()))
        return F.col(self.getFeaturesCol())
