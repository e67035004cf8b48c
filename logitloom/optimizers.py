"""Settings and update rules for the FTRL and Adadelta optimizers.

Training is synchronous. In each iteration, every example reads the same model and produces a proposed
state for each of its features. A feature's new state is the mean of its proposed states. An optimizer
only needs to define this per-example update.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields
from typing import Any, ClassVar, Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from logitloom.functions import logistic
from logitloom.settings import (
    POSITIVE_INT,
    FRACTION,
    NON_NEGATIVE,
    POSITIVE,
    InvalidSettings,
    Range,
)

State = tuple[Column, Column, Column]


def _setting_field(default: float, valid_range: Range, description: str) -> Any:
    return field(
        default=default, metadata={"allowed": valid_range, "meaning": description}
    )


@dataclass(frozen=True, kw_only=True)
class Optimizer(ABC):
    """Base class with the shared optimizer settings. Out-of-range values raise :class:`InvalidSettings`."""

    name: ClassVar[str]
    state_columns: ClassVar[tuple[str, str, str]]

    l1: float = _setting_field(0.0, NON_NEGATIVE, "strength of the L1 penalty")
    l2: float = _setting_field(1.0, NON_NEGATIVE, "strength of the L2 penalty")
    positive_weight: float = _setting_field(
        1.0, POSITIVE, "factor on the loss and gradient of a positive example"
    )
    truncation: float = _setting_field(
        0.0, NON_NEGATIVE, "features whose absolute weight is not above this are erased"
    )
    tolerance: float = _setting_field(
        logistic.TRUNCATION_TOLERANCE,
        NON_NEGATIVE,
        "rounding allowance of the truncation",
    )
    rounds: int = _setting_field(5, POSITIVE_INT, "passes over the examples")

    def __post_init__(self) -> None:
        errors = []
        for setting in fields(self):
            value = getattr(self, setting.name)
            valid_range = setting.metadata["allowed"]
            if not valid_range.admits(value):
                errors.append(valid_range.complaint(setting.name, value))
        if errors:
            raise InvalidSettings("; ".join(errors))

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Self:
        """Build an optimizer from a mapping. Missing or None values use the default, and unknown keys are ignored."""
        kwargs = {setting.name: settings.get(setting.name) for setting in fields(cls)}
        return cls(
            **{name: value for name, value in kwargs.items() if value is not None}
        )

    def describe(self) -> dict[str, Any]:
        """Return the optimizer's name and settings, for storing as model metadata."""
        return {"optimizer": self.name, **asdict(self)}

    def keeps(self, weight: Column) -> Column:
        """Return whether a feature with this weight is retained after truncation."""
        return logistic.is_above_threshold(weight, self.truncation, self.tolerance)

    def penalty(self, weight: Column) -> Column:
        """Return the regularization penalty that one feature adds to an example's reported loss."""
        return F.lit(0.0)

    @abstractmethod
    def propose(self, gradient: Column, state: State) -> State:
        """Compute a feature's proposed state from one example's gradient. The weight is the first element."""


@dataclass(frozen=True, kw_only=True)
class Ftrl(Optimizer):
    """FTRL-Proximal (McMahan et al., 2013), with per-feature learning rates and L1 soft thresholding.

    A feature's state is its weight ``w``, accumulated squared gradients ``n`` and accumulated adjusted gradients ``z``.
    """

    name = "ftrl"
    state_columns = ("w", "n", "z")

    alpha: float = _setting_field(0.1, POSITIVE, "learning rate")
    beta: float = _setting_field(1.0, POSITIVE, "smoothing of the learning rate")

    def propose(self, gradient: Column, state: State) -> State:
        w, n, z = state
        next_n = n + gradient * gradient
        next_z = z + gradient - w * (F.sqrt(next_n) - F.sqrt(n)) / self.alpha
        thresholded_abs_z = F.greatest(F.abs(next_z) - self.l1, F.lit(0.0))
        next_w = (
            -F.signum(next_z)
            * thresholded_abs_z
            / (self.l2 + (self.beta + F.sqrt(next_n)) / self.alpha)
        )
        return next_w, next_n, next_z


@dataclass(frozen=True, kw_only=True)
class Adadelta(Optimizer):
    """Adadelta (Zeiler, 2012) with L1 and L2 regularization.

    A feature's state is its weight ``w`` and exponential moving averages of squared gradients ``eg2`` and
    squared steps ``edx2``, whose ratio determines the next step size.
    """

    name = "adadelta"
    state_columns = ("w", "eg2", "edx2")

    rho: float = _setting_field(0.9, FRACTION, "decay of the running means")
    epsilon: float = _setting_field(1.0, POSITIVE, "smoothing of the running means")

    def penalty(self, weight: Column) -> Column:
        return logistic.l1_penalty(weight, self.l1) + logistic.l2_penalty(
            weight, self.l2
        )

    def propose(self, gradient: Column, state: State) -> State:
        w, eg2, edx2 = state
        penalized_gradient = logistic.penalized_gradient(gradient, w, self.l1, self.l2)
        next_eg2 = self._decayed_square(eg2, penalized_gradient)
        step = (
            -penalized_gradient
            * F.sqrt(edx2 + self.epsilon)
            / F.sqrt(next_eg2 + self.epsilon)
        )
        return w + step, next_eg2, self._decayed_square(edx2, step)

    def _decayed_square(self, mean: Column, value: Column) -> Column:
        return self.rho * mean + (1.0 - self.rho) * value * value


OPTIMIZERS: dict[str, type[Optimizer]] = {cls.name: cls for cls in (Ftrl, Adadelta)}
