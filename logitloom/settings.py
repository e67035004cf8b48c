"""Valid ranges for configuration settings."""

import math
from collections.abc import Callable
from numbers import Integral, Real
from typing import Any, NamedTuple


class InvalidSettings(ValueError):
    """Raised when settings are out of range. The message lists every invalid setting."""


class Range(NamedTuple):
    """A constraint on the finite numeric values allowed for a setting."""

    wording: str
    holds: Callable[[Any], bool]

    def admits(self, value: Any) -> bool:
        return isinstance(value, Real) and math.isfinite(value) and self.holds(value)

    def complaint(self, name: str, value: Any) -> str:
        return f"{name} must be {self.wording}, not {value!r}"

    def check(self, name: str, value: Any) -> None:
        if not self.admits(value):
            raise InvalidSettings(self.complaint(name, value))


POSITIVE = Range("a finite number above 0", lambda value: value > 0)
NON_NEGATIVE = Range("a finite number of at least 0", lambda value: value >= 0)
FRACTION = Range("a number from 0 to 1", lambda value: 0 <= value <= 1)
POSITIVE_INT = Range(
    "a whole number above 0", lambda value: isinstance(value, Integral) and value > 0
)
INT_ABOVE_ONE = Range(
    "a whole number above 1", lambda value: isinstance(value, Integral) and value > 1
)
