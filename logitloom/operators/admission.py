"""Probabilistic feature admission: a cheap way to keep very rare features out of a model."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logitloom.operators.scoring import attach_state
from logitloom.plans.blocks import SERIAL_COL, with_serial_number
from logitloom.settings import FRACTION

_RANDOM_BITS = 53


@dataclass(frozen=True)
class Admission:
    """Per-prefix sampling rates for occurrences of features that are not yet in the model.

    A frequent feature is admitted quickly and then bypasses sampling; one that occurs once may never be admitted.
    The longest matching prefix takes precedence. Sampling is hash-based, so task retries are deterministic.
    """

    rates: Mapping[str, float]
    seed: int = 0

    def __post_init__(self) -> None:
        for prefix, rate in self.rates.items():
            FRACTION.check(f"the admission rate of {prefix!r}", rate)

    def is_candidate(self, is_known: Column) -> Column:
        """Return whether an occurrence is subject to sampling: its feature is unknown and matches a prefix."""
        return ~is_known & self._rate().isNotNull()

    def admits(
        self, is_known: Column, example_id: Column, iteration: int = 1
    ) -> Column:
        """Return whether an occurrence is admitted. Sampling is independent across examples, slots and iterations."""
        hash_value = F.xxhash64(F.lit(self.seed), F.lit(iteration), example_id, "slot")
        uniform_sample = (
            F.shiftrightunsigned(hash_value, 64 - _RANDOM_BITS) / 2.0**_RANDOM_BITS
        )
        return ~self.is_candidate(is_known) | (uniform_sample < self._rate())

    def _rate(self) -> Column:
        rate = F.lit(None).cast("double")
        for prefix in sorted(self.rates, key=len):
            rate = F.when(
                F.col("feature").startswith(prefix), float(self.rates[prefix])
            ).otherwise(rate)
        return rate


def admit_features(
    examples: DataFrame, model: DataFrame, admission: Admission, named: bool = False
) -> DataFrame:
    """Return one row per feature occurrence, with ``candidate`` and ``admitted`` flags."""
    indexed_df = with_serial_number(examples).withColumnRenamed(SERIAL_COL, "example")
    is_known = F.col("known")
    flags = {
        "candidate": admission.is_candidate(is_known),
        "admitted": admission.admits(is_known, F.col("example")),
    }
    return (
        attach_state(indexed_df, model.select("feature"), named)
        .withColumns(flags)
        .drop("known", "example")
    )
