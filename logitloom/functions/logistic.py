"""Probability, loss, gradient and regularization expressions for logistic regression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to this minimum before taking the log, so the loss stays finite.
PROBABILITY_FLOOR = 1e-20

# Weights that should cancel exactly can leave a floating-point error that depends on summation order.
# Truncation applies this tolerance so that the model does not depend on how the input was partitioned.
TRUNCATION_TOLERANCE = 1e-12


def is_positive(label: Column) -> Column:
    """Return whether the label is in the positive class (any value above 0)."""
    return label > 0


def coalesce_zero(value: Column) -> Column:
    """Default a null state value to 0, for features missing from the model."""
    return F.coalesce(value, F.lit(0.0))


def probability(margin: Column) -> Column:
    """Compute the positive-class probability as the sigmoid of the margin."""
    return 1.0 / (1.0 + F.exp(-margin))


def log_loss(label: Column, prediction: Column, positive_weight: float = 1.0) -> Column:
    """Compute the cross-entropy of a predicted probability, weighting positives by ``positive_weight``."""
    positive = is_positive(label)
    likelihood = F.when(positive, prediction).otherwise(1.0 - prediction)
    return 0.0 - _class_weight(label, positive_weight) * F.log(
        F.greatest(likelihood, F.lit(PROBABILITY_FLOOR))
    )


def gradient(label: Column, prediction: Column, positive_weight: float = 1.0) -> Column:
    """The class-weighted residual that all features of an example share. The label enters as it is."""
    return _class_weight(label, positive_weight) * (prediction - label)


def l1_penalty(weight: Column, l1: float) -> Column:
    """Compute the L1 (lasso) penalty for a weight."""
    return l1 * F.abs(weight)


def l2_penalty(weight: Column, l2: float) -> Column:
    """Compute the L2 (ridge) penalty for a weight."""
    return l2 * weight * weight / 2.0


def penalized_gradient(
    residual: Column, weight: Column, l1: float, l2: float
) -> Column:
    """Add a weight's L1 and L2 penalty gradients to an example's gradient."""
    return residual + l1 * F.signum(weight) + l2 * weight


def is_above_threshold(
    weight: Column, threshold: float, tolerance: float = TRUNCATION_TOLERANCE
) -> Column:
    """Return whether truncation keeps a weight: its magnitude exceeds ``threshold + tolerance`` and it is not NaN."""
    return (F.abs(weight) > threshold + tolerance) & ~F.isnan(weight)


def _class_weight(label: Column, positive_weight: float) -> Column:
    return F.when(is_positive(label), float(positive_weight)).otherwise(1.0)
