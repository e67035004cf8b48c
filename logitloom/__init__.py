"""Binary logistic regression on sparse categorical features, with the model stored as a Spark table."""

from logitloom.operators.admission import Admission
from logitloom.operators.scoring import score
from logitloom.operators.training import Fit, fit
from logitloom.operators.updates import training_round
from logitloom.optimizers import Adadelta, Ftrl
from logitloom.settings import InvalidSettings

__all__ = [
    "Adadelta",
    "Admission",
    "Fit",
    "Ftrl",
    "InvalidSettings",
    "fit",
    "score",
    "training_round",
]
