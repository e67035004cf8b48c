"""Settings and helpers shared across jobs."""

import logging

from pyspark.sql import SparkSession

from logitloom.operators.admission import Admission
from logitloom.optimizers import Adadelta, Ftrl
from logitloom.plans.checkpoints import new_checkpoint_path

log = logging.getLogger(__name__)

DEFAULT_FTRL = Ftrl()

# Light regularization and aggressive truncation together produce a sparse model.
SPARSE_ADADELTA = Adadelta(l1=0.01, l2=0.01, truncation=0.2)

# Positive-class (click) weight for the class-weighted jobs.
CLICK_WEIGHT = 3.0

# Admission rates for the two high-cardinality fields of named examples: visitors and campaigns.
RARE_FEATURE_ADMISSION = Admission({"first#": 0.5, "two#": 0.5})


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new checkpoint path."""
    output_path = output_dir or new_checkpoint_path(spark, "output")
    log.info("writing to %s", output_path)
    return output_path
