"""Job registry, built from the public functions of the job modules and keyed by name."""

import inspect
from collections.abc import Callable, Mapping
from dataclasses import asdict, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from logitloom.jobs import (
    evaluation,
    models,
    preparation,
    profiling,
    scoring,
    selection,
    streams,
    training,
)
from logitloom.settings import InvalidSettings

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        preparation,
        profiling,
        training,
        selection,
        scoring,
        evaluation,
        models,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def summary(name: str) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]


def configure_job(
    name: str, output_dir: str | None, overrides: Mapping[str, Any]
) -> Callable[..., DataFrame]:
    """Return a job with overrides applied to its keyword-only arguments or its optimizer's settings."""
    parameters = inspect.signature(JOBS[name]).parameters
    job_defaults = {
        key: parameter.default
        for key, parameter in parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    }
    optimizer = job_defaults.pop("optimizer", None)
    valid_keys = [*job_defaults, *(asdict(optimizer) if optimizer else ())]
    if unknown_keys := sorted(overrides.keys() - set(valid_keys)):
        raise InvalidSettings(
            f"{name} has no setting {', '.join(unknown_keys)}; it has {', '.join(valid_keys) or 'none'}"
        )

    kwargs = {key: value for key, value in overrides.items() if key in job_defaults}
    if optimizer:
        kwargs["optimizer"] = replace(
            optimizer,
            **{
                key: value
                for key, value in overrides.items()
                if key not in job_defaults
            },
        )
    if "output_dir" in parameters:
        kwargs["output_dir"] = output_dir
    return partial(JOBS[name], **kwargs)
