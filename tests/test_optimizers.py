"""Tests for optimizer hyperparameter defaults and range validation."""

import math
from dataclasses import fields

import pytest

from logitloom import Adadelta, Ftrl, InvalidSettings

SHARED_DEFAULTS = {
    "l1": 0,
    "l2": 1,
    "positive_weight": 1,
    "truncation": 0,
    "tolerance": 1e-12,
    "rounds": 5,
}
SHARED_INVALID_SETTINGS = [
    ("l1", -0.1),
    ("l2", -1),
    ("positive_weight", 0),
    ("truncation", -1e-9),
    ("rounds", 0),
    ("rounds", 2.5),
]


def test_defaults():
    assert Ftrl().describe() == {
        "optimizer": "ftrl",
        "alpha": 0.1,
        "beta": 1,
        **SHARED_DEFAULTS,
    }
    assert Adadelta().describe() == {
        "optimizer": "adadelta",
        "rho": 0.9,
        "epsilon": 1,
        **SHARED_DEFAULTS,
    }


@pytest.mark.parametrize(
    ("kind", "name", "value"),
    [
        (Ftrl, "alpha", 0),
        (Ftrl, "alpha", "0.1"),
        (Ftrl, "beta", 0),
        (Adadelta, "rho", -0.01),
        (Adadelta, "rho", 1.01),
        (Adadelta, "epsilon", 0),
        *(
            (cls, name, value)
            for cls in (Ftrl, Adadelta)
            for name, value in SHARED_INVALID_SETTINGS
        ),
        *(
            (cls, field.name, math.nan)
            for cls in (Ftrl, Adadelta)
            for field in fields(cls)
        ),
        *(
            (cls, field.name, math.inf)
            for cls in (Ftrl, Adadelta)
            for field in fields(cls)
        ),
    ],
)
def test_rejects_out_of_range_settings(kind, name, value):
    with pytest.raises(InvalidSettings, match=f"^{name} must be"):
        kind(**{name: value})


def test_accepts_inclusive_boundary_values():
    assert Adadelta(rho=0, l1=0, l2=0, truncation=0, tolerance=0).rho == 0
    assert Adadelta(rho=1).rho == 1


def test_error_message_lists_all_invalid_settings():
    with pytest.raises(InvalidSettings, match=r"l1 .* not -1; alpha .* not 0"):
        Ftrl(alpha=0, l1=-1)


def test_from_settings_uses_defaults_for_nulls_and_ignores_unknown_keys():
    assert Ftrl.from_settings({"alpha": None, "l2": 0.0, "rho": 7}) == Ftrl(l2=0.0)
