"""Physical planning utilities: size measurement, checkpointing, balanced partitioning and lookup joins.

This package is model-agnostic. It handles decisions that Catalyst cannot make on its own, because they
span several queries or depend on key skew.
"""
