"""Core operators, implemented as DataFrame transformations."""
