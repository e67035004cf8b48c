"""Runnable jobs. Each is a function of a session and a data folder that returns a DataFrame.

A job that writes also takes an ``output_dir``; without one it writes to a new folder in the cluster's
shared checkpoint folder. Beside each module, a ``*_sql`` module states the same results in DuckDB's SQL,
which the tests compare the jobs with.
"""
