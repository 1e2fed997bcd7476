"""Predefined plans over a capture directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Report plans apply an operator or model to the capture's tables. Job and stream plans replay the
capture through the real job in a scratch directory and return its output. Additional arguments
default to the values used by the standard reports.

Each module has a `_sql` counterpart that computes the same results in plain DuckDB SQL, as an
independent reference implementation. That SQL is only run in tests.
"""
