"""Column builders: null-safe arithmetic, calendar terms, path parsing and series folds.

Everything here returns a ``pyspark.sql.Column`` (or a SQL expression string
for higher-order folds), so it compiles into whole-stage code with the rest of
the plan instead of running as Python.
"""
