"""Builders for scalar Spark SQL expressions.

Each function takes SQL expression strings and returns one for use in ``selectExpr``, ``where``
or ``expr``. A profile needs several hundred expressions, and strings cost one JVM call per
expression instead of one per operator. Results are independent of the session time zone and
ANSI mode.
"""
