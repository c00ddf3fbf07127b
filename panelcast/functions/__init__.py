"""Scalar and aggregate expressions: cell parsing, calendar arithmetic, the target transform and error metrics.

The functions take and return Spark SQL strings for use with ``selectExpr``, ``where`` or ``expr``. The ``Column`` API
makes several JVM calls per operator, which adds seconds to plans with hundreds of operators; a SQL string needs only
one call.
"""
