"""Builders for scalar Spark SQL expressions.

Each function takes SQL expression strings and returns one for use in ``selectExpr``, ``where``, ``F.expr``
or ``spark.sql``. The expressions use only built-in functions, so they run in the JVM. They are safe under ANSI mode.
"""
