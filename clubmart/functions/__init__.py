"""Builders for scalar Spark SQL expression strings, used in ``selectExpr``, ``where`` and ``expr``.

All expressions use only built-in functions and return null on invalid input instead of raising.
"""
