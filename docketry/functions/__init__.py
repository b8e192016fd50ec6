"""Scalar expressions that use only Spark's built-in functions.

Expressions are Spark SQL strings for ``selectExpr``, ``where`` and ``expr``. A string can be a
module constant and needs one JVM call, whereas each ``Column`` operator needs about a dozen.
Building the classification plan with ``Column`` took longer than running it on a nightly load.
"""
