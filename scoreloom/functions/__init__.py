"""Builders for row-level Spark SQL expressions.

Functions take and return SQL strings for use with ``selectExpr``, ``where`` or ``F.expr``.
Per-class expressions are unrolled so that they stay within whole-stage codegen. Passing these
wide expressions as strings takes one JVM call instead of one call per operator.
"""
