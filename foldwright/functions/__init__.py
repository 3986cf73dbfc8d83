"""Row-level Spark SQL expressions.

The helpers take and return SQL strings, so a projection over hundreds of columns needs only one JVM call.
``Column`` objects would need several calls per operator.
"""
