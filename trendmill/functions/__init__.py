"""Scalar expression helpers.

Most functions here take and return Spark SQL expression strings. This lets a projection of several
dozen typed columns reach the JVM in a single ``selectExpr`` call, which matters when it is rebuilt
for every micro-batch. None of them depends on the session time zone or ANSI mode.
"""
