"""Helpers for building and aliasing aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword name, for ``agg`` or ``select``."""
    return [
        F.expr(f"{expression} AS {alias}") for alias, expression in expressions.items()
    ]


def total(count_expr: str) -> str:
    """Sum a count, treating NULL as 0. Returns NULL instead of failing on 64-bit overflow."""
    return f"try_sum(coalesce({count_expr}, 0))"
