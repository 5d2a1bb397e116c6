"""Helpers for aliasing computed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Alias each column or SQL expression to its keyword name, for use in ``select`` and ``agg``."""
    return [
        (
            F.expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]
