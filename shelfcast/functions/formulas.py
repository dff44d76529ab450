"""Helpers for building columns from SQL expression strings.

The feature tables have hundreds of generated expressions. SQL strings stay close to the feature
definitions, and each takes a single JVM call, whereas the Column API takes one per operator.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def columns(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {name: expr(expression) for name, expression in expressions.items()}


def explode_settings(
    names: Sequence[str], settings: Iterable[Sequence[int | float]]
) -> Column:
    """Explode each row over a small, deduplicated parameter grid, adding the columns ``names``."""

    def to_sql_literal(value: int | float) -> str:
        return f"{value}D" if isinstance(value, float) else str(value)

    structs = [
        f"struct({', '.join(f'{to_sql_literal(value)} AS {name}' for name, value in zip(names, setting))})"
        for setting in dict.fromkeys(map(tuple, settings))
    ]
    if not structs:
        raise ValueError(f"no settings of {', '.join(names)} to try")
    return expr(f"inline(array({', '.join(structs)}))")


def order_sort_keys(keys: Iterable[str]) -> list[str]:
    """Return the keys with ``sku_id`` first.

    Spark uses the first sort column as a prefix that it can compare without reading the rows, and
    SKUs have much higher cardinality than stores within a partition.
    """
    return sorted(keys, key=lambda key: key != "sku_id")


def over(keys: Iterable[str], order_by: str | None = None, frame: str = "") -> str:
    """Build the ``OVER`` clause for a window partitioned by ``keys``."""
    order_clause = f" ORDER BY {order_by} {frame}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(order_sort_keys(keys))}{order_clause})"


def cumulative_window_sql(keys: Iterable[str], order_by: str) -> str:
    """Build a cumulative ``OVER`` clause. The ``ROWS`` frame adds tied rows one at a time."""
    return over(keys, order_by, "ROWS UNBOUNDED PRECEDING")


def whole(keys: Iterable[str], order_by: str) -> str:
    """Build a full-partition ``OVER`` clause that shares a pass with matching ordered windows."""
    return over(
        keys, order_by, "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Build a SQL division where 0 / 0 is null and any other number over 0 is signed infinity."""
    return (
        f"CASE WHEN {denominator} != 0 THEN {numerator} / {denominator} "
        f"WHEN {denominator} = 0 AND {numerator} != 0 THEN {numerator} * double('Infinity') END"
    )
