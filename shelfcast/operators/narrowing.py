"""Downcast numeric columns to the narrowest types that fit their values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.formulas import columns

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def profile_numeric_ranges(df: DataFrame, downcast_doubles: bool = False) -> DataFrame:
    """Compute the range and ``narrow_type`` of every numeric column in a single pass.

    An integer type fits if both of its limits lie strictly outside the range. Downcasting doubles
    loses precision, so they keep their type unless ``downcast_doubles`` is set.
    """
    profile_exprs = [
        f"named_struct('column_name', '{name}', 'min_value', double(min(`{name}`)), "
        f"'max_value', double(max(`{name}`)), "
        f"'narrow_type', {_narrowest_type_sql(name, dtype, downcast_doubles)})"
        for name, dtype in df.dtypes
        if dtype in (*_INTEGER_BITS, "float", "double")
    ]
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS found").selectExpr(
        "inline(found)"
    )


def downcast_columns(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Cast the columns of ``df`` to the types in ``ranges``, which has one row per column."""
    target_types = ranges.select("column_name", "narrow_type").collect()
    casts = {name: f"CAST(`{name}` AS {dtype})" for name, dtype in target_types}
    return df.withColumns(columns(**casts))


def _narrowest_type_sql(name: str, dtype: str, downcast_doubles: bool) -> str:
    if dtype == "double" and downcast_doubles:
        return f"if(float(max(abs(`{name}`))) < float('Infinity'), 'float', 'double')"
    if dtype not in _INTEGER_BITS:
        return f"'{dtype}'"
    when_clauses = " ".join(
        f"WHEN min(`{name}`) > {-(2 ** (bits - 1))} AND max(`{name}`) < {2 ** (bits - 1) - 1} "
        f"THEN '{candidate}'"
        for candidate, bits in _INTEGER_BITS.items()
    )
    return f"CASE {when_clauses} ELSE 'bigint' END"
