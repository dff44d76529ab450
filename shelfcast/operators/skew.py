"""Join order lines to a lookup table when the join key may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salts: int = 16,
) -> DataFrame:
    """Perform an inner or left join, spreading each key's rows over ``salts`` salted join keys.

    The salt is a hash of the row's columns, so it is deterministic across task retries. ``lookup``
    is replicated for every salt. Both sides then come directly from a shuffle, which adaptive
    query execution requires to split any partition that is still skewed.
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins can be salted")
    salted = df.selectExpr("*", f"pmod(hash(*), {salts}) AS _salt")
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {salts - 1})) AS _salt"
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
