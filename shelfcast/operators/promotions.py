"""Pivot concurrent promotions into a fixed set of columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfcast.domain import PANEL_KEY
from shelfcast.functions.formulas import to_aliased_columns, over

# Promotion attributes, which also form the sort key for assigning concurrent promotions to slots.
PROMOTION_FIELDS = [
    "promotion_id",
    "curr_day",
    "total_days",
    "promotion_type",
    "threshold",
    "discount_off",
]
SLOTS = 3
_SLOT_WINDOW = over(
    PANEL_KEY, ", ".join(f"{field} NULLS LAST" for field in PROMOTION_FIELDS)
)


def assign_promotion_slots(promotions: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Keep the first ``slots`` rows per store, SKU, day and channel, with a zero-based ``slot``.

    Each duplicate row takes its own slot. Spark also applies the row-number limit before the
    shuffle, so each task shuffles only a few rows even for a hot key.
    """
    if slots < 1:
        raise ValueError("there must be at least one promotion slot")
    return (
        promotions.withColumn("slot", expr(f"row_number() {_SLOT_WINDOW}"))
        .filter(f"slot <= {slots}")
        .withColumn("slot", expr("slot - 1"))
    )


def widen_promotions(promotions: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Pivot to one row per key, with a ``<field>_<slot>`` column for every field and slot.

    Empty slots are zero-filled, while null fields in used slots stay null. ``overflow_rows``
    counts the key's rows that were not assigned a slot. The pivot uses ``lead`` from each key's
    first row, so a task does not need a hash table of all its keys.
    """
    slot_exprs = {
        f"{field}_{slot}": f"lead({field}, {slot}, 0) {_SLOT_WINDOW}" if slot else field
        for field in PROMOTION_FIELDS
        for slot in range(slots)
    }
    slotted = assign_promotion_slots(promotions, slots).select(
        *PANEL_KEY, "slot", *to_aliased_columns(**slot_exprs)
    )
    wide = slotted.filter("slot = 0").drop("slot")
    overflow_counts = (
        promotions.groupBy(*PANEL_KEY)
        .agg(*to_aliased_columns(overflow_rows=f"count(*) - {slots}"))
        .filter("overflow_rows > 0")
    )
    return wide.join(overflow_counts, PANEL_KEY, "left").fillna(0, ["overflow_rows"])


def unslotted_promotions(
    promotions: DataFrame, wide: DataFrame, slots: int = SLOTS
) -> DataFrame:
    """Return distinct promotion rows that overflow ``wide``, with the excess count in ``copies``."""
    slot_matches = [
        f"int({' AND '.join(f'{field} <=> {field}_{slot}' for field in PROMOTION_FIELDS)})"
        for slot in range(slots)
    ]
    return (
        promotions.join(wide.filter("overflow_rows > 0").hint("merge"), PANEL_KEY)
        .groupBy(*promotions.columns)
        .agg(*to_aliased_columns(copies=f"count(*) - max({' + '.join(slot_matches)})"))
        .filter("copies > 0")
    )


def compute_overlap_histogram(promotions: DataFrame) -> DataFrame:
    """Count keys by the number of slots needed and the number of distinct promotions.

    The unpartitioned window that computes shares runs only on the small, aggregated histogram.
    """
    histogram = (
        promotions.groupBy(*PANEL_KEY)
        .agg(
            *to_aliased_columns(
                slots_needed="count(*)",
                distinct_promotions="count(DISTINCT promotion_id)",
            )
        )
        .groupBy("slots_needed", "distinct_promotions")
        .agg(*to_aliased_columns(key_count="count(*)"))
    )
    return histogram.withColumn("share", expr("key_count / sum(key_count) OVER ()"))
