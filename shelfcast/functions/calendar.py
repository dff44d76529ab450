"""Calendar features derived from a date column."""

from __future__ import annotations

from pyspark.sql import Column

from shelfcast.functions.formulas import columns


def build_calendar_features(date_col: str = "date") -> dict[str, Column]:
    """Build the 14 calendar features for ``date_col``. Day of week starts at 0 for Monday."""
    next_day = f"date_add({date_col}, 1)"
    boundary_flags = {
        f"is_{unit}_{boundary}": f"{date_expr} = trunc({date_expr}, '{unit}')"
        for unit in ("month", "quarter", "year")
        for boundary, date_expr in (("start", date_col), ("end", next_day))
    }
    return columns(
        year=f"year({date_col})",
        month=f"month({date_col})",
        day=f"dayofmonth({date_col})",
        dayofweek=f"weekday({date_col})",
        dayofyear=f"dayofyear({date_col})",
        quarter=f"quarter({date_col})",
        **boundary_flags,
        days_in_month=f"dayofmonth(last_day({date_col}))",
        is_leap_year=f"dayofyear(make_date(year({date_col}), 12, 31)) = 366",
    )
