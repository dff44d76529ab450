"""Key columns, sales channels and date ranges shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

STORE_SKU_KEY = ["store_id", "sku_id"]
STORE_SKU_DATE_KEY = ["store_id", "sku_id", "date"]
STORE_DATE_KEY = ["store_id", "date"]
SERIES_KEY = ["store_id", "sku_id", "channel"]
PANEL_KEY = ["store_id", "sku_id", "date", "channel"]

CATEGORY_LEVELS = ["item_first_cate_cd", "item_second_cate_cd", "item_third_cate_cd"]
PRODUCT_CODES = [*CATEGORY_LEVELS, "brand_code"]
SHELF_VALUE_COLUMNS = ["salable_status", "stock_status", "original_price"]

IN_STORE = 1
ONLINE = 2
CHANNELS = (IN_STORE, ONLINE)

HORIZON_DAYS = 14

# Training window in days for each forecast ensemble member. None means the full history.
TRAINING_WINDOW_DAYS = {
    "partial_30": 31,
    "partial_90": 92,
    "partial_365": 365,
    "all": None,
}
ENSEMBLE_MEMBERS = tuple(TRAINING_WINDOW_DAYS)
ENSEMBLE = "ensemble"


@dataclass(frozen=True)
class Period:
    """Half-open date range ``[start, end)``. Either side may be unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start >= self.end:
            raise ValueError(
                f"a period must start before it ends: {self.start} to {self.end}"
            )

    @classmethod
    def starting(cls, start: date, days: int = HORIZON_DAYS) -> Period:
        return cls(start, start + timedelta(days))

    @classmethod
    def before(cls, end: date, days: int | None = None) -> Period:
        return cls(None if days is None else end - timedelta(days), end)

    @property
    def days(self) -> int:
        if self.start is None or self.end is None:
            raise ValueError("an open period has no length")
        return (self.end - self.start).days

    def holds(self, column: str = "date") -> Column:
        """Test whether a date or timestamp column is in the period. Supports predicate pushdown."""
        value = col(column)
        in_period = value.isNotNull()
        if self.start:
            in_period &= value >= self.start
        if self.end:
            in_period &= value < self.end
        return in_period


def get_training_periods(cutoff: date) -> dict[str, Period]:
    """Return each ensemble member's training period for a forecast starting at ``cutoff``."""
    return {
        member: Period.before(cutoff, days)
        for member, days in TRAINING_WINDOW_DAYS.items()
    }


def get_validation_period(cutoff: date) -> Period:
    """Return the period ending a year before ``cutoff``, held out for three of the four members."""
    return Period.before(cutoff - timedelta(365))


# Default job dates: the first forecast date and the period covered by the archived forecasts.
CUTOFF = date(2023, 9, 1)
ARCHIVE_PERIOD = Period.starting(date(2023, 8, 4))
