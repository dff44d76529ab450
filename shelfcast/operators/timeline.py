"""Build daily time series from rows with gaps and duplicates.

Rows are deduplicated by an aggregation before any window runs, so a window never sees more than
one row per series and calendar day, regardless of the number of duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    datediff,
    expr,
    greatest,
    least,
    lit,
    max_by,
)

from shelfcast.domain import STORE_SKU_KEY, STORE_SKU_DATE_KEY, Period
from shelfcast.functions.formulas import (
    columns,
    to_aliased_columns,
    over,
    cumulative_window_sql,
    whole,
)
from shelfcast.session import repartition_by_keys

# Days per bitmask block, sized to fit in a 64-bit long with headroom.
_BLOCK_DAYS = 60


def compute_date_spans(
    df: DataFrame, keys: Sequence[str] = STORE_SKU_KEY, within: Period = Period()
) -> DataFrame:
    """Compute ``first_date``, ``last_date`` and ``day_count`` per series, clipped to ``within``.

    Series entirely outside the period are dropped.
    """
    first, last = clip_span_bounds(within)
    clipped_cols = {
        "first_date": first,
        "last_date": last,
        "day_count": count_overlap_days(within),
    }
    spans = df.groupBy(*keys).agg(
        *to_aliased_columns(first_date="min(date)", last_date="max(date)")
    )
    return spans.withColumns(clipped_cols).filter("day_count > 0")


def clip_span_bounds(period: Period) -> tuple[Column, Column]:
    """Clip a span's first and last dates to ``period``; valid only if the two overlap."""
    first = col("first_date")
    last = col("last_date")
    if period.start:
        first = greatest(first, lit(period.start))
    if period.end:
        last = least(last, lit(period.end - timedelta(1)))
    return first, last


def count_overlap_days(period: Period) -> Column:
    """Count the days on which a span overlaps ``period``."""
    first, last = clip_span_bounds(period)
    return greatest(datediff(last, first) + 1, lit(0)).cast("bigint")


def get_date_range(df: DataFrame, default: Period) -> Period:
    """Return the date range of ``df`` for pruning other scans, or ``default`` if it has none."""
    first, last = df.agg(F.min("date"), F.max("date")).first()
    return default if first is None else Period(first, last + timedelta(1))


def explode_date_spans(spans: DataFrame) -> DataFrame:
    """Explode each span to one row per ``date`` from ``first_date`` through ``last_date``."""
    epoch_days = expr("explode(sequence(unix_date(first_date), unix_date(last_date)))")
    return (
        spans.withColumn("date", epoch_days)
        .withColumn("date", date_from_unix_date("date"))
        .drop("first_date", "last_date", "day_count")
    )


def get_covered_dates(spans: DataFrame) -> DataFrame:
    """Return each distinct ``date`` covered by at least one span."""
    longest_spans = spans.groupBy("first_date").agg(
        F.max("last_date").alias("last_date")
    )
    return explode_date_spans(longest_spans).distinct()


def collapse_consecutive_days(df: DataFrame) -> DataFrame:
    """Collapse equal rows on consecutive days into runs with a start ``date`` and ``days_recorded``.

    The dates on which a row occurs are aggregated into one bitmask per calendar block. This
    removes duplicates and greatly shrinks slowly changing data before the shuffle. Runs are split
    at block boundaries.
    """
    group_cols = [name for name in df.columns if name != "date"]
    offset_sql = f"pmod(unix_date(date), {_BLOCK_DAYS})"
    blocks = df.groupBy(
        *group_cols, *to_aliased_columns(_block=f"date_sub(date, {offset_sql})")
    ).agg(*to_aliased_columns(_days=f"bit_or(shiftleft(1L, {offset_sql}))"))
    is_run_start = "getbit(_days & ~shiftleft(_days, 1), _place) = 1"
    # Adding 1 flips a number's trailing ones and the zero after them.
    shifted_mask_sql = "shiftright(_days, _place)"
    run_length_sql = f"bit_count({shifted_mask_sql} ^ ({shifted_mask_sql} + 1)) - 1"
    return (
        blocks.selectExpr("*", f"explode(sequence(0, {_BLOCK_DAYS - 1})) AS _place")
        .filter(is_run_start)
        .withColumns(
            columns(date="date_add(_block, _place)", days_recorded=run_length_sql)
        )
        .select(*df.columns, "days_recorded")
    )


def get_distinct_rows_for_pairs(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return distinct rows for the store-SKU ``pairs``, collapsing runs first to shrink the join."""
    runs = collapse_consecutive_days(df).join(pairs, STORE_SKU_KEY, "left_semi")
    partitioned_runs = repartition_by_keys(runs, STORE_SKU_KEY).withColumnRenamed(
        "days_recorded", "days_in_force"
    )
    return explode_runs(partitioned_runs).select(*df.columns)


def with_days_in_force(df: DataFrame, keys: Sequence[str] = STORE_SKU_KEY) -> DataFrame:
    """Apply ``collapse_consecutive_days`` and add ``days_in_force``, the days until the next run.

    A series ends on its last recorded day. Conflicting rows for the same series and day fail the
    job.
    """
    key_values_sql = ", ".join(f"string({name})" for name in [*keys, "_next"])
    conflict_error_sql = f"raise_error(concat('different rows share series and day ', concat_ws('/', {key_values_sql})))"
    days_sql = "coalesce(datediff(_next, date), days_recorded)"
    return (
        repartition_by_keys(collapse_consecutive_days(df), keys)
        .withColumn("_next", expr(f"lead(date) {over(keys, 'date')}"))
        .withColumn(
            "days_in_force",
            expr(f"if({days_sql} < days_recorded, {conflict_error_sql}, {days_sql})"),
        )
        .drop("_next")
    )


def run_length_encode(
    df: DataFrame, value_col: str, keys: Sequence[str] = STORE_SKU_KEY
) -> DataFrame:
    """Encode the forward-filled ``value_col`` as runs with a start ``date`` and ``days_in_force``.

    For slowly changing values, this represents the whole daily series in a few rows.
    """
    date_window = over(keys, "date")
    flagged = with_days_in_force(df, keys).withColumns(
        columns(
            _changes=f"lag(date) {date_window} IS NULL OR NOT {value_col} <=> lag({value_col}) {date_window}",
            _series_end=f"max(date_add(date, days_in_force)) {whole(keys, 'date')}",
        )
    )
    days_sql = f"datediff(coalesce(lead(date) {date_window}, _series_end), date)"
    return flagged.filter("_changes").select(
        *keys, "date", value_col, *to_aliased_columns(days_in_force=days_sql)
    )


def split_runs_by_month(runs: DataFrame) -> DataFrame:
    """Split runs at calendar month boundaries, adjusting ``date`` and ``days_in_force``."""
    month_diff_sql = (
        "int(months_between(trunc(date_sub(_end, 1), 'month'), trunc(date, 'month')))"
    )
    return (
        runs.selectExpr("*", "date_add(date, days_in_force) AS _end")
        .selectExpr("*", f"explode(sequence(0, {month_diff_sql})) AS _months_on")
        .withColumn(
            "date", expr("greatest(date, add_months(trunc(date, 'month'), _months_on))")
        )
        .withColumn(
            "days_in_force", expr("datediff(least(_end, last_day(date) + 1), date)")
        )
        .drop("_end", "_months_on")
    )


def explode_runs(runs: DataFrame) -> DataFrame:
    """Explode each run to ``days_in_force`` daily rows, with a zero-based ``days_on`` offset."""
    return (
        runs.withColumn("days_on", expr("explode(sequence(0, days_in_force - 1))"))
        .withColumn("date", expr("date_add(date, days_on)"))
        .drop("days_in_force")
    )


def forward_fill_daily(df: DataFrame, keys: Sequence[str] = STORE_SKU_KEY) -> DataFrame:
    """Forward-fill missing days between the first and last date of each series.

    Whole rows are copied, so a null propagates into the gap that follows it. ``is_filled`` flags
    the added days.
    """
    daily = explode_runs(with_days_in_force(df, keys))
    return daily.select(
        *df.columns, *to_aliased_columns(is_filled="days_on >= days_recorded")
    )


def forward_fill_period(df: DataFrame, value_col: str, period: Period) -> DataFrame:
    """Apply ``forward_fill_daily`` to one column over a bounded period, not the full history.

    Outside the period, only the last row before it and the existence of a row after it matter,
    so out-of-range rows are aggregated into those two boundary rows as they are read.
    """
    clamped_date = least(
        greatest("date", lit(period.start - timedelta(1))), lit(period.end)
    )
    latest_values = (
        df.select(
            *STORE_SKU_KEY,
            clamped_date.alias("date"),
            col("date").alias("recorded"),
            value_col,
        )
        .groupBy(*STORE_SKU_DATE_KEY)
        .agg(max_by(value_col, "recorded").alias(value_col))
    )
    return forward_fill_daily(latest_values).filter(period.holds()).drop("is_filled")


def join_shelf_as_of(
    shelf: DataFrame, value_col: str, facts: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum ``facts`` per store, SKU and day, and as-of join ``value_col`` from ``shelf``.

    Returns a row for each day on which a store-SKU pair has a fact, or on which one of its runs of
    equal value starts or ends. ``on_shelf`` flags days within the pair's shelf history; outside
    it the value is null. Measures are null on days without a fact.
    """
    run_boundaries = run_length_encode(
        shelf.select(*STORE_SKU_DATE_KEY, value_col), value_col
    ).selectExpr(
        *STORE_SKU_KEY,
        "explode(array(date, date_add(date, days_in_force - 1))) AS date",
        f"struct({value_col}, date_add(date, days_in_force) AS end) AS _run",
        "true AS _is_edge",
    )
    totals = facts.groupBy(*STORE_SKU_DATE_KEY).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    # Run boundaries sort first within a day, so the day's last row has both the run and the facts.
    order_by = "date, _is_edge NULLS LAST"
    window_cols = columns(
        _run=f"last(_run, true) {cumulative_window_sql(STORE_SKU_KEY, order_by)}",
        _next=f"lead(date) {over(STORE_SKU_KEY, order_by)}",
    )
    return (
        repartition_by_keys(
            run_boundaries.unionByName(totals, allowMissingColumns=True), STORE_SKU_KEY
        )
        .withColumns(window_cols)
        .filter("NOT _next <=> date")
        .select(
            *STORE_SKU_DATE_KEY,
            *to_aliased_columns(on_shelf="coalesce(date < _run.end, false)"),
            *to_aliased_columns(
                **{value_col: f"if(date < _run.end, _run.{value_col}, NULL)"}
            ),
            *measures,
        )
    )
