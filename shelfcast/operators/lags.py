"""Rolling demand features, lagged by one forecast horizon.

Spark recomputes a sliding window aggregate for every row. Here each window is instead split into a
few shorter windows (tiles), whose sums and squared deviations are merged. This is much cheaper,
and unlike differencing cumulative sums, values outside a window cannot affect its result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from shelfcast.domain import HORIZON_DAYS, SERIES_KEY, Period
from shelfcast.functions.formulas import over, safe_divide_sql
from shelfcast.operators.demand import daily_sales, build_dense_demand
from shelfcast.operators.timeline import compute_date_spans
from shelfcast.packed import PackedRows
from shelfcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Lengths of the rolling windows, in days.
WINDOWS = (1, 3, 5, 7, 14, 21, 30, 60, 90)

_MAX_TILES = 7
# A standard deviation this small relative to the mean is rounding error from summing equal values.
_ROUNDING_TOLERANCE = 1e-14

# A sub-window as (length, offset): it ends ``offset`` days before the enclosing window does.
Tile = tuple[int, int]
Rows = TypeVar("Rows", DataFrame, PackedRows)


def get_mean_column_name(window: int) -> str:
    return f"sales_{window}_pw_mean"


def extend_period_for_lookback(
    period: Period, windows: Sequence[int] = WINDOWS, lag: int = HORIZON_DAYS
) -> Period:
    """Extend ``period`` backwards to include the history that its features require."""
    return Period(
        period.start and period.start - timedelta(lag + max(windows)), period.end
    )


def add_lagged_sales(
    demand: Rows,
    windows: Sequence[int] = WINDOWS,
    lag: int = HORIZON_DAYS,
    keys: Sequence[str] = SERIES_KEY,
) -> Rows:
    """Add each window's mean, sample standard deviation and change in mean, lagged ``lag`` days.

    ``demand`` needs a ``quantity`` for every day of each series. A window that starts before the
    series' first day gives 0, and so does a change from 0 to 0; any other change from 0 is
    infinite. Packed rows must unpack into complete series, each sorted by date.
    """
    if lag < 0 or min(windows) < 1:
        raise ValueError(
            "windows must be at least one day long, and the lag cannot be negative"
        )
    if isinstance(demand, PackedRows):
        return _add_packed_lag_features(demand, windows, lag, keys)
    window_spec = over(keys, "date")
    # Pack the passthrough columns into a struct so each window operator copies them as one value.
    key_cols = [*keys, "date"]
    passthrough_cols = [name for name in demand.columns if name not in key_cols]
    passthrough_struct = (
        f"struct({', '.join(f'`{name}`' for name in passthrough_cols)}) AS _rider"
    )
    original_cols = [
        f"_rider.`{name}`" if name in passthrough_cols else f"`{name}`"
        for name in demand.columns
    ]
    df = demand.selectExpr(
        *key_cols, passthrough_struct, "double(quantity) AS _total_1"
    )
    for tilings in _plan_tiling_steps(windows):
        df = _merge_tiles(df, tilings, window_spec)

    lag_exprs, feature_exprs = [], []
    for n in windows:
        sum_squares = f"lag(_squares_{n}, {lag}) {window_spec}" if n > 1 else "0D"
        lag_exprs += [
            f"lag(_total_{n}, {lag}) {window_spec} / {n} AS _mean_{n}",
            f"lag(_total_{n}, {lag + 1}) {window_spec} / {n} AS _previous_{n}",
            f"sqrt({sum_squares} / {max(n - 1, 1)}) AS _std_{n}",
        ]
        mean_ratio = safe_divide_sql(f"_mean_{n}", f"_previous_{n}")
        feature_exprs += [
            f"coalesce(_mean_{n}, 0) AS {get_mean_column_name(n)}",
            f"if(_std_{n} > {_ROUNDING_TOLERANCE} * abs(_mean_{n}), _std_{n}, 0) AS sales_{n}_pw_std",
            f"coalesce({mean_ratio} - 1, 0) AS sales_{n}_pw_mean_change",
        ]
    return df.selectExpr(*key_cols, "_rider", *lag_exprs).selectExpr(
        *original_cols, *feature_exprs
    )


def build_lagged_sales(
    shelf: DataFrame,
    sales: DataFrame,
    period: Period = Period(),
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Build rolling features for each priced series and day in ``period`` from raw order lines.

    Dense demand is generated only for ``period`` and its lookback.
    """
    history_period = extend_period_for_lookback(period, windows)
    demand = build_dense_demand(
        compute_date_spans(shelf, within=history_period),
        daily_sales(sales, history_period),
    )
    return add_lagged_sales(demand, windows).filter(period.holds()).drop("quantity")


def _tile_window(length: int, available_sizes: Sequence[int]) -> list[Tile]:
    tiles, offset = [], 0
    while offset < length:
        tile_size = max(size for size in available_sizes if size <= length - offset)
        tiles.append((tile_size, offset))
        offset += tile_size
    return tiles


def _plan_tiling_steps(windows: Sequence[int]) -> Iterator[dict[int, list[Tile]]]:
    """Yield tilings in dependency order; each step uses windows from earlier steps as tiles."""
    available_sizes = [1]
    while pending := sorted(set(windows) - set(available_sizes)):
        ready = [
            n for n in pending if len(_tile_window(n, available_sizes)) <= _MAX_TILES
        ]
        # If every pending window needs too many tiles, first build an intermediate one as a tile.
        lengths = ready or [min(pending[0], _MAX_TILES * max(available_sizes))]
        yield {n: _tile_window(n, available_sizes) for n in lengths}
        available_sizes += lengths


def _merge_tiles(
    df: DataFrame, tilings: dict[int, list[Tile]], window_spec: str
) -> DataFrame:
    """Add ``_total_<n>`` and ``_squares_<n>`` for windows ending at the current row."""
    lag_exprs = {}

    def register_tile_column(stat: str, size: int, offset: int) -> str:
        if offset == 0:
            return f"_{stat}_{size}"
        name = f"_{stat}_{size}_{offset}"
        lag_exprs[name] = f"lag(_{stat}_{size}, {offset}) {window_spec} AS {name}"
        return name

    merged_exprs = []
    for n, tiles in tilings.items():
        total = " + ".join(register_tile_column("total", *tile) for tile in tiles)
        ss_within = [
            register_tile_column("squares", size, offset)
            for size, offset in tiles
            if size > 1
        ]
        ss_between = [
            f"{size} * pow({register_tile_column('total', size, offset)} / {size} - ({total}) / {n}, 2)"
            for size, offset in tiles
        ]
        merged_exprs += [
            f"{total} AS _total_{n}",
            f"{' + '.join(ss_within + ss_between)} AS _squares_{n}",
        ]
    return (
        df.selectExpr("*", *lag_exprs.values())
        .selectExpr("*", *merged_exprs)
        .drop(*lag_exprs)
    )


def _add_packed_lag_features(
    demand: PackedRows, windows: Sequence[int], lag: int, keys: Sequence[str]
) -> PackedRows:
    tilings = {
        n: tiles for step in _plan_tiling_steps(windows) for n, tiles in step.items()
    }
    feature_names = [
        f"sales_{n}_pw_{stat}"
        for n in windows
        for stat in ("mean", "std", "mean_change")
    ]

    def add_features(table: pa.Table) -> pa.Table:
        end_positions = _get_series_positions(table, keys) - lag
        quantities = np.roll(table["quantity"].cast(pa.float64()).to_numpy(), lag)
        with np.errstate(all="ignore"):
            sums = _compute_window_sums(quantities, tilings)
            features = [
                feature
                for n in windows
                for feature in _compute_window_features(n, *sums.pop(n), end_positions)
            ]
        return pa.table(
            [*table.columns, *features], [*table.column_names, *feature_names]
        )

    return demand.then(
        add_features,
        [*demand.schema, *(StructField(name, DoubleType()) for name in feature_names)],
    )


def _get_series_positions(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the zero-based position of each row within its series."""
    row_indices = np.arange(len(table))
    is_series_start = np.zeros(len(table), bool)
    for key in keys:
        column = table[key].combine_chunks()
        if pa.types.is_dictionary(column.type):
            column = column.dictionary_decode()
        is_series_start[1:] |= (
            np.diff(pc.dictionary_encode(column, "encode").indices.to_numpy()) != 0
        )
    return row_indices - np.maximum.accumulate(row_indices * is_series_start)


def _compute_window_sums(
    quantities: np.ndarray, tilings: dict[int, list[Tile]]
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the sum and the sum of squared deviations of the windows ending at each row.

    Terms are summed in the same order as in ``_merge_tiles``, since a floating-point rounding
    difference can shift a bin boundary.
    """
    sums = {1: (quantities, np.zeros(len(quantities)))}
    for n, tiles in tilings.items():
        tile_totals = [(size, np.roll(sums[size][0], offset)) for size, offset in tiles]
        total = sum(tile_total for _, tile_total in tile_totals)
        ss_within = sum(
            np.roll(sums[size][1], offset) for size, offset in tiles if size > 1
        )
        ss_between = (
            size * np.square(tile_total / size - total / n)
            for size, tile_total in tile_totals
        )
        sums[n] = total, sum(ss_between, ss_within)
    return sums


def _compute_window_features(
    n: int, total: np.ndarray, sum_squares: np.ndarray, end_positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the mean, standard deviation and relative change in mean of ``n``-day windows.

    ``end_positions`` holds the position of each window's last day within its series.
    """
    mean = total / n
    std = np.sqrt(sum_squares / max(n - 1, 1))
    previous_mean = np.roll(mean, 1)
    change = np.where(previous_mean == 0, mean * np.inf, mean / previous_mean) - 1
    change[(end_positions < n) | ((previous_mean == 0) & (mean == 0))] = 0
    std = np.where(std > _ROUNDING_TOLERANCE * np.abs(mean), std, 0)
    if n > 1:
        std[np.isinf(mean)] = np.nan
    return (
        np.where(end_positions < n - 1, 0, mean),
        np.where(end_positions < n - 1, 0, std),
        change,
    )
