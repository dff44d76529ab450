"""Read a directory of delivered CSV files as one row per line, for parsing or quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.formulas import to_aliased_columns, cumulative_window_sql
from shelfcast.session import checkpoint
from shelfcast.sources.files import SharedPath

_FILE_SPLIT_KEY = ["path", "split_start"]


def read_delivered_lines(directory: SharedPath) -> DataFrame:
    """Recursively read all ``<feed>.csv`` files in ``directory``, numbering lines within each file.

    ``file_name`` is the path relative to the directory. ``line_id`` increases with file
    modification time, then with line number. Large files are read by multiple tasks, and line
    numbers are derived from per-split line counts to avoid sorting the lines themselves.
    """
    text_df = directory.spark.read.text(
        directory.location,
        lineSep="\n",
        recursiveFileLookup=True,
        pathGlobFilter="*.csv",
    )
    # Positions are nondeterministic and read twice below, so checkpoint to keep them consistent.
    lines_df = checkpoint(
        text_df.select(
            *to_aliased_columns(
                path="_metadata.file_path",
                split_start="_metadata.file_block_start",
                changed="_metadata.file_modification_time",
                position="monotonically_increasing_id()",
                raw_line="value",
            )
        )
    )
    splits_df = (
        lines_df.groupBy(*_FILE_SPLIT_KEY, "changed")
        .agg(*to_aliased_columns(first_position="min(position)", size="count(*)"))
        .select(
            *_FILE_SPLIT_KEY,
            *to_aliased_columns(
                file_no="dense_rank() OVER (ORDER BY changed, path)",
                shift=f"sum(size) {cumulative_window_sql(['path'], 'split_start')} - size - first_position + 1",
                steps="split(url_decode(replace(parse_url(path, 'PATH'), '+', '%2B')), '/')",
            ),
        )
    )
    return lines_df.join(splits_df, _FILE_SPLIT_KEY).select(
        *to_aliased_columns(
            line_id="shiftleft(bigint(file_no), 32) + position + shift",
            feed="regexp_replace(element_at(steps, -1), '[.]csv$', '')",
            file_name=f"array_join(slice(steps, {directory.depth() + 2}, size(steps)), '/')",
            line_no="int(position + shift)",
        ),
        "raw_line",
    )
