"""Rows that Spark transfers in packed form and unpacks only in the task that consumes them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from shelfcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ROWS_PER_BATCH = 10_000


def dictionary_array(values: pa.Array, indices: np.ndarray) -> pa.Array:
    """Build a zero-copy dictionary array of ``values`` at ``indices``; columns can share indices."""
    return pa.DictionaryArray.from_arrays(indices, values, safe=False)


@dataclass(frozen=True)
class PackedRows:
    """Rows produced lazily by applying ``unpack`` to each Arrow batch of ``packs``.

    Unpacked tables hold the ``schema`` columns in any order, as plain or dictionary-encoded arrays.
    """

    packs: DataFrame
    unpack: Callable[[pa.RecordBatch], Iterable[pa.Table]]
    schema: StructType

    def then(
        self, transform: Callable[[pa.Table], pa.Table], fields: Sequence[StructField]
    ) -> PackedRows:
        """Apply ``transform`` lazily to each unpacked table, within the same task."""
        unpack = self.unpack
        schema = StructType(list(fields))
        return PackedRows(
            self.packs, lambda batch: map(transform, unpack(batch)), schema
        )

    def select(self, *names: str) -> PackedRows:
        return replace(self, schema=StructType([self.schema[name] for name in names]))

    def frame(self) -> DataFrame:
        """Return the unpacked rows as a DataFrame."""
        unpack = self.unpack
        arrow_schema = to_arrow_schema(self.schema)

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in (table for batch in batches for table in unpack(batch)):
                for output_batch in table.select(arrow_schema.names).to_batches(
                    _ROWS_PER_BATCH
                ):
                    yield output_batch.cast(arrow_schema)

        return self.packs.mapInArrow(unpack_batches, self.schema)
