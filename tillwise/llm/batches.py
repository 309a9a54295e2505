"""Arrow UDF helpers for running NumPy code on text columns in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 19
SLICE_ROWS = 128

Kernel = Callable[[pa.StringArray], pa.Array | Sequence]


def map_text_batches(
    text: Column, kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply `kernel` to a text column, returning one value of type `schema` per row. Texts must not be null.

    Spark sizes batches by row count. `kernel` receives slices of at most `slice_bytes`, or a single oversized
    text, so its peak memory depends on the longest text rather than on the number of long texts.
    """
    return_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_bounded_slices(
                pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                values = kernel(texts[row_slice])
                yield (
                    values.cast(arrow_type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_type)
                )

    return F.arrow_udf(apply_kernel, return_type)(text)


def map_each_text(
    text: Column, function: Callable[[str], object], schema: str
) -> Column:
    """Apply `function` to each text individually using `map_text_batches`."""
    return map_text_batches(
        text, lambda texts: [function(value) for value in texts.to_pylist()], schema
    )


def map_rows(columns: Sequence[Column], function: Callable, schema: str) -> Column:
    """Apply `function` row-wise to two or more columns, converting `SLICE_ROWS` rows to Python objects at a time."""
    return_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def apply_to_rows(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch[0]), SLICE_ROWS):
                values = (
                    column[start : start + SLICE_ROWS].to_pylist() for column in batch
                )
                yield pa.array(list(map(function, *values)), arrow_type)

    return F.arrow_udf(apply_to_rows, return_type)(*columns)


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose `sizes` sum to at most `limit`; an oversized entry gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets into a flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from `offsets` and flat `values`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
