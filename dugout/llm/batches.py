"""Helpers for running Python functions over size-limited Arrow batches on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from dugout.shipping import ship_package

# Sized so that arrays with one 64-bit value per byte of text still fit in the CPU cache.
SLICE_BYTES = 1 << 19

_OUTPUT_ROWS = 4096
_OUTPUT_BYTES = 1 << 22


def slice_bounds(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) for slices of at most ``max_bytes``. A longer text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, "right")),
        )
        yield start, stop
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` in ``column``, preserving row order."""
    for batch in batches:
        for start, stop in slice_bounds(batch[column], max_bytes):
            yield batch[start:stop]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the batches as a tuple of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_text_udf(
    func: Callable[[pa.Array], Sequence], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``func``, which maps an array of texts to one value per text."""
    ship_package(SparkSession.active())
    kind = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            _to_arrow_array(func(texts[start:stop]), kind)
            for start, stop in slice_bounds(texts)
        ]
        return pa.chunked_array(chunks, kind).combine_chunks()

    return F.arrow_udf(apply, return_type)


def map_to_columns(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Map each partition's batches with ``func``, which yields one array or list per column."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                list(map(_to_arrow_array, columns, arrow_schema.types)),
                schema=arrow_schema,
            )

    return df.mapInArrow(map_partition, schema)


def map_to_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Map each partition's batches with ``func``, which yields one tuple per output row."""
    return map_to_columns(
        df, lambda batches: _rows_to_column_batches(func(batches)), schema
    )


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def _rows_to_column_batches(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row if isinstance(value, str | bytes)
        )
        if len(buffer) >= _OUTPUT_ROWS or buffer_size >= _OUTPUT_BYTES:
            yield list(zip(*buffer))
            buffer, buffer_size = [], 0
    if buffer:
        yield list(zip(*buffer))
