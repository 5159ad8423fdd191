"""Apply NumPy kernels to Spark's Arrow batches in size-bounded chunks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from chatyard.llm.arrays import sizes_to_offsets

#: Intermediate arrays are tens of times the text size and are fastest when they fit in CPU cache.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 10_000
#: A single-text chunk is split at the first delimiter after this many bytes.
SECTION_BYTES = 1 << 19

#: Maps a chunk of an input column to output columns of the same length.
Kernel = Callable[[pa.Array], Sequence[np.ndarray | pa.Array | list]]


def text_column(name: str = "text") -> Column:
    """Return a column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def iter_chunks(
    values: pa.Array, max_size: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[pa.Array]:
    """Yield row slices of up to ``max_size`` bytes or list elements, or a single oversized row."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(length_func(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_size, "right") - 1 - start
        )
        num_rows = int(np.clip(rows_within_limit, 1, max_rows))
        yield values.slice(start, num_rows)
        start += num_rows


def sections(chunk: pa.Array, seam: bytes = rb"\s") -> Iterator[pa.Array]:
    """Split a single long text on the delimiter regex ``seam``; yield other chunks unchanged.

    Adjacent sections overlap on the delimiter. Every section has one row per input text, so a
    kernel can accumulate results row by row. The pattern must match whole characters or be
    zero-width. A text with no match is not split.
    """
    if len(chunk) != 1 or chunk.nbytes <= SECTION_BYTES:
        yield chunk
        return
    text = chunk[0].as_buffer().to_pybytes()
    pattern = re.compile(seam)
    start = 0
    while match := pattern.search(text, start + SECTION_BYTES):
        if match.end() == len(text):
            break
        yield pa.array([text[start : match.end()]], chunk.type)
        start = match.start()
    yield pa.array([text[start:]], chunk.type)


def apply_kernel(
    input_col: Column, kernel: Kernel, fields: str, **chunk_limits: int
) -> Column:
    """Apply ``kernel`` as an Arrow UDF, returning a struct with the DDL schema ``fields``."""
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def process_chunk(chunk: pa.Array) -> pa.Array:
        columns = [
            (
                column.cast(f.type)
                if isinstance(column, pa.Array)
                else pa.array(column, f.type)
            )
            for column, f in zip(kernel(chunk), arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_chunk(chunk) for chunk in iter_chunks(values, **chunk_limits)]
        )

    return arrow_udf(process_batch, schema)(input_col)


def with_kernel_columns(
    rows: DataFrame, input_col: Column, kernel: Kernel, fields: str, **chunk_limits: int
) -> DataFrame:
    """Add :func:`apply_kernel` outputs as columns. Only ``input_col`` is sent to Python, once."""
    result = apply_kernel(input_col, kernel, fields, **chunk_limits)
    return rows.withColumns(
        {name: result[name] for name in StructType.fromDDL(fields).names}
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by a numeric ``key`` so that no key spans two output tables."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.Table.from_batches(pending)
