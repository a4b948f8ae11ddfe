"""Small helpers for functions that work through Arrow batches of texts."""

from __future__ import annotations

import contextlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Rows of an Arrow batch in jobs that send a lot with each row.
SHORT = 1000
_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Bytes of text that one step of a batch function handles together.
SLICE_BYTES = 1 << 20


@contextlib.contextmanager
def short(spark: SparkSession, rows: int = SHORT) -> Iterator[None]:
    """Jobs that run inside send at most ``rows`` rows at once to Python workers.

    A batch lies in memory several times, in the executor and in the worker. Results do not depend
    on it. The session's own setting stands again afterwards, and stays where it is smaller.
    """
    before = spark.conf.get(_ROWS)
    if not 0 < int(before) <= rows:
        spark.conf.set(_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(_ROWS, before)


def text_slices(
    batches: Iterable[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of text each.

    Every row comes once and in order; a longer text is a slice of its own, so
    the memory of a step is bounded by ``size`` or by the longest text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths.astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            yield batch.slice(begin, end - begin)


def key_slices(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows of batches that come sorted by a column, so that equal keys are never parted."""
    kept = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if kept is not None:
            batch = pa.Table.from_batches([kept, batch]).combine_chunks().to_batches()[0]
        keys = batch.column(column).to_numpy()
        # The last key may go on in the next batch.
        whole = int(np.searchsorted(keys, keys[-1]))
        kept = batch.slice(whole)
        if whole:
            yield batch.slice(0, whole)
    if kept is not None:
        yield kept


def rows(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch of the given columns, converted to the schema's types."""
    arrays = [
        column.cast(field.type) if isinstance(column, pa.Array) else pa.array(column, field.type)
        for column, field in zip(columns, schema)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
