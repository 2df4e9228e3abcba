"""Vectors as whole numbers, packed for numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Every component is multiplied by this and rounded down.
SCALE = 256
#: Longest vector, squared: up to it, 64-bit floating point gives exact products and distances.
LONGEST2 = 1 << 51


def whole_vectors(rows: DataFrame, size: int | None = None) -> DataFrame:
    """``rows`` with ``embedding`` replaced by ``parts`` (32-bit integers) and ``length2``, its squared length.

    Every component becomes ``floor(256 * x)``. Rows whose vector is null, has a null or
    non-finite component or, if ``size`` is given, another number of components are
    left out. A vector of 2^25.5 or longer after scaling is an error.
    """
    others = [f for f in rows.schema.fields if f.name != "embedding"]
    schema = T.StructType([*others, T.StructField("parts", T.BinaryType()), T.StructField("length2", T.DoubleType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("embedding").is_valid())
            vectors = batch.column("embedding")
            sizes = pc.list_value_length(vectors).to_numpy().astype(np.int64)
            values = np.floor(vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) * SCALE)
            ends = np.cumsum(sizes)
            broken = np.append(0, np.cumsum(~np.isfinite(values)))
            keep = broken[ends] == broken[ends - sizes]
            if size is not None:
                keep &= sizes == size
            values = values[np.repeat(keep, sizes)]
            sizes = sizes[keep]
            ends = np.cumsum(sizes)
            squares = np.append(0, np.cumsum(values * values))
            squares = squares[ends] - squares[ends - sizes]
            if len(squares) and not squares.max() < LONGEST2:
                raise ValueError("a vector is too long for exact products")
            offsets = pa.py_buffer((np.append(0, ends) * 4).astype(np.int32).tobytes())
            parts = pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(values.astype("<i4").tobytes())])
            kept = batch.filter(pa.array(keep))
            columns = [kept.column(f.name) for f in others]
            yield pa.RecordBatch.from_arrays(
                [*columns, parts, pa.array(squares)], names=schema.names
            )

    return rows.select(*[f.name for f in others], "embedding").mapInArrow(pack, schema)


def matrix(parts: pa.Array, size: int) -> np.ndarray:
    """Packed vectors as the rows of a matrix with ``size`` columns; shorter vectors end in zeros."""
    sizes = pc.binary_length(parts).to_numpy(zero_copy_only=False).astype(np.int64) // 4
    _, offsets, values = parts.buffers()
    first = np.frombuffer(offsets, np.int32)[parts.offset] if len(parts) else 0
    flat = np.frombuffer(values, "<i4", int(sizes.sum()), first) if sizes.sum() else np.zeros(0, np.int32)
    if (sizes == size).all():
        return flat.reshape(len(parts), size).astype(np.float64)
    rows = np.zeros((len(parts), size))
    rows[np.arange(size) < sizes[:, None]] = flat
    return rows
