"""Vectors on an integer grid, where sums and inner products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = 256  # grid steps in a unit
GRID_END = 2 ** 26  # entries lie within so many steps of 0, so that inner products fit in 64 bits


def on_grid(vector: Column) -> Column:
    """Every entry ``c`` as the integer ``floor(STEPS * c)``, computed in double precision.

    Null for a vector that is null, empty, or holds an entry that is null, not finite or beyond the grid.
    """
    scaled = lambda c: c.cast("double") * STEPS
    fits = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(scaled(c)) < GRID_END))
    return F.when((F.size(vector) > 0) & fits, F.transform(vector, lambda c: F.floor(scaled(c)).cast("int")))


def by_length(vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The places of the vectors of each length, and those vectors as the rows of a matrix of long integers."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = []
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        of_length = vectors if len(places) == len(vectors) else vectors.take(pa.array(places))
        out.append((places, of_length.flatten().to_numpy().astype(np.int64).reshape(-1, length)))
    return out
