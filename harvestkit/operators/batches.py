"""Helpers for Python functions that get a partition in batches."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from harvestkit.session import ship_by_value

ship_by_value(sys.modules[__name__])


# Texts that are held as Python strings at once.
SLICE_ROWS = 200


def in_slices(batches: Iterator[pa.RecordBatch | pa.Array], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch | pa.Array]:
    """The batches in small slices, which share their memory, so that few rows at a time are turned into Python objects."""
    for b in batches:
        for low in range(0, len(b), rows):
            yield b.slice(low, rows)


def grouped(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of each value of the number column ``key``, by which the batches are sorted."""
    rest = None
    for b in batches:
        b = b if rest is None else pd.concat([rest, b], ignore_index=True)
        edges = [0, *(np.flatnonzero(np.diff(b[key].to_numpy())) + 1).tolist()]
        for low, high in pairwise(edges):
            yield b.iloc[low:high]
        rest = b.iloc[edges[-1] :]
    if rest is not None and len(rest):
        yield rest
