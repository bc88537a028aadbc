"""Utilities for converting Arrow batches to NumPy arrays on executors."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so its functions are serialized with tasks.

    Executors then need numpy, pandas and pyarrow, but no installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def to_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns to a column-major matrix with one row per input row."""
    return np.array([np.asarray(batch[name]) for name in columns], dtype=np.float64).T


register_pickle_by_value(__name__)
