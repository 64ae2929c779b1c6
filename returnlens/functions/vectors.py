"""Moving feature vectors between Arrow list columns and NumPy, inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix with one row per list."""
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .reshape(len(vectors), -1 if len(vectors) else 0)
    )


def to_lists(
    rows: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """One list per row from ``values`` and the ascending numbers of the ``rows`` that they belong to."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
