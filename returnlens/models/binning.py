"""Feature binning for tree models. Each feature has at most 64 bins, so a purchase packs into one integer."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf

from returnlens.functions.vectors import to_matrix
from returnlens.models.trees import BIN_BITS, BINS, pack_bins
from returnlens.schema import Z_FEATURES

_SHIFTS = BIN_BITS * np.arange(len(Z_FEATURES))[:, None]


@dataclass(frozen=True)
class Binning:
    """Bin edges per feature: the inclusive upper bound of every bin except the last."""

    edges: list[list[float]]

    @classmethod
    def fit(cls, sample: np.ndarray) -> "Binning":
        """Fit one bin per distinct value for low-cardinality features, and quantile bins for the rest."""

        def compute_edges(column: np.ndarray) -> np.ndarray:
            values = np.unique(column)
            if len(values) <= BINS:
                return (values[1:] + values[:-1]) / 2
            return np.unique(
                np.quantile(column, np.arange(1, BINS) / BINS, method="lower")
            )

        # Round the sample and offset the edges so that floating-point noise from scaling cannot change a value's bin.
        return cls(
            [(compute_edges(column) + 1e-8).tolist() for column in sample.round(9).T]
        )

    def bins(self, vectors: pa.Array) -> np.ndarray:
        """Convert feature vectors to a matrix of bin indices with one row per feature."""
        return np.array(
            [np.searchsorted(*pair) for pair in zip(self.edges, to_matrix(vectors).T)],
            np.uint8,
        )

    def cell(self) -> Column:
        """Return each row's cell: the bin indices of its ``z_`` columns, packed into a bigint."""

        @arrow_udf("long")
        def encode_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(pack_bins(self.bins(vectors)))

        return encode_cells(array(*Z_FEATURES))


def unpack_bins(cells: np.ndarray) -> np.ndarray:
    return (cells >> _SHIFTS & BINS - 1).astype(np.uint8)
