"""Training data for the classifiers: the train/test split and the input formats for each model type."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from returnlens.functions.draws import DEFAULT_SEED, RowRandom
from returnlens.functions.vectors import to_matrix
from returnlens.models.binning import Binning, unpack_bins
from returnlens.operators.classes import ClassSizes, assign_stratified_folds, hold_out
from returnlens.operators.features import (
    FeatureSpace,
    Scaling,
    TextCodes,
    encode_features,
)
from returnlens.operators.oversampling import ROW_KEY
from returnlens.schema import Z_FEATURES
from returnlens.workspace import Store, keep

# Approximate cap on training rows for tree models. Bounds memory per fit and the size of a forest.
MAX_FIT_ROWS = 500_000

_BINNING_ROWS = 20_000
_CHUNKS = 32

Task = TypeVar("Task")


@dataclass(frozen=True)
class SplitData:
    """Usable transactions with a ``split`` column, standardized using training-set statistics only."""

    space: FeatureSpace
    rows: DataFrame

    @classmethod
    def of(cls, transactions: DataFrame, seed: int = DEFAULT_SEED) -> "SplitData":
        codes = TextCodes.fit(transactions)
        encoded = keep(hold_out(encode_features(transactions, codes), seed=seed))
        scaling = Scaling.fit(encoded.where(col("split") == "train"))
        return cls(FeatureSpace(codes, scaling), scaling.apply(encoded))

    @property
    def train(self) -> DataFrame:
        return self.rows.where(col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(col("split") == "test")


class Examples(NamedTuple):
    """A task's in-memory training sample, in an order determined by the row keys. ``bins`` has one row per feature."""

    bins: np.ndarray
    returned: np.ndarray
    fold: np.ndarray

    def where(self, mask: np.ndarray) -> "Examples":
        return Examples(
            self.bins.compress(mask, axis=1), self.returned[mask], self.fold[mask]
        )


@dataclass(frozen=True)
class TrainingSet:
    """Persisted standardized rows with their label, ``fold`` if any, and a random ``draw`` derived from the row key.

    Linear models train on all rows. Tree models train on roughly ``max_fit_rows`` rows with the lowest
    ``draw``. The same rows and seed produce the same trees regardless of partitioning or cluster.
    """

    rows: DataFrame
    sizes: ClassSizes
    max_fit_rows: int = MAX_FIT_ROWS

    @classmethod
    def of(
        cls, df: DataFrame, max_fit_rows: int = MAX_FIT_ROWS, store: Store = keep
    ) -> "TrainingSet":
        fold = col("fold") if "fold" in df.columns else lit(0)
        persisted = store(
            df.select(
                *Z_FEATURES,
                "returned",
                fold.alias("fold"),
                _sampling_key(df).alias("draw"),
            )
        )
        return cls(persisted, ClassSizes.of(persisted), max_fit_rows)

    @classmethod
    def in_folds(
        cls, df: DataFrame, n_folds: int, seed: int, max_fit_rows: int, for_trees: bool
    ) -> "TrainingSet":
        """Assign all rows to stratified folds. ``df`` should be cheap to read.

        With ``for_trees``, only the rows sampled for tree training are persisted. The remaining rows still
        take part in fold assignment, by key only.
        """
        sizes = ClassSizes.of(df)
        is_sampled = lit(True)
        if for_trees and sizes.minority >= n_folds:
            is_sampled = _sampling_key(df) * sizes.total < max(
                max_fit_rows, _BINNING_ROWS
            )
        projected = df.select(
            *ROW_KEY, "returned", when(is_sampled, struct(*Z_FEATURES)).alias("z")
        )
        assigned = assign_stratified_folds(projected, [n_folds], ROW_KEY, seed).where(
            isnotnull("z")
        )
        fold = col(f"fold_of_{n_folds}").alias("fold")
        return cls(
            keep(
                assigned.select(
                    "z.*", "returned", fold, _sampling_key(df).alias("draw")
                )
            ),
            sizes,
            max_fit_rows,
        )

    @cached_property
    def binning(self) -> Binning:
        return Binning.fit(
            to_matrix(
                self._sample(_BINNING_ROWS).select(array(*Z_FEATURES)).toArrow()[0]
            )
        )

    def run_fits(
        self,
        tasks: Sequence[Task],
        fit: Callable[[Task, Examples], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Run ``fit`` in one Spark task per entry of ``tasks``, shuffling the binned sample (10 bytes/row) to each."""

        def fit_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = pa.Table.from_batches(batches).sort_by("chunk")
            packed, labels, fold = (
                pc.list_flatten(chunks[name]).to_numpy()
                for name in ("cell", "returned", "fold")
            )
            yield from fit(
                tasks[chunks["task"][0].as_py()],
                Examples(unpack_bins(packed), labels, fold),
            )

        replicated = self._chunks.withColumn(
            "task", explode(sequence(lit(0), lit(len(tasks) - 1)))
        )
        return replicated.repartitionById(len(tasks), "task").mapInArrow(
            fit_partition, schema
        )

    @cached_property
    def _chunks(self) -> DataFrame:
        label_and_fold = [
            col(name).cast("byte").alias(name) for name in ("returned", "fold")
        ]
        example = struct("draw", self.binning.cell().alias("cell"), *label_and_fold)
        return (
            self._sample(self.max_fit_rows)
            .select(
                pmod(F.hash("draw"), _CHUNKS).alias("chunk"), example.alias("example")
            )
            .groupBy("chunk")
            .agg(sort_array(collect_list("example")).alias("examples"))
            .select("chunk", "examples.cell", "examples.returned", "examples.fold")
        )

    def _sample(self, n_rows: int) -> DataFrame:
        return self.rows.where(col("draw") * self.sizes.total < n_rows)


def assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(Z_FEATURES), outputCol="features").transform(
        df
    )


def _sampling_key(df: DataFrame) -> Column:
    return RowRandom(
        DEFAULT_SEED, *[name for name in ROW_KEY if name in df.columns]
    ).uniform("fit")
