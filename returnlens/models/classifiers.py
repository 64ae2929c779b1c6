"""Fitted classifiers. Each adds a ``score``, the probability of a return, to standardized rows."""

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_first,
    col,
    explode,
    lit,
    pmod,
    sequence,
)

from returnlens.functions.statistics import logistic
from returnlens.models.binning import Binning
from returnlens.models.training_data import assemble_features
from returnlens.models.trees import NODE, pack_bins, predict_sum, runs
from returnlens.operators.joins import lookup_join
from returnlens.schema import FEATURES, Z_FEATURES
from returnlens.sources.files import read_text, write_text
from returnlens.workspace import keep, scratch

# ``grove`` identifies the group of trees trained by one task. ``gains`` holds a tree's per-feature importances.
TREE_SCHEMA = "grove int, tree int, nodes binary, gains array<double>"

# The whole forest is replicated to every scoring task, so use only as many tasks as memory or parallelism requires.
CELLS_PER_TASK = 6_000_000
_CELLS_WORTH_A_TASK = 25_000

UNITS = 1e12


class Classifier(ABC):
    @abstractmethod
    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score`` to rows whose ``z_`` columns are all present."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier to its own directory."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a classifier written by ``save``."""

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total impurity decrease, or all zeros for a model without splits."""
        return dict.fromkeys(FEATURES, 0.0)


@dataclass(frozen=True)
class LinearModel(Classifier):
    model: LogisticRegressionModel

    def score(self, rows: DataFrame) -> DataFrame:
        predictions = self.model.transform(assemble_features(rows))
        return predictions.select(
            *rows.columns, vector_to_array("probability")[1].alias("score")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().overwrite().save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls(LogisticRegressionModel.load(path))

    def coefficients(self) -> dict[str, float]:
        return {
            "intercept": self.model.intercept,
            **dict(zip(FEATURES, self.model.coefficients.toArray().tolist())),
        }


@dataclass(frozen=True)
class TreeEnsemble(Classifier):
    """A tree ensemble backed by a materialized table with one row per tree."""

    trees: DataFrame
    binning: Binning
    max_depth: int

    def save(self, spark: SparkSession, path: str) -> None:
        self.trees.write.mode("overwrite").parquet(f"{path}/trees")
        write_text(
            spark,
            f"{path}/shape.json",
            json.dumps({"edges": self.binning.edges, "max_depth": self.max_depth}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeEnsemble":
        meta = json.loads(read_text(spark, f"{path}/shape.json"))
        return cls(
            spark.read.schema(TREE_SCHEMA).parquet(f"{path}/trees"),
            Binning(meta["edges"]),
            meta["max_depth"],
        )

    def importances(self) -> dict[str, float]:
        gains = self.trees.agg(
            *[F.sum(col("gains")[index]) for index in range(len(FEATURES))]
        ).first()
        return {
            feature: gain / (sum(gains) or 1.0)
            for feature, gain in zip(FEATURES, gains)
        }


class BoostedTrees(TreeEnsemble):
    """Shallow trees whose predictions sum to log odds.

    Hyperparameters bound the model size: the largest in the search grid is under 1 MB.
    """

    def score(self, rows: DataFrame) -> DataFrame:
        trees = self._nodes
        binning = self.binning
        depth = self.max_depth

        @arrow_udf("double")
        def predict_log_odds(vectors: pa.Array) -> pa.Array:
            return pa.array(predict_sum(trees, pack_bins(binning.bins(vectors)), depth))

        return rows.withColumn("score", logistic(predict_log_odds(array(*Z_FEATURES))))

    @cached_property
    def _nodes(self) -> list[np.ndarray]:
        return [
            np.frombuffer(nodes, NODE)
            for _, nodes in sorted(self.trees.select("tree", "nodes").collect())
        ]


class Forest(TreeEnsemble):
    """Deep trees whose predictions are averaged. They are streamed through the scoring tasks rather than collected."""

    def score(self, rows: DataFrame) -> DataFrame:
        """Score each distinct cell (packed feature bins) against all trees, then join the scores back to the rows."""
        depth = self.max_depth
        n_trees = self.trees.count()
        spark = rows.sparkSession

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cells, trees = _read_cells_and_trees(iter(batches))
            score_sums = np.zeros(len(cells), np.int64)
            for _, tree_group in groupby(trees, key=lambda tree: tree[0]):
                score_sums += to_fixed_point(
                    predict_sum((nodes for _, nodes in tree_group), cells, depth)
                )
            for chunk in runs(len(cells)):
                yield pa.record_batch(
                    {"cell": cells[chunk], "score": score_sums[chunk] / UNITS / n_trees}
                )

        binned = rows.withColumn("cell", self.binning.cell())
        with scratch(spark) as materialize:
            cells = materialize(binned.select("cell").distinct())
            n_cells = cells.count() + 1
            n_cores = spark.sparkContext.defaultParallelism
            n_waves = math.ceil(n_cells / (n_cores * CELLS_PER_TASK))
            n_tasks = min(
                n_cores * n_waves,
                math.ceil(n_cells / min(_CELLS_WORTH_A_TASK, CELLS_PER_TASK)),
            )
            trees = self.trees.select(
                "grove", "tree", "nodes", _explode_range(n_tasks).alias("task")
            )
            task_inputs = cells.withColumn(
                "task", pmod(F.hash("cell"), n_tasks)
            ).unionByName(trees, True)
            sorted_inputs = task_inputs.repartitionById(
                n_tasks, "task"
            ).sortWithinPartitions(asc_nulls_first("tree"))
            scores = keep(
                sorted_inputs.mapInArrow(score_partition, "cell long, score double")
            )
        return lookup_join(binned, scores, ["cell"], "left").select(
            *rows.columns, "score"
        )


@dataclass(frozen=True)
class BaseRate(Classifier):
    """A constant-score classifier, used when the training data does not contain both classes."""

    rate: float

    def score(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("score", lit(self.rate))

    def save(self, spark: SparkSession, path: str) -> None:
        write_text(spark, f"{path}/rate.json", json.dumps(self.rate))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BaseRate":
        return cls(json.loads(read_text(spark, f"{path}/rate.json")))


def linear_score(weights: Column) -> Column:
    """Compute the probability of a return from an array holding the intercept, then one weight per feature."""
    return logistic(
        sum(col(name) * weights[index] for index, name in enumerate(Z_FEATURES, 1))
        + weights[0]
    )


def to_fixed_point(values: np.ndarray) -> np.ndarray:
    """Convert values to fixed-point integers with twelve decimal places, so that sums are order-independent."""
    return np.rint(values * UNITS).astype(np.int64)


def _read_cells_and_trees(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, Iterator[tuple[int, np.ndarray]]]:
    """Split a partition into its leading cells and a lazy iterator of (group id, nodes) for the trees that follow."""
    cells, tree_batches = [np.empty(0, np.int64)], ()
    for batch in batches:
        cells.append(batch["cell"].drop_null().to_numpy().copy())
        if batch["cell"].null_count:
            tree_batches = chain([batch.slice(len(cells[-1]))], batches)
            break
    trees = chain.from_iterable(
        zip(batch["grove"].to_pylist(), batch["nodes"]) for batch in tree_batches
    )
    # Sort for CPU cache locality: adjacent cells follow similar paths through a tree.
    return np.sort(np.concatenate(cells)), (
        (group, np.frombuffer(nodes.as_buffer(), NODE)) for group, nodes in trees
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
