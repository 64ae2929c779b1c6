"""Hyperparameters, training and cross-validation for the three return-risk model types."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from returnlens.concurrency import map_concurrently
from returnlens.functions.draws import DEFAULT_SEED
from returnlens.functions.vectors import to_matrix
from returnlens.models.classifiers import (
    TREE_SCHEMA,
    UNITS,
    BaseRate,
    BoostedTrees,
    Classifier,
    Forest,
    LinearModel,
    TreeEnsemble,
    to_fixed_point,
    linear_score,
)
from returnlens.models.newton import Problem, solve
from returnlens.models.rounds import BoostingTreeGrower
from returnlens.models.training_data import Examples, TrainingSet, assemble_features
from returnlens.models.trees import (
    grow,
    pack_bins,
    pack_target_weight,
    predict_sum,
    runs,
)
from returnlens.operators.classes import ClassSizes
from returnlens.schema import FEATURES
from returnlens.sources.tables import create_local_df, materialize_table
from returnlens.workspace import make_unique_path

TREES_PER_GROUP = 10


class Learner(ABC):
    """A model type with one hyperparameter setting."""

    name: ClassVar[str]

    def fit(self, training: TrainingSet, seed: int = DEFAULT_SEED) -> Classifier:
        if not training.sizes.minority:
            return BaseRate(float(training.sizes.returned > 0))
        return self._fit(training, seed)

    @abstractmethod
    def _fit(self, training: TrainingSet, seed: int) -> Classifier:
        """Fit on a training set that contains both classes."""

    @classmethod
    def score_folds(
        cls,
        settings: Sequence["Learner"],
        training: TrainingSet,
        n_folds: int,
        seed: int,
    ) -> DataFrame:
        """Return out-of-fold predictions with columns ``setting`` (an index), ``fold``, ``returned`` and ``score``."""

        def exclude_fold(fold: int) -> TrainingSet:
            train_df = training.rows.where(col("fold") != fold)
            return replace(training, rows=train_df, sizes=ClassSizes.of(train_df))

        def run_trial(trial: tuple[int, int]) -> DataFrame:
            index, fold = trial
            scored = (
                settings[index]
                .fit(training_sets[fold], seed)
                .score(training.rows.where(col("fold") == fold))
            )
            return scored.select(
                lit(index).alias("setting"), "fold", "returned", "score"
            )

        spark = training.rows.sparkSession
        training_sets = map_concurrently(spark, exclude_fold, range(n_folds))
        return reduce(
            DataFrame.union,
            map_concurrently(
                spark, run_trial, product(range(len(settings)), range(n_folds))
            ),
        )


@dataclass(frozen=True)
class Logistic(Learner):
    """L2-regularized logistic regression, minimizing half the squared weights plus ``c`` times the summed log loss."""

    name: ClassVar[str] = "logistic_regression"

    c: float = 1.0

    def _fit(self, training: TrainingSet, seed: int) -> LinearModel:
        # Spark regularizes the mean loss rather than the sum, so regParam depends on the row count.
        estimator = LogisticRegression(
            labelCol="returned",
            family="binomial",
            regParam=1 / (self.c * training.sizes.total),
            standardization=False,
            maxIter=1000,
            tol=1e-7,
        )
        return LinearModel(estimator.fit(assemble_features(training.rows)))

    @classmethod
    def score_folds(
        cls, settings: Sequence[Learner], training: TrainingSet, n_folds: int, seed: int
    ) -> DataFrame:
        """Fit all settings and folds in a few shared scans, then score them in one more."""
        if training.sizes.minority < n_folds:
            return super().score_folds(settings, training, n_folds, seed)
        trials = list(product(range(len(settings)), range(n_folds)))
        solutions = solve(
            training.rows, [Problem(settings[index].c, fold) for index, fold in trials]
        )
        fits = [(*trial, weights) for trial, weights in zip(trials, solutions)]
        weights_df = create_local_df(
            training.rows.sparkSession,
            fits,
            "setting int, fold int, weights array<double>",
        )
        score = linear_score(col("weights")).alias("score")
        return training.rows.join(broadcast(weights_df), "fold").select(
            "setting", "fold", "returned", score
        )


class TreeLearner(Learner):
    """A learner that trains one group of trees per Spark task. Smaller settings reuse the trees of a larger one."""

    ensemble: ClassVar[type[TreeEnsemble]]
    max_depth: int

    @abstractmethod
    def groves(self) -> list[range]:
        """Return the range of tree ids that each task trains."""

    @abstractmethod
    def grow_grove(
        self, examples: Examples, tree_ids: range, seed: int
    ) -> Iterator[np.ndarray]:
        """Train the trees with the given ids. Each tree's randomness is determined by its id and the seed."""

    @abstractmethod
    def score_grove(
        self, trees: Sequence[np.ndarray], tree_ids: range, cells: np.ndarray
    ) -> np.ndarray:
        """Return this setting's partial scores from one tree group of its superset setting."""

    @abstractmethod
    def covering(self, settings: Sequence["TreeLearner"]) -> "TreeLearner":
        """Return the superset setting to train instead of this one, so that ``settings`` can share fits."""

    def _fit(self, training: TrainingSet, seed: int) -> TreeEnsemble:
        def fit_group(
            task: tuple[int, range], examples: Examples
        ) -> Iterator[pa.RecordBatch]:
            group_id, tree_ids = task
            trees = list(self.grow_grove(examples, tree_ids, seed))
            yield pa.record_batch(
                {
                    "grove": pa.array([group_id] * len(trees), pa.int32()),
                    "tree": pa.array(tree_ids, pa.int32()),
                    "nodes": [tree.tobytes() for tree in trees],
                    "gains": [
                        np.bincount(tree["feature"], tree["gain"], len(FEATURES))
                        for tree in trees
                    ],
                }
            )

        trees = training.run_fits(
            list(enumerate(self.groves())), fit_group, TREE_SCHEMA
        )
        materialized_trees = materialize_table(
            trees, make_unique_path(trees.sparkSession, "trees")
        )
        return self.ensemble(materialized_trees, training.binning, self.max_depth)

    @classmethod
    def score_folds(
        cls, settings: Sequence[Learner], training: TrainingSet, n_folds: int, seed: int
    ) -> DataFrame:
        """Cross-validate the whole grid in one Spark job, with a task per superset setting, tree group and fold.

        Each group's partial scores are shuffled as one array per chunk of rows.
        """
        if training.sizes.minority < n_folds:
            return super().score_folds(settings, training, n_folds, seed)
        supersets = [setting.covering(settings) for setting in settings]

        def fit_and_score(
            task: tuple[TreeLearner, range, int], examples: Examples
        ) -> Iterator[pa.RecordBatch]:
            superset, tree_ids, fold = task
            trees = list(
                superset.grow_grove(
                    examples.where(examples.fold != fold), tree_ids, seed
                )
            )
            holdout = examples.where(examples.fold == fold)
            cells = pack_bins(holdout.bins)
            starts = [chunk.start for chunk in runs(len(holdout.fold))]
            offsets = pa.array([*starts, len(cells)], pa.int32())
            for index, setting in enumerate(settings):
                if supersets[index] == superset and starts:
                    scores = to_fixed_point(setting.score_grove(trees, tree_ids, cells))
                    returned, partials = (
                        pa.ListArray.from_arrays(offsets, arr)
                        for arr in (holdout.returned, scores)
                    )
                    keys = {
                        "setting": [index] * len(starts),
                        "fold": [fold] * len(starts),
                        "start": starts,
                    }
                    yield pa.record_batch(
                        {**keys, "returned": returned, "parts": partials}
                    )

        def sum_partial_scores(partials: pa.Table) -> pa.Table:
            score = to_matrix(partials["parts"]).sum(axis=0) / UNITS
            keys = {
                name: pa.repeat(partials[name][0], len(score))
                for name in ("setting", "fold")
            }
            return pa.table(
                {**keys, "returned": partials["returned"][0].values, "score": score}
            )

        deepest_first = sorted(
            dict.fromkeys(supersets), key=lambda superset: -superset.max_depth
        )
        tasks = [
            (superset, *rest)
            for superset in deepest_first
            for rest in product(superset.groves(), range(n_folds))
        ]
        schema = "setting long, fold long, start long, returned array<byte>, parts array<long>"
        by_chunk = training.run_fits(tasks, fit_and_score, schema).groupBy(
            "setting", "fold", "start"
        )
        return by_chunk.applyInArrow(
            sum_partial_scores, "setting long, fold long, returned byte, score double"
        )


@dataclass(frozen=True)
class RandomForest(TreeLearner):
    """A class-balanced random forest. A node needs at least ``min_split`` distinct rows to be split.

    Uses regression trees: on a binary label, variance selects the same splits as Gini impurity.
    """

    name: ClassVar[str] = "random_forest"
    ensemble: ClassVar[type[TreeEnsemble]] = Forest

    n_trees: int = 150
    max_depth: int = 12
    min_split: int = 2

    def groves(self) -> list[range]:
        tree_ids = range(self.n_trees)
        return [
            tree_ids[start : start + TREES_PER_GROUP]
            for start in tree_ids[::TREES_PER_GROUP]
        ]

    def grow_grove(
        self, examples: Examples, tree_ids: range, seed: int
    ) -> Iterator[np.ndarray]:
        return (
            self._grow_tree(examples, np.random.default_rng([seed, tree_id]))
            for tree_id in tree_ids
        )

    def score_grove(
        self, trees: Sequence[np.ndarray], tree_ids: range, cells: np.ndarray
    ) -> np.ndarray:
        selected_trees = [
            tree for tree, tree_id in zip(trees, tree_ids) if tree_id < self.n_trees
        ]
        return (
            predict_sum(selected_trees, cells, self.max_depth, self.min_split)
            / self.n_trees
        )

    def covering(self, settings: Sequence["RandomForest"]) -> "RandomForest":
        return RandomForest(
            max(other.n_trees for other in settings),
            max(other.max_depth for other in settings),
        )

    def _grow_tree(self, examples: Examples, rng: np.random.Generator) -> np.ndarray:
        def sample_features(n_nodes: int) -> np.ndarray:
            return rng.random((len(FEATURES), n_nodes)).argsort(axis=0)[
                : math.isqrt(len(FEATURES))
            ]

        n_rows = len(examples.returned)
        bag_counts = np.bincount(rng.integers(n_rows, size=n_rows), minlength=n_rows)
        weight = (
            bag_counts
            * n_rows
            / (2 * np.bincount(examples.returned)[examples.returned])
        )[bag_counts > 0]
        in_bag = examples.where(bag_counts > 0)
        return grow(
            in_bag.bins,
            weight * in_bag.returned,
            weight,
            sample_features,
            self.max_depth,
            self.min_split,
        )


@dataclass(frozen=True)
class Boosting(TreeLearner):
    """Gradient-boosted trees with log loss, Newton steps and an L2 penalty of 1 on leaf values.

    Each tree samples ``row_share`` of the rows and ``column_share`` of the features. ``return_weight`` is
    the relative weight of the positive class (returns); any value other than 1 miscalibrates probabilities.
    """

    name: ClassVar[str] = "boosted_trees"
    ensemble: ClassVar[type[TreeEnsemble]] = BoostedTrees

    n_rounds: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    row_share: float = 1.0
    column_share: float = 1.0
    return_weight: float = 1.0

    def groves(self) -> list[range]:
        return [range(self.n_rounds)]

    def grow_grove(
        self, examples: Examples, tree_ids: range, seed: int
    ) -> Iterator[np.ndarray]:
        bins, returned, _ = examples
        class_weight = np.where(returned, self.return_weight, 1.0)
        intercept = math.log(
            ((class_weight * returned).sum() + 1) / ((1 - returned).sum() + 1)
        )
        grower = BoostingTreeGrower(bins)
        log_odds = np.full(len(returned), intercept)
        grad_hess = np.empty(len(returned), complex)
        for tree_id in tree_ids:
            rng = np.random.default_rng([seed, tree_id])
            for chunk in runs(len(returned)):
                prob = _sigmoid(log_odds[chunk])
                weight = class_weight[chunk] * (rng.random(len(prob)) < self.row_share)
                grad_hess[chunk] = pack_target_weight(
                    weight * (returned[chunk] - prob), weight * prob * (1 - prob)
                )
            columns = np.sort(
                rng.permutation(len(FEATURES))[
                    : max(1, round(self.column_share * len(FEATURES)))
                ]
            )
            tree, leaf_ids = grower.grow(grad_hess, columns, self.max_depth)
            tree["value"] *= self.learning_rate
            log_odds += tree["value"].astype(float).take(leaf_ids)
            if tree_id == 0:
                tree["value"] += intercept
            yield tree

    def score_grove(
        self, trees: Sequence[np.ndarray], tree_ids: range, cells: np.ndarray
    ) -> np.ndarray:
        return _sigmoid(predict_sum(trees[: self.n_rounds], cells, self.max_depth))

    def covering(self, settings: Sequence["Boosting"]) -> "Boosting":
        return replace(self, n_rounds=max(other.n_rounds for other in settings))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
