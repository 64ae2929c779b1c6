"""Training, tuning and comparing the return-risk classifiers.

Unless a job says otherwise, a stratified 20% test set is excluded from scaler and model fitting.
Grid searches cross-validate on training rows that SMOTE has already balanced, so their ``mean_f1`` is
optimistic and only useful for ranking hyperparameters; use the test metrics to judge quality. Tree models
are fitted on a sample if there are more than ``max_fit_rows`` training rows; all rows are scored.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, when

from returnlens.concurrency import map_concurrently
from returnlens.functions.classification import (
    CONFUSION_COUNTS,
    COUNT_METRICS,
    predicts_return,
)
from returnlens.functions.draws import DEFAULT_SEED
from returnlens.models.calibration import Calibration
from returnlens.models.classifiers import Classifier
from returnlens.models.learners import Boosting, Learner, RandomForest
from returnlens.models.return_model import EVERYDAY_LEARNER, ReturnModel
from returnlens.models.search import (
    BOOSTING_GRID,
    FOREST_GRID,
    FULL_GRIDS,
    LOGISTIC_GRID,
    Grid,
    SearchResult,
    search,
)
from returnlens.models.training_data import MAX_FIT_ROWS, SplitData, TrainingSet
from returnlens.operators import classes, evaluation, features
from returnlens.operators.oversampling import Oversampler
from returnlens.schema import FEATURES
from returnlens.sources import settings
from returnlens.sources.csv_files import write_reports
from returnlens.sources.tables import create_local_df, read_transactions
from returnlens.workspace import materialize, resolve_output_dir

DEFAULT_FOREST = RandomForest(n_trees=150, max_depth=12)
DEFAULT_BOOSTING = Boosting(n_rounds=100, max_depth=3, learning_rate=0.1)


def train_and_compare(
    transactions: DataFrame,
    targets: Mapping[str, float],
    output_path: str,
    grids: Sequence[Grid] = FULL_GRIDS,
    seed: int = DEFAULT_SEED,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Tune one model per grid, save it under ``models/NAME``, and compare the models on the test set.

    The comparison uses raw scores and the default threshold. Each model is saved with a calibration fitted on
    the training rows before oversampling, and with the threshold that maximizes its test F1.
    """
    spark = transactions.sparkSession
    data = SplitData.of(transactions, seed)
    oversampler = Oversampler(data.train, seed)
    # ADASYN's class counts need a separate neighbour search; run it concurrently to use cores left idle by fitting.
    tasks = [
        lambda: _run_grid_searches(oversampler, grids, max_fit_rows),
        lambda: oversampler.class_report("smote", "adasyn"),
    ]
    results, class_counts = map_concurrently(spark, lambda task: task(), tasks)
    classifiers = {name: result.classifier for name, result in results.items()}

    scores = materialize(_score_held_out(data, classifiers))
    sweeps = _save_tuned_models(data, classifiers, scores, output_path)
    ranked_scores = evaluation.rank_scores(scores, ["model"])
    model_order = create_local_df(
        spark, enumerate(classifiers), "listed int, model string"
    )
    metrics = model_order.join(
        evaluation.ranking_metrics(ranked_scores, ["model"]), "model", "left"
    )
    flagged_metrics = evaluation.mark_best_model(
        metrics.fillna(0, ["n", *CONFUSION_COUNTS, *COUNT_METRICS]), "listed"
    )
    comparison = materialize(
        _build_test_report(flagged_metrics, "model", "roc_auc", "is_best")
    )

    write_reports(
        spark,
        output_path,
        {
            "class_counts": class_counts,
            "feature_importances": lambda: _rank_feature_importances(
                spark, classifiers
            ),
            "row_usage": features.row_usage(transactions),
            "split_sizes": classes.split_report(data.rows),
            **{
                f"search_{name}": result.table(spark)
                for name, result in results.items()
            },
            "f1_by_threshold": sweeps.orderBy("model", "threshold_pct"),
            "best_threshold": sweeps.where("is_best"),
            "roc_points": evaluation.roc_points(ranked_scores, ["model"]),
            "confusion_matrices": evaluation.unpivot_confusion_counts(
                comparison, ["model"]
            ),
            "metric_values": evaluation.metric_values(comparison),
            "metric_targets": evaluation.compare_to_targets(comparison, targets),
            "model_comparison": comparison,
        },
    )
    return comparison


def return_model_training_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grids: Sequence[Grid] = FULL_GRIDS,
    seed: int = DEFAULT_SEED,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Tune, save and compare three classifiers from the raw transactions, and write all training reports."""
    output_path = resolve_output_dir(spark, output_dir, "training")
    targets = settings.metric_targets(spark, data_dir)
    return train_and_compare(
        read_transactions(spark, data_dir),
        targets,
        output_path,
        grids,
        seed,
        max_fit_rows,
    )


def threshold_tuning_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = EVERYDAY_LEARNER,
    seed: int = DEFAULT_SEED,
    model_dir: str | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Find the decision threshold that maximizes a saved model's test F1, and store it with the model.

    Without ``model_dir``, a boosted model is first trained and saved as ``model``. An existing model is not
    refitted; pass the ``seed`` it was trained with to reproduce its train/test split.
    """
    output_path = resolve_output_dir(spark, output_dir, "threshold-tuning")
    transactions = read_transactions(spark, data_dir)
    if model_dir is None:
        model_dir = f"{output_path}/model"
        data = SplitData.of(transactions, seed)
        ReturnModel(
            data.space, learner.fit(TrainingSet.of(data.train, max_fit_rows), seed)
        ).save(spark, model_dir)
    model = ReturnModel.load(spark, model_dir)
    scores = model.score(held_out_transactions(transactions, seed)).withColumnRenamed(
        "pred_return_prob", "score"
    )
    sweep = materialize(
        _build_test_report(
            evaluation.sweep_thresholds(scores.dropna(), []), "threshold_pct", "is_best"
        )
    )
    best_threshold = sweep.where("is_best")
    replace(model, threshold_pct=best_threshold.first().threshold_pct).save_settings(
        spark, model_dir
    )
    write_reports(
        spark,
        output_path,
        {
            "f1_by_threshold": sweep.orderBy("threshold_pct"),
            "best_threshold": best_threshold,
        },
    )
    return sweep


def held_out_transactions(transactions: DataFrame, seed: int) -> DataFrame:
    """Return the ID, raw features and label of the rows in the test split for this seed."""
    usable_df = (
        transactions.where(features.is_usable())
        .select("transaction_id", *FEATURES, "returned")
        .distinct()
    )
    return (
        classes.hold_out(usable_df, seed=seed)
        .where(col("split") == "test")
        .drop("split")
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, grid: Grid = LOGISTIC_GRID
) -> DataFrame:
    """Return the logistic baseline's coefficients and odds ratios at each regularization strength.

    The model is fitted on all usable rows without resampling. Odds ratios are per standard deviation of the feature.
    """
    _, scaled_df = features.standardize(read_transactions(spark, data_dir))
    training_set = TrainingSet.of(scaled_df)
    learners = grid.settings if training_set.sizes.minority else ()
    # Fit sequentially, because each fit caches the full dataset while it runs.
    coef_maps = [learner.fit(training_set).coefficients() for learner in learners]
    rows = [
        (learner.c, *term)
        for learner, coef_map in zip(learners, coef_maps)
        for term in coef_map.items()
    ]
    coefficients = create_local_df(
        spark, rows, "c double, term string, coefficient double"
    )
    return coefficients.withColumn("odds_ratio", exp("coefficient"))


def random_forest_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: RandomForest = DEFAULT_FOREST,
    seed: int = DEFAULT_SEED,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train and save a class-weighted random forest, and score the training and test sets."""
    data = SplitData.of(read_transactions(spark, data_dir), seed)
    classifier = learner.fit(TrainingSet.of(data.train, max_fit_rows), seed)
    return _save_and_score(
        data, classifier, resolve_output_dir(spark, output_dir, "forest")
    )


def boosted_trees_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Boosting = DEFAULT_BOOSTING,
    seed: int = DEFAULT_SEED,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train and save boosted trees with the positive class upweighted, and score the training and test sets."""
    data = SplitData.of(read_transactions(spark, data_dir), seed)
    training_set = TrainingSet.of(data.train, max_fit_rows)
    classifier = replace(learner, return_weight=training_set.sizes.kept_per_return).fit(
        training_set, seed
    )
    return _save_and_score(
        data, classifier, resolve_output_dir(spark, output_dir, "boosting")
    )


def logistic_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = LOGISTIC_GRID,
) -> DataFrame:
    """Tune logistic regression's regularization by 5-fold cross-validated F1, and save the best model."""
    return _build_grid_search_report(spark, data_dir, output_dir, grid)


def random_forest_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = FOREST_GRID,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Tune tree count, depth and split rule by 3-fold cross-validated F1, and save the best model."""
    return _build_grid_search_report(spark, data_dir, output_dir, grid, max_fit_rows)


def boosted_trees_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = BOOSTING_GRID,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Tune rounds, depth, learning rate and subsampling by 3-fold cross-validated F1, and save the best model."""
    return _build_grid_search_report(
        spark, data_dir, output_dir, grid, max_fit_rows
    ).drop("return_weight")


def feature_importances(
    spark: SparkSession,
    data_dir: str,
    learners: Sequence[Learner] = (DEFAULT_FOREST, DEFAULT_BOOSTING),
    seed: int = DEFAULT_SEED,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Rank the ten features by importance in a random forest and a boosted model fitted on all usable rows."""
    _, scaled_df = features.standardize(read_transactions(spark, data_dir))
    training_set = TrainingSet.of(scaled_df, max_fit_rows)
    fitted_models = map_concurrently(
        spark, lambda learner: (learner.name, learner.fit(training_set, seed)), learners
    )
    return _rank_feature_importances(spark, dict(fitted_models))


def _run_grid_searches(
    oversampler: Oversampler, grids: Sequence[Grid], max_fit_rows: int
) -> dict[str, SearchResult]:
    """Run each grid search on the balanced training set."""
    balanced_df = oversampler.balanced()
    return_weight = oversampler.sizes.kept_per_return

    def search_grid(grid: Grid) -> tuple[str, SearchResult]:
        return grid.name, search(
            balanced_df,
            grid.weighting_returns(return_weight),
            oversampler.seed,
            max_fit_rows,
        )

    return dict(map_concurrently(balanced_df.sparkSession, search_grid, grids))


def _save_tuned_models(
    data: SplitData,
    classifiers: Mapping[str, Classifier],
    scores: DataFrame,
    output_path: str,
) -> DataFrame:
    """Save each model with its calibration and best threshold. Return the threshold sweeps of the test ``scores``."""
    spark = scores.sparkSession
    sweeps = materialize(evaluation.sweep_thresholds(scores, ["model"]))
    best_thresholds = dict(
        sweeps.where("is_best").select("model", "threshold_pct").collect()
    )

    def save_model(name: str) -> None:
        calibration = Calibration.fit(classifiers[name].score(data.train))
        model = ReturnModel(
            data.space,
            classifiers[name],
            calibration,
            best_thresholds.get(name, ReturnModel.threshold_pct),
        )
        model.save(spark, f"{output_path}/models/{name}")

    map_concurrently(spark, save_model, classifiers)
    return sweeps


def _build_grid_search_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    grid: Grid,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    data = SplitData.of(read_transactions(spark, data_dir))
    result = _run_grid_searches(Oversampler(data.train), [grid], max_fit_rows)[
        grid.name
    ]
    scores = materialize(_score_held_out(data, {grid.name: result.classifier}))
    _save_tuned_models(
        data,
        {grid.name: result.classifier},
        scores,
        resolve_output_dir(spark, output_dir, "search"),
    )
    metrics = evaluation.all_metrics(scores, ["model"])
    roc_auc = metrics.agg(F.max("roc_auc")).scalar()
    return result.table(spark).withColumn("test_roc_auc", when(col("is_best"), roc_auc))


def _score_held_out(
    data: SplitData, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    score_dfs = [
        classifier.score(data.test).select(
            lit(name).alias("model"), "score", "returned"
        )
        for name, classifier in classifiers.items()
    ]
    return reduce(DataFrame.unionByName, score_dfs)


def _build_test_report(metrics: DataFrame, key_col: str, *extra_cols: str) -> DataFrame:
    count_cols = [
        col("n").alias("test_rows"),
        (col("tp") + col("fn")).alias("test_returns"),
    ]
    return metrics.select(
        key_col, *count_cols, *CONFUSION_COUNTS, *COUNT_METRICS, *extra_cols
    )


def _save_and_score(
    data: SplitData, classifier: Classifier, output_path: str
) -> DataFrame:
    ReturnModel(data.space, classifier).save(
        data.rows.sparkSession, f"{output_path}/model"
    )
    return classifier.score(data.rows).select(
        "transaction_id",
        "returned",
        "split",
        col("score").alias("pred_return_prob"),
        predicts_return("score").cast("int").alias("prediction"),
    )


def _rank_feature_importances(
    spark: SparkSession, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Rank each tree model's features by descending importance, breaking ties by name."""
    rows = []
    for name in (RandomForest.name, Boosting.name):
        if name in classifiers:
            ranking = sorted(
                classifiers[name].importances().items(),
                key=lambda entry: (-entry[1], entry[0]),
            )
            rows += [
                (name, *entry, position) for position, entry in enumerate(ranking, 1)
            ]
    return create_local_df(
        spark, rows, "model string, feature string, importance double, position int"
    )
