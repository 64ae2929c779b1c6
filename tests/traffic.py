"""Helpers for measuring shuffle writes and generating test data."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from returnlens.functions.draws import RowRandom
from returnlens.schema import Z_FEATURES


@dataclass
class IOMetrics:
    rows: int = 0
    bytes: int = 0


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[IOMetrics]:
    """Yield shuffle write metrics for the jobs run in the block. They are populated only after the block exits."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    shuffle_metrics = IOMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield shuffle_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage_metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            shuffle_metrics.rows += stage_metrics.shuffleWriteRecords()
            shuffle_metrics.bytes += stage_metrics.shuffleWriteBytes()


def random_matrix(spark: SparkSession, n_rows: int) -> DataFrame:
    """Generate standardized features and a label (about 30% returns) derived from two of them plus noise."""
    rng = RowRandom(7, "transaction_id")
    ids_df = spark.range(0, n_rows, numPartitions=4).toDF("transaction_id")
    latent_score = col(Z_FEATURES[0]) - col(Z_FEATURES[6]) + rng.normal("noise")
    features_df = ids_df.withColumns({name: rng.normal(name) for name in Z_FEATURES})
    return features_df.withColumn("returned", (latent_score > 0.9).cast("int"))
