"""Tests for the utilities that distribute large and skewed tables across tasks."""

import threading
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, repeat, spark_partition_id

from returnlens import workspace
from returnlens.concurrency import map_concurrently
from returnlens.functions.draws import RowRandom
from returnlens.operators import joins, ordering
from returnlens.plans import evaluation, exploration, maintenance, preparation
from returnlens.sources import settings
from tests.comparison import assert_matches_sql


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return 8,000 rows, half of which share a single hot key."""
    return spark.range(0, 8000, numPartitions=8).select(
        (col("id") * (col("id") % 2)).alias("key")
    )


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch, configure) -> None:
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_small_lookup_table_is_broadcast(spark, skewed, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "BroadcastHashJoin" in get_query_plan(
        joins.lookup_join(skewed, spark.range(10).toDF("key"), ["key"]), capsys
    )


def test_long_strings_count_towards_broadcast_threshold(
    spark, skewed, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = spark.range(40).select(
        col("id").alias("key"), repeat(col("id").cast("string"), 2**20).alias("text")
    )
    assert "Broadcast" not in get_query_plan(
        joins.lookup_join(skewed, lookup_df, ["key"]), capsys
    )


def test_shuffle_join_distributes_hot_key_across_partitions(
    spark, skewed, nothing_fits_a_broadcast, spread_out
):
    joined_df = joins.lookup_join(skewed, spark.range(8000).toDF("key"), ["key"])
    assert joined_df.count() == 8000
    assert max_partition_rows(joined_df) < 2500


def test_shuffle_join_rejects_mismatched_join_key_types(
    spark, skewed, nothing_fits_a_broadcast
):
    with pytest.raises(TypeError, match="same types"):
        joins.lookup_join(
            skewed, spark.range(5).select(col("id").cast("int").alias("key")), ["key"]
        )


def test_oversized_settings_table_is_rejected(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(settings, "MAX_SETTINGS_ROWS", 2)
    with pytest.raises(ValueError, match="more than 2 rows"):
        settings.category_targets(spark, awkward_data)


@pytest.mark.parametrize(
    "job",
    [
        maintenance.attach_customer_profile,
        maintenance.derive_customer_history_features,
        maintenance.merge_feed_into_transactions,
        preparation.prepare_new_transactions,
    ],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_data, nothing_fits_a_broadcast, job
):
    assert_matches_sql(job, spark, awkward_data)


@pytest.mark.parametrize(
    "job",
    [
        exploration.box_stats_by_outcome,
        exploration.return_rate_by_level,
        evaluation.roc_curve_points,
    ],
)
def test_results_match_sql_when_groups_span_partitions(
    spark, awkward_data, spread_out, job
):
    assert_matches_sql(job, spark, awkward_data)


def test_sort_distributes_duplicate_rows_across_partitions(skewed, spread_out):
    sorted_df = workspace.materialize(ordering.sort_evenly(skewed, ["key"]))
    keys = [row.key for row in sorted_df.collect()]
    assert keys == sorted(keys)
    assert max_partition_rows(sorted_df) < 2500


def test_running_totals_accumulate_across_partitions(spark, spread_out):
    df = spark.range(500).withColumn("group", col("id") < 20)
    totals = (
        ordering.running_totals(df, ["group"], [desc("id")], ["id"])
        .orderBy(desc("id"))
        .collect()
    )
    assert [row.id_so_far for row in totals] == [
        *accumulate(range(499, 19, -1)),
        *accumulate(range(19, -1, -1)),
    ]
    assert {(row.group, row.id_total) for row in totals} == {
        (True, sum(range(20))),
        (False, sum(range(20, 500))),
    }


def test_random_row_order_is_independent_of_partitioning(spark, configure):
    def get_positions(num_partitions: int) -> dict[int, int]:
        configure("spark.sql.shuffle.partitions", num_partitions)
        df = spark.range(0, 300, numPartitions=num_partitions)
        return dict(
            ordering.shuffle_rows(df, [], RowRandom(1, "id").bits("test"), ["id"])
            .drop("group_size")
            .collect()
        )

    positions = get_positions(1)
    assert sorted(positions.values()) == list(range(300))
    assert positions == get_positions(11)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    path = workspace.make_unique_path(spark, "test")
    configured_dir = spark.conf.get(workspace.CHECKPOINT_SETTING, None)
    assert path.startswith(configured_dir or workspace.ensure_checkpoint_dir(spark))
    assert path != workspace.make_unique_path(spark, "test")


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=workspace.CHECKPOINT_SETTING):
        workspace.ensure_checkpoint_dir(cluster_session)


def test_map_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    start_barrier = threading.Barrier(3, timeout=60)

    def read_local_property(item: int) -> tuple[int, str]:
        start_barrier.wait()
        return item, sc.getLocalProperty("test.owner")

    sc.setLocalProperty("test.owner", "caller")
    assert map_concurrently(spark, read_local_property, range(3)) == [
        (item, "caller") for item in range(3)
    ]


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda item: 1 / item, [1, 0, 2])
