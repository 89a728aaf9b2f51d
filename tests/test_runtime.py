"""Tests for the shared scratch directory and execution helpers."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.made_up import START, create_arrow_table, landing_row, make_video
from trendmill.plans.refine import flatten_video_items, refine_videos
from trendmill.runtime import (
    UsageError,
    create_metadata_df,
    materialize,
    scratch_path,
    spread,
)

# Unless this is set, Spark derives the number of file splits from the cluster's current core count.
MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def get_partition_sizes(df) -> list[int]:
    return sorted(
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(UsageError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "numbers")


@pytest.mark.parametrize(("splits", "tasks"), [(1, 8), (4, 8), (6, 6), (20, 20)])
def test_repartitions_only_scans_with_low_parallelism(
    spark, monkeypatch, splits, tasks
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    df = spark.range(8000, numPartitions=splits)
    assert len(get_partition_sizes(spread(df))) == tasks
    spread(df.where("raise_error('no row may be read to decide') IS NULL"))


@pytest.mark.parametrize("query", [flatten_video_items, refine_videos])
def test_no_rows_are_lost_or_duplicated_when_file_splits_change(
    spark, monkeypatch, tmp_path, query
):
    table_dir = tmp_path / "landing_videos.parquet"
    table_dir.mkdir()
    rows_per_file = [
        [landing_row([make_video(f"{file_index}.{n}")]) for n in range(100)]
        for file_index in range(48)
    ]
    for file_index, rows in enumerate(
        [*rows_per_file, [landing_row([make_video("copied")])] * 3000]
    ):
        pq.write_table(
            create_arrow_table("landing_videos", rows),
            table_dir / f"{file_index}.parquet",
        )

    def repartition_and_simulate_scale_up(df):
        spark.conf.set(MIN_PARTITIONS_KEY, 16)
        repartitioned_df = spread(df)
        spark.conf.set(MIN_PARTITIONS_KEY, 32)
        assert (
            "spark_partition_id"
            not in repartitioned_df._jdf.queryExecution().toString().lower()
        )
        return repartitioned_df

    monkeypatch.setattr(SparkContext, "defaultParallelism", 16)
    for module in ("trendmill.sources.tables", "trendmill.streaming.merge"):
        monkeypatch.setattr(f"{module}.spread", repartition_and_simulate_scale_up)
    try:
        song_ids = [
            row.song_id
            for row in query(spark, str(tmp_path)).select("song_id").collect()
        ]
    finally:
        spark.conf.unset(MIN_PARTITIONS_KEY)
    assert (len(song_ids), len(set(song_ids))) == (
        4801 if query is refine_videos else 7800,
        4801,
    )


def test_partition_pruning_loses_no_rows_after_repartitioning(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    source_df = spark.range(30_000, numPartitions=1).selectExpr(
        "id", "IF(id < 9000, 9, id % 7) AS day"
    )
    source_df.write.partitionBy("day").parquet(str(tmp_path / "days"))
    df = spark.read.parquet(str(tmp_path / "days"))
    for condition in ("true", "day > 3", "day < 9"):
        filtered_df = spread(df).where(condition)
        assert_same_rows(filtered_df.collect(), df.where(condition).collect())


def test_metadata_df_preserves_order_types_and_special_characters(spark):
    records = [{"text": 'it\'s "${x}" \\ é', "at": START}, {"text": None, "at": None}]
    df = create_metadata_df(spark, records, {"text": "string", "at": "timestamp_ntz"})
    assert [row.asDict() for row in df.collect()] == records
