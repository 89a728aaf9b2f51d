"""Reports that compare charts across regions.

Both reports compare pairs of regions. To avoid a self-join, each video's regions are collected
into an array, bounded by the number of country codes, and pairs are generated within that row.
"""

from pyspark.sql import DataFrame, SparkSession

from trendmill.functions.aggregates import aliased_exprs
from trendmill.functions.times import hours_between
from trendmill.operators.pairs import member_pairs
from trendmill.operators.quantiles import exact_quantiles
from trendmill.runtime import materialize
from trendmill.sources.charts import read_entries


def region_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Return the daily Jaccard similarity of the charts of each pair of regions."""
    entries_df = read_entries(spark, tables)
    region_sets_df = materialize(
        entries_df.groupBy("day", "song_id")
        .agg(*aliased_exprs(members="sort_array(collect_set(region))"))
        .groupBy("day", "members")
        .agg(*aliased_exprs(videos="count(*)")),
        "footprints",
    )
    shared_counts_df = (
        member_pairs(region_sets_df, ["day"], "videos")
        .groupBy("day", *aliased_exprs(region_a="low", region_b="high"))
        .agg(*aliased_exprs(shared_videos="sum(weight)"))
    )
    chart_sizes_df = (
        region_sets_df.selectExpr("day", "explode(members) AS region", "videos")
        .groupBy("day", "region")
        .agg(*aliased_exprs(videos="sum(videos)"))
        .groupBy("day")
        .agg(*aliased_exprs(members="sort_array(collect_list(struct(region, videos)))"))
    )
    region_pairs_df = member_pairs(chart_sizes_df, ["day"]).selectExpr(
        "day",
        "low.region AS region_a",
        "high.region AS region_b",
        "low.videos AS videos_a",
        "high.videos AS videos_b",
    )
    return (
        region_pairs_df.join(shared_counts_df, ["day", "region_a", "region_b"], "left")
        .fillna(0, "shared_videos")
        .selectExpr(
            "*", "shared_videos / (videos_a + videos_b - shared_videos) AS jaccard"
        )
    )


def region_spread(spark: SparkSession, tables: str) -> DataFrame:
    """Return how often videos charted in one region before another, and the median lag in hours."""
    first_seen_df = (
        read_entries(spark, tables)
        .groupBy("song_id", "region")
        .agg(*aliased_exprs(time="min(seen_at)"))
        .groupBy("song_id")
        .agg(*aliased_exprs(members="sort_array(collect_list(struct(region, time)))"))
    )
    directed_pairs_df = (
        member_pairs(first_seen_df)
        .selectExpr("*", f"{hours_between('low.time', 'high.time')} AS apart")
        .selectExpr(
            "stack(2, low.region, high.region, apart, high.region, low.region, -apart)"
            " AS (from_region, to_region, apart)",
            "weight",
        )
    )
    return exact_quantiles(
        directed_pairs_df.selectExpr("*", "IF(apart > 0, apart, NULL) AS lag_hours"),
        ["from_region", "to_region"],
        "lag_hours",
        {"median_lag_hours": 0.5},
        weight="weight",
        sums={
            "shared_videos": "weight",
            "led_videos": "IF(apart > 0, weight, 0)",
            "tied_videos": "IF(apart = 0, weight, 0)",
        },
    )
