"""Single-pass, fixed-memory estimates over the full chart history using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.feeds import VIDEOS
from trendmill.functions.aggregates import aliased_exprs
from trendmill.functions.text import variant_tag_list
from trendmill.operators.flatten import explode_typed_items
from trendmill.sources.tables import read_payloads

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# This KLL sketch size gives a rank error of about 0.07%.
QUANTILE_PRECISION = 4096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Bounds the top-k count error at 0.02% of all tag occurrences.
MAX_TRACKED_TAGS = 12_000
MIN_FREQUENT_SHARE = 0.0015
# Two-stage aggregation: per-task sketches are merged into salt buckets before the final merge.
MERGE_SALT_BUCKETS = 64
SALT_EXPR = f"spark_partition_id() % {MERGE_SALT_BUCKETS} AS lane"


def approx_distinct_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct videos and channels per region and day, per region, per day and overall.

    Subtotals are computed by unioning the HyperLogLog sketches of each region and day.
    """

    def hll_sketch_expr(column: str) -> str:
        # Hash the values first, because the sketch would otherwise skip empty strings.
        hash_expr = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        return f"hll_sketch_agg({hash_expr}, {DISTINCT_PRECISION})"

    bronze_df = read_payloads(spark, tables, "bronze_videos")
    items_df = explode_typed_items(
        bronze_df, VIDEOS, ["region", "song_id", "channel_id"], ["ingestion_timestamp"]
    )
    return (
        items_df.groupBy(
            "region", *aliased_exprs(day="CAST(ingestion_timestamp AS DATE)")
        )
        .agg(
            *aliased_exprs(
                items="count(*)",
                videos=hll_sketch_expr("song_id"),
                channels=hll_sketch_expr("channel_id"),
            )
        )
        .cube("region", "day")
        .agg(
            *aliased_exprs(
                level="elt(CAST(grouping_id() AS INT) + 1, 'region_day', 'region', 'day', 'total')",
                items="sum(items)",
                videos="hll_sketch_estimate(hll_union_agg(videos))",
                channels="hll_sketch_estimate(hll_union_agg(channels))",
            )
        )
        .selectExpr("level", "region", "day", "items", "videos", "channels")
    )


def approx_view_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate view count quantiles of chart entries, per region and overall (null region)."""
    bronze_df = read_payloads(spark, tables, "bronze_videos")
    items_df = explode_typed_items(bronze_df, VIDEOS, ["region", "song_view_count"])
    return (
        items_df.where("song_view_count IS NOT NULL")
        .rollup("region")
        .agg(
            *aliased_exprs(
                value_count="count(*)",
                min_views="min(song_view_count)",
                max_views="max(song_view_count)",
                sketch=f"kll_sketch_agg_bigint(song_view_count, {QUANTILE_PRECISION})",
            )
        )
        .selectExpr(
            "region",
            "value_count",
            "min_views",
            *(
                f"kll_sketch_get_quantile_bigint(sketch, {fraction}) AS {name}"
                for name, fraction in QUANTILES.items()
            ),
            "max_views",
        )
    )


def approx_frequent_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate counts for tags with over roughly 0.15% of all tag occurrences in the chart history.

    Tags with a share of at least 0.2% are always included; tags below 0.1% never are.
    """
    items_df = explode_typed_items(
        read_payloads(spark, tables, "bronze_videos"), VIDEOS, ["song_tags"]
    )
    tags_df = items_df.selectExpr(f"explode({variant_tag_list('song_tags')}) AS tag")
    merged_sketch_expr = f"approx_top_k_combine(sketch, {MAX_TRACKED_TAGS})"
    return (
        tags_df.selectExpr("tag", SALT_EXPR)
        .groupBy("lane")
        .agg(
            *aliased_exprs(
                uses="count(*)",
                sketch=f"approx_top_k_accumulate(tag, {MAX_TRACKED_TAGS})",
            )
        )
        # Use a dummy grouping key: a global aggregate would combine zero sketches on empty input.
        .groupBy(*aliased_exprs(has_uses="uses > 0"))
        .agg(*aliased_exprs(total_uses="sum(uses)", sketch=merged_sketch_expr))
        .selectExpr(
            "total_uses", "inline(approx_top_k_estimate(sketch, 1000)) AS (tag, uses)"
        )
        .where(f"uses >= {MIN_FREQUENT_SHARE} * total_uses")
        .selectExpr("tag", "uses", "total_uses")
    )
