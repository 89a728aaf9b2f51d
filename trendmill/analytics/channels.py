"""Reports on channels."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.functions.aggregates import aliased_exprs, total
from trendmill.operators.components import connected_components
from trendmill.operators.ordered import with_rank
from trendmill.operators.ranking import SortKey
from trendmill.operators.salted import with_group_aggregates
from trendmill.runtime import materialize
from trendmill.sources.charts import read_observations
from trendmill.sources.tables import read_table

REACH_DAYS = 7
CHANNEL_LINK_PATTERN = "/channel/([A-Za-z0-9_-]+)"


def channel_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all channels by the total views of their trending videos; ties share a rank."""
    # Invert timestamps and counts so that min(struct) picks the latest title and the top video.
    inverted_time_expr = "TIMESTAMP_NTZ'1970-01-01 00:00:00' - ingestion_time"
    title_sort_key = (
        f"struct(ingestion_time IS NULL, {inverted_time_expr}, channel_title)"
    )
    video_sort_key = (
        "struct(song_view_count IS NULL, ~song_view_count, song_id IS NULL, song_id)"
    )
    channels_df = (
        read_table(spark, tables, "silver_videos")
        .where("channel_id IS NOT NULL")
        .groupBy("channel_id")
        .agg(
            *aliased_exprs(
                channel_title=f"min(IF(channel_title IS NULL, NULL, {title_sort_key})).channel_title",
                videos="count(*)",
                total_views=total("song_view_count"),
                total_likes=total("song_like_count"),
                top_song_id=f"min({video_sort_key}).song_id",
            )
        )
    )
    rank_order = SortKey("total_views", descending=True)
    return with_rank(
        materialize(channels_df, "channels"), [], rank_order, "views_rank", "channel_id"
    )


def channel_rolling_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Return rolling 7-day counts of observations, distinct videos and regions per channel.

    To avoid collecting sets, each daily occurrence of a video or region is carried forward until
    its next occurrence or the end of the window. The distinct counts then reduce to sums.
    """
    observations_df = read_observations(spark, tables, "channel_id")
    member_keys = ["channel_id", "is_video", "member"]
    next_day_expr = f"lead(day) OVER (PARTITION BY {', '.join(member_keys)} ORDER BY day) AS next_day"
    coverage_df = (
        observations_df.where("channel_id IS NOT NULL")
        .selectExpr("*", "stack(2, true, song_id, false, region) AS (is_video, member)")
        .groupBy(*member_keys, "day")
        .agg(*aliased_exprs(sightings="count(*)"))
        .selectExpr("*", next_day_expr)
        .selectExpr("*", f"explode(sequence(0, {REACH_DAYS - 1})) AS age")
        .selectExpr("*", "coalesce(date_add(day, age) < next_day, true) AS is_latest")
    )
    return (
        coverage_df.groupBy("channel_id", *aliased_exprs(day="date_add(day, age)"))
        .agg(
            *aliased_exprs(
                videos_today="count_if(is_video AND age = 0)",
                sightings_7d="sum(IF(is_video, sightings, 0))",
                videos_7d="count_if(is_video AND is_latest)",
                regions_7d="count_if(NOT is_video AND is_latest)",
            )
        )
        .where("videos_today > 0")
    )


def channel_networks(spark: SparkSession, tables: str) -> DataFrame:
    """Group channels into connected components using the channel links in video descriptions."""
    videos_df = read_table(spark, tables, "silver_videos").where(
        "channel_id IS NOT NULL"
    )
    edges_df = videos_df.selectExpr(
        "channel_id",
        f"explode(regexp_extract_all(song_desc, '{CHANNEL_LINK_PATTERN}')) AS linked",
    )
    components_df = connected_components(
        materialize(edges_df, "links"), "channel_id", "linked"
    ).selectExpr("explode(array(node, root)) AS channel_id", "root", "0 AS videos")
    channels_df = (
        videos_df.selectExpr("channel_id", "channel_id AS root", "1 AS videos")
        .union(components_df)
        .groupBy("channel_id")
        .agg(*aliased_exprs(network_id="min(root)", videos="sum(videos)"))
    )
    size_exprs = {"network_channels": "1", "network_videos": "videos"}
    networks_df = with_group_aggregates(
        channels_df, "network_id", "channel_id", sums=size_exprs
    )
    return networks_df.selectExpr("channel_id", "network_id", *size_exprs)
