"""Reports on tags: usage, co-occurrence, centrality and growth."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.functions.aggregates import aliased_exprs, total
from trendmill.functions.text import tag_list
from trendmill.operators.centrality import member_pagerank
from trendmill.operators.pairs import member_pairs
from trendmill.operators.ranking import SortKey, top_per_key
from trendmill.operators.salted import with_group_aggregates
from trendmill.runtime import materialize
from trendmill.sources.charts import read_observations
from trendmill.sources.tables import read_table

TAGS = tag_list("song_tags")
# Minimum number of videos that must have both tags for a pair to be reported.
MIN_PAIR_SUPPORT = 2


def build_tag_sets(videos_df: DataFrame) -> DataFrame:
    """Materialize the distinct tag sets, exploded to ``(set_id, set_size, weight, place, tag)``.

    ``weight`` is the number of videos that have exactly this set.
    """
    distinct_sets_df = (
        videos_df.groupBy(*aliased_exprs(tags=f"sort_array({TAGS})"))
        .agg(*aliased_exprs(weight="count(*)"))
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS set_id",
            "array_size(tags) AS set_size",
        )
    )
    exploded_df = distinct_sets_df.selectExpr(
        "set_id", "set_size", "weight", "posexplode(tags) AS (place, tag)"
    )
    return materialize(exploded_df, "tag-sets")


def tag_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return video, channel and view counts per tag, ignoring case and surrounding whitespace."""
    return (
        read_table(spark, tables, "silver_videos")
        .selectExpr(f"explode({TAGS}) AS tag", "channel_id", "song_view_count")
        .groupBy("tag")
        .agg(
            *aliased_exprs(
                videos="count(*)",
                channels="count(DISTINCT channel_id)",
                total_views=total("song_view_count"),
            )
        )
    )


def tag_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return tag pairs that co-occur in at least two videos, with their lift.

    Tags below the minimum support cannot form a frequent pair, so they are pruned before pairing.
    """
    tag_sets_df = build_tag_sets(read_table(spark, tables, "silver_videos"))
    candidates_df = (
        with_group_aggregates(tag_sets_df, "tag", "set_id", sums={"videos": "weight"})
        .where(f"videos >= {MIN_PAIR_SUPPORT}")
        .groupBy("set_id", "weight")
        .agg(*aliased_exprs(members="sort_array(collect_list(struct(tag, videos)))"))
    )
    pair_columns = aliased_exprs(
        tag_a="low.tag", tag_b="high.tag", videos_a="low.videos", videos_b="high.videos"
    )
    return (
        member_pairs(candidates_df, weight="weight")
        .groupBy(*pair_columns)
        .agg(*aliased_exprs(videos="sum(weight)"))
        .where(f"videos >= {MIN_PAIR_SUPPORT}")
        .withColumn(
            "tagged", tag_sets_df.where("place = 0").selectExpr("sum(weight)").scalar()
        )
        .selectExpr(
            "tag_a",
            "tag_b",
            "videos",
            "videos_a",
            "videos_b",
            "CAST(videos AS DOUBLE) * tagged / (CAST(videos_a AS DOUBLE) * videos_b) AS lift",
        )
    )


def tag_centrality(spark: SparkSession, tables: str) -> DataFrame:
    """Return each tag's PageRank and degree in the tag co-occurrence graph."""
    tag_sets_df = build_tag_sets(read_table(spark, tables, "silver_videos")).where(
        "set_size > 1"
    )
    return _count_cooccurring_tags(tag_sets_df).join(
        member_pagerank(tag_sets_df, "tag"), "tag"
    )


def _count_cooccurring_tags(tag_sets_df: DataFrame) -> DataFrame:
    """Count the distinct tags that co-occur with each tag.

    A pair can be duplicated only if both tags appear in multiple sets. Only those pairs are
    generated and deduplicated; all other neighbours are counted from the set sizes.
    """
    flagged_df = with_group_aggregates(
        tag_sets_df, "tag", "set_id", sums={"sets": "1"}
    ).selectExpr("tag", "set_id", "set_size", "sets > 1 AS recurs")
    nonrecurring_counts_df = flagged_df.selectExpr(
        "tag",
        "IF(recurs, count_if(NOT recurs) OVER (PARTITION BY set_id), set_size - 1) AS neighbours",
    )
    recurring_tags_df = (
        flagged_df.where("recurs")
        .groupBy("set_id")
        .agg(*aliased_exprs(members="sort_array(collect_list(tag))"))
    )
    recurring_counts_df = (
        member_pairs(recurring_tags_df)
        .select("low", "high")
        .distinct()
        .selectExpr("explode(array(low, high)) AS tag", "1 AS neighbours")
    )
    return (
        nonrecurring_counts_df.union(recurring_counts_df)
        .groupBy("tag")
        .agg(*aliased_exprs(neighbours="sum(neighbours)"))
    )


def rising_tags(spark: SparkSession, tables: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` tags per region and day by day-over-day gain in video count."""
    observations_df = read_observations(spark, tables, "song_tags")
    # explode_outer keeps untagged videos as a null tag, so every day with a chart has a row.
    daily_df = materialize(
        observations_df.select("region", "day", "song_id", "song_tags")
        .distinct()
        .selectExpr("region", "day", "song_id", f"explode_outer({TAGS}) AS tag")
        .groupBy("region", "day", "tag")
        .agg(*aliased_exprs(videos="count(DISTINCT song_id)")),
        "daily-tags",
    )
    previous_day_df = daily_df.selectExpr(
        "region", "date_add(day, 1) AS day", "tag", "videos AS earlier"
    )
    gains_df = (
        daily_df.where("tag IS NOT NULL")
        .join(
            previous_day_df.select("region", "day").distinct(),
            ["region", "day"],
            "semi",
        )
        .join(previous_day_df, ["region", "day", "tag"], "left")
        .selectExpr("*", "coalesce(earlier, 0) AS previous_videos")
        .selectExpr("*", "videos - previous_videos AS gain")
        .where("gain > 0")
    )
    rank_order = [SortKey("gain", descending=True), SortKey("tag")]
    return top_per_key(gains_df, ["region", "day"], rank_order, count).selectExpr(
        "region", "day", "place", "tag", "videos", "previous_videos", "gain"
    )
