"""Reports on the regional charts over time."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.feeds import CATEGORIES
from trendmill.functions.aggregates import aliased_exprs
from trendmill.functions.casts import integer
from trendmill.functions.times import hours_between
from trendmill.operators.ordered import with_window_columns
from trendmill.operators.quantiles import exact_quantiles
from trendmill.operators.ranking import SortKey, first_per_key, top_per_key
from trendmill.operators.salted import lookup_join
from trendmill.operators.sightings import (
    OBSERVATION_ORDER,
    explode_entries,
    deduplicate_entries,
)
from trendmill.runtime import materialize
from trendmill.sources.charts import read_entries, read_observations
from trendmill.sources.tables import read_payloads


def top_videos_daily(spark: SparkSession, tables: str, count: int = 10) -> DataFrame:
    """Return the ``count`` most viewed trending videos per region and day."""
    observations_df = read_observations(spark, tables, "title", "song_view_count")
    daily_df = (
        observations_df.where("song_view_count IS NOT NULL")
        .groupBy("day", "region", "song_id")
        .agg(
            *aliased_exprs(
                title="max_by(title, seen_at)",
                views="max(song_view_count)",
                best_position="min(position)",
            )
        )
    )
    rank_order = [SortKey("views", descending=True), SortKey("song_id")]
    return top_per_key(daily_df, ["day", "region"], rank_order, count).selectExpr(
        "day", "region", "place", "song_id", "title", "views", "best_position"
    )


def view_velocity(spark: SparkSession, tables: str) -> DataFrame:
    """Return the views each video gained between consecutive runs, in total and per hour."""
    view_counts_df = (
        read_observations(spark, tables, "song_view_count")
        .where("song_view_count IS NOT NULL")
        .groupBy("song_id", "seen_at")
        .agg(*aliased_exprs(views="max(song_view_count)"))
    )
    lagged_df = with_window_columns(
        view_counts_df,
        ["song_id"],
        [SortKey("seen_at")],
        previous={"previous_at": "seen_at", "previous_views": "views"},
    )
    views_gained_expr = "try_subtract(views, previous_views)"
    return lagged_df.where("previous_at IS NOT NULL").selectExpr(
        "song_id",
        "seen_at",
        "views",
        "previous_at",
        f"{views_gained_expr} AS views_gained",
        f"{views_gained_expr} / {hours_between('previous_at', 'seen_at')} AS views_per_hour",
    )


def chart_movement(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each video's change in position since the region's previous day with a chart."""
    entries_df = read_entries(spark, tables)
    positions_df = materialize(
        entries_df.groupBy("region", "day", "song_id").agg(
            *aliased_exprs(position="min(position)")
        ),
        "charts",
    )
    window_clause = "OVER (PARTITION BY region ORDER BY day)"
    calendar_df = (
        positions_df.select("region", "day")
        .distinct()
        .selectExpr(
            "*",
            f"lag(day) {window_clause} AS day_before",
            f"lead(day) {window_clause} AS day_after",
        )
    )
    # Emit each position twice: for its own day, and as the previous position of the next chart day.
    stacked_df = lookup_join(
        positions_df, calendar_df, ["region", "day"], "song_id"
    ).selectExpr(
        "region",
        "song_id",
        "stack(2, day, day_before, position, NULL, day_after, day, NULL, position)"
        " AS (day, previous_day, position, previous_position)",
    )
    movement_expr = """CASE
        WHEN previous_position IS NULL THEN 'entered'
        WHEN position IS NULL THEN 'left'
        WHEN position < previous_position THEN 'up'
        WHEN position > previous_position THEN 'down'
        ELSE 'same'
    END AS movement"""
    return (
        stacked_df.where("day IS NOT NULL AND previous_day IS NOT NULL")
        .groupBy("region", "day", "song_id", "previous_day")
        .agg(
            *aliased_exprs(
                position="min(position)", previous_position="min(previous_position)"
            )
        )
        .selectExpr("*", movement_expr)
    )


def time_to_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Return exact median and p90 hours from publication to charting, per region and category."""
    entries_df = read_entries(spark, tables, "category_id", "song_published_dt")
    first_entries_df = first_per_key(
        entries_df, ["song_id", "region"], [SortKey("seen_at"), *OBSERVATION_ORDER]
    )
    hours_to_trend_df = first_entries_df.where(
        "song_published_dt <= seen_at"
    ).selectExpr(
        "region",
        f"{integer('category_id')} AS category_id",
        f"{hours_between('song_published_dt', 'seen_at')} AS hours",
    )
    return exact_quantiles(
        hours_to_trend_df,
        ["region", "category_id"],
        "hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
        sums={"videos": "1", "within_day": "IF(hours <= 24, 1, 0)"},
    ).selectExpr(
        "region", "category_id", "videos", "median_hours", "p90_hours", "within_day"
    )


def category_share_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Return each category's daily share of a region's observations and its title on that day."""
    counts_df = (
        read_observations(spark, tables, "category_id")
        .groupBy("day", "region", *aliased_exprs(category_id=integer("category_id")))
        .agg(*aliased_exprs(sightings="count(*)", videos="count(DISTINCT song_id)"))
    )
    payloads_df = read_payloads(spark, tables, "bronze_categories")
    titles_df = (
        deduplicate_entries(
            explode_entries(payloads_df, "category_title", feed=CATEGORIES), CATEGORIES
        )
        .where("category_title IS NOT NULL")
        .groupBy("day", "region", "category_id")
        .agg(*aliased_exprs(title="max_by(category_title, seen_at)"))
    )
    # As-of join via union and forward fill. Each window partition has at most two rows per day.
    as_of_title_expr = "last(title, true) OVER (PARTITION BY region, category_id ORDER BY day) AS category_title"
    return (
        counts_df.unionByName(titles_df, allowMissingColumns=True)
        .selectExpr(
            "day", "region", "category_id", as_of_title_expr, "sightings", "videos"
        )
        .where("sightings IS NOT NULL")
        .selectExpr(
            "*", "sightings / sum(sightings) OVER (PARTITION BY day, region) AS share"
        )
    )
