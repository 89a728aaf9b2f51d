"""Reports on the current videos in silver: categories, engagement and duration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.feeds import CATEGORIES, VIDEOS
from trendmill.functions.aggregates import aliased_exprs, total
from trendmill.functions.casts import integer
from trendmill.functions.times import duration_seconds
from trendmill.operators.salted import lookup_join
from trendmill.sources.tables import read_table
from trendmill.storage.keyed import KeyedTable
from trendmill.storage.specs import TableSpec, nullable_columns
from trendmill.storage.warehouse import Warehouse

# Inclusive bounds of the medium duration band, in seconds.
MEDIUM_FROM, MEDIUM_UP_TO = 240, 1_200

VIDEO_CATALOG = TableSpec(
    "gold",
    "videos_with_categories",
    "Current videos with their category, and how well the two could be linked",
    nullable_columns(
        song_id="string",
        region="string",
        title="string",
        channel_id="string",
        song_view_count="bigint",
        category_id="bigint",
        category_title="string",
        category_assignable="boolean",
        link="string",
    ),
    key=("song_id",),
)


def join_categories(videos_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Left join videos to categories on integer ``category_id``; ``link`` is the match status."""
    lookup_df = categories_df.where("category_id IS NOT NULL").selectExpr(
        "category_id AS number",
        "category_title",
        "category_assignable",
        "true AS known",
    )
    keyed_videos_df = videos_df.selectExpr("*", f"{integer('category_id')} AS number")
    match_status_expr = """CASE
        WHEN category_id IS NULL THEN 'missing'
        WHEN number IS NULL THEN 'invalid'
        WHEN known THEN 'matched'
        ELSE 'unknown'
    END"""
    return (
        lookup_join(keyed_videos_df, lookup_df, ["number"], "song_id", "left")
        .withColumns(
            {"link": F.expr(match_status_expr), "category_id": F.expr("number")}
        )
        .drop("number", "known")
    )


def publish_catalog(warehouse: Warehouse) -> KeyedTable:
    """Overwrite the gold catalog from the current silver tables."""
    catalog = warehouse.table(VIDEO_CATALOG)
    videos_df = warehouse.silver(VIDEOS).read()
    categories_df = warehouse.silver(CATEGORIES).read()
    catalog.replace(
        join_categories(videos_df, categories_df).select(VIDEO_CATALOG.names())
    )
    return catalog


def videos_with_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the gold catalog in a sandbox and return it."""
    return publish_catalog(Warehouse.sandbox(spark, tables)).read()


def engagement_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Build a cube of videos, channels, views and like rate by region, category and language.

    ``level`` is the grouping ID: a bitmask of the dimensions aggregated out of a row
    (region = 4, category = 2, language = 1).
    """
    dimensions = ["region", "category_id", "language"]
    has_like_rate = "song_like_count IS NOT NULL AND song_view_count > 0"
    # Pre-aggregate by channel, since the cube expands each input row into eight grouping sets.
    per_channel_df = (
        read_table(spark, tables, "silver_videos")
        .groupBy(
            "region",
            "channel_id",
            *aliased_exprs(
                category_id=integer("category_id"),
                language="lower(substring_index(song_default_language, '-', 1))",
            ),
        )
        .agg(
            *aliased_exprs(
                videos="count(*)",
                views=total("song_view_count"),
                likes=f"sum(IF({has_like_rate}, CAST(song_like_count AS DOUBLE), NULL))",
                rated_views=f"sum(IF({has_like_rate}, CAST(song_view_count AS DOUBLE), NULL))",
            )
        )
    )
    measures = {
        "videos": "sum(videos)",
        "channels": "count(DISTINCT channel_id)",
        "total_views": "try_sum(views)",
        "like_rate": "sum(likes) / sum(rated_views)",
    }
    return (
        per_channel_df.cube(*dimensions)
        .agg(*aliased_exprs(level="CAST(grouping_id() AS INT)", **measures))
        .selectExpr("level", *dimensions, *measures)
    )


def duration_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return video count, total duration and mean views per region and duration band."""
    band_expr = f"""CASE
        WHEN seconds IS NULL THEN 'unknown'
        WHEN seconds = 0 THEN 'zero'
        WHEN seconds < {MEDIUM_FROM} THEN 'short'
        WHEN seconds <= {MEDIUM_UP_TO} THEN 'medium'
        ELSE 'long'
    END"""
    return (
        read_table(spark, tables, "silver_videos")
        .selectExpr("*", f"{duration_seconds('song_duration')} AS seconds")
        .groupBy("region", *aliased_exprs(band=band_expr))
        .agg(
            *aliased_exprs(
                videos="count(*)",
                total_seconds="try_sum(seconds)",
                mean_views="avg(song_view_count)",
            )
        )
    )
