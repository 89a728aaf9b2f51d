"""SCD Type 2 history of videos and categories, for which silver keeps only the current state."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.feeds import CATEGORIES
from trendmill.operators.flatten import serialize_subtrees
from trendmill.operators.ranking import SortKey, first_per_key
from trendmill.operators.sightings import (
    OBSERVATION_ORDER,
    explode_entries,
    deduplicate_entries,
)
from trendmill.operators.versions import build_scd2_versions
from trendmill.sources.charts import read_entries
from trendmill.sources.tables import read_payloads


def video_metadata_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the SCD Type 2 history of each video's title, tags and category.

    If regions conflict within a run, the region that sorts first takes precedence.
    """
    tracked_columns = ("title", "song_tags", "category_id")
    entries_df = read_entries(spark, tables, *tracked_columns)
    deduplicated_df = first_per_key(
        entries_df, ["song_id", "seen_at"], [SortKey("region"), *OBSERVATION_ORDER]
    )
    return build_scd2_versions(
        serialize_subtrees(deduplicated_df), ["song_id"], "seen_at", tracked_columns
    )


def category_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the SCD Type 2 history of each category's title and assignable flag per region."""
    tracked_columns = ("category_title", "category_assignable")
    payloads_df = read_payloads(spark, tables, "bronze_categories")
    deduplicated_df = deduplicate_entries(
        explode_entries(payloads_df, *tracked_columns, feed=CATEGORIES), CATEGORIES
    )
    return build_scd2_versions(
        deduplicated_df, ["region", "category_id"], "seen_at", tracked_columns
    )
