"""Extract the chart history in bronze as typed rows by item, region and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trendmill.feeds import VIDEOS, Feed
from trendmill.operators.flatten import serialize_subtrees, explode_typed_items
from trendmill.operators.ranking import SortKey, first_per_key

# Tie-breaker for entries with the same id, region and run.
OBSERVATION_ORDER = (SortKey("position"), SortKey("search_etag"))


def explode_entries(bronze: DataFrame, *columns: str, feed: Feed = VIDEOS) -> DataFrame:
    """Return each item with an id: ``region``, ``seen_at``, ``day``, ``position`` and ``columns``.

    Responses that were loaded twice are not deduplicated. This saves a shuffle and does not affect
    queries about presence or best position.
    """
    selected_columns = [feed.key, "region", "search_etag", *columns]
    time_exprs = [
        "ingestion_timestamp AS seen_at",
        "CAST(ingestion_timestamp AS DATE) AS day",
    ]
    return explode_typed_items(bronze, feed, selected_columns, time_exprs).where(
        f"{feed.key} IS NOT NULL"
    )


def deduplicate_entries(
    entries: DataFrame,
    feed: Feed = VIDEOS,
    order: Sequence[SortKey] = OBSERVATION_ORDER,
    within: Sequence[str] = (),
) -> DataFrame:
    """Keep one entry per region, run and id: by default the lowest position, then smallest etag.

    ``within`` names columns that are functionally dependent on those three. Input already
    partitioned by one of them is not shuffled again, and each task's output is sorted by them.
    """
    # The run determines the day. Including it in the keys lets day filters push down to the scan.
    dedup_keys = list(dict.fromkeys([*within, feed.key, "seen_at", "region", "day"]))
    return serialize_subtrees(first_per_key(entries, dedup_keys, order))
