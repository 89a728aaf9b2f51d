"""Chart history readers for reports.

Parsing payloads is far more expensive than the reports themselves. If the warehouse has a typed
chart history table, reports scan only the columns they need from it and parse only the bronze rows
added since its last update.
"""

from pyspark.sql import DataFrame, SparkSession

from trendmill.feeds import VIDEOS
from trendmill.operators.flatten import serialize_subtrees
from trendmill.operators.sightings import explode_entries, deduplicate_entries
from trendmill.sources.tables import read_payloads
from trendmill.storage import specs
from trendmill.storage.warehouse import Warehouse


def read_entries(spark: SparkSession, location: str, *columns: str) -> DataFrame:
    """Read all video chart entries (see `explode_entries`). The result may contain duplicates."""
    return _load_entries(spark, location, columns)[0]


def read_observations(spark: SparkSession, location: str, *columns: str) -> DataFrame:
    """Read one chart entry per region, run and video (see `deduplicate_entries`)."""
    entries, is_deduplicated = _load_entries(spark, location, columns)
    return entries if is_deduplicated else deduplicate_entries(entries)


def _load_entries(
    spark: SparkSession, location: str, columns: tuple
) -> tuple[DataFrame, bool]:
    """Return the chart entries and whether they are known to be free of duplicates."""
    warehouse = Warehouse(spark, location)
    bronze = warehouse.bronze(VIDEOS)
    history = warehouse.table(specs.CHART_HISTORY)
    if not history.head().number:
        return (
            explode_entries(read_payloads(spark, location, bronze.spec.name), *columns),
            False,
        )
    new_commits = history.unseen_commits(bronze)
    new_entries = serialize_subtrees(
        explode_entries(bronze.written(new_commits), *columns)
    )
    return (
        history.read(internal=True).selectExpr(*new_entries.columns).union(new_entries),
        not new_commits,
    )
