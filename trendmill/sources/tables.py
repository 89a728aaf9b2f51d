"""Read tables by name from a warehouse or a folder of ``NAME.parquet`` tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from trendmill.feeds import FEEDS
from trendmill.runtime import UsageError, spread
from trendmill.storage import specs
from trendmill.storage.warehouse import Warehouse


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a declared table from a warehouse or a plain folder, so reports work with either."""
    spec = specs.SPECS_BY_NAME[name]
    warehouse = Warehouse(spark, location)
    if not warehouse.is_set_up():
        return spark.read.schema(spec.ddl()).parquet(f"{location}/{name}.parquet")
    if spec in specs.INPUT_TABLES and not warehouse.table(spec).exists():
        raise UsageError(
            f"{location} has no table {name}; no job writes it, so take one over"
        )
    return warehouse.table(spec).read()


def read_payloads(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table with enough partitions to parse its payloads across the available cores."""
    return spread(read_table(spark, location, name))


def read_layer(
    spark: SparkSession, location: str, layer: str, *columns: str
) -> DataFrame:
    """Union the ``bronze`` or ``landing`` tables of all feeds, adding a ``feed`` name column."""
    feed_dfs = (
        read_table(spark, location, f"{layer}_{feed.name}").selectExpr(
            f"'{feed.name}' AS feed", *columns
        )
        for feed in FEEDS
    )
    return reduce(DataFrame.union, feed_dfs)
