"""Reports on the completeness and freshness of the loaded data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from trendmill.functions.aggregates import aliased_exprs
from trendmill.functions.casts import utc_time
from trendmill.functions.times import hours_between, seconds_between, time_bucket_start
from trendmill.operators.quantiles import exact_quantiles
from trendmill.sources.tables import read_layer

LOAD_INTERVAL_HOURS = 6
# Per-layer SQL expression for the start time of the run that fetched a row.
RUN_TIME_BY_LAYER = {
    "bronze": "ingestion_timestamp",
    "landing": utc_time("ingestion_timestamp"),
    "silver": "ingestion_time",
}


def layer_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest run per feed and layer, and its lag behind that feed's freshest layer."""
    layer_dfs = (
        read_layer(
            spark, tables, layer, f"'{layer}' AS layer", f"{run_time} AS run_time"
        )
        for layer, run_time in RUN_TIME_BY_LAYER.items()
    )
    latest_feed_run = "max(newest_run) OVER (PARTITION BY feed)"
    return (
        reduce(DataFrame.union, layer_dfs)
        .groupBy("feed", "layer")
        .agg(*aliased_exprs(row_count="count(*)", newest_run="max(run_time)"))
        .selectExpr(
            "*", f"{hours_between('newest_run', latest_feed_run)} AS hours_behind"
        )
    )


def bronze_load_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Report responses loaded per feed and day, and the delay in seconds from run start to load.

    A load is late if the next run was due before it was stored.
    """
    loads = read_layer(
        spark,
        tables,
        "bronze",
        "CAST(ingestion_timestamp AS DATE) AS day",
        f"{seconds_between('ingestion_timestamp', 'created_at')} AS delay",
    )
    return exact_quantiles(
        loads,
        ["feed", "day"],
        "delay",
        {"median_seconds": 0.5, "p99_seconds": 0.99, "max_seconds": 1.0},
        sums={
            "loads": "1",
            "undated_loads": "IF(delay IS NULL, 1, 0)",
            "late_loads": f"IF(delay > {LOAD_INTERVAL_HOURS} * 3600, 1, 0)",
        },
    )


def region_coverage_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps of consecutive six-hour slots in which a region's feed was not loaded.

    A feed is expected from its first load until the latest load across all feeds and regions.
    """
    slot_interval = f"INTERVAL {LOAD_INTERVAL_HOURS} HOURS"
    loads = read_layer(
        spark, tables, "bronze", "region", "ingestion_timestamp"
    ).selectExpr(
        "feed",
        "region",
        f"{time_bucket_start('ingestion_timestamp', LOAD_INTERVAL_HOURS)} AS slot",
    )
    coverage_end = loads.selectExpr(f"max(slot) + {slot_interval}").scalar()
    # After deduplication, each window partition has at most four rows per calendar day.
    next_slot_expr = (
        "lead(slot) OVER (PARTITION BY feed, region ORDER BY slot) AS next_slot"
    )
    return (
        loads.distinct()
        .selectExpr("*", next_slot_expr)
        .withColumn("horizon", coverage_end)
        .selectExpr(
            "*",
            f"slot + {slot_interval} AS gap_start",
            "coalesce(next_slot, horizon) AS gap_end",
        )
        .where("gap_start < gap_end")
        .selectExpr(
            "feed",
            "region",
            "gap_start",
            "gap_end",
            f"CAST({hours_between('gap_start', 'gap_end')} / {LOAD_INTERVAL_HOURS} AS BIGINT)"
            " AS missed_slots",
            "next_slot IS NULL AS ongoing",
        )
    )
