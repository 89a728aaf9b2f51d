"""Forecast next-day view counts with a growth curve fitted to the chart history.

Views grow fast after publication and then level off. The curve stores the median day-over-day
change in log views for each age band. The median minimises absolute error and is robust to
outliers caused by recounts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.functions.aggregates import aliased_exprs
from trendmill.functions.times import hours_between
from trendmill.models.backtest import split_at_last_known_day
from trendmill.runtime import materialize
from trendmill.sources.charts import read_observations

# Cells with fewer examples than this fall back to the next coarser rollup level.
MIN_EXAMPLES = 8
_LOG_AGE = f"ln(1 + greatest({hours_between('published', 'read_at')}, 0))"
# Rollup dimensions, from coarse to fine. A count observed early in the day has longer to grow.
CELL_COLUMNS = {
    "age_band": f"IF(published IS NULL, -1, floor({_LOG_AGE}))",
    "age_step": f"floor(4 * {_LOG_AGE})",
    "part_of_day": "hour(read_at) div 6",
}


def daily_views(observations: DataFrame) -> DataFrame:
    """Return each video's maximum valid view count per day (null if none) and `CELL_COLUMNS`."""
    valid_filter = "FILTER (WHERE song_view_count >= 0)"
    return (
        observations.groupBy("song_id", "day")
        .agg(
            *aliased_exprs(
                views=f"max(song_view_count) {valid_filter}",
                read_at=f"max(seen_at) {valid_filter}",
                published="min(song_published_dt)",
            )
        )
        .select("song_id", "day", "views", *aliased_exprs(**CELL_COLUMNS))
    )


def fit_growth_curve(examples: DataFrame) -> DataFrame:
    """Compute the median growth per rollup cell. ``coarseness`` counts the rolled-up dimensions."""
    growth_expr = "ln(1D + actual_views) - ln(1D + views)"
    return (
        examples.where("actual_views IS NOT NULL")
        .rollup(*CELL_COLUMNS)
        .agg(
            *aliased_exprs(
                coarseness="bit_count(grouping_id())",
                examples="count(*)",
                growth=f"percentile_approx({growth_expr}, 0.5)",
            )
        )
        .where(f"examples >= {MIN_EXAMPLES} OR coarseness = {len(CELL_COLUMNS)}")
    )


def apply_growth_curve(curve: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Add ``predicted_views`` using the finest matching cell, or zero growth if there is none."""
    dimensions = list(CELL_COLUMNS)
    for coarseness in range(len(dimensions)):
        join_keys = dimensions[: len(dimensions) - coarseness]
        level_df = curve.where(f"coarseness = {coarseness}")
        # Safe to broadcast: age bands are logarithmic, so the curve stays at a few hundred rows.
        growth_df = F.broadcast(
            level_df.selectExpr(*join_keys, f"growth AS growth_{coarseness}")
        )
        daily_df = daily_df.join(growth_df, join_keys, "left")
    overall_growth = (
        curve.where(f"coarseness = {len(dimensions)}").select("growth").scalar()
    )
    growth_expr = f"coalesce({', '.join(f'growth_{n}' for n in range(len(dimensions)))}, overall, 0)"
    prediction_expr = f"greatest((1D + views) * exp({growth_expr}) - 1, 0)"
    return daily_df.withColumn("overall", overall_growth).selectExpr(
        "*", f"{prediction_expr} AS predicted_views"
    )


def forecast_views(spark: SparkSession, tables: str) -> DataFrame:
    """Return predicted and actual next-day views for the last day with a known outcome."""
    observations = read_observations(
        spark, tables, "song_view_count", "song_published_dt"
    )
    daily_df = materialize(daily_views(observations), "daily-views")
    next_day = daily_df.selectExpr(
        "song_id", "date_sub(day, 1) AS day", "views AS actual_views"
    )
    examples = daily_df.where("views IS NOT NULL").join(
        next_day, ["song_id", "day"], "left"
    )
    train_df, test_df = split_at_last_known_day(examples, daily_df)
    curve = materialize(fit_growth_curve(train_df), "growth-curve")
    return apply_growth_curve(curve, test_df).select(
        "song_id", "views", "actual_views", "predicted_views"
    )
