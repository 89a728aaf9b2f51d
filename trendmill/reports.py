"""Registry of reports and models to run by name. Each takes a session and a table location."""

from collections.abc import Mapping
from datetime import datetime
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from trendmill.analytics import (
    catalog,
    channels,
    charts,
    history,
    regions,
    sketches,
    tags,
)
from trendmill.models import category, forecast, segments, survival
from trendmill.monitoring import fetches, freshness, ledger, merges, quality, reconcile
from trendmill.runtime import UsageError
from trendmill.storage.warehouse import Warehouse

REPORTS = {
    report.__name__: report
    for report in (
        fetches.fetch_counts,
        fetches.fetch_error_causes,
        fetches.api_refusals,
        fetches.api_call_health,
        freshness.layer_freshness,
        freshness.bronze_load_delays,
        freshness.region_coverage_gaps,
        ledger.last_watermarks,
        ledger.recent_watermarks,
        ledger.sync_summary,
        ledger.watermark_chain_check,
        ledger.sync_outages,
        merges.task_history,
        merges.process_log_history,
        merges.process_log_health,
        reconcile.reconcile_bronze_landing,
        reconcile.reconcile_bronze_silver,
        reconcile.reconcile_audit_bronze,
        quality.validate_envelopes,
        quality.payload_schema_profile,
        quality.silver_column_profile,
        history.video_metadata_history,
        history.category_history,
        charts.top_videos_daily,
        charts.view_velocity,
        charts.chart_movement,
        charts.time_to_trend,
        charts.category_share_daily,
        regions.region_overlap,
        regions.region_spread,
        catalog.engagement_cube,
        catalog.duration_profile,
        channels.channel_leaderboard,
        channels.channel_rolling_reach,
        channels.channel_networks,
        tags.tag_stats,
        tags.tag_pairs,
        tags.rising_tags,
        tags.tag_centrality,
        sketches.approx_distinct_reach,
        sketches.approx_view_quantiles,
        sketches.approx_frequent_tags,
        category.predict_category,
        survival.predict_chart_survival,
        forecast.forecast_views,
        segments.cluster_channels,
    )
}
# These reports read job logs, which exist in a warehouse but not in a plain folder of tables.
WAREHOUSE_ONLY_REPORTS = (fetches.api_refusals, merges.task_history)


def run_report(
    spark: SparkSession, location: str, name: str, params: Mapping[str, str]
) -> DataFrame:
    """Run the named report, converting string parameters to their annotated types."""
    if (
        REPORTS[name] in WAREHOUSE_ONLY_REPORTS
        and not Warehouse(spark, location).is_set_up()
    ):
        raise UsageError(f"{name} needs a warehouse, and {location} is none")
    hints = list(get_type_hints(REPORTS[name]).items())[2:-1]
    types = {parameter: (get_args(hint) or [hint])[0] for parameter, hint in hints}
    if unknown := params.keys() - types.keys():
        raise UsageError(f"{name} has no parameter {', '.join(sorted(unknown))}")
    kwargs = {
        key: (
            datetime.fromisoformat(value)
            if types[key] is datetime
            else types[key](value)
        )
        for key, value in params.items()
    }
    return REPORTS[name](spark, location, **kwargs)
