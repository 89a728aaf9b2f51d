"""Reports on API requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendmill.functions.aggregates import aliased_exprs
from trendmill.functions.documents import item_count
from trendmill.functions.text import error_cause
from trendmill.functions.times import run_id
from trendmill.operators.flatten import DOCUMENT, with_parsed_document
from trendmill.operators.quantiles import exact_quantiles
from trendmill.runtime import spread
from trendmill.sources.api import REQUEST_COLUMNS
from trendmill.sources.tables import read_table
from trendmill.storage import specs
from trendmill.storage.warehouse import Warehouse

# HTTP status codes the API returns when a client exceeds its quota or rate limit.
THROTTLED_STATUSES = (403, 429)


def fetch_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count processed, successful and failed regions, and items received, per run and feed."""

    def with_item_count(responses: DataFrame) -> DataFrame:
        return with_parsed_document(spread(responses)).selectExpr(
            "*", f"{item_count(DOCUMENT)} AS item_count"
        )

    outcomes = _answers(spark, tables, "item_count", with_item_count).selectExpr(
        *REQUEST_COLUMNS, "status = 'success' AS answered", "item_count AS items"
    )
    return (
        outcomes.distinct()
        .groupBy("started_at", "feed")
        .agg(
            *aliased_exprs(
                ingestion_id=run_id("started_at"),
                regions_processed="count(*)",
                regions_successful="count_if(answered)",
                regions_failed="count_if(NOT answered)",
                item_total="sum(IF(answered, items, 0))",
            )
        )
    )


def fetch_error_causes(spark: SparkSession, tables: str) -> DataFrame:
    """Count failed requests per feed and cause, such as an exhausted quota or an invalid region."""
    outcomes = _answers(spark, tables, "error", lambda responses: responses)
    failures = outcomes.where("status <> 'success'")
    return (
        failures.selectExpr(*REQUEST_COLUMNS, f"{error_cause('error')} AS cause")
        .distinct()
        .groupBy("feed", "cause")
        .agg(
            *aliased_exprs(
                failures="count(*)",
                runs="count(DISTINCT started_at)",
                regions="count(DISTINCT region)",
                first_run="min(started_at)",
                last_run="max(started_at)",
            )
        )
    )


def api_refusals(spark: SparkSession, tables: str) -> DataFrame:
    """Return the requests the API rejected during ingestion, with their HTTP status and reason."""
    rejected = read_table(spark, tables, "fetch_outcomes").where(
        "http_status IS NOT NULL"
    )
    return rejected.select(*REQUEST_COLUMNS, "http_status", "reason", "message")


def api_call_health(spark: SparkSession, tables: str) -> DataFrame:
    """Report calls, errors, throttling, cache hits and exact latency quantiles per feed and day."""
    calls = read_table(spark, tables, "api_calls").selectExpr(
        "*", "CAST(created_at AS DATE) AS day", "nanvl(latency_ms, NULL) AS latency"
    )
    return exact_quantiles(
        calls,
        ["feed", "day"],
        "latency",
        {"median_ms": 0.5, "p95_ms": 0.95},
        sums={
            "calls": "1",
            "unanswered": "IF(http_status IS NULL, 1, 0)",
            "errors": "IF(http_status >= 400, 1, 0)",
            "throttled": f"IF(http_status IN {THROTTLED_STATUSES}, 1, 0)",
            "cache_hits": "IF(cached, 1, 0)",
        },
    )


def _answers(
    spark: SparkSession,
    location: str,
    column: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each request's status and ``column``, which ``transform`` adds to recorded responses.

    If ``location`` is a warehouse, union the fetch outcomes stored during ingestion with the
    recorded responses of runs that were not ingested.
    """
    columns = [*REQUEST_COLUMNS, "status", column]
    warehouse = Warehouse(spark, location)
    if not warehouse.is_set_up():
        return transform(read_table(spark, location, specs.API_RESPONSES.name)).select(
            columns
        )
    outcomes = warehouse.table(specs.FETCH_OUTCOMES).read().select(columns)
    responses = transform(warehouse.table(specs.API_RESPONSES).read()).select(columns)
    return outcomes.union(
        responses.join(outcomes.select("started_at").distinct(), "started_at", "anti")
    )
