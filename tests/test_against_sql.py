"""Compare every query expressible in SQL against DuckDB on three datasets."""

from datetime import datetime

import pytest

from tests.compare import duckdb_result
from trendmill.analytics import catalog, sketches
from trendmill.plans import ingest, refine
from trendmill.reports import REPORTS, WAREHOUSE_ONLY_REPORTS

EXACT_REPORTS = [
    report
    for report in REPORTS.values()
    if not report.__module__.startswith(("trendmill.models", sketches.__name__))
    and report not in WAREHOUSE_ONLY_REPORTS
]
WATERMARK = datetime(2025, 3, 10)
TABLE_LIST = "bronze_videos,bronze_categories,ingestion_audit,api_calls,absent"


@pytest.mark.parametrize(
    ("query", "table", "column"),
    [
        (ingest.ingest_bronze, "ingestion_audit", "id"),
        (refine.refresh_silver, "process_log", "log_id"),
    ],
)
def test_new_ids_are_unique_and_exceed_existing_ids(
    spark, awkward_tables, query, table, column
):
    _, [(max_id,)] = duckdb_result(f"SELECT max({column}) FROM {table}", awkward_tables)
    ids = [row[column] for row in query(spark, awkward_tables).collect()]
    assert len(set(ids)) == len(ids) and min(ids) > max_id
