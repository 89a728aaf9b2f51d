"""Video API sources: live HTTPS requests or replay of recorded responses."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import urlencode

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.feeds import FEEDS
from trendmill.runtime import UsageError
from trendmill.sources.http_client import RESPONSE_COLUMNS, HttpClient

API_ROOT = "https://www.googleapis.com/youtube/v3"
API_KEY_VARIABLE = "TRENDMILL_API_KEY"
REQUEST_COLUMNS = ["started_at", "feed", "region"]


class VideoApi(Protocol):
    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return one row per request with `RESPONSE_COLUMNS` added.

        Failed requests are returned as rows instead of raising an exception.
        """


@dataclass(frozen=True)
class RecordedApi:
    """Serves requests from a table of recorded responses, for backfills and test runs.

    Only responses within the time range of the requested runs are sorted and shuffled.
    """

    responses: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        time_bounds = (
            requests.agg(agg_func("started_at")).scalar() for agg_func in (F.min, F.max)
        )
        recorded = self.responses.where(F.col("started_at").between(*time_bounds))
        # Force a sort-merge join: compressed payloads can look small enough to broadcast.
        deduplicated = recorded.dropDuplicates(REQUEST_COLUMNS).hint("merge")
        return requests.join(deduplicated, REQUEST_COLUMNS, "left").selectExpr(
            *REQUEST_COLUMNS,
            "coalesce(status, 'failed') AS status",
            "raw_json",
            "IF(status IS NULL, 'no response', error) AS error",
            "CAST(NULL AS INT) AS http_status",
        )


@dataclass(frozen=True)
class LiveApi:
    """Sends requests from the executors, using ``tasks`` partitions to limit load on the API.

    Every action on the returned DataFrame calls the API again, so materialize it before reuse.
    """

    client: HttpClient = field(
        default_factory=lambda: HttpClient(os.environ.get(API_KEY_VARIABLE))
    )
    root: str = API_ROOT
    tasks: int = 4

    def require_key(self) -> LiveApi:
        if not self.client.key:
            raise UsageError(f"Set {API_KEY_VARIABLE} to fetch from the live API")
        return self

    def fetch(self, requests: DataFrame) -> DataFrame:
        feed_urls = (
            F.when(
                F.col("feed") == feed.name,
                f"{self.root}/{feed.endpoint}?{urlencode(feed.parameters)}&regionCode=",
            )
            for feed in FEEDS
        )
        url = F.concat(F.coalesce(*feed_urls), F.url_encode("region"))
        output_fields = (
            *requests.select(REQUEST_COLUMNS).dtypes,
            *RESPONSE_COLUMNS.items(),
        )
        return (
            requests.repartition(self.tasks, *REQUEST_COLUMNS)
            .select(*REQUEST_COLUMNS, url.alias("url"))
            .mapInArrow(self.client.answer_all, ", ".join(map(" ".join, output_fields)))
        )
