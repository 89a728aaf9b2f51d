"""HTTP client for sending API requests from executors."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote_plus
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle

# ``raw_json`` holds the response body, even on HTTP errors. Only HTTP errors set ``http_status``.
RESPONSE_COLUMNS = {
    "status": "string",
    "raw_json": "string",
    "error": "string",
    "http_status": "int",
}
ARROW_TYPES = {"string": pa.string(), "int": pa.int32()}
# Retryable HTTP status codes.
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)
RESPONSES_PER_BATCH = 256


def http_get(url: str, timeout_seconds: float) -> str:
    """Send a GET request and return the decoded response body."""
    with urlopen(url, timeout=timeout_seconds) as response:
        return response.read().decode()


@dataclass(frozen=True)
class HttpClient:
    """Fetches URLs, adding the API key only at request time and redacting it from errors."""

    key: str | None = field(repr=False)
    get: Callable[[str, float], str] = http_get
    threads: int = 4
    attempts: int = 3
    timeout_seconds: float = 30
    backoff_seconds: float = 1

    def answer(self, url: str) -> tuple[str, str | None, str | None, int | None]:
        """Fetch the `RESPONSE_COLUMNS` values for a URL, retrying transient errors with backoff."""
        if not self.key:
            return "failed", None, "no API key is set", None
        for attempt in range(max(self.attempts, 1)):
            time.sleep(self.backoff_seconds * (2**attempt - 1))
            try:
                body = self.get(
                    f"{url}&key={quote_plus(self.key)}", self.timeout_seconds
                )
                return "success", body, None, None
            except HTTPError as error:
                failure = (
                    self._masked(_read_error_body(error)),
                    self._masked(str(error)),
                    error.code,
                )
                if error.code not in TRANSIENT_STATUSES:
                    break
            except (OSError, HTTPException, ValueError) as error:
                failure = None, self._masked(str(error)), None
        return "failed", *failure

    def answer_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send requests in small chunks, replacing the ``url`` column with the response columns."""
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                for start in range(0, len(batch), RESPONSES_PER_BATCH):
                    chunk = batch.slice(start, RESPONSES_PER_BATCH)
                    columns = zip(
                        *pool.map(self.answer, chunk["url"].to_pylist()), strict=True
                    )
                    for (name, dtype), values in zip(
                        RESPONSE_COLUMNS.items(), columns, strict=True
                    ):
                        chunk = chunk.append_column(
                            name, pa.array(values, ARROW_TYPES[dtype])
                        )
                    yield chunk.drop_columns(["url"])

    def _masked(self, text: str) -> str:
        return text.replace(quote_plus(self.key), "***").replace(self.key, "***")


def _read_error_body(error: HTTPError) -> str:
    try:
        return error.read().decode(errors="replace")
    except (OSError, HTTPException):
        return ""


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
