"""Download monthly archives from the game service."""

import http.client
import itertools
import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rookery import __version__
from rookery.operators.archives import validate_responses
from rookery.operators.keyed import anti_join_on_keys
from rookery.operators.requests import normalize_requests
from rookery.schemas import RESPONSES_SCHEMA
from rookery.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)
from rookery.sources.tables import Table

HttpResponse = tuple[int | None, str | None]

_ARCHIVE_KEYS = ["username", "year", "month"]


def http_get(url: str, timeout_seconds: float) -> HttpResponse:
    """Send a GET request and return its status and body; both are None if no response was received."""
    request = urllib.request.Request(
        url, headers={"User-Agent": f"rookery/{__version__}"}
    )
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class GameService:
    """Client for the game service, with concurrency and retry settings.

    Attributes:
        concurrency: maximum number of concurrent requests across the cluster.
        archives_per_task: approximate number of responses per task between commits, which limits how
            much is downloaded again if an executor is lost.
        retry_wait_seconds: delay before failed archives are retried.
        get: sends one request; override it to add authentication or a proxy.
    """

    base_url: str
    concurrency: int = 8
    archives_per_task: int = 2000
    timeout_seconds: float = 30
    retries: int = 2
    retry_wait_seconds: float = 300
    get: Callable[[str, float], HttpResponse] = http_get

    def fetch(self, username: str, year: str, month: str) -> HttpResponse:
        """Fetch one archive without retrying."""
        username, year, month = (
            quote(value, safe="") for value in (username, year, month)
        )
        return self.get(
            f"{self.base_url.rstrip('/')}/player/{username}/games/{year}/{month}",
            self.timeout_seconds,
        )


def download_archives(
    requests: DataFrame,
    service: GameService,
    responses: Table,
    first_id: int | None = None,
) -> DataFrame:
    """Fetch the requested archives, append all responses, including failures, to ``responses``, and return them.

    Requests are deduplicated by archive, keeping the highest request id. Each pass is committed
    before its failures are retried, so no task sleeps. To resume an interrupted download, pass its
    first ``fetch_id`` as ``first_id``: archives fetched successfully since then are skipped.
    """

    def read_responses_since(fetch_id: int) -> DataFrame:
        return responses.read().where(F.col("fetch_id") >= fetch_id)

    valid_requests = normalize_requests(requests).where("valid")
    pending = valid_requests.groupBy(*_ARCHIVE_KEYS).agg(
        F.max("request_id").alias("request_id")
    )
    next_id = responses.next_id("fetch_id")
    first_id = next_id if first_id is None else first_id
    if first_id < next_id:
        pending = anti_join_on_keys(
            pending,
            validate_responses(read_responses_since(first_id)).where(F.isnull("error")),
            _ARCHIVE_KEYS,
        )

    for attempt in range(1 + service.retries):
        archives, metrics = materialize_with_metrics(
            pending, "archives", archives=F.count("*")
        )
        if not metrics["archives"]:
            break
        if attempt:
            time.sleep(service.retry_wait_seconds)
        attempt_first_id = next_id
        next_id = _fetch_in_batches(
            archives, metrics["archives"], service, responses, next_id
        )
        delete_materialized(archives)
        pending = (
            validate_responses(read_responses_since(attempt_first_id))
            .where(F.isnotnull("error"))
            .select("request_id", *_ARCHIVE_KEYS)
        )
    return read_responses_since(first_id)


def _fetch_in_batches(
    archives: DataFrame,
    num_archives: int,
    service: GameService,
    responses: Table,
    next_id: int,
) -> int:
    """Fetch each archive once, committing after every batch, and return the next unused ``fetch_id``."""
    num_batches = math.ceil(
        num_archives / (service.concurrency * service.archives_per_task)
    )
    batched = archives.withColumn(
        "wave", F.pmod(F.xxhash64(*_ARCHIVE_KEYS), F.lit(num_batches))
    )
    batched = materialize(batched.repartition("wave"), "waves", split_by=["wave"])
    for batch_index in range(num_batches):
        batch = batched.where(F.col("wave") == batch_index).drop("wave")
        (last_id,) = (
            responses.append(_fetch_once(batch, service, next_id))
            .agg(F.max("fetch_id"))
            .first()
        )
        next_id = next_id if last_id is None else last_id + 1
    delete_materialized(batched)
    return next_id


def _fetch_once(archives: DataFrame, service: GameService, first_id: int) -> DataFrame:
    """Fetch each archive once, using ``service.concurrency`` tasks that each send requests sequentially."""
    arrow_schema = to_arrow_schema(RESPONSES_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch_ids = itertools.count(
            first_id + TaskContext.get().partitionId(), service.concurrency
        )
        for batch in batches:
            for archive in batch.to_pylist():
                status, body = service.fetch(*(archive[name] for name in _ARCHIVE_KEYS))
                now = datetime.now(UTC).replace(tzinfo=None)
                response = {
                    "fetch_id": next(fetch_ids),
                    "fetched_at": now,
                    "http_status": status,
                    "body": body,
                }
                # A body can be several megabytes, so yield each response instead of buffering.
                yield pa.RecordBatch.from_pylist([archive | response], arrow_schema)

    return archives.repartition(service.concurrency, "request_id").mapInArrow(
        fetch_partition, RESPONSES_SCHEMA
    )
