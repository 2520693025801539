"""Send a DataFrame of requests to the budget service and ingest the responses idempotently."""

import os
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.ranking import last_row_per_group
from ledgerwatch.operators.snapshots import collect_run_ids
from ledgerwatch.session import run_concurrently
from ledgerwatch.sources.endpoints import ENDPOINTS, Endpoint
from ledgerwatch.sources.landed import LandedTable
from ledgerwatch.sources.responses import (
    classify,
    select_effective_responses,
    is_answer,
    read_responses,
)
from ledgerwatch.sources.tables import read_table
from ledgerwatch.sources.workspace import Workspace
from ledgerwatch.tasks import calls

URL_SETTING = "spark.ledgerwatch.service.url"
TOKEN_VARIABLE = "LEDGERWATCH_TOKEN"


@dataclass(frozen=True)
class Service:
    """Connection settings for the budget service.

    `connections` caps concurrent calls to respect the service's rate limit, regardless of cluster
    size. Responses are written in batches of at most `wave_size`, so an interruption loses at most
    one batch. `None` disables either limit. If `recordings` points to a folder of response tables,
    each call also carries the latest response recorded for its request; with `answers_first`, the
    latest successful response takes precedence.
    """

    base_url: str
    token: str = field(repr=False)
    timeout: float = 60
    connections: int | None = 8
    wave_size: int | None = 50_000
    transport: Callable[[calls.GetRequest], calls.HttpReply] = calls.over_http
    recordings: str | None = None
    answers_first: bool = False
    _replies: Mapping[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def __post_init__(self):
        # Validate early: the HTTP client's error for a malformed header would leak the token.
        if not (self.token and self.token.isascii() and self.token.isprintable()):
            raise ValueError("the token must be printable ASCII text")

    @classmethod
    def recorded(cls, folder: str, answers_first: bool = False) -> "Service":
        """Create an offline stub that replays responses from the tables in `folder`."""
        return cls(
            base_url="recorded:",
            token="unused",
            connections=None,
            wave_size=None,
            transport=calls.from_recording,
            recordings=folder,
            answers_first=answers_first,
        )

    @classmethod
    def configured(cls, spark: SparkSession) -> "Service | None":
        """Create a service from the URL in the Spark config and the token in the environment.

        Returns `None` if no URL is configured.
        """
        base_url = spark.conf.get(URL_SETTING, None)
        if not base_url:
            return None
        if not os.environ.get(TOKEN_VARIABLE):
            raise RuntimeError(f"{URL_SETTING} is set, but {TOKEN_VARIABLE} is not")
        return cls(base_url, os.environ[TOKEN_VARIABLE])

    def for_run(self, spark: SparkSession, run_id: int, work: Workspace) -> "Service":
        """Return a service for all fetch steps of one run, valid until the workspace is closed.

        Recorded responses are staged once instead of per step; those of other runs are not parsed.
        """
        if self.recordings is None:
            return self

        def stage_responses(endpoint: Endpoint) -> tuple[str, DataFrame]:
            responses = self.recorded_replies(spark, endpoint)
            if "run_id" in endpoint.request:
                responses = responses.filter(F.col("run_id") == run_id)
            responses = responses.select(
                *endpoint.request, "response_id", "http_status", "body"
            )
            return endpoint.name, work.stage(responses)

        staged = run_concurrently(
            spark, *[partial(stage_responses, endpoint) for endpoint in ENDPOINTS]
        )
        return replace(self, _replies=dict(staged))

    def recorded_replies(self, spark: SparkSession, endpoint: Endpoint) -> DataFrame:
        """Return the recorded response to replay for each request."""
        if endpoint.name in self._replies:
            return self._replies[endpoint.name]
        if self.answers_first:
            classified = read_responses(spark, self.recordings, endpoint).drop(
                "document"
            )
            return select_effective_responses(classified, endpoint)
        responses = read_table(spark, self.recordings, endpoint.table)
        return last_row_per_group(responses, endpoint.request, "response_id")


def _build_url(service: Service, endpoint: Endpoint) -> Column:
    query_params = [
        F.concat(F.lit(f"{parameter}="), F.url_encode(F.col(name).cast("string")))
        for name, parameter in endpoint.parameters.items()
    ]
    url_prefix = f"{service.base_url.rstrip('/')}/{endpoint.name}?"
    return F.concat(F.lit(url_prefix), F.concat_ws("&", *query_params))


def _join_recorded_responses(
    requests: DataFrame, endpoint: Endpoint, service: Service
) -> DataFrame:
    if service.recordings is None:
        return requests.selectExpr(
            "*", "int(NULL) AS recorded_status", "string(NULL) AS recorded_body"
        )
    responses = service.recorded_replies(requests.sparkSession, endpoint).selectExpr(
        *endpoint.request, "http_status AS recorded_status", "body AS recorded_body"
    )
    return requests.join(responses, [*endpoint.request], "left")


def _send_requests(
    requests: DataFrame, endpoint: Endpoint, service: Service
) -> DataFrame:
    """Return the requests with their responses. Each evaluation of the result resends them."""
    prepared = _join_recorded_responses(requests, endpoint, service).select(
        *requests.columns,
        _build_url(service, endpoint).alias("url"),
        "recorded_status",
        "recorded_body",
    )
    if service.connections:
        prepared = prepared.repartition(service.connections, *endpoint.request)
    transport = service.transport
    token = service.token
    timeout = service.timeout

    def make_calls(batches):
        return calls.make_calls(transport, token, timeout, batches)

    request_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in requests.dtypes
    )
    return prepared.mapInArrow(
        make_calls, f"{request_ddl}, fetched_at timestamp, http_status int, body string"
    )


def _waves(
    requests: DataFrame, size: int | None, work: Workspace
) -> Iterator[DataFrame]:
    """Yield batches of at most `size` requests, materialized to keep IDs stable across retries."""
    if size is None:
        yield work.stage(requests)
        return
    spark = requests.sparkSession
    folder = work.new_folder()
    requests.write.option("maxRecordsPerFile", size).parquet(folder)
    for file in sorted(spark.read.schema(requests.schema).parquet(folder).inputFiles()):
        yield spark.read.schema(requests.schema).parquet(
            f"{folder}/{file.rpartition('/')[2]}"
        )


def ingest_responses(
    requests: DataFrame,
    endpoint: Endpoint,
    service: Service,
    folder: str,
    since: datetime | None = None,
    ask_again: bool = False,
) -> None:
    """Send each distinct request with no stored response and append the results to `folder`.

    The landing table uses the layout that all other jobs read. Responses fetched before `since` are
    stale and ignored. Failed calls are stored like any other and are not retried, unless a later
    invocation sets `ask_again` to resend requests without a successful response.

    Other runs and dates before `since` are not scanned: IDs continue from the high-water mark in
    the table's index, which is refreshed at the end.
    """
    table = LandedTable(requests.sparkSession, folder, endpoint)
    table.finish_compaction()
    completed, request_cols = table.rows(since), {
        *endpoint.request,
        *endpoint.parameters,
    }
    typed_cols = [
        F.col(name).cast(data_type)
        for name, data_type in completed.dtypes
        if name in request_cols
    ]
    distinct_requests = requests.select(*typed_cols).distinct()
    first_id = table.index().highest_id("response_id") + 1
    with Workspace(table.spark) as work:
        if table.is_by_run:
            distinct_requests = work.stage(distinct_requests)
            completed = completed.filter(
                F.col("run_id").isin(collect_run_ids(distinct_requests, "run_id"))
            )
        if ask_again:
            completed = classify(completed, endpoint).filter(is_answer())
        completed = completed.select(*endpoint.request).distinct()
        pending = distinct_requests.join(completed, completed.columns, "left_anti")
        pending_with_ids = pending.withColumn(
            "response_id", F.monotonically_increasing_id() + first_id
        )
        for batch in _waves(pending_with_ids, service.wave_size, work):
            table.append(_send_requests(batch, endpoint, service))
    table.index().refresh()
