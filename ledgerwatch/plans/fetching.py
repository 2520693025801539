"""Ingestion from the budget API. Responses are landed before any downstream processing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import defaults
from ledgerwatch.functions.dates import get_fiscal_period
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.ranking import last_row_per_group
from ledgerwatch.operators.shaping import union_all
from ledgerwatch.plans import tracing
from ledgerwatch.plans.extracts import commitment_extract
from ledgerwatch.plans.watchlist import plan_expense_requests
from ledgerwatch.session import run_concurrently, create_work_dir
from ledgerwatch.sources import folders
from ledgerwatch.sources.endpoints import (
    COMMITMENTS,
    ENDPOINTS,
    EXPENSES,
    PAYABLES,
    SETTLEMENTS,
    Endpoint,
)
from ledgerwatch.sources.landed import LandedTable
from ledgerwatch.sources.responses import (
    explode_expected_pages,
    classify,
    select_effective_responses,
    is_failed_response,
    is_answer,
    get_listing_page_counts,
    read_raw_responses,
    read_responses,
    with_parsed_document,
    with_typed_records,
)
from ledgerwatch.sources.rest import URL_SETTING, Service, ingest_responses
from ledgerwatch.sources.runs import Run, in_runs, read_runs
from ledgerwatch.sources.sinks import stage
from ledgerwatch.sources.stored import StoredTable
from ledgerwatch.sources.tables import read_table, read_table_or_empty
from ledgerwatch.sources.workspace import Workspace


def _build_settlement_requests(codes: DataFrame, year: str, company: str) -> DataFrame:
    return codes.select(
        "cod_empenho",
        F.lit(year).alias("ano_empenho"),
        F.lit(company).alias("cod_empresa"),
    )


def fetch_commitment_pages(
    creditors: DataFrame, run: Run, service: Service, landing_dir: str
) -> DataFrame:
    """Ingest each creditor's first page, then the remaining pages, and return the run's pages."""
    spark = creditors.sparkSession
    year, month = get_fiscal_period(run.started_at)
    period = {"ano_empenho": F.lit(year), "mes_empenho": F.lit(month)}

    def read_landed_pages() -> DataFrame:
        return read_responses(spark, landing_dir, COMMITMENTS).filter(in_runs([run]))

    first_page_columns = {"run_id": F.lit(run.run_id), "num_pagina": F.lit(1), **period}
    ingest_responses(
        creditors.withColumns(first_page_columns), COMMITMENTS, service, landing_dir
    )
    expected_pages = explode_expected_pages(
        get_listing_page_counts(read_landed_pages())
    )
    ingest_responses(
        expected_pages.withColumns(period), COMMITMENTS, service, landing_dir
    )
    return read_landed_pages()


def fetch_trace(
    commitments: DataFrame, run: Run, company: str, service: Service, landing_dir: str
) -> None:
    """Ingest the commitments' settlements, then the results of the four payable search types.

    These requests have no run ID, so responses that landed before the run started are refetched.
    If a creditor-wide search gets no valid response, the creditor is reported and its filtered
    searches are skipped.
    """
    spark = commitments.sparkSession
    since = run.started_at
    year, _ = get_fiscal_period(since)
    codes = tracing.get_commitment_codes(commitments)
    ingest_responses(
        _build_settlement_requests(codes, year, company),
        SETTLEMENTS,
        service,
        landing_dir,
        since,
    )
    valid_responses = tracing.read_settlement_responses(
        spark, landing_dir, year, company
    )
    settlements = tracing.get_settlements(commitments, valid_responses)
    searches = tracing.build_payable_searches(commitments, settlements, year)
    ingest_responses(
        searches.filter("route = 'creditor'"), PAYABLES, service, landing_dir, since
    )
    responses = (
        LandedTable(spark, landing_dir, PAYABLES)
        .rows(since)
        .filter(tracing.is_creditor_wide())
    )
    valid_responses = classify(responses, PAYABLES).filter(is_answer())
    traceable = tracing.find_traceable_creditors(
        commitments, valid_responses, landing_dir
    )
    ingest_responses(
        join_lookup(searches, traceable, ["cnpj"], "left_semi"),
        PAYABLES,
        service,
        landing_dir,
        since,
    )


def _read_request_outcomes(
    spark: SparkSession,
    landing_dir: str,
    run: Run,
    service: Service,
    endpoint: Endpoint,
) -> DataFrame:
    """Read the outcome of each of a run's requests to one endpoint from the landed responses."""
    table = LandedTable(spark, landing_dir, endpoint)
    landed = (
        table.rows().filter(in_runs([run]))
        if table.is_by_run
        else table.rows(run.started_at)
    )
    request_columns = [
        name
        for name in landed.columns
        if name in {*endpoint.request, *endpoint.parameters}
    ]
    responses = select_effective_responses(classify(landed, endpoint), endpoint)
    if service.recordings:
        recorded = service.recorded_replies(spark, endpoint)
        recorded = recorded.select(*endpoint.request, "response_id")
        responses = responses.drop("response_id").join(
            recorded, [*endpoint.request], "left"
        )
    return responses.select(
        F.lit(endpoint.name).alias("endpoint"),
        F.array(*[F.col(name).cast("string") for name in request_columns]).alias(
            "parameters"
        ),
        "response_id",
        F.expr("if(response_id IS NULL, 'missing', outcome) AS outcome"),
        "records",
    )


def rest_fetch_live(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    service: Service | None = None,
    company: str = defaults.COMPANY,
) -> DataFrame:
    """Fetch the latest run's expenses, commitments, settlements and payables in dependency order.

    `service` defaults to the one configured on the session; the job fails if neither is set.
    Creditors with no fetched commitments are traced from their stored snapshot, if any.

    Returns one row per request with its `parameters`, response ID, outcome and `records` count.
    When replaying recorded responses, the ID is the recorded one, and requests with no recording
    are marked 'missing'.
    """
    output_dir = output_dir or create_work_dir(spark, "rest_fetch")
    service = service or Service.configured(spark)
    if service is None:
        raise ValueError(
            f"set {URL_SETTING} to the service's address, or run rehearse_fetch"
        )
    runs = read_runs(spark, input_dir)
    if not runs:
        raise ValueError("extraction_runs names no run to fetch")
    run = runs[-1]
    watchlist = read_table(spark, input_dir, "watchlist")
    keys = ["cnpj", "cod_empenho", "cod_processo"]
    history = StoredTable(spark, input_dir, "commitments")
    if folders.exists(spark, history.path):
        stored = history.latest().select(*keys)
    else:
        stored = read_table_or_empty(spark, input_dir, "stored_commitments").select(
            *keys
        )

    def fetch_expenses(service: Service) -> None:
        requests = plan_expense_requests(watchlist, run.started_at)
        ingest_responses(
            requests.withColumn("run_id", F.lit(run.run_id)),
            EXPENSES,
            service,
            output_dir,
        )

    def fetch_commitments(service: Service) -> None:
        creditors = watchlist.select("cnpj").union(stored.select("cnpj"))
        pages = fetch_commitment_pages(creditors, run, service, output_dir)
        with Workspace(spark) as workspace:
            typed_pages = workspace.stage(with_typed_records(pages, COMMITMENTS))
            fetched = workspace.stage(
                commitment_extract(typed_pages, watchlist, [run]).select(*keys)
            )
            fallback = join_lookup(
                stored, fetched.select("cnpj").distinct(), ["cnpj"], "left_anti"
            )
            commitments = fetched.unionByName(workspace.stage(fallback))
            fetch_trace(commitments, run, company, service, output_dir)

    with Workspace(spark) as response_workspace:
        run_service = service.for_run(spark, run.run_id, response_workspace)
        if run_service.connections:
            fetch_expenses(run_service)
            fetch_commitments(run_service)
        else:
            run_concurrently(
                spark,
                partial(fetch_expenses, run_service),
                partial(fetch_commitments, run_service),
            )
        outcomes = [
            _read_request_outcomes(spark, output_dir, run, run_service, endpoint)
            for endpoint in ENDPOINTS
        ]
        return stage(union_all(outcomes))


def rehearse_fetch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    company: str = defaults.COMPANY,
) -> DataFrame:
    """Run every step of `rest_fetch_live`, replaying landed responses instead of calling the API.

    Each request gets its valid recorded response, falling back to the latest recorded one.
    Requests with no recording get no response.
    """
    if output_dir and folders.is_same_path(spark, output_dir, input_dir):
        raise ValueError("a rehearsal must not land among real responses")
    service = Service.recorded(input_dir, answers_first=True)
    return rest_fetch_live(spark, input_dir, output_dir, service, company)


def rest_fetch_recorded(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: str = defaults.FISCAL_YEAR,
    company: str = defaults.COMPANY,
) -> DataFrame:
    """Fetch settlements for all current commitments by replaying recorded responses.

    Returns the outcome of each request, with the response body if the fetch succeeded.
    """
    output_dir = output_dir or create_work_dir(spark, "rest_fetch")
    codes = tracing.get_commitment_codes(
        tracing.read_current_commitments(spark, input_dir)
    )
    requests = _build_settlement_requests(codes, year, company).distinct()
    ingest_responses(requests, SETTLEMENTS, Service.recorded(input_dir), output_dir)

    outcome = (
        F.when(F.col("http_status").isNull(), "no_reply")
        .when(is_failed_response(), "http_error")
        .when(F.col("document").isNull(), "bad_json")
        .otherwise("fetched")
    )
    landed = read_raw_responses(spark, output_dir, SETTLEMENTS)
    latest_responses = last_row_per_group(
        landed, SETTLEMENTS.request, "response_id"
    ).join(requests, [*SETTLEMENTS.request], "left_semi")
    return with_parsed_document(latest_responses).select(
        "cod_empenho",
        outcome.alias("outcome"),
        "http_status",
        F.when(outcome == "fetched", F.col("body")).alias("body"),
    )
