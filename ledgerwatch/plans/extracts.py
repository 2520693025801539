"""Budget and commitment snapshots built from landed responses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.functions.codes import commitment_budget_key, mask_case
from ledgerwatch.functions.money import budget_balance
from ledgerwatch.functions.text import or_empty
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.labels import label_by_codes
from ledgerwatch.operators.shaping import order_columns, union_all, drop_map_keys
from ledgerwatch.plans.watchlist import quarantine_unflagged, watched_lines
from ledgerwatch.schemas import (
    ATTACHMENT_PREFIX,
    REQUEST_CODES,
    SNAPSHOT_SCHEMAS,
    DEFAULT_ATTACHMENT_KEYS,
)
from ledgerwatch.session import run_concurrently, create_work_dir
from ledgerwatch.sources.endpoints import COMMITMENTS, EXPENSES, Endpoint
from ledgerwatch.sources.responses import (
    LISTING_KEY,
    explode_expected_pages,
    explode_response_records,
    select_effective_responses,
    is_answer,
    get_listing_page_counts,
    materialize_page_outcomes,
    read_responses,
    get_rejected_responses,
    pivot_dynamic_fields,
    with_typed_records,
)
from ledgerwatch.sources.runs import Run, in_runs, landed_runs, run_ids, run_start_time
from ledgerwatch.sources.sinks import (
    read_or_empty,
    write_clustered,
    write_runs,
    write_snapshots,
)
from ledgerwatch.sources.tables import read_table
from ledgerwatch.sources.workspace import Workspace


def snapshots_path(output_dir: str, dataset: str) -> str:
    """Return the path of a dataset's published snapshots, which are partitioned by run."""
    return f"{output_dir}/{dataset}/snapshots"


def read_snapshots(spark: SparkSession, output_dir: str, dataset: str) -> DataFrame:
    """Read a dataset's published snapshots with the declared schema; empty if none exist yet."""
    return read_or_empty(
        spark, snapshots_path(output_dir, dataset), SNAPSHOT_SCHEMAS[dataset]
    )


def budget_extract(
    responses: DataFrame, watchlist: DataFrame, runs: list[Run]
) -> DataFrame:
    """Return one row per run, watched line and response record, including dynamic fields.

    `responses` must come from `with_typed_records`, which avoids casting a record again for each
    line that shares it.
    """
    expenses = explode_response_records(responses, EXPENSES)
    return (
        join_lookup(watched_lines(watchlist), expenses, [*REQUEST_CODES])
        .drop(*REQUEST_CODES)
        .withColumns(
            {
                "saldo_dotacao": budget_balance(),
                "data_hora_extracao": run_start_time(runs),
            }
        )
    )


def commitment_extract(
    pages: DataFrame, watchlist: DataFrame, runs: list[Run]
) -> DataFrame:
    """Return one row per commitment record, with its budget key, formatted case number and labels.

    `pages` must come from `with_typed_records`. Only pages within a listing's reported page count
    are used. Default attachment keys become columns; all other dynamic fields stay in maps.
    """
    records = join_lookup(
        explode_response_records(pages, COMMITMENTS),
        get_listing_page_counts(pages),
        LISTING_KEY,
    )
    in_range = records.filter(F.col("num_pagina").between(1, F.col("last_page"))).drop(
        "last_page"
    )
    items = in_range.withColumns(
        {
            "dotacao_completa": commitment_budget_key(),
            "cod_processo": mask_case("cod_processo"),
            **{
                ATTACHMENT_PREFIX + key: F.col("attachments")[key]
                for key in DEFAULT_ATTACHMENT_KEYS
            },
            "attachments": drop_map_keys("attachments", DEFAULT_ATTACHMENT_KEYS),
            "data_hora_extracao": run_start_time(runs),
        }
    )
    agency = or_empty("cod_orgao")
    project = or_empty("cod_projeto_atividade")
    return label_by_codes(items, watchlist, agency, project).drop("matched_by")


def get_expense_outcomes(
    responses: DataFrame, watchlist: DataFrame, runs: list[Run]
) -> DataFrame:
    """Return the outcome of each request required by a creditor's watched lines, per run."""
    requests = watched_lines(watchlist).select("cnpj", *REQUEST_CODES).distinct()
    return _with_outcome(
        requests.withColumn("run_id", F.explode(run_ids(runs))), responses, EXPENSES
    )


def get_page_outcomes(pages: DataFrame) -> DataFrame:
    """Return the outcome of each listing's first page and of the remaining pages it reports."""
    first_pages = pages.select(*LISTING_KEY, F.lit(1).alias("num_pagina")).distinct()
    expected_pages = explode_expected_pages(get_listing_page_counts(pages)).select(
        *COMMITMENTS.request
    )
    return _with_outcome(
        first_pages.union(expected_pages.filter("num_pagina > 1")), pages, COMMITMENTS
    )


def _with_outcome(
    requests: DataFrame, responses: DataFrame, endpoint: Endpoint
) -> DataFrame:
    """Add each request's `outcome` ('missing' if no response landed) and `records` count."""
    effective_responses = select_effective_responses(responses, endpoint).select(
        *endpoint.request, "outcome", "records"
    )
    outcomes = join_lookup(requests, effective_responses, endpoint.request, "left")
    return outcomes.fillna({"outcome": "missing", "records": 0})


def _read_run_responses(
    spark: SparkSession, input_dir: str, endpoint: Endpoint, runs: list[Run]
) -> DataFrame:
    return read_responses(spark, input_dir, endpoint).filter(in_runs(runs))


@dataclass(frozen=True)
class SnapshotPublisher:
    """Writes each run's snapshots, rejected responses and unanswered requests.

    Attributes:
        complete_only: Skip a creditor's snapshot for any run in which it has an unanswered
            request, so that missing rows cannot reappear later as false additions.
        withdraws: When republishing a run, remove the snapshots of creditors that no longer have
            rows in it. By default they are kept.
        open_columns: Maximum number of dynamic fields to pivot into columns. Less frequent fields
            stay in maps.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    complete_only: bool = False
    withdraws: bool = False
    open_columns: int | None = None

    def budget(self, runs: list[Run]) -> None:
        """Publish budget snapshots and quarantine unflagged watchlist rows."""
        watchlist = read_table(self.spark, self.input_dir, "watchlist")
        quarantine_unflagged(watchlist, self.output_dir)
        with Workspace(self.spark) as workspace:
            responses = workspace.stage(self._typed(EXPENSES, runs))
            df = budget_extract(responses, watchlist, runs)
            outcomes = get_expense_outcomes(responses, watchlist, runs)
            self._write("budget", EXPENSES, runs, responses, df, outcomes)

    def commitments(self, runs: list[Run]) -> None:
        """Publish commitment snapshots."""
        watchlist = read_table(self.spark, self.input_dir, "watchlist")
        with Workspace(self.spark) as workspace:
            pages = workspace.stage(self._typed(COMMITMENTS, runs))
            df = commitment_extract(pages, watchlist, runs)
            self._write(
                "commitments", COMMITMENTS, runs, pages, df, get_page_outcomes(pages)
            )

    def _typed(self, endpoint: Endpoint, runs: list[Run]) -> DataFrame:
        responses = _read_run_responses(self.spark, self.input_dir, endpoint, runs)
        return with_typed_records(responses, endpoint)

    def _write(
        self,
        dataset: str,
        endpoint: Endpoint,
        runs: list[Run],
        responses: DataFrame,
        df: DataFrame,
        outcomes: DataFrame,
    ) -> None:
        output_dir = self.output_dir
        ids = [run.run_id for run in runs]
        unanswered = outcomes.filter(~is_answer()).drop("records")
        if self.complete_only:
            df = join_lookup(
                df, unanswered.select(*LISTING_KEY).distinct(), LISTING_KEY, "left_anti"
            )
        known_columns = StructType.fromDDL(SNAPSHOT_SCHEMAS[dataset]).names

        def publish() -> None:
            pivoted = order_columns(
                pivot_dynamic_fields(df, self.open_columns), known_columns
            )
            write = write_clustered if self.withdraws else write_snapshots
            write(pivoted, snapshots_path(output_dir, dataset), ids)

        run_concurrently(
            self.spark,
            publish,
            lambda: write_runs(
                get_rejected_responses(responses),
                f"{output_dir}/quarantine/{endpoint.table}",
                ids,
            ),
            lambda: write_runs(
                unanswered, f"{output_dir}/unanswered/{endpoint.table}", ids
            ),
        )


def budget_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the budget snapshot for every landed run, with key and balance per line.

    Rerunning the job picks up late-arriving responses.
    """
    output_dir = output_dir or create_work_dir(spark, "budget_snapshot")
    runs = landed_runs(spark, input_dir, EXPENSES)
    SnapshotPublisher(spark, input_dir, output_dir).budget(runs)
    return read_snapshots(spark, output_dir, "budget")


def commitment_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish each creditor's commitment snapshot for every landed run.

    Rerunning the job picks up late-arriving pages.
    """
    output_dir = output_dir or create_work_dir(spark, "commitment_snapshot")
    runs = landed_runs(spark, input_dir, COMMITMENTS)
    SnapshotPublisher(spark, input_dir, output_dir).commitments(runs)
    return read_snapshots(spark, output_dir, "commitments")


def extract_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each extract as complete, partial or empty, per run and creditor.

    Rows missing from a partial extract reappear as false additions in the next report.
    """
    runs = landed_runs(spark, input_dir, EXPENSES, COMMITMENTS)
    watchlist = read_table(spark, input_dir, "watchlist")
    expenses = _read_run_responses(spark, input_dir, EXPENSES, runs)
    pages = materialize_page_outcomes(
        _read_run_responses(spark, input_dir, COMMITMENTS, runs)
    )
    outcomes_by_dataset = {
        "budget": get_expense_outcomes(expenses, watchlist, runs),
        "commitments": get_page_outcomes(pages),
    }
    outcome = F.col("outcome")
    status = (
        F.when(F.col("records") == 0, "empty")
        .when(F.col("answered") == F.col("expected"), "complete")
        .otherwise("partial")
    )
    return (
        union_all(
            df.withColumn("dataset", F.lit(name))
            for name, df in outcomes_by_dataset.items()
        )
        .groupBy(*LISTING_KEY, "dataset")
        .agg(
            F.count("*").alias("expected"),
            F.count_if(is_answer()).alias("answered"),
            F.count_if(outcome.isin("failed", "invalid")).alias("rejected"),
            F.count_if(outcome == "missing").alias("missing"),
            F.sum("records").alias("records"),
        )
        .withColumn("verdict", status)
    )
