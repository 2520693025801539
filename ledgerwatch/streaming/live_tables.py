"""Tables maintained incrementally from streams of landed responses.

Every stream is an order-independent, idempotent aggregation, so late and duplicate responses need
no special handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import defaults
from ledgerwatch.functions.codes import canonical_code
from ledgerwatch.functions.money import budget_balance, or_zero
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.shaping import union_all
from ledgerwatch.plans.watchlist import watched_lines
from ledgerwatch.schemas import REQUEST_CODES
from ledgerwatch.session import create_work_dir
from ledgerwatch.sources.endpoints import (
    COMMITMENTS,
    ENDPOINTS,
    EXPENSES,
    PAYABLES,
    SETTLEMENTS,
    Endpoint,
)
from ledgerwatch.sources.responses import (
    LISTING_KEY,
    OUTCOMES,
    allow_duplicate_json_keys,
    classify,
    extract_declared_fields,
    is_answer,
    records,
    build_typed_record_array,
)
from ledgerwatch.sources.sinks import KeyedTable, create_empty_df
from ledgerwatch.sources.tables import read_table
from ledgerwatch.streaming.base import (
    process_available_batches,
    maintain_summary_table,
    read_stream,
    materialize_batch,
)


def _read_response_stream(
    spark: SparkSession, input_dir: str, endpoint: Endpoint, files_per_batch: int | None
) -> DataFrame:
    allow_duplicate_json_keys(spark)
    return classify(
        read_stream(spark, input_dir, endpoint.table, files_per_batch), endpoint
    )


def stream_settlement_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a settlements table from the latest successful response to each request.

    An empty response deletes the request's records. Each failed or invalid response is quarantined
    once.
    """
    folder = f"{output_dir or create_work_dir(spark, 'stream')}/settlement_ingest"
    record_array = build_typed_record_array(
        SETTLEMENTS, "cod_liquidacao", "dat_liquidacao", "val_liquidacao"
    )
    rejection = F.struct("fetched_at", "http_status", "body", "outcome", "reason")
    latest_df = (
        _read_response_stream(spark, input_dir, SETTLEMENTS, files_per_batch)
        .groupBy(
            *SETTLEMENTS.request,
            F.when(~is_answer(), F.col("response_id")).alias("reject_id"),
        )
        .agg(
            F.max("response_id").alias("response_id"),
            F.max_by(record_array, "response_id").alias("listed"),
            F.first(F.when(~is_answer(), rejection)).alias("rejection"),
        )
    )

    def explode_settlements(valid_df: DataFrame) -> DataFrame:
        return valid_df.select("*", F.inline("listed")).select(
            *SETTLEMENTS.request,
            "position",
            "response_id",
            canonical_code("cod_liquidacao").alias("cod_liquidacao"),
            "dat_liquidacao",
            "val_liquidacao",
        )

    schema = explode_settlements(create_empty_df(spark, latest_df.schema)).schema
    settlements = KeyedTable(
        spark, f"{folder}/settlements", SETTLEMENTS.request, schema
    )
    quarantine = KeyedTable(spark, f"{folder}/quarantine", ["response_id"])

    def upsert_batch(batch: DataFrame, _: int) -> None:
        updates_df = materialize_batch(batch, folder)
        valid_df = updates_df.filter(F.col("reject_id").isNull())
        rejected_df = updates_df.filter(F.col("reject_id").isNotNull())
        settlements.replace(explode_settlements(valid_df), cleared=valid_df)
        quarantine.replace(
            rejected_df.select("response_id", *SETTLEMENTS.request, "rejection.*")
        )

    process_available_batches(latest_df, folder, upsert_batch)
    return settlements.read()


def stream_current_budget(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest known balance of each watched line as expense responses arrive.

    A balance is overwritten only by an `ok` response from the same run or a later one.
    """
    folder = f"{output_dir or create_work_dir(spark, 'stream')}/current_budget"
    last_record = F.element_at(
        build_typed_record_array(EXPENSES, "val_disponivel", "val_reservado_liquido"),
        -1,
    )
    latest_df = (
        _read_response_stream(spark, input_dir, EXPENSES, files_per_batch)
        .filter(F.col("outcome") == "ok")
        .withColumn("record", last_record)
        .groupBy(*REQUEST_CODES)
        .agg(
            F.max(F.struct("run_id", "response_id", "fetched_at", "record")).alias(
                "latest"
            )
        )
    )
    lines = watched_lines(read_table(spark, input_dir, "watchlist"))

    def compute_balances(updates_df: DataFrame) -> DataFrame:
        return (
            join_lookup(lines, updates_df, [*REQUEST_CODES])
            .select("row_id", "cnpj", "latest.*", "latest.record.*")
            .drop("record", "position")
            .withColumn("saldo_dotacao", budget_balance())
        )

    schema = compute_balances(create_empty_df(spark, latest_df.schema)).schema
    balances = KeyedTable(spark, f"{folder}/balances", ["row_id"], schema)

    def upsert_batch(batch: DataFrame, _: int) -> None:
        balances.replace(compute_balances(materialize_batch(batch, folder)))

    process_available_batches(latest_df, folder, upsert_batch)
    return balances.read()


def _compute_listing_progress(pages: DataFrame) -> DataFrame:
    """Aggregate one row per page into one progress row per listing.

    A page's `records` is null if it has no successful response. The first gap always follows a
    successfully fetched page, so only each page's successor is checked instead of expanding the
    full announced page range.
    """
    first_pages = pages.filter(F.col("num_pagina") == 1).select(
        *LISTING_KEY, "announced"
    )
    page = F.col("page")
    is_original = F.col("step") == 0
    is_in_range = page.between(1, F.col("announced"))
    return (
        join_lookup(pages.drop("announced"), first_pages, LISTING_KEY, "left")
        .withColumn("step", F.explode(F.lit([0, 1])))
        .groupBy(*LISTING_KEY, "announced", F.expr("bigint(num_pagina) + step AS page"))
        .agg(
            F.max(F.when(is_original, F.col("records"))).alias("records"),
            F.max("fetched_at").alias("fetched_at"),
        )
        .groupBy(*LISTING_KEY, "announced")
        .agg(
            F.count(F.when(is_in_range, F.col("records"))).alias("answered"),
            or_zero(F.sum(F.when(is_in_range, F.col("records")))).alias("records"),
            F.min(F.when(is_in_range & F.col("records").isNull(), page))
            .cast("int")
            .alias("first_gap"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .selectExpr(
            *LISTING_KEY,
            "announced",
            "answered",
            "records",
            "first_gap",
            "announced IS NOT NULL AND first_gap IS NULL AS complete",
            "last_fetched_at",
        )
    )


def stream_listing_progress(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the pagination progress of each commitment listing and flag when it is complete."""
    folder = f"{output_dir or create_work_dir(spark, 'stream')}/listing_progress"
    valid_response_id = F.when(is_answer(), F.col("response_id"))
    pages = (
        _read_response_stream(spark, input_dir, COMMITMENTS, files_per_batch)
        .groupBy(*COMMITMENTS.request)
        .agg(
            F.max_by("records", valid_response_id).alias("records"),
            F.max_by("announced", valid_response_id).alias("announced"),
            F.max("fetched_at").alias("fetched_at"),
        )
    )
    return maintain_summary_table(
        pages, folder, LISTING_KEY, ["num_pagina"], _compute_listing_progress
    )


def _compute_window_health(blocks: DataFrame) -> DataFrame:
    counts = {outcome: F.sum(F.bit_count(outcome)) for outcome in OUTCOMES}
    total_responses = sum(counts.values())
    return blocks.groupBy("endpoint", "window_start").agg(
        total_responses.alias("responses"),
        *[count.alias(outcome) for outcome, count in counts.items()],
        ((counts["invalid"] + counts["failed"]) / total_responses).alias(
            "reject_share"
        ),
    )


def stream_fetch_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track outcome counts and the failure rate per endpoint in five-minute windows.

    Responses are deduplicated through a stored bitmap table with one bit per response and 64
    consecutive IDs per row. The stream itself is stateless, so late rows are never dropped.
    """
    folder = f"{output_dir or create_work_dir(spark, 'stream')}/fetch_health"
    bitmask = F.expr("shiftleft(1L, int(response_id & 63))")

    def read_outcome_bitmaps(endpoint: Endpoint) -> DataFrame:
        return _read_response_stream(
            spark, input_dir, endpoint, files_per_batch
        ).select(
            F.lit(endpoint.name).alias("endpoint"),
            F.window("fetched_at", "5 minutes").start.alias("window_start"),
            F.shiftright("response_id", 6).alias("block"),
            *[
                F.when(F.col("outcome") == name, bitmask).otherwise(0).alias(name)
                for name in OUTCOMES
            ],
        )

    bitmaps = union_all(map(read_outcome_bitmaps, ENDPOINTS))
    merge_exprs = [F.bit_or(n).alias(n) for n in OUTCOMES]
    window_key = ["endpoint", "window_start"]
    return maintain_summary_table(
        bitmaps, folder, window_key, ["block"], _compute_window_health, merge_exprs
    )


def _match_settlements_to_payables(sightings: DataFrame) -> DataFrame:
    payables = (
        sightings.filter(F.col("side") == "payable")
        .groupBy("cod_liquidacao")
        .agg(F.count("*").alias("payables"), F.min("seen_at").alias("payable_seen_at"))
    )
    settlements = sightings.filter(F.col("side") == "settlement")
    return join_lookup(settlements, payables, ["cod_liquidacao"], "left").select(
        F.col("member").alias("cod_empenho"),
        "cod_liquidacao",
        F.col("seen_at").alias("settlement_seen_at"),
        or_zero("payables").alias("payables"),
        "payable_seen_at",
    )


def stream_settlement_payable_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    year: str = defaults.FISCAL_YEAR,
    company: str = defaults.COMPANY,
) -> DataFrame:
    """Match settlements to payables as either arrives, keeping unmatched settlements in the output.

    A stream-stream outer join would not emit an unmatched settlement until the watermark passed.
    Instead, both streams feed one aggregation of first-seen timestamps per settlement code.
    """
    folder = (
        f"{output_dir or create_work_dir(spark, 'stream')}/settlement_payable_match"
    )
    year_filter = F.col("ano_empenho") == year
    settlement_responses = _read_response_stream(
        spark, input_dir, SETTLEMENTS, files_per_batch
    ).filter(year_filter & (F.col("cod_empresa") == company))
    settlements = records(
        settlement_responses, SETTLEMENTS, "fetched_at", "cod_empenho"
    ).select(
        F.lit("settlement"),
        *extract_declared_fields(SETTLEMENTS, "cod_liquidacao"),
        "cod_empenho",
        "fetched_at",
    )
    payable_responses = _read_response_stream(
        spark, input_dir, PAYABLES, files_per_batch
    ).filter(year_filter)
    payables = records(payable_responses, PAYABLES, "fetched_at").select(
        F.lit("payable"),
        *extract_declared_fields(PAYABLES, "nr_nlp", "id_compromisso"),
        "fetched_at",
    )
    first_seen_df = (
        settlements.union(payables)
        .toDF("side", "code", "member", "fetched_at")
        .withColumn("cod_liquidacao", canonical_code("code"))
        .filter("cod_liquidacao != '' AND member IS NOT NULL")
        .groupBy("cod_liquidacao", "side", "member")
        .agg(F.min("fetched_at").alias("seen_at"))
    )
    return maintain_summary_table(
        first_seen_df,
        folder,
        ["cod_liquidacao"],
        ["side", "member"],
        _match_settlements_to_payables,
    )
