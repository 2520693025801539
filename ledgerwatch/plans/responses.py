"""Validate, profile and flatten ingested API responses."""

from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions import flatten, json_values
from ledgerwatch.functions.base import exact_column
from ledgerwatch.functions.money import or_zero
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.shaping import union_all, get_expanded_columns
from ledgerwatch.session import (
    run_concurrently,
    temporarily_enable_conf,
    create_work_dir,
)
from ledgerwatch.sources.endpoints import COMMITMENTS, ENDPOINTS, SETTLEMENTS, Endpoint
from ledgerwatch.sources.responses import (
    LISTING_KEY,
    explode_expected_pages,
    extract_declared_fields,
    is_failed_response,
    is_answer,
    get_listing_page_counts,
    extract_dynamic_fields,
    materialize_page_outcomes,
    read_distinct_responses,
    read_responses,
    extract_record_list,
    records,
    pivot_dynamic_fields,
)
from ledgerwatch.sources.sinks import create_empty_df, stage, write_table
from ledgerwatch.sources.workspace import Workspace

_COLUMN_STATS_SCHEMA = (
    "column_name string, filled_rows bigint, null_rows bigint, max_length int"
)
_COLUMNS_PER_SCAN = 200


def valid_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every ingested response and quarantine the unusable ones.

    Each endpoint is written once, in two partitions: `verdict=usable` and `verdict=quarantined`.
    Both retain the request and the body, and quarantined rows include the rejection reason.
    """
    output_dir = output_dir or create_work_dir(spark, "valid_responses")

    def validate_and_write(endpoint: Endpoint) -> DataFrame:
        validated_df = (
            read_distinct_responses(spark, input_dir, endpoint)
            .drop("document", "announced")
            .withColumn(
                "verdict", F.when(is_answer(), "usable").otherwise("quarantined")
            )
        )
        return write_table(
            validated_df, f"{output_dir}/checked/{endpoint.table}", "verdict"
        ).select(
            F.lit(endpoint.name).alias("endpoint"),
            "response_id",
            "http_status",
            "outcome",
            "records",
        )

    return union_all(
        run_concurrently(
            spark, *[partial(validate_and_write, endpoint) for endpoint in ENDPOINTS]
        )
    )


def run_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a metrics table of responses and records per endpoint, run and outcome."""
    output_dir = output_dir or create_work_dir(spark, "run_counts")
    responses = union_all(
        read_responses(spark, input_dir, endpoint).select(
            F.lit(endpoint.name).alias("endpoint"),
            (
                "run_id"
                if "run_id" in endpoint.request
                else F.lit(0).cast("bigint").alias("run_id")
            ),
            "outcome",
            "response_id",
            "records",
            "fetched_at",
            or_zero(F.octet_length("body")).alias("body_bytes"),
        )
        for endpoint in ENDPOINTS
    )
    metrics = (
        responses.groupBy(*responses.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("endpoint", "run_id", "outcome")
        .agg(
            F.count("*").alias("responses"),
            F.sum("copies").alias("landed_rows"),
            F.sum("records").alias("records"),
            F.max("records").alias("max_records"),
            F.sum("body_bytes").alias("body_bytes"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    return write_table(metrics, f"{output_dir}/metrics/responses")


def refetch_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the requests that were sent but never received a usable response.

    They are written per endpoint with all their parameters, in the format `rest.ingest_responses` sends.
    """
    output_dir = output_dir or create_work_dir(spark, "refetch_requests")
    aggregations = {
        "response_id": F.max("response_id"),
        "outcome": F.when(
            F.max_by(is_failed_response(), "response_id"), "failed"
        ).otherwise("invalid"),
        "http_status": F.max_by("http_status", "response_id"),
        "attempts": F.count_distinct("response_id"),
        "first_asked_at": F.min("fetched_at"),
    }

    def write_refetch_requests(endpoint: Endpoint) -> DataFrame:
        period_params = [
            name for name in endpoint.parameters if name not in endpoint.request
        ]
        refetch_df = (
            read_responses(spark, input_dir, endpoint)
            .groupBy(*endpoint.request)
            .agg(
                F.bool_or(is_answer()).alias("answered"),
                *[F.max_by(name, "response_id").alias(name) for name in period_params],
                *[expr.alias(name) for name, expr in aggregations.items()],
            )
            .filter(~F.col("answered"))
            .drop("answered")
        )
        written_df = write_table(refetch_df, f"{output_dir}/refetch/{endpoint.table}")
        return written_df.select(F.lit(endpoint.name).alias("endpoint"), *aggregations)

    return union_all(
        run_concurrently(
            spark,
            *[partial(write_refetch_requests, endpoint) for endpoint in ENDPOINTS],
        )
    )


def paged_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the outcome of every expected or ingested page of each commitment listing."""
    responses = materialize_page_outcomes(read_responses(spark, input_dir, COMMITMENTS))
    page_counts = get_listing_page_counts(responses)
    ingested_pages = responses.groupBy(*COMMITMENTS.request).agg(
        F.max(F.struct(is_answer(), "response_id", "outcome", "records")).alias(
            "deciding"
        ),
        F.count_distinct("response_id").alias("attempts"),
    )
    pages = (
        join_lookup(ingested_pages, page_counts, LISTING_KEY, "left")
        .fillna({"last_page": 0})
        .join(
            explode_expected_pages(page_counts),
            [*COMMITMENTS.request, "last_page"],
            "full",
        )
    )
    return pages.select(
        *COMMITMENTS.request,
        F.col("last_page").alias("announced"),
        F.col("num_pagina").between(1, F.col("last_page")).alias("wanted"),
        F.coalesce("deciding.outcome", F.lit("missing")).alias("outcome"),
        or_zero("attempts").alias("attempts"),
        or_zero("deciding.records").alias("records"),
    )


def _read_flattened_records(
    spark: SparkSession, input_dir: str, *endpoints: Endpoint
) -> DataFrame:
    """Return one row per record of each distinct `ok` response, with `position` and `leaves`."""
    responses = union_all(
        read_distinct_responses(spark, input_dir, endpoint).select(
            F.lit(endpoint.name).alias("endpoint"),
            "response_id",
            "fetched_at",
            "body",
            F.lit(f"$.{endpoint.list_field}[%d]").alias("record_path"),
            extract_record_list(endpoint).alias("elements"),
        )
        for endpoint in endpoints
    )

    def flatten_record(element: Column, index: Column) -> Column:
        record_json = F.call_function(
            "get_json_object", "body", F.printf("record_path", index)
        )
        return flatten.leaves(element, record_json)

    exploded_records = F.posexplode(F.transform("elements", flatten_record)).alias(
        "position", "leaves"
    )
    return (
        responses.select("endpoint", "response_id", "fetched_at", exploded_records)
        .filter(F.col("leaves").isNotNull())
        .withColumn("position", F.col("position") + 1)
    )


def json_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten settlement records of unknown schema to one row per dotted path, keeping all fields."""
    leaf_type, value = F.col("kind"), F.col("value")
    return (
        _read_flattened_records(spark, input_dir, SETTLEMENTS)
        .select("response_id", "position", F.inline("leaves"))
        .withColumn("kind", json_values.get_leaf_type(value))
        .select(
            "response_id",
            "position",
            F.col("key").alias("field"),
            "kind",
            F.when(leaf_type.isin("text", "boolean"), value.try_cast("string")).alias(
                "text_value"
            ),
            F.when(leaf_type == "number", value.try_cast("double")).alias(
                "number_value"
            ),
            json_values.list_size(value).alias("list_size"),
            F.when(leaf_type == "list", F.to_json(value)).alias("list_json"),
        )
    )


def response_field_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each endpoint's fields, their types and when they were seen, to detect schema drift."""
    types_by_column = {
        f"{leaf_type}s": leaf_type
        for leaf_type in ("text", "number", "boolean", "list", "null")
    }
    leaves = (
        _read_flattened_records(spark, input_dir, *ENDPOINTS)
        .select(
            "endpoint",
            "fetched_at",
            F.posexplode_outer("leaves").alias("index", "leaf"),
        )
        .withColumn("kind", json_values.get_leaf_type("leaf.value"))
    )
    # Each record has exactly one row with index 0 or null, so the same pass also counts records.
    field_stats = leaves.groupBy("endpoint", F.col("leaf.key").alias("field")).agg(
        *[
            F.count_if(F.col("kind") == leaf_type).alias(name)
            for name, leaf_type in types_by_column.items()
        ],
        F.count("*").alias("present"),
        F.count_if(or_zero("index") == 0).alias("first_rows"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    record_count = F.sum("first_rows").over(Window.partitionBy("endpoint"))
    return (
        field_stats.withColumn("absent", record_count - F.col("present"))
        .filter(F.col("field").isNotNull())
        .select(
            "endpoint", "field", *types_by_column, "absent", "first_seen", "last_seen"
        )
    )


def _read_commitment_records(spark: SparkSession, input_dir: str) -> DataFrame:
    responses = read_distinct_responses(spark, input_dir, COMMITMENTS)
    return records(responses, COMMITMENTS, "response_id")


def merge_attachments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Concatenate each commitment's attachment values into one string per attachment key."""
    values_by_key = F.explode(
        json_values.collect_values_by_key("record", f"$.{COMMITMENTS.attachments}")
    )
    return (
        _read_commitment_records(spark, input_dir)
        .select(
            "response_id", "position", values_by_key.alias("attachment_key", "values")
        )
        .withColumns(
            {
                "merged": F.array_join("values", json_values.ATTACHMENT_SEPARATOR),
                "value_count": F.size("values"),
            }
        )
        .drop("values")
    )


def _profile_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return one row of statistics per column, aggregating a batch of columns map-side per scan."""

    def build_column_stats(name: str) -> Column:
        column = exact_column(name)
        non_null_count = F.count(column)
        return F.struct(
            F.lit(name),
            non_null_count,
            F.count("*") - non_null_count,
            F.max(F.length(column)),
        )

    stats_df = create_empty_df(df.sparkSession, _COLUMN_STATS_SCHEMA)
    for batch in batched(columns, _COLUMNS_PER_SCAN):
        batch_stats = df.agg(F.array(*map(build_column_stats, batch)).alias("columns"))
        stats_df = stats_df.union(batch_stats.select(F.inline("columns")))
    return stats_df


def widen_attachments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write commitment records with one column per attachment key, and profile those columns.

    Key case is preserved. If two keys differ only by case, read the table with
    `spark.sql.caseSensitive` enabled.
    """
    output_dir = output_dir or create_work_dir(spark, "widen_attachments")
    typed_df = _read_commitment_records(spark, input_dir).select(
        "response_id",
        "position",
        *extract_declared_fields(COMMITMENTS),
        *extract_dynamic_fields(COMMITMENTS),
    )
    with Workspace(spark) as workspace, temporarily_enable_conf(
        spark, "spark.sql.caseSensitive"
    ):
        wide_df = pivot_dynamic_fields(workspace.stage(typed_df))
        written_df = write_table(wide_df, f"{output_dir}/commitments/wide_records")
        return stage(
            _profile_columns(
                written_df, get_expanded_columns(written_df, "attachments")
            )
        )
