"""Parse raw API responses into typed records.

A response is `failed` (no reply, or an error status), `invalid` (no usable record list), `empty`
or `ok`. The last two count as successful. A request's answer is its latest successful response.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions import json_values
from ledgerwatch.functions.base import ColumnOrName, let, make_struct
from ledgerwatch.functions.flatten import further_fields
from ledgerwatch.functions.json_numbers import normalize_long_numbers
from ledgerwatch.functions.money import or_zero
from ledgerwatch.operators.ranking import last_row_per_group
from ledgerwatch.operators.shaping import (
    with_columns_evaluated_once,
    expand_map_columns,
)
from ledgerwatch.schemas import ATTACHMENT_PREFIX
from ledgerwatch.sources import folders
from ledgerwatch.sources.endpoints import COMMITMENTS, Endpoint
from ledgerwatch.sources.sinks import stage
from ledgerwatch.sources.tables import read_table, table_path

OUTCOMES = ("ok", "empty", "invalid", "failed")
BODY_JSON_PATH = "$[0]"
LISTING_KEY = ("run_id", "cnpj")

_COLUMN_PREFIXES = {"attachments": ATTACHMENT_PREFIX, "further": ""}
_PAGES_PER_BLOCK = 10_000
_MIN_BYTES_PER_TASK = 128 << 10


def is_failed_response() -> Column:
    """Check whether a response has a missing or error HTTP status, regardless of its body."""
    return F.col("http_status").isNull() | (F.col("http_status") >= 400)


def is_answer() -> Column:
    """Check whether a classified response is successful (`ok` or `empty`)."""
    return F.col("outcome").isin("ok", "empty")


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON object keys, keeping the last value. Spark rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed_document(responses: DataFrame) -> DataFrame:
    """Add `document`, with the parsed body at `BODY_JSON_PATH`; null on failure or invalid JSON.

    Spark's parser ignores trailing content after the first value. To detect it, the body is wrapped
    in an array with its own hash as a sentinel, and is valid only if the second element matches.
    Call `allow_duplicate_json_keys` first, as `read_raw_responses` does.
    """
    sentinel = F.xxhash64("body")
    body = normalize_long_numbers(F.col("body"))
    wrapped = F.concat(
        F.lit("["), body, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parsed = with_columns_evaluated_once(
        responses, _parsed=F.when(~is_failed_response(), F.try_parse_json(wrapped))
    )
    is_valid = F.try_variant_get("_parsed", "$[1]", "bigint") == sentinel
    return with_columns_evaluated_once(
        parsed, document=F.when(is_valid, F.col("_parsed"))
    ).drop("_parsed")


def classify(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Classify responses in a batch or streaming DataFrame, parsing each body once.

    Adds the parsed `document`, the `outcome`, the rejection `reason`, the record count (`records`)
    and the page count reported by the API (`announced`).
    """
    path = f"{BODY_JSON_PATH}.{endpoint.list_field}"
    record_list = json_values.get_value_at("document", path)
    object_count = F.coalesce(
        json_values.count_objects_at("document", path),
        F.when(F.is_variant_null(record_list), 0),
    )
    outcome = (
        F.when(is_failed_response(), "failed")
        .when(F.col("_objects").isNull(), "invalid")
        .when(F.col("_objects") == 0, "empty")
        .otherwise("ok")
    )
    reason = (
        F.when(F.col("_objects").isNotNull(), None)
        .when(F.col("http_status").isNull(), "no reply")
        .when(is_failed_response(), "error status")
        .when(F.col("document").isNull(), "body is not JSON")
        .when(record_list.isNull(), f"{endpoint.list_field} is missing")
        .otherwise(f"{endpoint.list_field} is not a list")
    )
    parsed = with_columns_evaluated_once(
        with_parsed_document(responses), _objects=object_count
    )
    return parsed.withColumns(
        {
            "outcome": outcome,
            "reason": reason,
            "records": or_zero("_objects").cast("bigint"),
            "announced": json_values.get_integer_at(
                "document", f"{BODY_JSON_PATH}.metaDados.qtdPaginas"
            ),
        }
    ).drop("_objects")


def read_raw_responses(
    spark: SparkSession, folder: str, endpoint: Endpoint
) -> DataFrame:
    """Read an endpoint's raw responses. Jobs start here, so this also configures JSON parsing.

    Compressed JSON is CPU-intensive per byte, so a single-file table is repartitioned across cores.
    """
    allow_duplicate_json_keys(spark)
    raw_df = read_table(spark, folder, endpoint.table)
    size_bytes = folders.file_size(spark, table_path(folder, endpoint.table))
    num_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        raw_df.repartition(num_partitions, "response_id")
        if num_partitions > 1
        else raw_df
    )


def read_responses(spark: SparkSession, folder: str, endpoint: Endpoint) -> DataFrame:
    """Read and classify an endpoint's responses without deduplicating them."""
    return classify(read_raw_responses(spark, folder, endpoint), endpoint)


def read_distinct_responses(
    spark: SparkSession, folder: str, endpoint: Endpoint
) -> DataFrame:
    """Read and classify an endpoint's responses, deduplicated by `response_id`."""
    raw_df = read_raw_responses(spark, folder, endpoint)
    return classify(raw_df.dropDuplicates(["response_id"]), endpoint)


def answers(classified: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the latest successful response for each request that has one."""
    return last_row_per_group(
        classified.filter(is_answer()), endpoint.request, "response_id"
    )


def select_effective_responses(classified: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return each request's latest successful response, falling back to its latest rejected one."""
    flagged = classified.withColumn("is_answer", is_answer())
    return last_row_per_group(flagged, endpoint.request, "is_answer", "response_id")


def get_rejected_responses(classified: DataFrame) -> DataFrame:
    """Return distinct failed or invalid responses with their request, body, outcome and reason."""
    rejected = classified.filter(~is_answer()).drop(
        "document", "listed", "records", "announced"
    )
    return rejected.dropDuplicates(["response_id"])


def extract_record_list(endpoint: Endpoint) -> Column:
    """Extract a classified response's record list as an array."""
    return json_values.get_array_at(
        "document", f"{BODY_JSON_PATH}.{endpoint.list_field}"
    )


def records(
    classified: DataFrame, endpoint: Endpoint, *cols: ColumnOrName
) -> DataFrame:
    """Explode record lists into one row per object: `cols`, 1-based `position` and `record`."""
    return (
        classified.select(
            *cols,
            F.posexplode(extract_record_list(endpoint)).alias("position", "record"),
        )
        .filter(json_values.is_object("record"))
        .withColumn("position", F.col("position") + 1)
    )


def extract_declared_fields(
    endpoint: Endpoint, *field_names: str, record: ColumnOrName = "record"
) -> list[Column]:
    """Extract the named fields of `record` as typed columns, defaulting to all declared fields."""
    fields = {name: endpoint.fields[name] for name in field_names or endpoint.fields}
    return [
        field.read(record, f"$.{field.path}").alias(name)
        for name, field in fields.items()
    ]


def _cast_flat_records(endpoint: Endpoint) -> Column:
    """Build the full typed record array for an endpoint that declares no nested fields.

    Each lookup by path searches the record's keys. To avoid that, a single cast of the list reads
    all declared fields as strings, and a record is extracted from the document only when needed.
    """
    path = f"{BODY_JSON_PATH}.{endpoint.list_field}"
    attachments_field = endpoint.attachments
    field_types = {field.path: "string" for field in endpoint.fields.values()}
    if attachments_field:
        field_types[attachments_field] = json_values.STRING_MAP_ARRAY_TYPE
    known_fields = [*field_types, *endpoint.dropped]
    fields_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in field_types.items()
    )

    def flag_extra_fields(raw_values: Column, key_map: Column) -> Column:
        has_extra_fields = F.exists(
            F.map_keys(key_map), lambda name: ~name.isin(known_fields)
        )
        return make_struct(texts=raw_values, has_more=has_extra_fields)

    def to_typed_record(element: Column, index: Column) -> Column:
        record_path = F.concat(F.lit(f"{path}["), index.cast("string"), F.lit("]"))
        record = json_values.get_value_at("document", record_path)
        raw_values = element.texts
        fields = {
            name: field.read(record, f"$.{field.path}", raw_values[field.path])
            for name, field in endpoint.fields.items()
        }
        if attachments_field:
            fields["attachments"] = json_values.merged_texts(
                raw_values[attachments_field]
            )
        extra_fields = F.when(
            element.has_more,
            let(record, lambda value: further_fields(value, known_fields)),
        )
        return F.when(
            raw_values.isNotNull(),
            make_struct(position=index + 1, **fields, further=extra_fields),
        )

    elements = F.zip_with(
        F.try_variant_get("document", path, f"array<struct<{fields_ddl}>>"),
        F.try_variant_get("document", path, "array<map<string, struct<>>>"),
        flag_extra_fields,
    )
    return F.array_compact(F.transform(elements, to_typed_record))


def build_typed_record_array(endpoint: Endpoint, *field_names: str) -> Column:
    """Convert a classified response's records to structs of `position` and the named fields.

    Defaults to all declared fields plus those from `extract_dynamic_fields`.
    """
    if not (
        field_names or any("." in field.path for field in endpoint.fields.values())
    ):
        return _cast_flat_records(endpoint)

    def to_typed_record(element: Column, index: Column) -> Column:
        fields = extract_declared_fields(endpoint, *field_names, record=element)
        dynamic_fields = (
            [] if field_names else extract_dynamic_fields(endpoint, element)
        )
        position = (index + 1).alias("position")
        return F.when(
            json_values.is_object(element), F.struct(position, *fields, *dynamic_fields)
        )

    return F.array_compact(F.transform(extract_record_list(endpoint), to_typed_record))


def with_typed_records(classified: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Replace `document` with `listed`, the full result of `build_typed_record_array`.

    Only rejected responses keep their body. Once this is staged, no later step parses JSON.
    """
    columns = {
        "listed": build_typed_record_array(endpoint),
        "body": F.when(~is_answer(), F.col("body")),
    }
    return classified.withColumns(columns).drop("document")


def explode_response_records(typed_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Explode each request's latest successful response into records with their request key.

    Expects the output of `with_typed_records`.
    """
    return answers(typed_df, endpoint).select(*endpoint.request, F.inline("listed"))


def extract_dynamic_fields(
    endpoint: Endpoint, record: ColumnOrName = "record"
) -> list[Column]:
    """Extract the fields of `record` outside the declared schema as string maps.

    `further` holds undeclared fields by dotted name. If the endpoint has attachments,
    `attachments` holds them merged by key.
    """
    known_fields = [
        *(field.path for field in endpoint.fields.values()),
        *endpoint.dropped,
    ]
    if not endpoint.attachments:
        return [further_fields(record, known_fields).alias("further")]
    return [
        json_values.concat_values_by_key(record, f"$.{endpoint.attachments}").alias(
            "attachments"
        ),
        further_fields(record, [*known_fields, endpoint.attachments]).alias("further"),
    ]


def _get_dynamic_map_columns(df: DataFrame) -> list[str]:
    dtypes = dict(df.dtypes)
    return [
        name for name in _COLUMN_PREFIXES if dtypes.get(name, "").startswith("map<")
    ]


def pivot_dynamic_fields(df: DataFrame, top_n: int | None = None) -> DataFrame:
    """Pivot dynamic fields into one column per key, optionally only the `top_n` most frequent."""
    return expand_map_columns(
        df,
        {name: _COLUMN_PREFIXES[name] for name in _get_dynamic_map_columns(df)},
        top_n,
    )


def pivot_fields_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Pivot undeclared fields starting with `prefix` into columns and drop other dynamic fields."""
    map_cols = _get_dynamic_map_columns(df)
    if "further" not in map_cols:
        return df.drop(*map_cols)
    matching_fields = F.map_filter("further", lambda name, _: name.startswith(prefix))
    return expand_map_columns(
        df.withColumn("further", matching_fields), {"further": ""}
    ).drop(*map_cols)


def materialize_page_outcomes(pages: DataFrame) -> DataFrame:
    """Stage classified pages without their payloads so that later reads avoid reparsing."""
    return stage(
        pages.select(
            *COMMITMENTS.request, "response_id", "outcome", "records", "announced"
        )
    )


def get_listing_page_counts(pages: DataFrame) -> DataFrame:
    """Return each listing's `last_page`, if positive, from its latest successful first page."""
    first_pages = answers(pages.filter(F.col("num_pagina") == 1), COMMITMENTS)
    return first_pages.filter("announced > 0").selectExpr(
        *LISTING_KEY, "announced AS last_page"
    )


def explode_expected_pages(page_counts: DataFrame) -> DataFrame:
    """Explode the output of `get_listing_page_counts` into one row per `num_pagina`.

    Long listings are split into blocks so that they expand in parallel.
    """
    last_page = F.col("last_page")
    block_size = F.lit(_PAGES_PER_BLOCK)
    start = F.col("_block_start")
    num_partitions = page_counts.sparkSession.sparkContext.defaultParallelism
    return (
        page_counts.withColumn(
            "_block_start", F.explode(F.sequence(F.lit(1), last_page, block_size))
        )
        .repartition(num_partitions, *LISTING_KEY, start)
        .withColumn(
            "num_pagina",
            F.explode(
                F.sequence(start, start + F.least(block_size - 1, last_page - start))
            ),
        )
        .drop("_block_start")
    )
