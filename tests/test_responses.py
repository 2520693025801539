"""Tests for record flattening and the tables written by the response jobs."""

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerwatch.plans import responses
from ledgerwatch.plans.tracing import settlements_by_commitment
from ledgerwatch.sources.endpoints import COMMITMENTS, EXPENSES, PAYABLES
from ledgerwatch.sources.responses import (
    BODY_JSON_PATH,
    allow_duplicate_json_keys,
    extract_declared_fields,
    extract_dynamic_fields,
    read_responses,
    records,
    build_typed_record_array,
    with_parsed_document,
)
from tests.helpers import assert_same_rows, collect_dicts, rows
from tests.tables import add_tables, body, read_rows

KIND_BY_TYPE = {
    str: "text",
    bool: "boolean",
    int: "number",
    float: "number",
    list: "list",
}


def test_only_well_formed_json_is_parsed(spark):
    allow_duplicate_json_keys(spark)
    # These bodies are intentionally malformed.
    trailing_garbage = ["{} x", "{}{}", "{},1", "{},1]", "{}]"]
    malformed = [None, "", *trailing_garbage, "{'a':1}", '{"a":NaN}', "[1,]", "[1"]
    expected = {
        ' {"a":1,"a":2}\n': '{"a":2}',
        "null": "null",
        **dict.fromkeys(malformed),
    }
    responses_df = spark.createDataFrame(
        [(200, text) for text in expected], "http_status int, body string"
    )
    document_expr = f"to_json(variant_get(document, '{BODY_JSON_PATH}')) AS document"
    actual = collect_dicts(
        with_parsed_document(responses_df).selectExpr("body", document_expr)
    )
    assert {row["body"]: row["document"] for row in actual} == expected


def _flatten_json(value, path=()):
    if not isinstance(value, dict):
        return {".".join(path): value}
    return {
        name: leaf
        for key, child in value.items()
        for name, leaf in _flatten_json(child, (*path, key)).items()
    }


def _flatten_with_python(input_dir) -> dict:
    fields = {}
    for response in read_rows(input_dir, "settlement_responses"):
        try:
            settlements = json.loads(response["body"])["lstLiquidacoes"]
        except (ValueError, TypeError, KeyError):
            continue
        if (response["http_status"] or 400) >= 400 or not isinstance(settlements, list):
            continue
        for position, record in enumerate(settlements, start=1):
            for name, leaf in _flatten_json(
                record if isinstance(record, dict) else {}
            ).items():
                kind = KIND_BY_TYPE.get(type(leaf), "null")
                fields[response["response_id"], position, name] = kind, leaf
    return fields


def _flatten_with_spark(spark, input_dir) -> dict:
    fields = {}
    for row in collect_dicts(responses.json_records(spark, input_dir)):
        key = (row["response_id"], row["position"], row["field"])
        kind = row["kind"]
        typed_values = [
            row[name] for name in ("text_value", "number_value", "list_json")
        ]
        (value,) = [value for value in typed_values if value is not None] or [None]
        value = json.loads(value) if kind in ("list", "boolean") else value
        assert row["list_size"] == (len(value) if kind == "list" else None)
        assert key not in fields
        fields[key] = kind, value
    return fields


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_flattening_matches_recursive_reference(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert _flatten_with_spark(spark, input_dir) == _flatten_with_python(input_dir)


def test_flattening_handles_deeply_nested_duplicate_and_colliding_keys(
    spark, input_dir
):
    records = [
        '{"a":' * 150 + '"deep"' + "}" * 150,
        '{"a.b": 1, "a": {"b": 2}}, 5, {"a": {"b": 3}, "a.b": "4"}',
        '{"x": {"y": {"z": 1}, "y.z": 2}}, {"x": {"y.z": 3, "y": {"z": null}}}',
        '{"a": {"lost": 1}, "a": {"kept": [1.5, {"c": "é"}]}, "A": true, "": {"": ""}, "e": {}}',
    ]
    bodies = [f'{{"lstLiquidacoes": [{records_json}]}}' for records_json in records]
    add_tables(
        input_dir,
        settlement_responses=[{"cod_empenho": "1", "body": b} for b in bodies],
    )
    assert _flatten_with_spark(spark, input_dir) == _flatten_with_python(input_dir)


@pytest.fixture
def mixed_replies(input_dir):
    # The malformed bodies are intentional.
    cases = [
        ("sound", 200, body("lstLiquidacoes", {})),
        ("sound", 503, None),
        ("none", 200, '{"lstLiquidacoes": null}'),
        ("silent", None, None),
        ("cut", 200, '{"lstLiquidacoes": ['),
        ("other", 200, '{"lstliquidacoes": []}'),
        ("text", 200, '{"lstLiquidacoes": "[]"}'),
    ]
    response_rows = [
        {"response_id": index, "cod_empenho": code, "http_status": status, "body": text}
        for index, (code, status, text) in enumerate(cases)
    ]
    return add_tables(input_dir, settlement_responses=response_rows * 2)


def test_invalid_responses_are_quarantined_once_with_reason(
    spark, mixed_replies, output_dir
):
    responses.valid_responses(spark, mixed_replies, output_dir)
    checked_path = f"{output_dir}/checked/settlement_responses"
    valid_df = spark.read.parquet(f"{checked_path}/verdict=usable")
    assert rows(valid_df, "cod_empenho", "outcome") == [
        ("none", "empty"),
        ("sound", "ok"),
    ]
    quarantined_df = spark.read.parquet(f"{checked_path}/verdict=quarantined")
    assert rows(quarantined_df, "cod_empenho", "reason", "body") == [
        ("cut", "body is not JSON", '{"lstLiquidacoes": ['),
        ("other", "lstLiquidacoes is missing", '{"lstliquidacoes": []}'),
        ("silent", "no reply", None),
        ("sound", "error status", None),
        ("text", "lstLiquidacoes is not a list", '{"lstLiquidacoes": "[]"}'),
    ]


def test_wide_table_keeps_records_without_attachments(spark, input_dir, output_dir):
    with_attachments = {
        "codEmpenho": 1,
        "anexos": [{"a": "x", "b": None}, 7, {"a": "y", "B c.d": 2}],
    }
    without_attachments = {"codEmpenho": 2, "historico": {"texto": "t"}}
    add_tables(
        input_dir,
        commitment_pages=[
            {"body": body("lstEmpenhos", with_attachments, without_attachments)}
        ],
    )
    responses.widen_attachments(spark, input_dir, output_dir)
    wide_df = spark.read.parquet(f"{output_dir}/commitments/wide_records")
    assert wide_df.columns[-3:] == ["anexo_B c.d", "anexo_a", "historico.texto"]
    assert rows(wide_df, "cod_empenho", *wide_df.columns[-3:]) == [
        ("1", "2", "x | y", None),
        ("2", None, None, "t"),
    ]


def test_every_attachment_key_becomes_a_column_with_its_name_preserved(
    spark, input_dir, output_dir
):
    keys = ["Nota", "nota", *(f"k{number}" for number in range(1999))]
    records = [{"anexos": [dict.fromkeys(keys, "x")]}, {"anexos": [{"nota": ""}]}]
    add_tables(input_dir, commitment_pages=[{"body": body("lstEmpenhos", *records)}])
    column_stats = rows(responses.widen_attachments(spark, input_dir, output_dir))
    expected_counts = dict.fromkeys(keys, (1, 1, 1)) | {"nota": (2, 0, 1)}
    assert column_stats == [
        (f"anexo_{key}", *expected_counts[key]) for key in sorted(keys)
    ]
    written_columns = pq.read_table(
        f"{output_dir}/commitments/wide_records"
    ).column_names
    assert written_columns == [
        "response_id",
        "position",
        *COMMITMENTS.fields,
        *next(zip(*column_stats)),
    ]


def test_long_numbers_are_rounded_from_exact_decimal_literals(spark, input_dir):
    amounts = {
        "1234567890123456.78e0": "1234567890123456.78",
        "-123456789012345678500E-5": "-1234567890123456.78",
        "0.125" + "0" * 1500 + "1": "0.13",
        "0.125" + "0" * 1500: "0.12",
        "0." + "0" * 50 + "5000000000000000000001e48": "0.01",
        "0." + "0" * 60: "0.00",
        "1.00000000000000000e-40": "0.00",
        "9" * 1200: None,
    }
    code_json = '"1234567890123456.78e0 \\" ' + "1" * 50 + '"'
    records_json = ", ".join(
        f'{{"codLiquidacao": {code_json}, "valLiquidacao": {n}}}' for n in amounts
    )
    response_rows = [
        {"cod_empenho": "7", "body": f'{{"lstLiquidacoes": [{records_json}]}}'}
    ]
    add_tables(
        input_dir,
        stored_commitments=[{"cod_empenho": "7"}],
        settlement_responses=response_rows,
    )
    actual = collect_dicts(
        settlements_by_commitment(spark, input_dir).orderBy("position")
    )
    assert [row["val_liquidacao"] for row in actual] == [
        a and Decimal(a) for a in amounts.values()
    ]
    assert {row["cod_liquidacao"] for row in actual} == {json.loads(code_json)}


@pytest.mark.parametrize(
    "endpoint", [COMMITMENTS, EXPENSES, PAYABLES], ids=lambda e: e.table
)
def test_typed_record_array_matches_per_record_extraction(
    spark, awkward_dir, input_dir, endpoint
):
    amount_path = [*endpoint.fields.values()][-1].path
    # Synthetic records with exponents, non-object elements and keys that differ only in case.
    edge_cases = [
        *[
            f'{{"{amount_path}":{value}}}'
            for value in ("1.25E9", '"1.25E9"', "5e-4", "0.125", "[1]")
        ],
        f'7,null,[],{{"{amount_path.upper()}":1,"more":{{"deep":2}}}},{{"anexos":[3]}}',
        '{"anexos":[{"a":null,"b":1}]},{"anexos":[{"b":1},{"b":{"c":2}}]},{"anexos":[]}',
    ]
    page = {"body": f'{{"{endpoint.list_field}":[{",".join(edge_cases)}]}}'}
    add_tables(
        input_dir, **{endpoint.table: [*read_rows(awkward_dir, endpoint.table), page]}
    )
    responses_df = read_responses(spark, input_dir, endpoint)
    expected_df = records(responses_df, endpoint, "response_id").select(
        "response_id",
        "position",
        *extract_declared_fields(endpoint),
        *extract_dynamic_fields(endpoint),
    )
    record_array = build_typed_record_array(endpoint)
    assert_same_rows(
        responses_df.select("response_id", F.inline(record_array)),
        collect_dicts(expected_df),
    )
    assert "array<variant>" not in str(record_array)
