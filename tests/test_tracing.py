"""Tests for tracing output tables and multi-hop chain traversal."""

import pytest
from pyspark.errors import AnalysisException

from ledgerwatch.plans import chains, chains_sql, tracing
from ledgerwatch.sources.sinks import KeyedTable
from tests.helpers import assert_same_rows, rows, run_sql
from tests.tables import add_rows, add_tables, body


def _make_search_response(*ids, **fields):
    return {
        **fields,
        "body": body("lstCompromisso", *({"idCompromisso": i} for i in ids)),
    }


def test_trace_combines_payables_from_all_search_types(spark, input_dir, output_dir):
    settlement = {
        "codLiquidacao": "50.0",
        "conferida": True,
        "documento": {"tipo": "NF", "via": 2},
    }
    add_tables(
        input_dir,
        stored_commitments=[
            {"cod_empenho": "007.0", "cod_processo": "1.2/3-4"},
            {"cod_empenho": "8"},
        ],
        settlement_responses=[
            {"cod_empenho": "7", "body": body("lstLiquidacoes", settlement)}
        ],
        payable_responses=[
            _make_search_response(1),
            _make_search_response(1, 2, nr_nlp="50"),
            _make_search_response(3, numero_empenho="7"),
            _make_search_response(4, nr_processo="1234"),
            _make_search_response(5, numero_empenho="not ours"),
            _make_search_response(6, ano_empenho="2024"),
        ],
    )
    payables_df = tracing.payables_trace(spark, input_dir, output_dir)
    assert rows(payables_df, "id_compromisso") == [("1",), ("2",), ("3",), ("4",)]
    settlements_df = spark.read.parquet(f"{output_dir}/settlements")
    assert rows(settlements_df, "cod_liquidacao", "conferida", "documento.via") == [
        ("50", "true", "2")
    ]
    unanswered_df = spark.read.parquet(f"{output_dir}/unanswered/settlement_responses")
    assert rows(unanswered_df, "cod_empenho") == [("8",)]


def test_previous_payables_are_retained_only_if_creditor_search_fails(
    spark, tmp_path, output_dir
):
    commitments = [{"cnpj": "failing"}, {"cnpj": "paid up"}]
    daily_responses = [
        [
            _make_search_response(1, cnpj="failing"),
            _make_search_response(2, cnpj="paid up"),
        ],
        [
            _make_search_response(3, cnpj="failing", http_status=500),
            _make_search_response(cnpj="paid up"),
        ],
    ]
    for day, responses in enumerate(daily_responses):
        day_dir = add_tables(
            tmp_path / str(day),
            stored_commitments=commitments,
            payable_responses=responses,
        )
        payables_df = tracing.payables_trace(spark, day_dir, output_dir)
    assert rows(payables_df) == []
    table = KeyedTable(spark, f"{output_dir}/payables", ["cnpj"])
    assert rows(table.read(), "cnpj", "id_compromisso") == [("failing", "1")]
    assert rows(spark.read.parquet(f"{output_dir}/unanswered/payable_responses")) == [
        ("failing",)
    ]


def test_trace_raises_when_commitment_snapshots_are_missing(
    spark, input_dir, output_dir
):
    for name in ("settlement_responses", "payable_responses"):
        add_rows(input_dir, name, [])
    with pytest.raises(AnalysisException, match="stored_commitments"):
        tracing.payables_trace(spark, input_dir, output_dir)


@pytest.mark.parametrize("name", ["case_clusters", "payables_closure"])
def test_long_chains_match_reference_sql(spark, sample_dir, name):
    expected = run_sql(sample_dir, getattr(chains_sql, f"{name.upper()}_SQL"))
    assert_same_rows(getattr(chains, name)(spark, sample_dir), expected)
