"""End-to-end test of two daily runs in one directory, using a mock service, token and data."""

import json
from datetime import datetime, timezone
from urllib.parse import urlsplit

from ledgerwatch.plans.cycle import daily_cycle
from ledgerwatch.plans.fetching import rest_fetch_live
from ledgerwatch.plans.onboarding import store_snapshots
from ledgerwatch.plans.tracing import payables_trace
from ledgerwatch.sources.rest import Service
from ledgerwatch.sources.runs import read_runs, start_run
from tests.helpers import rows
from tests.tables import add_rows


def _make_mock_service(settled_amount: int, payment_status: str) -> Service:
    payloads = {
        "despesas": {"lstDespesas": [{"valDisponivel": 100 - settled_amount}]},
        "empenhos": {
            "lstEmpenhos": [{"codEmpenho": 7, "valLiquidado": settled_amount}]
        },
        "liquidacoes": {"lstLiquidacoes": [{"codLiquidacao": 50}]},
        "CompromissosPagar": {
            "lstCompromisso": [{"idCompromisso": 1, "situacao": payment_status}]
        },
    }

    def transport(request):
        payload = payloads[urlsplit(request.url).path.lstrip("/")]
        return 200, json.dumps({"metaDados": {"qtdPaginas": 1}, **payload})

    return Service(
        "https://budget.example.test", "made-up", connections=1, transport=transport
    )


def test_second_run_reports_changes_and_traces_payables(spark, output_dir):
    tables_dir = f"{output_dir}/tables"
    add_rows(tables_dir, "watchlist", [{}])
    add_rows(tables_dir, "recipients", [{"email": "ana@example.test"}])
    for service in (_make_mock_service(0, "A PAGAR"), _make_mock_service(30, "PAGO")):
        start_run(spark, tables_dir, datetime.now(timezone.utc))
        rest_fetch_live(spark, tables_dir, tables_dir, service)
        queued_df = daily_cycle(spark, tables_dir, output_dir)
        store_snapshots(spark, tables_dir, output_dir)

    assert rows(queued_df, "run_id", "budget_run_id", "commitment_run_id") == [
        (1, 1, 1),
        (2, 2, 2),
    ]
    changes_df = spark.read.parquet(f"{output_dir}/commitments/reports/run_id=2")
    assert rows(changes_df, "campo_alterado", "valor_atualizado") == [
        ("valLiquidado", "R$ 30,00")
    ]
    year = str(read_runs(spark, tables_dir)[-1].day.year)
    assert rows(payables_trace(spark, tables_dir, output_dir, year), "situacao") == [
        ("PAGO",)
    ]
