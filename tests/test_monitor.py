"""Tests for the monitor's outputs and their idempotency across interruptions and reruns."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from ledgerwatch.plans import cycle, cycle_sql, extracts_sql, monitor, outbox
from ledgerwatch.plans.budget_changes import budget_change_history
from ledgerwatch.plans.extracts import budget_snapshot
from ledgerwatch.plans.onboarding import store_snapshots
from ledgerwatch.schemas import BUDGET_AMOUNTS, SNAPSHOT_SCHEMAS, camel_case
from ledgerwatch.sources.endpoints import COMMITMENTS
from ledgerwatch.sources.tables import read_table
from ledgerwatch.streaming.change_feeds import stream_budget_change_feed
from tests.helpers import Stopped, collect_dicts, rows, run_sql, sheet_rows, stop
from tests.tables import add_rows, add_tables, body, run


def _make_expense_response(run_id, available, **more):
    record = {"valDisponivel": available, "usuarioOperacao": "x", "origem": {"lote": 4}}
    return {"run_id": run_id, "body": body("lstDespesas", record), **more}


def _make_page(run_id, number, *records, pages=1, **more):
    response_body = body("lstEmpenhos", *records, pages=pages)
    return {"run_id": run_id, "num_pagina": number, "body": response_body, **more}


def _write_three_runs(input_dir) -> str:
    """Write a morning run with changes, an unchanged evening run and a budget-only next-day run."""
    attachment = {"assinado": True, "unidade": "h"}
    item = {"codEmpenho": 5, "valTotalEmpenhado": 10, "anexos": [attachment]}
    return add_tables(
        input_dir,
        extraction_runs=[run(1, 0), run(2, 14), run(3, 24)],
        watchlist=[
            {"contrato_gestao": "<CG>"},
            {"orgao": "2"},
            {"orgao": "3", "dotacao_exclusiva": None},
        ],
        expense_responses=[
            *[
                _make_expense_response(1, 100),
                _make_expense_response(2, 100),
                _make_expense_response(3, 70),
            ],
            _make_expense_response(1, 1, cod_orgao="2", http_status=500),
        ],
        commitment_pages=[
            *[_make_page(1, 1, item, pages=3), _make_page(1, 2, http_status=None)],
            *[_make_page(2, 1, item), _make_page(3, 1)],
        ],
        recipients=[
            {"email": "ana@example.test", "nome": "Ana", "genero": "F"},
            {"email": "none"},
        ],
    )


@pytest.fixture(scope="module")
def cycled(spark, tmp_path_factory) -> str:
    """Output directory of a daily cycle rerun after failures at the report and digest steps."""
    input_dir = _write_three_runs(tmp_path_factory.mktemp("input"))
    output_dir = str(tmp_path_factory.mktemp("output"))
    destinations = [f"{output_dir}/first copy", f"{output_dir}/second copy"]
    for module, step in ((monitor, "format_report"), (outbox, "address")):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(module, step, stop)
            cycle.daily_cycle(spark, input_dir, output_dir, destinations)
    cycle.daily_cycle(spark, input_dir, output_dir, destinations)
    monitor.monitor_run(spark, input_dir, output_dir, destinations)

    written_paths = sorted(Path(output_dir).rglob("*"))
    cycle.daily_cycle(spark, input_dir, output_dir, destinations)
    monitor.monitor_run(spark, input_dir, output_dir, destinations)
    assert sorted(Path(output_dir).rglob("*")) == written_paths
    return output_dir


def test_run_register_records_every_run(spark, cycled):
    register_df = spark.read.parquet(f"{cycled}/run_register")
    columns = ["extract_rows", "previous_run_id", "change_rows"]
    assert rows(register_df, "dataset", "run_id", *columns) == [
        ("budget", 1, 1, None, 1),
        ("budget", 2, 1, 1, 0),
        ("budget", 3, 1, 2, 1),
        ("commitments", 1, 1, None, 1),
        ("commitments", 2, 1, 1, 0),
        ("commitments", 3, 0, 2, 0),
    ]


def test_snapshots_keep_dynamic_fields_and_drop_audit_fields(spark, cycled):
    budget_df = spark.read.parquet(f"{cycled}/budget/snapshots").drop("run_id")
    assert budget_df.columns[-3:] == [
        "saldo_dotacao",
        "data_hora_extracao",
        "origem.lote",
    ]
    commitments_df = spark.read.parquet(f"{cycled}/commitments/snapshots")
    assert rows(commitments_df, "run_id", "anexo_assinado") == [
        (1, "true"),
        (2, "true"),
    ]
    schema_columns = StructType.fromDDL(SNAPSHOT_SCHEMAS["commitments"]).names
    code_columns = [name for name in COMMITMENTS.fields if name not in schema_columns]
    assert commitments_df.columns == [
        *schema_columns[1:],
        *code_columns,
        "anexo_assinado",
        "run_id",
    ]


@pytest.mark.parametrize("dataset", ["budget", "commitments"])
def test_snapshots_are_replicated_to_all_destinations(spark, cycled, dataset):
    original, *replicas = [
        rows(spark.read.parquet(f"{cycled}/{destination}/{dataset}/snapshots"))
        for destination in (".", "first copy", "second copy")
    ]
    assert replicas == [original, original]


def test_unanswered_requests_and_quarantined_rows_are_recorded(spark, cycled):
    def read_output(name, *columns):
        return rows(spark.read.parquet(f"{cycled}/{name}"), *columns)

    assert read_output(
        "unanswered/commitment_pages", "run_id", "num_pagina", "outcome"
    ) == [
        (1, 2, "failed"),
        (1, 3, "missing"),
    ]
    assert read_output(
        "unanswered/expense_responses", "run_id", "cod_orgao", "outcome"
    ) == [
        (1, "2", "failed"),
        (2, "2", "missing"),
        (3, "2", "missing"),
    ]
    assert read_output("quarantine/expense_responses", "reason") == [("error status",)]
    assert read_output("quarantine/commitment_pages", "reason") == [("no reply",)]
    assert read_output("quarantine/watchlist", "row_id") == [(3,)]


def test_morning_report_is_resent_on_the_same_day_only(spark, cycled):
    messages_df, contents_df = (
        spark.read.parquet(f"{cycled}/outbox/{t}") for t in ("messages", "contents")
    )
    rendered_df = outbox.with_html_bodies(messages_df, contents_df, ["cnpj", "run_id"])
    morning, evening, next_day = collect_dicts(rendered_df.orderBy("run_id"))
    assert morning["body"] == evening["body"]
    assert evening["subject"].endswith("05/03/2025")
    for message, time in ((morning, "08:00:00"), (evening, "22:00:00")):
        files = map(Path, message["attachment_paths"])
        budget, items = (sheet_rows(file.read_bytes())[1] for file in files)
        assert [row["data_hora_extracao"] for row in budget + items] == [
            f"05/03/2025 {time}"
        ] * 2
        assert (budget[0]["origem.lote"], items[0]["anexo_assinado"]) == ("4", "true")
    for fragment in ("Prezada Ana", "&lt;CG&gt;", "R$ 100,00", "Mudanças nos Empenhos"):
        assert fragment in morning["body"]
    assert next_day["attachments"] == ["execucao.xlsx"]
    assert "R$ 70,00" in next_day["body"] and "Empenhos" not in next_day["body"]


def test_attachments_match_creditor_snapshots(spark, awkward_dir, output_dir):
    attachment_specs = {
        "execucao.xlsx": (
            "budget",
            extracts_sql.BUDGET_SNAPSHOT_SQL,
            "dotacao",
            "val_disponivel",
        ),
        "empenhos.xlsx": (
            "commitment",
            extracts_sql.COMMITMENT_SNAPSHOT_SQL,
            "dotacao_completa",
            "val_total_empenhado",
        ),
    }
    recipient_ids = defaultdict(list)
    snapshots = defaultdict(lambda: defaultdict(list))
    for name, (report, sql, _, _) in attachment_specs.items():
        for message in run_sql(awkward_dir, cycle_sql.DAILY_CYCLE_SQL):
            if message[f"{report}_rows"]:
                recipient_ids[message["run_id"], message["cnpj"], name].append(
                    message["row_id"]
                )
        for row in run_sql(awkward_dir, sql):
            snapshots[row["cnpj"], name][row["run_id"]].append(row)

    files = collect_dicts(cycle.digest_attachments(spark, awkward_dir, output_dir))
    assert (
        sorted(tuple(file.values())[:3] for file in files)
        == sorted(recipient_ids)
        != []
    )
    for file in files:
        run_id, cnpj, name = tuple(file.values())[:3]
        latest_run_id = max(run for run in snapshots[cnpj, name] if run <= run_id)
        expected = snapshots[cnpj, name][latest_run_id]
        expected.sort(
            key=lambda row: (row.get("row_id", row.get("num_pagina")), row["position"])
        )
        (_, _, key_col, amount_col), (headers, actual) = attachment_specs[
            name
        ], sheet_rows(file["content"])
        assert [row[key_col] for row in actual] == [row[key_col] for row in expected]
        assert file["recipient_ids"] == sorted(recipient_ids[run_id, cnpj, name])
        assert (file["snapshot_run_id"], file["row_count"]) == (
            latest_run_id,
            len(expected),
        )
        assert file["amount_total"] == sum(row[amount_col] or 0 for row in expected)
        assert file["filled_headings"] == sorted(set().union(*actual))
        if name == "execucao.xlsx":
            assert headers[4:21] == [*map(camel_case, BUDGET_AMOUNTS), "saldo_dotacao"]

    contents = {tuple(file.values())[:3]: file["content"] for file in files}
    for message in collect_dicts(spark.read.parquet(f"{output_dir}/outbox/messages")):
        for name, path in zip(
            message["attachments"], message["attachment_paths"], strict=True
        ):
            assert (
                Path(path).read_bytes()
                == contents[message["run_id"], message["cnpj"], name]
            )


def test_run_ingested_in_two_batches_matches_single_batch(spark, input_dir, tmp_path):
    def run_cycle(output_path: Path) -> list:
        cycle.daily_cycle(
            spark, input_dir, str(output_path), [str(output_path / "mirror")]
        )
        tables = [
            "commitments/snapshots",
            "mirror/commitments/snapshots",
            "commitments/reports",
        ]
        dfs = [
            spark.read.parquet(str(output_path / name))
            for name in [*tables, "outbox/messages"]
        ]
        return [rows(df.drop("attachment_paths")) for df in dfs]

    first_item = {"codEmpenho": 1}
    second_item = {"codEmpenho": 2}
    add_tables(
        input_dir,
        extraction_runs=[run(1, 0), run(2, 24)],
        commitment_pages=[
            _make_page(1, 1, first_item, pages=2),
            _make_page(2, 1, first_item, second_item),
        ],
        recipients=[{"email": "ana@example.test"}],
    )
    assert len(run_cycle(tmp_path / "halves")[-1]) == 2
    add_rows(input_dir, "commitment_pages", [_make_page(1, 2, second_item, pages=2)])
    expected = run_cycle(tmp_path / "whole")
    assert run_cycle(tmp_path / "halves") == expected
    assert list(map(len, expected)) == [4, 4, 2, 1]


def test_undeclared_amounts_are_compared_when_enabled(spark, input_dir):
    pages = [
        _make_page(1, 1, {"valRetido": 1}),
        _make_page(2, 1, {"valRetido": "2.5", "valNovo": 9}),
    ]
    add_tables(
        input_dir, extraction_runs=[run(1, 0), run(2, 24)], commitment_pages=pages
    )
    changes_df = monitor.commitment_monitor(spark, input_dir, every_amount=True).filter(
        "run_id = 2"
    )
    assert rows(changes_df, "campo_alterado", "valor_atualizado") == [
        ("valRetido", "R$ 2,50")
    ]
    add_rows(input_dir, "recipients", [{"email": "ana@example.test"}])
    queued_df = cycle.daily_cycle(spark, input_dir, every_amount=True)
    assert rows(queued_df, "run_id", "commitment_rows") == [(1, 1), (2, 1)]


def test_incremental_run_compares_against_published_snapshot(
    spark, input_dir, output_dir
):
    add_rows(input_dir, "extraction_runs", [run(1, 0), run(2, 24)])
    add_rows(input_dir, "watchlist", [{}])
    for run_id, available in ((1, 100), (2, 70)):
        add_rows(
            input_dir, "expense_responses", [_make_expense_response(run_id, available)]
        )
        reports_df = monitor.budget_monitor(spark, input_dir, output_dir)
    assert rows(reports_df, "run_id", "valor_anterior", "valor_atualizado") == [
        (1, "R$ 0,00", "R$ 100,00"),
        (2, "R$ 100,00", "R$ 70,00"),
    ]


def test_late_responses_overwrite_snapshot_unless_empty(spark, input_dir, output_dir):
    add_tables(
        input_dir,
        extraction_runs=[run(1, 0)],
        watchlist=[{"cnpj": "A"}, {"cnpj": "B", "orgao": "2"}],
        expense_responses=[
            _make_expense_response(1, 1),
            _make_expense_response(1, 2, cod_orgao="2"),
        ],
    )
    budget_snapshot(spark, input_dir, output_dir)
    late_responses = [
        _make_expense_response(1, 3),
        {"cod_orgao": "2", "body": body("lstDespesas")},
    ]
    add_rows(input_dir, "expense_responses", late_responses)
    snapshot_df = budget_snapshot(spark, input_dir, output_dir)
    assert rows(snapshot_df, "cnpj", "val_disponivel") == [("A", 3), ("B", 2)]


def test_stored_snapshots_feed_batch_and_streaming_jobs(spark, input_dir, output_dir):
    add_tables(input_dir, extraction_runs=[run(1, 0), run(2, 24)], watchlist=[{}])
    for run_id in (1, 2):
        records = [
            {"valDisponivel": 100 * run_id + n, f"valDe{run_id}": "x"}
            for n in range(12)
        ]
        add_rows(
            input_dir,
            "expense_responses",
            [{"run_id": run_id, "body": body("lstDespesas", *records)}],
        )
        summary_df = store_snapshots(spark, input_dir, output_dir)
    assert rows(summary_df) == [("budget", "A", 1, 12), ("budget", "A", 2, 12)]

    tables_dir = f"{output_dir}/tables"
    assert (
        len(set(rows(read_table(spark, tables_dir, "stored_budget"), "row_id"))) == 24
    )
    dynamic_values = rows(
        read_table(spark, tables_dir, "stored_budget"), "run_id", "valDe1", "valDe2"
    )
    assert set(dynamic_values) == {(1, "x", None), (2, None, "x")}
    for job in (budget_change_history, stream_budget_change_feed):
        changes_df = job(spark, tables_dir)
        assert rows(changes_df, "run_id", "old_available", "new_available") == [
            (1, 0, 111),
            (2, 111, 211),
        ]
    assert read_table(spark, tables_dir, "stored_commitments").isEmpty()


def test_complete_only_skips_publishing_partial_extracts(spark, input_dir):
    register_df = monitor.monitor_run(
        spark, _write_three_runs(input_dir), destinations=[], complete_only=True
    )
    assert rows(
        register_df.filter("published"), "dataset", "run_id", "change_rows"
    ) == [("commitments", 2, 1)]


def test_monitor_raises_when_watchlist_is_missing(spark, input_dir, output_dir):
    for name in ("extraction_runs", "expense_responses", "commitment_pages"):
        add_rows(input_dir, name, [])
    with pytest.raises(AnalysisException, match="watchlist"):
        monitor.monitor_run(spark, input_dir, output_dir)
