"""Tests for REST ingestion. No test opens a network connection; the token and URL are fake."""

import email.message
import io
import json
import os
import urllib.error
import urllib.request
import urllib.response
import uuid
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pyarrow as pa
import pytest
from pyspark import TaskContext

from ledgerwatch.plans.extracts import commitment_snapshot
from ledgerwatch.plans.fetching import rehearse_fetch, rest_fetch_live
from ledgerwatch.plans.responses import refetch_requests
from ledgerwatch.sources import rest
from ledgerwatch.sources.endpoints import COMMITMENTS, SETTLEMENTS
from ledgerwatch.sources.landed import LandedTable
from ledgerwatch.sources.tables import read_table
from ledgerwatch.tasks.calls import (
    GetRequest,
    KeepAliveConnectionPool,
    make_calls,
    over_http,
)
from tests.helpers import Stopped, collect_dicts, rows, settings, corrupt_files
from tests.tables import add_tables, body, run

TOKEN = "made-up-token"
BASE_URL = "https://budget.example.test/v1/"


@pytest.fixture
def call_log(tmp_path) -> Path:
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


def _make_mock_service(call_log: Path, handler, **options) -> rest.Service:
    """Build a service that logs calls to a directory and returns `handler(endpoint, query)`."""

    def transport(request):
        entry = {
            "url": request.url,
            "headers": request.headers,
            "timeout": request.timeout,
        }
        (call_log / uuid.uuid4().hex).write_text(json.dumps(entry))
        url = urlsplit(request.url)
        return handler(url.path.rpartition("/")[2], dict(parse_qsl(url.query)))

    return rest.Service(BASE_URL, TOKEN, transport=transport, connections=2, **options)


def _read_call_log(call_log: Path) -> list[dict]:
    return sorted(
        (json.loads(p.read_text()) for p in call_log.iterdir()), key=lambda c: c["url"]
    )


def _requests(spark, *codes):
    return spark.createDataFrame(
        [(code, "2025", "01") for code in codes], SETTLEMENTS.request
    )


def test_each_request_is_sent_once_with_token_and_timeout(spark, call_log, output_dir):
    service = _make_mock_service(call_log, lambda _, query: (503, "busy"))
    for _ in range(2):
        rest.ingest_responses(
            _requests(spark, "a&b ç", "a&b ç"), SETTLEMENTS, service, output_dir
        )

    (call,) = _read_call_log(call_log)
    query = "codEmpenho=a%26b+%C3%A7&anoEmpenho=2025&codEmpresa=01"
    assert call["url"] == f"{BASE_URL}liquidacoes?{query}"
    assert (call["headers"]["Authorization"], call["timeout"]) == (
        f"Bearer {TOKEN}",
        60,
    )
    landed_df = read_table(spark, output_dir, SETTLEMENTS.table)
    assert rows(landed_df, "cod_empenho", "http_status", "body") == [
        ("a&b ç", 503, "busy")
    ]
    assert TOKEN not in repr(
        [collect_dicts(landed_df), service, GetRequest("url", call["headers"], 60)]
    )


def test_resumed_ingestion_sends_only_pending_requests(
    spark, call_log, output_dir, monkeypatch
):
    service = _make_mock_service(call_log, lambda _, query: (200, "{}"), wave_size=2)
    requests_df = _requests(spark, *"12345")
    iter_batches = rest._waves

    def stop_after_first_batch(*args):
        yield next(iter_batches(*args))
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(rest, "_waves", stop_after_first_batch)
        rest.ingest_responses(requests_df, SETTLEMENTS, service, output_dir)
    assert len(_read_call_log(call_log)) == 2

    rest.ingest_responses(requests_df, SETTLEMENTS, service, output_dir)
    landed_rows = rows(
        read_table(spark, output_dir, SETTLEMENTS.table), "cod_empenho", "response_id"
    )
    assert [code for code, _ in landed_rows] == [*"12345"]
    assert (
        len({response_id for _, response_id in landed_rows})
        == len(_read_call_log(call_log))
        == 5
    )


def test_task_retry_does_not_duplicate_responses(spark, call_log, output_dir):
    def handle_request(_, query):
        if query["codEmpenho"] == "5" and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this attempt is lost on purpose")
        return 200, "{}"

    rest.ingest_responses(
        _requests(spark, *"12345"),
        SETTLEMENTS,
        _make_mock_service(call_log, handle_request),
        output_dir,
    )
    landed_df = read_table(spark, output_dir, SETTLEMENTS.table)
    assert rows(landed_df, "cod_empenho") == [(code,) for code in "12345"]
    assert len(_read_call_log(call_log)) > 5


def test_new_run_refetches_exactly_once(spark, call_log, input_dir):
    add_tables(input_dir, settlement_responses=[{"cod_empenho": "7", "body": "{}"}])
    service = _make_mock_service(call_log, lambda _, query: (200, "{}"))
    next_day = run(2, 24)["started_at"]
    for since in (None, next_day, next_day):
        rest.ingest_responses(
            _requests(spark, "7"), SETTLEMENTS, service, input_dir, since
        )
        assert len(_read_call_log(call_log)) == (1 if since else 0)


def test_failed_requests_can_be_retried(spark, call_log, input_dir, output_dir):
    add_tables(
        input_dir, settlement_responses=[{"cod_empenho": "7", "http_status": 500}]
    )
    assert refetch_requests(spark, input_dir, output_dir).count() == 1
    failed_df = spark.read.parquet(f"{output_dir}/refetch/{SETTLEMENTS.table}")
    service = _make_mock_service(
        call_log, lambda _, query: (200, '{"lstLiquidacoes": []}')
    )
    rest.ingest_responses(failed_df, SETTLEMENTS, service, input_dir, ask_again=True)
    assert refetch_requests(spark, input_dir, output_dir).count() == 0


def test_downstream_requests_are_derived_from_upstream_responses(
    spark, call_log, input_dir
):
    def handle_request(endpoint, query):
        if endpoint == "empenhos" and query["numCpfCnpj"] == "A":
            item = {"codEmpenho": f"7{query['numPagina']}.0", "codProcesso": 9}
            return 200, json.dumps(
                {"metaDados": {"qtdPaginas": 2}, "lstEmpenhos": [item]}
            )
        if endpoint == "liquidacoes" and query["codEmpenho"] == "72":
            return 200, json.dumps({"lstLiquidacoes": [{"codLiquidacao": 500}]})
        if query == {"anoEmpenho": "2025", "cnpjCpfCredor": "A"}:
            return 200, json.dumps({"lstCompromisso": []})
        return None, None

    add_tables(
        input_dir,
        extraction_runs=[run(1, 0), run(2, 24)],
        watchlist=[{}, {"despesa": "shares the request"}],
        stored_commitments=[
            {"cod_empenho": "replaced"},
            {"cnpj": "B", "cod_empenho": "8"},
        ],
    )
    outcomes_df = rest_fetch_live(
        spark, input_dir, input_dir, _make_mock_service(call_log, handle_request)
    )

    assert rows(outcomes_df.groupBy("endpoint", "outcome").count()) == [
        ("CompromissosPagar", "empty", 1),
        ("CompromissosPagar", "failed", 5),
        ("despesas", "failed", 1),
        ("empenhos", "failed", 1),
        ("empenhos", "ok", 2),
        ("liquidacoes", "failed", 2),
        ("liquidacoes", "ok", 1),
    ]
    assert (["2", "A", "2025", "03", "2"], 1) in rows(
        outcomes_df, "parameters", "records"
    )
    assert len(_read_call_log(call_log)) == 13
    assert rows(spark.read.parquet(f"{input_dir}/unanswered/payable_responses")) == [
        ("B",)
    ]
    searches_df = read_table(spark, input_dir, "payable_responses")
    assert rows(searches_df, "cnpj", "nr_nlp", "numero_empenho", "nr_processo") == [
        ("A", "", "", ""),
        ("A", "", "", "0000000000000009"),
        ("A", "", "71", ""),
        ("A", "", "72", ""),
        ("A", "500", "", ""),
        ("B", "", "", ""),
    ]
    snapshot_df = commitment_snapshot(spark, input_dir)
    assert rows(snapshot_df, "run_id", "cod_empenho") == [(2, "71.0"), (2, "72.0")]


def test_dry_run_is_opt_in_and_requires_separate_output_dir(spark, awkward_dir):
    with pytest.raises(ValueError, match=rest.URL_SETTING):
        rest_fetch_live(spark, awkward_dir)
    with pytest.raises(ValueError, match="rehearsal"):
        rehearse_fetch(spark, awkward_dir, f"file://{awkward_dir}/")


def test_dry_run_parses_each_recorded_response_table_once(
    spark, input_dir, monkeypatch
):
    parsed_endpoints = []
    original_read = rest.read_responses
    monkeypatch.setattr(
        rest,
        "read_responses",
        lambda *args: parsed_endpoints.append(args[-1].name) or original_read(*args),
    )
    payload = body("lstEmpenhos", {"codEmpenho": 7}, pages=2)
    pages = [
        {"response_id": 1, "run_id": 2, "body": payload},
        {"response_id": 2, "run_id": 2, "http_status": 500},
        {"response_id": 3, "run_id": 1, "num_pagina": 2, "body": payload},
    ]
    runs = [run(1, 0), run(2, 24)]
    add_tables(input_dir, extraction_runs=runs, watchlist=[{}], commitment_pages=pages)
    outcomes_df = rehearse_fetch(spark, input_dir).filter("endpoint = 'empenhos'")
    assert rows(outcomes_df, "response_id", "outcome") == [(None, "missing"), (1, "ok")]
    assert sorted(parsed_endpoints) == [
        "CompromissosPagar",
        "despesas",
        "empenhos",
        "liquidacoes",
    ]


def test_landed_table_is_read_once_across_batches(
    spark, call_log, output_dir, monkeypatch
):
    reads, original_read = [], LandedTable.rows
    monkeypatch.setattr(
        LandedTable, "rows", lambda *args: reads.append(1) or original_read(*args)
    )
    service = _make_mock_service(call_log, lambda _, query: (200, "{}"), wave_size=1)
    rest.ingest_responses(_requests(spark, *"123"), SETTLEMENTS, service, output_dir)
    assert (len(reads), len(_read_call_log(call_log))) == (1, 3)


@pytest.mark.parametrize(
    "endpoint", [COMMITMENTS, SETTLEMENTS], ids=["by run", "by day"]
)
def test_ingestion_does_not_read_earlier_partitions(
    spark, call_log, input_dir, output_dir, endpoint
):
    request = {"cod_empenho": "7"} if endpoint == SETTLEMENTS else {}
    add_tables(input_dir, **{endpoint.table: [{"response_id": 900, **request}]})
    previous_df = read_table(spark, input_dir, endpoint.table)
    table = LandedTable(spark, output_dir, endpoint)
    table.append(previous_df)
    table.index().refresh()
    corrupt_files(*Path(table.path).glob("*/*.parquet"))

    service = _make_mock_service(
        call_log, lambda *_: (200, json.dumps({endpoint.list_field: []}))
    )
    since = run(2, 24)["started_at"]
    requests_df = previous_df.drop("run_id").selectExpr("*", "2 AS run_id")
    rest.ingest_responses(requests_df, endpoint, service, output_dir, since)
    latest_df = (
        table.rows().filter("run_id = 2") if table.is_by_run else table.rows(since)
    )
    ((response_id,),) = rows(latest_df, "response_id")
    assert response_id > 900 and len(list(Path(table.path).glob("*=*"))) == 2


def test_task_reuses_connection_until_failure_or_disconnect():
    connections, (read_fd, write_fd) = [], os.pipe()
    os.close(write_fd)

    class FakeConnection:
        """Fake HTTP connection that picks each request's outcome from its last path segment."""

        def __init__(self, host: str, timeout: float):
            self.host = host
            self.sent = []
            self.sock = None
            self.is_open = True
            connections.append(self)

        def request(self, method: str, path: str, headers: dict) -> None:
            self.sent.append((path.rpartition("/")[2], "Authorization" in headers))

        def getresponse(self):
            scenario = self.sent[-1][0]
            headers = email.message.Message()
            if scenario == "timeout":
                raise TimeoutError
            self.sock = read_fd if scenario == "dropped" else None
            headers["Location"] = "https://other.example.test/target"
            status = {"busy": 503, "moved": 302}.get(scenario, 200)
            response = urllib.response.addinfourl(
                io.BytesIO(scenario.encode()), headers, "", status
            )
            response.reason = scenario
            return response

        def close(self) -> None:
            self.is_open = False

    scenarios = ["ok", "busy", "moved", "timeout", "dropped", "last"]
    unused_columns = dict.fromkeys(["recorded_status", "recorded_body"], [None])
    batches = [
        pa.record_batch({"url": [BASE_URL + scenario], **unused_columns})
        for scenario in scenarios
    ]
    responses = make_calls(
        over_http,
        TOKEN,
        60,
        batches,
        lambda: KeepAliveConnectionPool(secure=FakeConnection),
    )
    bodies = [batch["body"][0].as_py() for batch in responses]
    os.close(read_fd)
    assert bodies == ["ok", "busy", "target", None, "dropped", "last"]
    assert [connection.sent for connection in connections] == [
        [(scenario, True) for scenario in scenarios[:4]],
        [("target", False)],
        [("dropped", True)],
        [("last", True)],
    ]
    assert not any(connection.is_open for connection in connections)


def test_configured_service_requires_valid_token(spark, monkeypatch):
    with settings(spark, {rest.URL_SETTING: BASE_URL}):
        monkeypatch.delenv(rest.TOKEN_VARIABLE, raising=False)
        with pytest.raises(RuntimeError, match=rest.TOKEN_VARIABLE):
            rest.Service.configured(spark)
        monkeypatch.setenv(rest.TOKEN_VARIABLE, TOKEN + "\n")
        with pytest.raises(ValueError) as exc_info:
            rest.Service.configured(spark)
        assert TOKEN not in str(exc_info.value)


@pytest.mark.parametrize(
    "status, expected", [(200, (200, "olá")), (429, (429, "olá")), (None, (None, None))]
)
def test_http_transport_returns_status_and_body_without_retrying(
    monkeypatch, status, expected
):
    urlopen_calls = []

    def fake_urlopen(request, timeout):
        urlopen_calls.append((request.unredirected_hdrs, timeout))
        headers = email.message.Message()
        content = io.BytesIO("olá".encode())
        if status is None:
            raise TimeoutError
        if status >= 400:
            raise urllib.error.HTTPError(BASE_URL, status, "refused", headers, content)
        return urllib.response.addinfourl(content, headers, BASE_URL, status)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert over_http(GetRequest(BASE_URL, {"Authorization": TOKEN}, 60)) == expected
    assert urlopen_calls == [({"Authorization": TOKEN}, 60)]
