"""DuckDB SQL equivalents of the fetch jobs that replay recorded responses."""

from ledgerwatch.plans.shared_sql import (
    REQUEST_CODE_COLUMNS,
    canonicalize_code,
    local,
    build_statement,
    strip_case_punctuation,
)

REST_FETCH_RECORDED_SQL = build_statement(
    """
    SELECT code AS cod_empenho,
        CASE WHEN http_status IS NULL THEN 'no_reply' WHEN http_status >= 400 THEN 'http_error'
            WHEN json_valid(body) THEN 'fetched' ELSE 'bad_json' END AS outcome,
        http_status, CASE WHEN outcome = 'fetched' THEN body END AS body
    FROM (SELECT DISTINCT code FROM current_commitments WHERE code IS NOT NULL)
    LEFT JOIN recorded ON recorded.cod_empenho = code""",
    recorded="""
    FROM settlement_responses WHERE ano_empenho = '2025' AND cod_empresa = '01'
    QUALIFY row_number() OVER (PARTITION BY cod_empenho ORDER BY response_id DESC) = 1""",
)


def _request_outcomes_query(
    endpoint: str,
    view_prefix: str,
    request_source: str,
    join_keys: str,
    parameters: str,
) -> str:
    parameter_exprs = ", ".join(f"a.{name}::VARCHAR" for name in parameters.split(", "))
    return f"""
    SELECT '{endpoint}' AS endpoint, [{parameter_exprs}] AS parameters, response_id,
        coalesce(outcome, 'missing') AS outcome, coalesce(records, 0) AS records
    FROM (SELECT DISTINCT {parameters} FROM {request_source}) a LEFT JOIN (
        FROM {view_prefix}_replies QUALIFY row_number() OVER (
            PARTITION BY {join_keys} ORDER BY is_answer DESC, response_id DESC) = 1
    ) USING ({join_keys})"""


_SETTLEMENT_REQUEST_KEY = "cod_empenho, ano_empenho, cod_empresa"
_SEARCH_REQUEST_KEY = "cnpj, ano_empenho, nr_nlp, numero_empenho, nr_processo"
_EXPENSE_REQUEST_KEY = f"run_id, ano_dotacao, mes_dotacao, {REQUEST_CODE_COLUMNS}"
_PAGE_REQUEST_KEY = "run_id, cnpj, ano_empenho, mes_empenho, num_pagina"

REHEARSE_FETCH_SQL = build_statement(
    " UNION ALL ".join(
        [
            _request_outcomes_query(
                "despesas",
                "expense",
                "watched_lines, crawl",
                f"run_id, {REQUEST_CODE_COLUMNS}",
                _EXPENSE_REQUEST_KEY,
            ),
            _request_outcomes_query(
                "empenhos",
                "page",
                "asked_pages",
                "run_id, cnpj, num_pagina",
                _PAGE_REQUEST_KEY,
            ),
            _request_outcomes_query(
                "liquidacoes",
                "settlement",
                "asked_codes",
                _SETTLEMENT_REQUEST_KEY,
                _SETTLEMENT_REQUEST_KEY,
            ),
            _request_outcomes_query(
                "CompromissosPagar",
                "payable",
                "asked_searches, crawl",
                _SEARCH_REQUEST_KEY,
                _SEARCH_REQUEST_KEY,
            ),
        ]
    ),
    crawl=f"""
    SELECT run_id, strftime({local("started_at")}, '%Y') AS ano_empenho,
        strftime({local("started_at")}, '%m') AS mes_empenho,
        ano_empenho AS ano_dotacao, mes_empenho AS mes_dotacao
    FROM extraction_runs ORDER BY run_id DESC LIMIT 1""",
    asked_pages="""
    SELECT *, unnest(generate_series(1, greatest(last_page, 1))) AS num_pagina
    FROM (FROM (SELECT cnpj FROM watchlist UNION SELECT cnpj FROM stored_commitments), crawl)
    LEFT JOIN listings USING (run_id, cnpj)""",
    fetched="FROM commitment_extract SEMI JOIN crawl USING (run_id)",
    traced=f"""
    SELECT cnpj, nullif({canonicalize_code("cod_empenho")}, '') AS code,
        nullif({strip_case_punctuation("cod_processo")}, '') AS case_digits FROM fetched
    UNION SELECT cnpj, code, case_digits FROM current_commitments ANTI JOIN fetched USING (cnpj)""",
    asked_codes="""
    SELECT cnpj, code AS cod_empenho, ano_empenho, '01' AS cod_empresa
    FROM traced, crawl WHERE code IS NOT NULL""",
    asked_searches=f"""
    SELECT cnpj, '' AS nr_nlp, '' AS numero_empenho, '' AS nr_processo FROM traced
    UNION FROM (
        SELECT cnpj, cod_liquidacao, '' AS code, '' AS case_digits
        FROM asked_codes JOIN typed_settlements USING ({_SETTLEMENT_REQUEST_KEY})
        WHERE is_answer AND cod_liquidacao <> ''
        UNION SELECT cnpj, '', code, '' FROM traced WHERE code IS NOT NULL
        UNION SELECT cnpj, '', '', case_digits FROM traced WHERE case_digits IS NOT NULL)
    SEMI JOIN (
        FROM payable_replies JOIN crawl USING (ano_empenho)
        WHERE is_answer AND nr_nlp || numero_empenho || nr_processo = '') USING (cnpj)""",
)
