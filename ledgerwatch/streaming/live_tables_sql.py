"""DuckDB SQL for the final tables produced by the response streams."""

from ledgerwatch.plans.shared_sql import (
    REQUEST_CODE_COLUMNS,
    union_all_endpoints,
    amount,
    canonicalize_code,
    render_per_column,
    build_statement,
)

STREAM_SETTLEMENT_INGEST_SQL = build_statement("""
    SELECT cod_empenho, ano_empenho, cod_empresa, position, response_id, cod_liquidacao,
        dat_liquidacao, val_liquidacao
    FROM typed_settlements WHERE is_answer""")

STREAM_CURRENT_BUDGET_SQL = build_statement(
    f"""
    SELECT row_id, cnpj, run_id, response_id, fetched_at,
        {amount("valDisponivel")} AS val_disponivel,
        {amount("valReservadoLiquido")} AS val_reservado_liquido,
        (val_disponivel::DECIMAL(19,2) - val_reservado_liquido)::DECIMAL(19,2) AS saldo_dotacao
    FROM watched_lines JOIN expense_records USING ({REQUEST_CODE_COLUMNS})
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY run_id DESC, response_id DESC, position DESC) = 1"""
)

STREAM_LISTING_PROGRESS_SQL = build_statement(
    """
    SELECT run_id, cnpj, last_page AS announced, count(response_id) AS answered,
        coalesce(sum(records), 0)::BIGINT AS records,
        min(num_pagina) FILTER (response_id IS NULL) AS first_gap,
        last_page IS NOT NULL AND first_gap IS NULL AS complete, last_fetched_at
    FROM listings LEFT JOIN wanted USING (run_id, cnpj)
    LEFT JOIN (FROM page_replies WHERE is_answer) USING (run_id, cnpj, num_pagina)
    GROUP BY run_id, cnpj, last_page, last_fetched_at""",
    wanted="""
    SELECT run_id, cnpj, unnest(generate_series(1, last_page))::INT AS num_pagina FROM listings""",
)

_OUTCOMES = ("ok", "empty", "invalid", "failed")

STREAM_FETCH_HEALTH_SQL = build_statement(f"""
    SELECT endpoint, to_timestamp(floor(epoch(fetched_at) / 300) * 300) AS window_start,
        count(*) AS responses, {render_per_column("count(*) FILTER (outcome = '{name}') AS {name}", _OUTCOMES)},
        (invalid + failed) / responses AS reject_share
    FROM ({union_all_endpoints("SELECT '{endpoint}' AS endpoint, * FROM {kind}_replies")})
    GROUP BY endpoint, window_start""")

STREAM_SETTLEMENT_PAYABLE_MATCH_SQL = build_statement(
    f"""
    SELECT cod_empenho, cod_liquidacao, min(s.fetched_at) AS settlement_seen_at,
        count(DISTINCT id_compromisso) AS payables, min(p.fetched_at) AS payable_seen_at
    FROM typed_settlements s LEFT JOIN typed_payables p
        ON cod_liquidacao = {canonicalize_code("own_settlement")} AND id_compromisso IS NOT NULL
    WHERE s.ano_empenho = '2025' AND cod_empresa = '01' AND cod_liquidacao <> '' GROUP BY ALL"""
)
