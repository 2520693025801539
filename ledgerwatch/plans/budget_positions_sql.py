"""DuckDB SQL reference queries for the budget position jobs."""

from ledgerwatch.plans.shared_sql import (
    LINE_JOIN_CONDITION,
    WATCHED_AMOUNT_CHANGED,
    render_per_column,
    label_by_key_query,
    local,
    build_statement,
)
from ledgerwatch.schemas import WATCHED_AMOUNTS

BUDGET_LINE_VERSIONS_SQL = build_statement(
    f"""
    SELECT cnpj, dotacao, version_no, min(run_id) AS from_run_id,
        last(next_run_id ORDER BY run_id) AS until_run_id, count(*) AS snapshots,
        {render_per_column("coalesce({name}, 0) AS {name}", WATCHED_AMOUNTS)}
    FROM numbered GROUP BY ALL""",
    numbered=f"""
    SELECT n.*, (count(*) FILTER (o.cnpj IS NULL OR {WATCHED_AMOUNT_CHANGED}) OVER (
        PARTITION BY n.cnpj, n.dotacao ORDER BY n.run_id))::INT AS version_no
    FROM budget_lines n LEFT JOIN budget_lines o ON {LINE_JOIN_CONDITION} AND o.run_id = n.previous_run_id""",
)

BUDGET_POSITION_AS_OF_SQL = build_statement(
    """
    SELECT *, paid::DOUBLE / nullif(budget, 0)::DOUBLE AS paid_share FROM (
        SELECT grain, if(grain = 'all', '', cnpj) AS cnpj,
            if(grain = 'contract', coalesce(contrato_gestao, ''), '') AS contrato_gestao,
            count(*) AS line_count, coalesce(sum(val_orcado_atualizado), 0) AS budget,
            coalesce(sum(val_empenhado_liquido), 0) AS committed,
            coalesce(sum(val_pago_exercicio), 0) AS paid,
            coalesce(sum(val_disponivel::DECIMAL(19,2) - val_reservado_liquido), 0) AS balance
        FROM (SELECT *, unnest(['contract', 'creditor', 'all']) AS grain FROM standing)
        GROUP BY ALL)""",
    standing=f"""
    FROM budget_lines JOIN extraction_runs USING (run_id)
    WHERE {local("started_at")}::DATE <= '2025-03-20'
    QUALIFY run_id = max(run_id) OVER (PARTITION BY cnpj)""",
)

FROZEN_FUNDS_AGE_SQL = build_statement(
    f"""
    SELECT n.cnpj, n.dotacao, n.frozen, min(o.run_id) AS since_run_id,
        arg_min(o.data_hora_extracao, o.run_id) AS since_at, count(*) AS snapshots,
        max(o.frozen) AS peak_frozen
    FROM amounts n JOIN amounts o ON {LINE_JOIN_CONDITION}
    WHERE n.next_run_id IS NULL AND NOT EXISTS (
        FROM amounts thaw WHERE thaw.cnpj = o.cnpj AND thaw.dotacao = o.dotacao
            AND thaw.run_id >= o.run_id AND thaw.frozen <= 0)
    GROUP BY ALL""",
    amounts="""
    SELECT *, (coalesce(val_congelado, 0)::DECIMAL(19,2)
        - coalesce(val_descongelado, 0))::DECIMAL(19,2) AS frozen FROM budget_lines""",
)

CONTRACT_BUDGET_VS_COMMITMENTS_SQL = build_statement(
    """
    SELECT *, budget_committed - committed AS gap FROM (
        SELECT cnpj, sigla_orgao, coalesce(COLUMNS(* EXCLUDE (cnpj, sigla_orgao)), 0)
        FROM budgeted FULL JOIN engaged USING (cnpj, sigla_orgao))""",
    budgeted=f"""
    SELECT cnpj, sigla_orgao, count(*) AS budget_lines, sum(val_disponivel) AS available,
        sum(val_empenhado_liquido) AS budget_committed
    FROM ({label_by_key_query("budget_lines", "dotacao")}) WHERE next_run_id IS NULL GROUP BY ALL""",
    engaged=f"""
    SELECT cnpj, sigla_orgao, count(*) AS commitment_items,
        sum(val_empenhado_liquido) AS committed, sum(val_pago_exercicio) AS paid
    FROM ({label_by_key_query("commitment_items", "dotacao_completa")})
    WHERE next_run_id IS NULL GROUP BY ALL""",
)
