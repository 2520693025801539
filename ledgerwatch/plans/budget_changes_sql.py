"""DuckDB SQL reference queries for the budget change jobs."""

from ledgerwatch.plans.shared_sql import (
    DELTA_TEMPLATE,
    LINE_JOIN_CONDITION,
    WATCHED_AMOUNT_CHANGED,
    budget_report,
    render_per_column,
    local,
    build_statement,
)
from ledgerwatch.schemas import BUDGET_AMOUNTS, WATCHED_AMOUNTS

BUDGET_CHANGE_REPORT_SQL = build_statement(
    budget_report("(FROM line_changes WHERE next_run_id IS NULL)")
)

BUDGET_CHANGE_HISTORY_SQL = build_statement(
    "SELECT * EXCLUDE (next_run_id, data_hora_extracao) FROM line_changes"
)

_MODIFIED_ROWS_TEMPLATE = f"""
    UNION ALL
    SELECT n.cnpj, n.dotacao, '{{name}}', 'modified', coalesce(o.{{name}}, 0),
        coalesce(n.{{name}}, 0), {DELTA_TEMPLATE}
    FROM newer n JOIN older o ON {LINE_JOIN_CONDITION} WHERE {DELTA_TEMPLATE} <> 0"""

BUDGET_FULL_DIFF_SQL = build_statement(
    f"""
    SELECT cnpj, dotacao, 'val_disponivel' AS column_name, 'added' AS change_kind,
        NULL::DECIMAL(18,2) AS old_amount, coalesce(val_disponivel, 0) AS new_amount,
        new_amount AS delta
    FROM newer n ANTI JOIN older o ON {LINE_JOIN_CONDITION}
    UNION ALL
    SELECT cnpj, dotacao, 'val_disponivel', 'removed', coalesce(val_disponivel, 0), NULL,
        -coalesce(val_disponivel, 0)
    FROM older o ANTI JOIN newer n ON {LINE_JOIN_CONDITION}
    {render_per_column(_MODIFIED_ROWS_TEMPLATE, BUDGET_AMOUNTS, "")}""",
    newer="FROM budget_lines WHERE next_run_id IS NULL AND previous_run_id IS NOT NULL",
    older="FROM budget_lines o SEMI JOIN newer n ON o.cnpj = n.cnpj AND o.next_run_id = n.run_id",
)

NET_BUDGET_CHANGE_SQL = build_statement(
    f"""
    SELECT n.cnpj, n.dotacao, baseline_run_id, n.run_id, o.cnpj IS NULL AS added,
        {render_per_column(DELTA_TEMPLATE + " AS delta_{short}", WATCHED_AMOUNTS)}
    FROM budget_lines n LEFT JOIN baselines b ON b.cnpj = n.cnpj
    LEFT JOIN budget_lines o ON {LINE_JOIN_CONDITION} AND o.run_id = baseline_run_id
    WHERE n.next_run_id IS NULL AND n.dotacao_exclusiva AND (o.cnpj IS NULL OR {WATCHED_AMOUNT_CHANGED})""",
    baselines=f"""
    SELECT cnpj, max(run_id) AS baseline_run_id
    FROM stored_budget JOIN extraction_runs USING (run_id)
    WHERE {local("started_at")}::DATE <= '2025-03-17' GROUP BY cnpj""",
)

DAILY_CONTRACT_MOVEMENTS_SQL = build_statement(
    """
    SELECT *, sum(delta_disponivel) OVER (
        PARTITION BY cnpj, contrato_gestao ORDER BY local_day) AS running_disponivel
    FROM by_day""",
    by_day=f"""
    SELECT n.cnpj, coalesce(n.contrato_gestao, '') AS contrato_gestao,
        {local("n.data_hora_extracao")}::DATE AS local_day, count(*) AS movements,
        {render_per_column(f"sum({DELTA_TEMPLATE}) AS delta_{{short}}", WATCHED_AMOUNTS)}
    FROM budget_lines n JOIN budget_lines o ON {LINE_JOIN_CONDITION} AND o.run_id = n.previous_run_id
    WHERE n.dotacao_exclusiva AND {WATCHED_AMOUNT_CHANGED} GROUP BY ALL""",
)

TOP_BUDGET_MOVES_SQL = build_statement(
    """
    SELECT run_id, direction, (row_number() OVER (
            PARTITION BY run_id, direction ORDER BY abs(delta) DESC, cnpj, dotacao))::INT AS place,
        cnpj, dotacao, old_available, new_available, delta
    FROM moves QUALIFY place <= 10""",
    moves=f"""
    SELECT n.run_id, n.cnpj, n.dotacao, o.val_disponivel AS old_available,
        n.val_disponivel AS new_available, {render_per_column(DELTA_TEMPLATE, ["val_disponivel"])} AS delta,
        if(delta > 0, 'gain', 'loss') AS direction
    FROM budget_lines n JOIN budget_lines o ON {LINE_JOIN_CONDITION} AND o.run_id = n.previous_run_id
    WHERE n.dotacao_exclusiva AND n.val_disponivel <> o.val_disponivel""",
)
