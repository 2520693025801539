"""DuckDB SQL reference queries for the commitment change jobs."""

from ledgerwatch.plans.shared_sql import (
    DELTA_TEMPLATE,
    ITEM_JOIN_CONDITION,
    canonicalize_code,
    commitment_report_query,
    render_per_column,
    build_statement,
)

COMMITMENT_CHANGE_REPORT_SQL = build_statement(
    commitment_report_query("(FROM item_changes WHERE next_run_id IS NULL)")
)

COMMITMENT_CHANGE_HISTORY_SQL = build_statement("""
    SELECT cnpj, run_id, cod_empenho, dotacao_completa, campo_alterado, previous_run_id, added,
        old_amount, new_amount
    FROM item_changes""")

RETRACE_COMMITMENTS_SQL = build_statement(
    f"""
    SELECT cnpj, {canonicalize_code("cod_empenho")} AS cod_empenho, count(*) AS item_count,
        count(*) FILTER (added) AS new_items, count(*) FILTER (NOT added) AS moved_items
    FROM commitment_items LEFT JOIN moved USING (cnpj, run_id, cod_empenho, dotacao_completa)
    WHERE next_run_id IS NULL AND {canonicalize_code("cod_empenho")} <> ''
    GROUP BY ALL HAVING count(added) > 0""",
    moved="""
    SELECT DISTINCT cnpj, run_id, cod_empenho, dotacao_completa, added FROM item_changes
    WHERE added OR campo_alterado IN ('valLiquidado', 'valPagoExercicio', 'valPagoRestos')""",
)

FALSE_ADDITIONS_SQL = build_statement(
    f"""
    SELECT n.cnpj, n.run_id, n.cod_empenho, n.dotacao_completa, o.run_id AS last_seen_run_id,
        n.run_seq - o.run_seq - 1 AS missed_snapshots,
        {render_per_column(DELTA_TEMPLATE, ["val_empenhado_liquido"])} AS committed_change,
        {render_per_column(DELTA_TEMPLATE, ["val_liquidado"])} AS settled_change
    FROM commitment_items n JOIN commitment_items o ON {ITEM_JOIN_CONDITION} AND o.run_id < n.run_id
    QUALIFY o.run_id = max(o.run_id) OVER (PARTITION BY n.row_id) AND missed_snapshots > 0"""
)
