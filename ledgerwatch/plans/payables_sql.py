"""DuckDB SQL equivalents of the payable audits."""

from ledgerwatch.plans.shared_sql import (
    canonicalize_code,
    render_per_column,
    build_statement,
)

_ROUTES = ("creditor", "settlement", "commitment", "process")

PAYABLE_SEARCH_COVERAGE_SQL = build_statement(f"""
    SELECT cnpj, id_compromisso, {render_per_column("bool_or(route = '{name}') AS by_{name}", _ROUTES)},
        count(*) AS times_returned, list_sort(list_distinct(list(situacao))) AS states
    FROM searched_payables WHERE id_compromisso IS NOT NULL GROUP BY ALL""")

COMMITMENT_RECONCILIATION_SQL = build_statement(
    """
    SELECT cnpj, code AS cod_empenho, committed, settled, settlement_total, payable_total,
        CASE WHEN settlement_total IS NULL THEN 'unanswered'
            WHEN settlement_total = settled THEN 'matched' ELSE 'different' END AS status
    FROM by_code LEFT JOIN settlement_totals USING (code)
    LEFT JOIN payable_totals USING (cnpj, code)
    WHERE code <> ''""",
    by_code=f"""
    SELECT cnpj, {canonicalize_code("cod_empenho")} AS code,
        coalesce(sum(val_empenhado_liquido), 0) AS committed,
        coalesce(sum(val_liquidado), 0) AS settled
    FROM commitment_items WHERE next_run_id IS NULL GROUP BY ALL""",
    settlement_totals="""
    SELECT r.cod_empenho AS code, coalesce(sum(val_liquidacao), 0) AS settlement_total
    FROM settlement_replies r LEFT JOIN typed_settlements USING (response_id)
    WHERE r.is_answer AND r.ano_empenho = '2025' AND r.cod_empresa = '01' GROUP BY ALL""",
    payable_totals="""
    SELECT r.cnpj, r.numero_empenho AS code, coalesce(sum(val_compromisso), 0) AS payable_total
    FROM payable_replies r LEFT JOIN typed_payables USING (response_id)
    WHERE r.is_answer AND r.ano_empenho = '2025' AND r.nr_nlp || r.nr_processo = '' GROUP BY ALL""",
)

UNLINKED_PAYABLES_SQL = build_statement(
    """
    SELECT cnpj, id_compromisso, count(*) AS times_returned, max(val_compromisso) AS val_compromisso
    FROM checked GROUP BY ALL HAVING NOT bool_or(is_linked)""",
    checked=f"""
    SELECT *,
        EXISTS (FROM current_commitments c
                WHERE c.cnpj = p.cnpj AND code = {canonicalize_code("own_commitment")})
        OR EXISTS (FROM traced_settlements s
                   WHERE s.cnpj = p.cnpj AND cod_liquidacao <> ''
                       AND cod_liquidacao = {canonicalize_code("own_settlement")})
        OR EXISTS (FROM current_commitments c
                   WHERE c.cnpj = p.cnpj AND case_digits = own_case AND trim(own_case, '0') <> '')
            AS is_linked
    FROM typed_payables p WHERE is_answer AND id_compromisso IS NOT NULL""",
)

OPEN_PAYABLES_BY_DUE_DATE_SQL = build_statement(
    """
    SELECT cnpj,
        CASE WHEN dat_vencimento IS NULL THEN 'undated'
            WHEN dat_vencimento < '2025-03-28' THEN 'overdue' ELSE 'upcoming' END AS bucket,
        count(*) AS payables, coalesce(sum(val_compromisso), 0) AS amount,
        min(dat_vencimento) AS earliest_due
    FROM newest WHERE coalesce(situacao, '') NOT IN ('PAGO', 'CANCELADO') GROUP BY ALL""",
    newest="""
    FROM typed_payables WHERE id_compromisso IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY cnpj, id_compromisso ORDER BY response_id DESC, position DESC) = 1""",
)
