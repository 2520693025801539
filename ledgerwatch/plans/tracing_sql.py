"""DuckDB SQL equivalents of the tracing jobs."""

from ledgerwatch.plans.shared_sql import build_statement

PROBE_KEYS_SQL = build_statement("""
    SELECT cnpj, 'commitment' AS route, code AS search_key, count(*) AS source_rows,
        count(DISTINCT cod_empenho) AS spellings
    FROM current_commitments WHERE code IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT cnpj, 'process', case_digits, count(*), count(DISTINCT cod_processo)
    FROM current_commitments WHERE case_digits IS NOT NULL GROUP BY ALL""")

SETTLEMENTS_BY_COMMITMENT_SQL = build_statement("SELECT * FROM traced_settlements")

PAYABLES_TRACE_SQL = build_statement(
    """
    SELECT DISTINCT cnpj, id_compromisso, own_settlement AS nr_nlp,
        own_commitment AS numero_empenho, own_case AS nr_processo, dat_vencimento, situacao,
        val_compromisso
    FROM searched_payables SEMI JOIN reachable USING (cnpj)""",
    reachable="""
    SELECT cnpj FROM payable_replies
    WHERE is_answer AND ano_empenho = '2025' AND nr_nlp || numero_empenho || nr_processo = ''""",
)
