"""DuckDB SQL reference queries for the graph jobs."""

from ledgerwatch.plans.shared_sql import canonicalize_code, build_statement, trim

PAYABLES_CLOSURE_SQL = build_statement(
    """
    SELECT cnpj, id_compromisso, hops, max(val_compromisso) AS val_compromisso
    FROM (
        WITH RECURSIVE searches (cnpj, numero_empenho, nr_processo, hops)
            USING KEY (cnpj, numero_empenho, nr_processo) AS (
            SELECT *, 1 FROM first_searches
            UNION
            SELECT DISTINCT cnpj, next_code, next_case, hops + 1
            FROM searches JOIN leads USING (cnpj, numero_empenho, nr_processo)
            WHERE (cnpj, next_code, next_case) NOT IN (
                SELECT (cnpj, numero_empenho, nr_processo) FROM recurring.searches))
        FROM searches)
    JOIN (FROM typed_payables WHERE is_answer AND nr_nlp = '')
        USING (cnpj, numero_empenho, nr_processo)
    WHERE id_compromisso IS NOT NULL GROUP BY cnpj, id_compromisso, hops
    QUALIFY hops = min(hops) OVER (PARTITION BY cnpj, id_compromisso)""",
    first_searches="""
    SELECT cnpj, code, '' AS case_digits FROM current_commitments WHERE code IS NOT NULL
    UNION
    SELECT cnpj, '', case_digits FROM current_commitments WHERE trim(case_digits, '0') <> ''""",
    leads=f"""
    FROM (
        SELECT cnpj, numero_empenho, nr_processo,
            unnest([{canonicalize_code("own_commitment")}, '']) AS next_code,
            unnest(['', own_case]) AS next_case
        FROM typed_payables WHERE is_answer AND nr_nlp = '')
    WHERE next_code <> '' OR trim(next_case, '0') <> ''""",
)

CASE_CLUSTERS_SQL = build_statement(
    """
    SELECT cnpj, code AS cod_empenho, min(other) AS cluster_code, count(*) AS cluster_size
    FROM reached GROUP BY ALL""",
    links=f"""
    FROM (
        SELECT DISTINCT cnpj, code, unnest(['case', 'contract']) AS kind, unnest([
            nullif({trim("cod_processo")}, '0000.0000/0000000-0'),
            {trim("numero_original_contrato")}]) AS link
        FROM current_commitments WHERE code IS NOT NULL)
    WHERE link NOT IN ('', 'nan', 'None', '<NA>')""",
    reached="""
    SELECT DISTINCT cnpj, code, code AS other FROM current_commitments WHERE code IS NOT NULL
    UNION
    SELECT r.cnpj, r.code, b.code FROM reached r
    JOIN links a ON a.cnpj = r.cnpj AND a.code = r.other
    JOIN links b ON b.cnpj = a.cnpj AND b.kind = a.kind AND b.link = a.link""",
)
