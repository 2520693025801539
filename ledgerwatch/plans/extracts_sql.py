"""DuckDB SQL equivalents of the extract jobs."""

from ledgerwatch.plans.shared_sql import REQUEST_CODE_COLUMNS, build_statement

BUDGET_SNAPSHOT_SQL = build_statement("SELECT * FROM budget_extract")

COMMITMENT_SNAPSHOT_SQL = build_statement("SELECT * FROM commitment_extract")

_OUTCOME_AGGREGATES = "bool_or(is_answer) AS has_answer, max(records) FILTER (is_answer) AS answer_records"

EXTRACT_COMPLETENESS_SQL = build_statement(
    """
    SELECT run_id, cnpj, dataset, count(*) AS expected, count(*) FILTER (has_answer) AS answered,
        count(*) FILTER (NOT has_answer) AS rejected,
        count(*) FILTER (has_answer IS NULL) AS missing,
        coalesce(sum(answer_records), 0)::BIGINT AS records,
        CASE WHEN records = 0 THEN 'empty' WHEN answered = expected THEN 'complete'
            ELSE 'partial' END AS verdict
    FROM fates SEMI JOIN landed_runs USING (run_id) GROUP BY run_id, cnpj, dataset""",
    fates=f"""
    SELECT run_id, cnpj, 'budget' AS dataset, {_OUTCOME_AGGREGATES}
    FROM (FROM watched_lines, landed_runs) LEFT JOIN expense_replies USING (run_id, {REQUEST_CODE_COLUMNS})
    GROUP BY run_id, cnpj, {REQUEST_CODE_COLUMNS}
    UNION ALL
    SELECT run_id, cnpj, 'commitments', {_OUTCOME_AGGREGATES}
    FROM (SELECT *, unnest(generate_series(1, greatest(last_page, 1))) AS num_pagina FROM listings)
    LEFT JOIN page_replies USING (run_id, cnpj, num_pagina) GROUP BY run_id, cnpj, num_pagina""",
)
