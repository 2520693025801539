"""DuckDB SQL equivalents of the watchlist jobs."""

from ledgerwatch.plans.shared_sql import (
    BUDGET_KEY,
    REQUEST_CODE_COLUMNS,
    render_per_column,
    label_by_key_query,
    build_statement,
    trim,
)
from ledgerwatch.schemas import WATCHLIST_CODES

EXPENSE_REQUESTS_SQL = build_statement(f"""
    SELECT '2025' AS ano_dotacao, '12' AS mes_dotacao, {REQUEST_CODE_COLUMNS}, count(*) AS watch_rows,
        count(DISTINCT cnpj) AS creditors, min(row_id) AS first_row_id
    FROM watched_lines GROUP BY {REQUEST_CODE_COLUMNS}""")

VALIDATE_WATCHLIST_SQL = build_statement(f"""
    SELECT row_id, cnpj, dotacao, dotacao_exclusiva <> 0 AS exclusive, flatten([
        if(dotacao_exclusiva IS NULL, ['missing_flag'], []),
        if({render_per_column("coalesce({name}, '') = ''", WATCHLIST_CODES, " OR ")}, ['missing_code'], []),
        if({render_per_column("regexp_matches({name}, '[^0-9]')", WATCHLIST_CODES, " OR ")}, ['bad_code'], []),
        if(length(fonte) > 2 OR length(destinacao) > 3 OR length(vinculacao) > 4,
            ['long_code'], []),
        if({trim("contrato_gestao")} <> '', [], ['missing_label']),
        if(EXISTS (FROM watched_lines l
                   WHERE l.cnpj = w.cnpj AND l.dotacao = w.dotacao AND l.row_id > w.row_id),
            ['overridden'], [])]) AS problems
    FROM (SELECT *, {BUDGET_KEY} AS dotacao FROM watchlist) w""")

SHARED_REQUEST_LINES_SQL = build_statement(
    f"""
    SELECT cnpj, dotacao, row_id, count(*) OVER (PARTITION BY cnpj, {REQUEST_CODE_COLUMNS}) AS own_lines,
        count(DISTINCT cnpj) OVER (PARTITION BY {REQUEST_CODE_COLUMNS}) - 1 AS other_creditors,
        dotacao_exclusiva AS exclusive, dotacao_exclusiva AND other_creditors > 0 AS contested
    FROM kept QUALIFY own_lines > 1 OR other_creditors > 0""",
    kept="FROM watched_lines QUALIFY row_id = max(row_id) OVER (PARTITION BY cnpj, dotacao)",
)

LABEL_DIMENSIONS_SQL = build_statement(
    """
    SELECT cnpj, grain, agency AS orgao, if(grain = 'project', project, '') AS proj_ativ,
        arg_max(label, row_id) AS label, max(row_id) AS source_row_id, count(*) AS watch_rows,
        count(DISTINCT nullif(label, '')) AS distinct_labels
    FROM (SELECT *, unnest(['project', 'agency']) AS grain FROM label_entries) GROUP BY ALL"""
)

LABEL_BY_KEY_SQL = build_statement(
    label_by_key_query("stored_keys", "dotacao"),
    stored_keys="""
    SELECT 'budget' AS dataset, cnpj, dotacao FROM budget_lines
    UNION SELECT 'commitments', cnpj, dotacao_completa FROM commitment_items""",
)
