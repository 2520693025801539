"""DuckDB SQL reference query for the expected counts and totals of the destination files.

Covers only part of the output: the query generates no workbooks and uses only declared amounts.
"""

from ledgerwatch.plans.shared_sql import (
    deduplicate_items,
    deduplicate_lines,
    item_changes,
    line_changes,
    build_statement,
)


def _file_totals_query(
    file_name: str, extract_view: str, amount_column: str, changes_query: str
) -> str:
    return f"""(
    SELECT cnpj, unnest(['primary', 'mirror']) AS folder, '{file_name}' AS file_name, run_id,
        previous_run_id, row_count, amount_total, coalesce(change_rows, 0) AS change_rows,
        coalesce(changed_fields, []) AS changed_fields
    FROM (
        SELECT cnpj, run_id, lag(run_id) OVER runs AS previous_run_id, count(*) AS row_count,
            coalesce(sum({amount_column}), 0)::DECIMAL(38,2) AS amount_total
        FROM {extract_view} GROUP BY cnpj, run_id WINDOW runs AS (PARTITION BY cnpj ORDER BY run_id)
        QUALIFY lead(run_id) OVER runs IS NULL)
    LEFT JOIN (
        SELECT cnpj, run_id, count(*) AS change_rows,
            list_sort(list(DISTINCT campo_alterado)) AS changed_fields
        FROM ({changes_query}) GROUP BY ALL) USING (cnpj, run_id))"""


_LINE_CHANGES_QUERY = (
    f"SELECT *, 'valDisponivel' AS campo_alterado FROM ({line_changes('sheet_lines')})"
)

DESTINATION_TOTALS_SQL = build_statement(
    _file_totals_query(
        "execucao.xlsx", "budget_extract", "val_disponivel", _LINE_CHANGES_QUERY
    )
    + " UNION ALL "
    + _file_totals_query(
        "empenhos.xlsx",
        "commitment_extract",
        "val_total_empenhado",
        item_changes("sheet_items", "item_rows"),
    ),
    line_rows="SELECT * REPLACE ([row_id, position] AS row_id) FROM budget_extract",
    sheet_lines=deduplicate_lines("line_rows"),
    item_rows="SELECT *, [num_pagina, position] AS row_id FROM commitment_extract",
    sheet_items=deduplicate_items("item_rows"),
)
