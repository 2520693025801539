"""DuckDB SQL equivalents of the monitor jobs."""

from ledgerwatch.plans.shared_sql import (
    budget_report,
    commitment_report_query,
    deduplicate_items,
    deduplicate_lines,
    item_changes,
    line_changes,
    build_statement,
)


def _history_query(stored: str, extract: str, order_column: str) -> str:
    return f"""FROM (
    SELECT * REPLACE ([row_id, 0] AS row_id) FROM {stored} ANTI JOIN {extract} USING (cnpj, run_id)
    UNION ALL BY NAME
    SELECT COLUMNS(lambda name: name <> 'row_id'), [{order_column}, position] AS row_id FROM {extract})"""


def _filter_to_published(changes: str, extract: str) -> str:
    return f"(FROM ({changes}) SEMI JOIN {extract} USING (cnpj, run_id))"


BUDGET_VIEWS = {
    "all_budget": _history_query("stored_budget", "budget_extract", "row_id"),
    "all_lines": deduplicate_lines("all_budget"),
    "budget_reports": budget_report(
        _filter_to_published(line_changes("all_lines"), "budget_extract")
    ),
}
COMMITMENT_VIEWS = {
    "all_commitments": _history_query(
        "stored_commitments", "commitment_extract", "num_pagina"
    ),
    "all_items": deduplicate_items("all_commitments"),
    "commitment_reports": commitment_report_query(
        _filter_to_published(
            item_changes("all_items", "all_commitments"), "commitment_extract"
        )
    ),
}

BUDGET_MONITOR_SQL = build_statement("SELECT * FROM budget_reports", **BUDGET_VIEWS)

COMMITMENT_MONITOR_SQL = build_statement(
    "SELECT * FROM commitment_reports", **COMMITMENT_VIEWS
)


def _register(dataset: str, extract: str, history: str, reports: str) -> str:
    def count_rows(table: str) -> str:
        return f"(SELECT count(*) FROM {table} t WHERE t.cnpj = c.cnpj AND t.run_id = r.run_id)"

    return f"""
    SELECT run_id, cnpj, '{dataset}' AS dataset, {count_rows(extract)} AS extract_rows,
        {count_rows(extract)} > 0 AS published,
        (SELECT max(run_id) FROM {history} t WHERE t.cnpj = c.cnpj AND t.run_id < r.run_id)
            AS previous_run_id,
        {count_rows(reports)} AS change_rows
    FROM landed_runs r, (SELECT cnpj FROM watchlist UNION SELECT cnpj FROM commitment_pages) c"""


MONITOR_RUN_SQL = build_statement(
    _register("budget", "budget_extract", "all_budget", "budget_reports")
    + " UNION ALL "
    + _register(
        "commitments", "commitment_extract", "all_commitments", "commitment_reports"
    ),
    **BUDGET_VIEWS,
    **COMMITMENT_VIEWS,
)
