"""DuckDB SQL equivalent of the `store_snapshots` result."""

from ledgerwatch.plans.shared_sql import build_statement

STORE_SNAPSHOTS_SQL = build_statement(
    """
    SELECT 'budget' AS dataset, cnpj, run_id, count(*) AS row_count FROM budget_extract GROUP BY ALL
    UNION ALL
    SELECT 'commitments', cnpj, run_id, count(*) FROM commitment_extract GROUP BY ALL"""
)
