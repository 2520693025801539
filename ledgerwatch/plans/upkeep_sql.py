"""DuckDB SQL equivalents of the table maintenance jobs."""

from ledgerwatch.plans.archive_sql import SNAPSHOT_REGISTRY_QUERY
from ledgerwatch.plans.shared_sql import union_all_endpoints, build_statement

COMPACT_RESPONSES_SQL = build_statement(union_all_endpoints("""(
    SELECT '{endpoint}' AS endpoint, response_id, outcome, fetched_at, http_status, body,
        (sum(copies) OVER (PARTITION BY {request}) - 1)::BIGINT AS removed_rows
    FROM {kind}_replies
    QUALIFY row_number() OVER (
        PARTITION BY {request} ORDER BY is_answer DESC, response_id DESC) = 1)"""))

INDEX_SNAPSHOTS_SQL = build_statement(
    """
    SELECT dataset, cnpj, run_id, row_count, lag(run_id) OVER runs AS previous_run_id,
        lag(row_count, 1, 0) OVER runs AS previous_rows
    FROM register WINDOW runs AS (PARTITION BY dataset, cnpj ORDER BY run_id)
    QUALIFY lead(run_id) OVER runs IS NULL""",
    register=SNAPSHOT_REGISTRY_QUERY,
)
