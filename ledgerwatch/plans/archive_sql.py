"""DuckDB SQL reference queries for the archive jobs."""

from ledgerwatch.plans.shared_sql import build_statement

SNAPSHOT_REGISTRY_QUERY = """
    SELECT dataset, cnpj, run_id, count(*) AS row_count, max(stored_at) AS stored_at,
        max(data_hora_extracao) AS extracted_at
    FROM (SELECT 'budget' AS dataset, * FROM stored_budget
          UNION ALL BY NAME SELECT 'commitments' AS dataset, * FROM stored_commitments)
    GROUP BY ALL"""

ARCHIVE_SNAPSHOTS_SQL = build_statement(
    """
    SELECT dataset, cnpj, run_id,
        (row_number() OVER (PARTITION BY dataset, cnpj ORDER BY run_id))::INT AS run_seq,
        row_count, stored_at,
        EXISTS (FROM register later WHERE later.dataset = s.dataset AND later.cnpj = s.cnpj
            AND later.run_id > s.run_id AND later.stored_at < s.stored_at) AS overtaken
    FROM register s""",
    register=SNAPSHOT_REGISTRY_QUERY,
)

EXPIRE_SNAPSHOTS_SQL = build_statement(
    """
    SELECT dataset, cnpj, run_id,
        CASE WHEN extracted_at >= TIMESTAMPTZ '2025-03-21 00:00:00-03' THEN 'recent'
            WHEN row_number() OVER (PARTITION BY dataset, cnpj ORDER BY run_id DESC) <= 2
            THEN 'needed' ELSE 'expired' END AS status,
        row_count AS rows_before, if(status = 'expired', 0, row_count) AS rows_after
    FROM register""",
    register=SNAPSHOT_REGISTRY_QUERY,
)
