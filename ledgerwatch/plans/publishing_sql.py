"""DuckDB SQL equivalents of the publishing jobs."""

from ledgerwatch.plans.archive_sql import SNAPSHOT_REGISTRY_QUERY
from ledgerwatch.plans.shared_sql import render_per_column, build_statement
from ledgerwatch.schemas import COMMITMENT_AMOUNTS

PREVIOUS_SNAPSHOT_SQL = build_statement(
    """
    SELECT w.run_id, w.cnpj, w.dataset, s.run_id AS previous_run_id,
        coalesce(row_count, 0) AS previous_rows,
        (floor(epoch(started_at)) - floor(epoch(extracted_at)))::BIGINT AS age_seconds
    FROM wanted w ASOF LEFT JOIN register s
        ON s.cnpj = w.cnpj AND s.dataset = w.dataset AND w.run_id > s.run_id""",
    register=SNAPSHOT_REGISTRY_QUERY,
    wanted="""
    SELECT *, unnest(['budget', 'commitments']) AS dataset
    FROM extraction_runs, (SELECT DISTINCT cnpj FROM register)""",
)

PUBLISH_SNAPSHOT_SQL = """
    SELECT row_id, cnpj, run_id, dotacao, val_disponivel, val_reservado_liquido,
        (val_disponivel::DECIMAL(19,2) - val_reservado_liquido)::DECIMAL(19,2) AS saldo_dotacao
    FROM stored_budget JOIN extraction_runs USING (run_id)
    QUALIFY run_id = max(run_id) OVER (PARTITION BY cnpj)"""

PUBLISH_CHANGES_SQL = build_statement("""
    SELECT cnpj, latest_run_id, run_id AS report_run_id,
        count(*) FILTER (tipo_mudanca = 'ADICIONADA') AS added,
        count(*) FILTER (tipo_mudanca = 'MODIFICADA') AS modified,
        coalesce(run_id < latest_run_id, false) AS left_over
    FROM (SELECT cnpj, max(run_id) AS latest_run_id FROM stored_budget GROUP BY cnpj)
    LEFT JOIN (FROM line_changes QUALIFY run_id = max(run_id) OVER (PARTITION BY cnpj)) USING (cnpj)
    GROUP BY ALL""")

MERGE_COMMITMENT_ITEMS_SQL = build_statement(f"""
    SELECT cnpj, cod_empenho, dotacao_completa, min(run_id) AS first_run_id,
        max(run_id) AS last_run_id, count(*) AS snapshots, bool_or(next_run_id IS NULL) AS active,
        {render_per_column("last({name} ORDER BY run_id) AS {name}", COMMITMENT_AMOUNTS)}
    FROM commitment_items GROUP BY ALL""")
