"""DuckDB SQL reference query for the daily pipeline."""

from ledgerwatch.plans.monitor_sql import BUDGET_VIEWS, COMMITMENT_VIEWS
from ledgerwatch.plans.shared_sql import build_statement, trim


def _fresh_reports_query(reports_view: str) -> str:
    return f"""
    SELECT now.run_id, cnpj, made.run_id AS report_run_id, row_count
    FROM landed_runs now JOIN (
        SELECT cnpj, run_id, local_day, count(*) AS row_count
        FROM {reports_view} JOIN landed_runs USING (run_id) GROUP BY ALL
    ) made ON made.run_id <= now.run_id
    QUALIFY made.run_id = max(made.run_id) OVER (PARTITION BY now.run_id, cnpj)
        AND made.local_day = now.local_day"""


DAILY_CYCLE_SQL = build_statement(
    f"""
    SELECT run_id, row_id, cnpj, {trim("email")} AS email,
        strftime(local_day, '%d/%m/%Y') AS report_date,
        b.report_run_id AS budget_run_id, coalesce(b.row_count, 0) AS budget_rows,
        c.report_run_id AS commitment_run_id, coalesce(c.row_count, 0) AS commitment_rows
    FROM fresh_budget b FULL JOIN fresh_commitments c USING (run_id, cnpj)
    JOIN recipients USING (cnpj) JOIN landed_runs USING (run_id) WHERE contains(email, '@')""",
    **BUDGET_VIEWS,
    **COMMITMENT_VIEWS,
    fresh_budget=_fresh_reports_query("budget_reports"),
    fresh_commitments=_fresh_reports_query("commitment_reports"),
)
