"""Registry of jobs that can be run by name."""

from ledgerwatch.plans import (
    archive,
    budget_changes,
    budget_positions,
    chains,
    commitment_changes,
    corrections,
    cycle,
    destinations,
    digest,
    estimates,
    exports,
    extracts,
    fetching,
    models,
    monitor,
    onboarding,
    payables,
    publishing,
    responses,
    snapshot_quality,
    tracing,
    upkeep,
    watchlist,
    workbooks,
)
from ledgerwatch.streaming import change_feeds, live_tables

_JOBS = (
    archive.archive_snapshots,
    archive.expire_snapshots,
    budget_changes.budget_change_report,
    budget_changes.budget_change_history,
    budget_changes.budget_full_diff,
    budget_changes.net_budget_change,
    budget_changes.daily_contract_movements,
    budget_changes.top_budget_moves,
    budget_positions.budget_line_versions,
    budget_positions.budget_position_as_of,
    budget_positions.frozen_funds_age,
    budget_positions.contract_budget_vs_commitments,
    chains.payables_closure,
    chains.case_clusters,
    commitment_changes.commitment_change_report,
    commitment_changes.commitment_change_history,
    commitment_changes.retrace_commitments,
    commitment_changes.false_additions,
    corrections.apply_late_responses,
    cycle.daily_cycle,
    cycle.digest_attachments,
    destinations.destination_workbooks,
    digest.clean_recipients,
    digest.report_status,
    digest.digest_gate,
    digest.digest_view,
    digest.digest_sections,
    digest.digest_outbox,
    digest.reports_to_digest,
    digest.report_totals,
    estimates.approx_request_volume,
    estimates.approx_snapshot_overlap,
    estimates.approx_change_quantiles,
    exports.export_workbooks,
    exports.export_commitment_workbooks,
    exports.export_report_workbooks,
    exports.export_trace_workbooks,
    extracts.budget_snapshot,
    extracts.commitment_snapshot,
    extracts.extract_completeness,
    fetching.rest_fetch_live,
    fetching.rehearse_fetch,
    fetching.rest_fetch_recorded,
    models.predict_budget_changes,
    models.forecast_settled_share,
    models.unusual_changes,
    monitor.budget_monitor,
    monitor.commitment_monitor,
    monitor.monitor_run,
    onboarding.onboard_creditors,
    onboarding.store_snapshots,
    payables.payable_search_coverage,
    payables.commitment_reconciliation,
    payables.unlinked_payables,
    payables.open_payables_by_due_date,
    publishing.previous_snapshot,
    publishing.publish_snapshot,
    publishing.publish_changes,
    publishing.merge_commitment_items,
    responses.valid_responses,
    responses.run_counts,
    responses.refetch_requests,
    responses.paged_scan,
    responses.json_records,
    responses.response_field_inventory,
    responses.merge_attachments,
    responses.widen_attachments,
    snapshot_quality.numeric_profile,
    snapshot_quality.normalize_snapshot,
    snapshot_quality.last_row_per_key,
    snapshot_quality.key_churn,
    snapshot_quality.measure_drift,
    tracing.probe_keys,
    tracing.settlements_by_commitment,
    tracing.payables_trace,
    upkeep.compact_responses,
    upkeep.index_snapshots,
    watchlist.expense_requests,
    watchlist.validate_watchlist,
    watchlist.shared_request_lines,
    watchlist.label_dimensions,
    watchlist.label_by_key,
    workbooks.scan_workbooks,
    workbooks.load_watchlist_workbooks,
    workbooks.load_recipient_workbooks,
    workbooks.restore_snapshot_files,
    workbooks.replicate_snapshot_files,
    change_feeds.stream_budget_change_feed,
    change_feeds.stream_commitment_change_feed,
    live_tables.stream_settlement_ingest,
    live_tables.stream_current_budget,
    live_tables.stream_listing_progress,
    live_tables.stream_fetch_health,
    live_tables.stream_settlement_payable_match,
)

JOBS = {job.__name__: job for job in _JOBS}
